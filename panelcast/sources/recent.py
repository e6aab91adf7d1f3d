"""Recent history per player or team, so that a new batch avoids a full history scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.sources.schemas import to_ddl
from panelcast.sources.versioned import VersionedTable


class RecentHistoryTable:
    """Incremental view of a game table, with one row of recent seasons per ``owner`` key.

    Retains the latest season, plus enough preceding seasons to total ``depth`` games. Older
    seasons keep only their game count. Only rows that satisfy ``condition`` count as games.
    """

    def __init__(
        self,
        history: VersionedTable,
        path: str,
        owner: Sequence[str],
        depth: int,
        condition: str = "true",
    ):
        self.history, self.owner = history, list(owner)
        self.depth, self.condition = depth, condition
        self._game = {
            name: dtype
            for name, dtype in history.columns.items()
            if name not in (*owner, "season")
        }
        seasons_type = f"array<struct<season int, games bigint, kept array<struct<{to_ddl(self._game)}>>>>"
        columns = {name: history.columns[name] for name in owner} | {
            "seasons": seasons_type
        }
        self.table = VersionedTable(
            history.spark, path, columns, owner, bucket_by=owner[0]
        )

    def update(self, version: int) -> None:
        """Merge in the latest history commit, reading only the affected keys and seasons."""
        game_filter = f"FILTER (WHERE {self.condition})"
        updates_df = (
            self.history.read(self.history.affected(*self.owner, "season"))
            .repartition(*self.owner)
            .groupBy(*self.owner, "season")
            .agg(
                F.expr(f"count(*) {game_filter} AS games"),
                F.expr(
                    f"collect_list(struct({', '.join(self._game)})) {game_filter} AS kept"
                ),
            )
            .groupBy(*self.owner)
            .agg(F.expr("collect_list(struct(season, games, kept)) AS fresh"))
        )
        unchanged_expr = (
            "filter(seasons, old -> NOT array_contains(fresh.season, old.season))"
        )
        merged_expr = f"sort_array(if(seasons IS NULL, fresh, concat(fresh, {unchanged_expr})), false)"
        cumulative_games_expr = "aggregate(slice(seasons.games, 2, greatest(age - 1, 0)), 0L, (sum, n) -> sum + n)"
        trimmed_expr = f"""transform(seasons, (one, age) -> named_struct(
            'season', one.season, 'games', one.games,
            'kept', if({cumulative_games_expr} < {self.depth}, one.kept, NULL))) AS seasons"""
        existing_df = self.table.read(self.history.affected(*self.owner))
        merged_df = updates_df.join(existing_df, self.owner, "left").withColumn(
            "seasons", F.expr(merged_expr)
        )
        self.table.commit(merged_df.selectExpr(*self.owner, trimmed_expr), version)

    def of(self, keys_df: DataFrame) -> DataFrame:
        """Return recent games for the given keys, with each key's total count in ``all_games``."""
        return self._games(self.table.read(keys_df.select(*self.owner)))

    def last_updated(self) -> DataFrame:
        """Like :meth:`of`, for the keys affected by the last update."""
        return self._games(self.table.last_commit())

    def _games(self, nested_df: DataFrame) -> DataFrame:
        total_games_expr = (
            "aggregate(seasons.games, 0L, (sum, n) -> sum + n) AS all_games"
        )
        seasons_df = nested_df.selectExpr(
            *self.owner, total_games_expr, "inline(seasons)"
        )
        return seasons_df.selectExpr(*self.owner, "all_games", "season", "inline(kept)")
