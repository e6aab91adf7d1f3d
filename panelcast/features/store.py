"""Player-week and form feature stores, incrementally updated with new and corrected stat lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.features.form import with_points_form
from panelcast.football import LOOKBACKS, PLAYER_WEEK_KEY, TARGET
from panelcast.sources.feeds import STAT_VERSION_COLUMNS, filter_stat_lines
from panelcast.sources.schemas import WEEKLY_STATS
from panelcast.sources.versioned import VersionedTable

FORM_FEATURES = tuple(LOOKBACKS.values())

# Feature values within this absolute tolerance are treated as unchanged.
CHANGE_TOLERANCE = 1e-9


def player_week_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(WEEKLY_STATS),
    bucket_by: str | None = None,
) -> VersionedTable:
    """Return a table that stores the latest version of each player-week.

    Its schema consists of the key, the version columns and ``columns``.
    """
    selected_columns = {*PLAYER_WEEK_KEY, *STAT_VERSION_COLUMNS, *columns}
    schema = {
        name: dtype for name, dtype in WEEKLY_STATS.items() if name in selected_columns
    }
    return VersionedTable(
        spark,
        path,
        schema,
        PLAYER_WEEK_KEY,
        STAT_VERSION_COLUMNS,
        bucket_by,
        "player_id",
    )


def upsert_stat_lines(table: VersionedTable, stats: DataFrame) -> DataFrame:
    """Upsert raw stat lines and return the table with each row's merge ``outcome``."""
    previous_ids = table.read().selectExpr(*PLAYER_WEEK_KEY, "stat_id AS earlier_id")
    table.commit(filter_stat_lines(stats))
    outcome_sql = """CASE WHEN earlier_id IS NULL THEN 'inserted'
                      WHEN earlier_id = stat_id THEN 'kept'
                      ELSE 'updated' END"""
    merged = table.read().join(previous_ids, list(PLAYER_WEEK_KEY), "left")
    return merged.withColumn("outcome", F.expr(outcome_sql)).drop("earlier_id")


class FormStore:
    """Feature store for each player-week's points and the lookback features derived from them."""

    def __init__(self, spark: SparkSession, path: str):
        self.points = player_week_table(spark, f"{path}/points", [TARGET], "player_id")
        schema = {name: WEEKLY_STATS[name] for name in PLAYER_WEEK_KEY}
        schema |= {"outcome": "string", **dict.fromkeys(FORM_FEATURES, "double")}
        self.features = VersionedTable(
            spark, f"{path}/features", schema, PLAYER_WEEK_KEY, bucket_by="player_id"
        )

    def refresh(self, stats: DataFrame) -> DataFrame:
        """Upsert raw stat lines and return the inserted or updated feature rows.

        A correction can affect any later game, so the full history is recomputed, but only for
        players with a new stat line. Refreshes are idempotent and safe to retry if interrupted.
        """
        self.points.commit(filter_stat_lines(stats))
        affected_players = self.points.affected("player_id")
        recomputed = with_points_form(self.points.read(affected_players))
        existing = self.features.read(affected_players).select(
            *PLAYER_WEEK_KEY, F.struct(*FORM_FEATURES).alias("stored")
        )
        changed_predicate = " OR ".join(
            f"coalesce(abs({n} - stored.{n}) > {CHANGE_TOLERANCE}, NOT ({n} <=> stored.{n}))"
            for n in FORM_FEATURES
        )
        self.features.commit(
            recomputed.join(existing, list(PLAYER_WEEK_KEY), "left")
            .filter(f"stored IS NULL OR {changed_predicate}")
            .withColumn("outcome", F.expr("if(stored IS NULL, 'inserted', 'updated')"))
        )
        return self.features.last_commit()
