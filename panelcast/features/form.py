"""Lookback features computed from each player's previous games.

All functions expect one row per player-week, so window size is bounded by the number of calendar
weeks. Windows are row-based: they span missed weeks, and only season-to-date windows reset each
season. A feature defaults to 0 if any of its input columns is missing.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.football import TARGET
from panelcast.functions.lookback import lagged_expanding_mean, lagged_rolling_mean
from panelcast.functions.numeric import row_sum, safe_ratio

POINTS_WINDOWS = (1, 3, 5)
USAGE_WINDOW = 3

# Maps each volume feature to the stat column it averages.
VOLUME_FEATURES = {
    "passing_yards_roll3": "passing_yards",
    "rushing_yards_roll3": "rushing_yards",
    "scramble_threat": "rushing_yards",
    "carries_roll3": "carries",
    "rec_yards_roll3": "receiving_yards",
    "receptions_roll3": "receptions",
    "targets_roll3": "targets",
    "target_share_roll3": "target_share",
}
# Maps each rate feature to its numerator column. The denominator is pass attempts.
EFFICIENCY_FEATURES = {
    "completion_pct_roll3": "completions",
    "ypa_roll3": "passing_yards",
}
SEASON_RATES = {"comp_pct_season_avg": "completions", "int_rate": "interceptions"}

TOUCHDOWN_COLUMNS = ("passing_tds", "rushing_tds", "receiving_tds")
OPPORTUNITY_COLUMNS = ("attempts", "carries", "targets")


def career_window() -> WindowSpec:
    """Return a window over each player's games in chronological order."""
    return Window.partitionBy("player_id").orderBy("season", "week")


def _per_attempt_rates(
    rates: Mapping[str, str], mean_fn: Callable[[str], Column], input_columns: set[str]
) -> dict[str, Column]:
    mean_attempts = mean_fn("attempts")
    return {
        name: (
            safe_ratio(mean_fn(stat), mean_attempts)
            if {stat, "attempts"} <= input_columns
            else F.lit(0.0)
        )
        for name, stat in rates.items()
    }


def with_rolling_points(weekly: DataFrame) -> DataFrame:
    """Add mean points over the previous one, three and five games."""
    window = career_window()
    return weekly.withColumns(
        {
            f"rolling_avg_pts_{n}": lagged_rolling_mean(TARGET, window, n)
            for n in POINTS_WINDOWS
        }
    )


def with_rolling_usage(weekly: DataFrame) -> DataFrame:
    """Add mean volume and passing efficiency over the previous three games."""
    window = career_window()
    input_columns = set(weekly.columns)

    def rolling_mean(stat: str) -> Column:
        return (
            lagged_rolling_mean(stat, window, USAGE_WINDOW)
            if stat in input_columns
            else F.lit(0.0)
        )

    volume_features = {
        name: rolling_mean(stat) for name, stat in VOLUME_FEATURES.items()
    }
    return weekly.withColumns(
        volume_features
        | _per_attempt_rates(EFFICIENCY_FEATURES, rolling_mean, input_columns)
    )


def with_season_to_date(weekly: DataFrame) -> DataFrame:
    """Add season-to-date mean points and attempts, and completion, TD and interception rates.

    Each rate is a ratio of two means, so games with more attempts carry more weight.
    """
    window = Window.partitionBy("player_id", "season").orderBy("week")
    input_columns = set(weekly.columns)

    def season_mean(stat: Column | str) -> Column:
        return lagged_expanding_mean(stat, window)

    def mean_total(stats: tuple[str, ...]) -> Column:
        return season_mean(row_sum(stat for stat in stats if stat in input_columns))

    has_passing_columns = {"completions", "attempts"} <= input_columns
    return weekly.withColumns(
        {
            "season_avg_pts": season_mean(TARGET),
            "attempts_season_avg": (
                season_mean("attempts") if has_passing_columns else F.lit(0.0)
            ),
            "td_rate": safe_ratio(
                mean_total(TOUCHDOWN_COLUMNS), mean_total(OPPORTUNITY_COLUMNS)
            ),
            **_per_attempt_rates(SEASON_RATES, season_mean, input_columns),
        }
    )


def with_points_form(weekly: DataFrame) -> DataFrame:
    """Add rolling points, then season-to-date features. This order shares one shuffle and sort."""
    return with_season_to_date(with_rolling_points(weekly))


def with_form(weekly: DataFrame) -> DataFrame:
    """Add all rolling usage, rolling points and season-to-date features."""
    return with_points_form(with_rolling_usage(weekly))


def compute_current_form(weekly: DataFrame) -> DataFrame:
    """Return one row per player with the points lookback features for their next game.

    ``weekly`` only needs each player's recent games, plus their total game count in ``all_games``.
    """
    latest_first = Window.partitionBy("player_id").orderBy(
        F.desc("season"), F.desc("week")
    )
    ranked = weekly.withColumns(
        {
            "age": F.row_number().over(latest_first),
            "newest_season": F.max("season").over(latest_first),
        }
    )
    return ranked.groupBy("player_id").agg(
        F.expr("max(all_games) AS games"),
        F.expr("max(season) AS last_season"),
        F.expr("min_by(week, age) AS last_week"),
        *(
            F.expr(f"avg(if(age <= {n}, {TARGET}, null)) AS avg_pts_{n}")
            for n in POINTS_WINDOWS
        ),
        F.expr(f"avg(if(season = newest_season, {TARGET}, null)) AS season_avg_pts"),
    )
