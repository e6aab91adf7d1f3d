"""Schemas of the input tables and of the files passed between jobs."""

from collections.abc import Mapping

from panelcast.football import FEATURES, TARGET
from panelcast.functions.numeric import quoted

BOX_SCORE = (
    "completions",
    "attempts",
    "passing_yards",
    "passing_tds",
    "interceptions",
    "carries",
    "rushing_yards",
    "rushing_tds",
    "targets",
    "receptions",
    "receiving_yards",
    "receiving_tds",
)

PLAYER_GAME = {
    "player_id": "string",
    "player_name": "string",
    "position": "string",
    "recent_team": "string",
    "opponent_team": "string",
    "season": "int",
    "week": "int",
}

WEEKLY_STATS = {
    "stat_id": "bigint",
    **PLAYER_GAME,
    "season_type": "string",
    **dict.fromkeys(BOX_SCORE, "double"),
    "fumbles_lost": "double",
    "two_pt_conversions": "double",
    "target_share": "double",
    "snap_pct": "double",
    TARGET: "double",
    "note": "string",
    "updated_at": "timestamp",
}

SCHEDULES = {
    "listing_id": "bigint",
    "season": "int",
    "week": "int",
    "game_type": "string",
    "gameday": "date",
    "home_team": "string",
    "away_team": "string",
    "spread_line": "double",
    "total_line": "double",
    "updated_at": "timestamp",
}

INJURIES = {
    "report_id": "bigint",
    "gsis_id": "string",
    "season": "int",
    "week": "int",
    "team": "string",
    "report_status": "string",
    "primary_injury": "string",
    "note": "string",
    "updated_at": "timestamp",
}

SEASON_FILES = {
    "file_id": "bigint",
    "feed": "string",
    "league": "string",
    "season": "int",
    "fetched_at": "timestamp",
    "body": "string",
}

PREDICTIONS = {
    "player_id": "string",
    "player_name": "string",
    "season": "int",
    "week": "int",
    "position": "string",
    "model": "string",
    "actual": "double",
    "predicted": "double",
}

INPUT_COLUMNS: Mapping[str, Mapping[str, str]] = {
    "weekly_stats": WEEKLY_STATS,
    "schedules": SCHEDULES,
    "injuries": INJURIES,
    "season_files": SEASON_FILES,
    "past_forecasts": PREDICTIONS,
}

# The weekly columns used to compute the features.
FEATURE_INPUTS = (*PLAYER_GAME, *BOX_SCORE, "target_share", "snap_pct", TARGET)

FEATURE_TABLE = {**PLAYER_GAME, TARGET: "double", **dict.fromkeys(FEATURES, "double")}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())
