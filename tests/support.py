"""Building small input tables, and comparing results whatever their row order."""

import os
import re
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from panelcast.plans.definitions import build_query
from panelcast.sources import schemas

TABLES = {
    "weekly_stats": schemas.WEEKLY_STATS,
    "schedules": schemas.SCHEDULES,
    "injuries": schemas.INJURIES,
    "season_files": schemas.SEASON_FILES,
    "past_forecasts": schemas.PREDICTIONS,
    "past_runs": {
        "run_id": "bigint",
        "holdout_season": "int",
        "finished_at": "timestamp",
        "metrics_json": "string",
        "importance_json": "string",
    },
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# One unit in the last decimal that a job keeps: the two engines may settle a half differently.
ROUNDING_TOLERANCES = {
    "position_summary": 1e-2,
    "naive_window_mae": 1e-3,
    "best_window": 1e-3,
    "window_mae_matrix": 1e-3,
    "regression_metrics": 1e-4,
    "metrics_json_export": 1e-4,
}

_ids = count(1)


def get_test_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_publish_time(season: int, week: int, days_late: int = 0) -> datetime:
    return datetime(season, 9, 1, tzinfo=UTC) + timedelta(weeks=week, days=days_late)


def make_stat_line(
    player: str | None, season: int, week: int, points: float | None = None, **more
) -> dict:
    return {
        "stat_id": next(_ids),
        "player_id": player,
        "position": "QB",
        "season": season,
        "week": week,
        "fantasy_points_ppr": points,
        "updated_at": make_publish_time(season, week),
    } | more


def make_schedule_listing(
    season: int, week: int, home: str | None, away: str | None, **more
) -> dict:
    return {
        "listing_id": next(_ids),
        "season": season,
        "week": week,
        "game_type": "REG",
        "home_team": home,
        "away_team": away,
        "updated_at": make_publish_time(season, week),
    } | more


def report(player: str | None, season: int, week: int, status: str | None) -> dict:
    return {
        "report_id": next(_ids),
        "gsis_id": player,
        "season": season,
        "week": week,
        "report_status": status,
        "updated_at": make_publish_time(season, week),
    }


def forecast(
    player: str | None,
    season: int,
    week: int,
    actual: float | None,
    predicted: float,
    **more,
) -> dict:
    game = {"player_id": player, "season": season, "week": week, "position": "QB"}
    return game | {"model": "KNN", "actual": actual, "predicted": predicted} | more


def make_season_file(
    file_id: int, feed: str, body: str | None, season: int = 2020
) -> dict:
    return {
        "file_id": file_id,
        "feed": feed,
        "league": "L",
        "season": season,
        "fetched_at": make_publish_time(2025, 1),
        "body": body,
    }


def make_past_run(
    run_id: int, metrics: str | None = None, importances: str | None = None
) -> dict:
    return {
        "run_id": run_id,
        "holdout_season": 2023,
        "finished_at": make_publish_time(2024, 1),
        "metrics_json": metrics,
        "importance_json": importances,
    }


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        {column: ARROW_TYPES[kind] for column, kind in TABLES[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """A data folder with the given rows; tables that are not named are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_input_files(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Add one more file to each named table of a data folder whose tables are folders."""
    for name, rows in tables.items():
        table = folder / f"{name}.parquet"
        table.mkdir(parents=True, exist_ok=True)
        # A running stream must never see half a file, and it ignores hidden ones.
        pq.write_table(make_arrow_table(name, rows), table / "_arriving")
        (table / "_arriving").rename(table / f"{next(_ids)}.parquet")
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
    return connection.sql(sql).to_arrow_table()


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """What the SQL definition ``name`` returns for a data folder."""
    return run_sql(data_dir, build_query(name))


def collect_sorted_rows(frame: DataFrame, *names: str) -> list[tuple]:
    """The rows as tuples, sorted with nulls first."""
    rows = map(tuple, (frame.select(*names) if names else frame).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _sort_table(table: pa.Table) -> pa.Table:
    numbers = [field.name for field in table.schema if pa.types.is_floating(field.type)]
    lists = [field.name for field in table.schema if pa.types.is_list(field.type)]
    labels = [name for name in table.column_names if name not in numbers + lists]
    return table.sort_by([(name, "ascending") for name in labels + numbers])


def _as_arrow(rows: DataFrame | pd.DataFrame | pa.Table) -> pa.Table:
    if isinstance(rows, pd.DataFrame):
        return pa.Table.from_pandas(rows, preserve_index=False)
    return rows if isinstance(rows, pa.Table) else rows.toArrow()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Both have the same columns, types and rows, doubles within ``tolerance``."""
    actual = _sort_table(_as_arrow(actual))
    expected = _sort_table(_as_arrow(expected))
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        got, wanted = actual[name].combine_chunks(), expected[name].combine_chunks()
        if pa.types.is_list(got.type):
            assert got.value_lengths().equals(wanted.value_lengths()), name
            got, wanted = got.flatten(), wanted.flatten()
        if pa.types.is_timestamp(got.type):
            wanted = wanted.cast(got.type)
        assert got.type == wanted.type, f"{name} is {got.type}, not {wanted.type}"
        assert got.is_null().equals(wanted.is_null()), f"{name} has other nulls"
        if pa.types.is_floating(got.type):
            values = (column.to_numpy(zero_copy_only=False) for column in (got, wanted))
            np.testing.assert_allclose(*values, rtol=1e-9, atol=tolerance, err_msg=name)
        else:
            assert got.equals(wanted), f"{name} differs: {got.diff(wanted)[:500]}"


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def get_shuffle_keys(plans: Iterable[str], column: str) -> list[str]:
    """The keys of every exchange in some formatted plans that carries the column."""
    exchange = rf"\) Exchange\nInput .*\b{column}#.*\nArguments: \w+\((.*?), \d+\)"
    return [re.sub(r"#\d+", "", keys) for keys in re.findall(exchange, "".join(plans))]
