"""Test that streaming jobs match batch results regardless of arrival order, batching and restarts."""

import re
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from panelcast.sources.versioned import VersionedTable
from panelcast.streaming import jobs
from panelcast.streaming.landing import SeasonFiles
from tests import brute_force
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    append_input_files,
    make_stat_line,
    make_schedule_listing,
    make_publish_time,
    report,
    collect_sorted_rows,
    write_inputs,
)

# Maps each job to its streaming input tables and the last table it commits to.
STREAMS = {
    "stream_weekly_upsert": (["weekly_stats"], "player_weeks"),
    "stream_team_schedule": (["schedules"], "team_weeks"),
    "stream_worst_status": (["injuries"], "worst_status"),
    "stream_player_form": (["weekly_stats"], "form"),
    "stream_points_allowed": (["weekly_stats"], "points_allowed"),
    "stream_forecast_errors": (["past_forecasts", "weekly_stats"], "errors"),
    "stream_season_files": (["season_files"], "files"),
    "stream_drift_alarms": (["past_forecasts"], "chart"),
}


def run_with_commit_failure(monkeypatch, run_stream, table_name, committed):
    """Run a stream with a failure injected just before or just after its commit to the given table."""
    original_commit = VersionedTable.commit

    def failing_commit(table, *args):
        should_fail = table.path.endswith(f"/{table_name}")
        if committed or not should_fail:
            original_commit(table, *args)
        if should_fail:
            raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "commit", failing_commit)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            run_stream()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_definition_with_out_of_order_batches_and_restarts(
    spark, league_tables, tmp_path, monkeypatch, name
):
    streaming_tables, last_table = STREAMS[name]
    data_dir = tmp_path / "data"
    append_input_files(
        data_dir,
        **{
            table: rows
            for table, rows in league_tables.items()
            if table not in streaming_tables
        },
    )

    def append_chunk(chunk_index):
        append_input_files(
            data_dir,
            **{
                table: league_tables[table][chunk_index::3]
                for table in streaming_tables
            },
        )

    def run_stream():
        return getattr(jobs, name)(spark, str(data_dir), tmp_path, files_per_batch=1)

    append_chunk(0)
    assert_same_rows(run_stream(), run_sql_definition(str(data_dir), name))
    append_chunk(1)
    append_chunk(2)
    run_with_commit_failure(monkeypatch, run_stream, last_table, committed=False)
    run_with_commit_failure(monkeypatch, run_stream, last_table, committed=True)
    assert_same_rows(run_stream(), run_sql_definition(str(data_dir), name))


def test_stream_with_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    data_dir = append_input_files(
        tmp_path / "data", injuries=[report("P", 2024, 1, "Limited")]
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_worst_status, spark, data_dir, interval="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_input_files(
                tmp_path / "data", injuries=[report("P", 2024, 1, "Out")]
            )
            while (
                query.isActive
                and sum(progress.numInputRows for progress in query.recentProgress) < 2
            ):
                time.sleep(0.1)
        finally:
            query.stop()
    assert collect_sorted_rows(future.result()) == [("P", 2024, 1, 0, 2)]


def test_correction_retracts_previous_version_from_points_allowed(spark, tmp_path):
    original = make_stat_line("P", 2024, 1, 10.0, opponent_team="A")
    corrected = make_stat_line("P", 2024, 1, 7.0, opponent_team="B", position="RB")
    outdated = make_stat_line(
        "P", 2024, 1, 99.0, opponent_team="C", updated_at=make_publish_time(2024, 1, -1)
    )
    for version in (original, corrected, outdated, original, corrected):
        data_dir = append_input_files(
            tmp_path / "data", weekly_stats=[version], schedules=[]
        )
        points_allowed_df = jobs.stream_points_allowed(spark, data_dir, tmp_path)
    assert collect_sorted_rows(points_allowed_df) == [("B", "RB", 2024, 1, 1, 7)]


def test_forecast_is_scored_only_while_actual_points_are_not_null(spark, tmp_path):
    def ingest_and_get_errors(**tables):
        data_dir = append_input_files(tmp_path / "data", **tables)
        return collect_sorted_rows(
            jobs.stream_forecast_errors(spark, data_dir, tmp_path), "n", "mae", "bias"
        )

    forecast = make_stat_line("P", 2024, 1, model="KNN", predicted=8.0)
    assert (
        ingest_and_get_errors(past_forecasts=[forecast, forecast], weekly_stats=[])
        == []
    )
    assert ingest_and_get_errors(weekly_stats=[make_stat_line("P", 2024, 1, 10.0)]) == [
        (2, 2, -2)
    ]
    assert (
        ingest_and_get_errors(weekly_stats=[make_stat_line("P", 2024, 1, None)]) == []
    )


def test_redelivered_files_are_deduplicated(spark, league_tables, league, tmp_path):
    files = league_tables["season_files"]
    append_input_files(tmp_path / "data", season_files=files + files[:8])
    data_dir = append_input_files(tmp_path / "data", season_files=files[8:20])

    counts_df = jobs.stream_season_files(spark, data_dir, tmp_path, files_per_batch=1)

    assert_same_rows(counts_df, run_sql_definition(league, "stream_season_files"))
    sink = SeasonFiles(spark, f"{tmp_path}/streams/season_files")
    tables = sink.feeds | {"weather": sink.other_feeds}
    stored_counts = {feed: table.read().count() for feed, table in tables.items()}
    assert stored_counts == dict(counts_df.groupBy("feed").sum("n_good").collect())
    assert sink.bad_lines.read().count() == counts_df.groupBy().sum("n_bad").first()[0]


def test_live_forecasts_update_on_new_injuries_betting_lines_and_stats(
    spark, tmp_path, monkeypatch
):
    team_by_player = {f"P{i}": "ABCD"[i % 4] for i in range(12)}

    def make_week_stat_lines(week, active_teams="ABCD"):
        return [
            make_stat_line(
                player, 2024, week, 9.0 + i if (i + week) % 5 else 0.0, recent_team=team
            )
            for i, (player, team) in enumerate(team_by_player.items())
            if team in active_teams
        ]

    stat_lines = [row for week in range(1, 13) for row in make_week_stat_lines(week)]
    tables = {
        "weekly_stats": stat_lines,
        "schedules": [
            make_schedule_listing(
                2024, week, *matchup, total_line=40.0 + week % 3, spread_line=1.0
            )
            for week in range(1, 16)
            for matchup in ("AB", "CD")
        ],
        "injuries": [
            report(row["player_id"], 2024, row["week"], "Out")
            for row in stat_lines
            if row["fantasy_points_ppr"] == 0
        ],
    }

    def run_stream():
        return jobs.stream_live_forecasts(spark, str(tmp_path / "data"), tmp_path)

    def ingest_and_get_forecasts(batch_id, **new_inputs):
        append_input_files(tmp_path / "data", **new_inputs)
        return (
            run_stream()
            .where(f"batch_id = {batch_id}")
            .toPandas()
            .set_index("player_id")
            .sort_index()
        )

    first_batch = ingest_and_get_forecasts(0, **tables)
    assert len(first_batch) == 12 and set(zip(first_batch.week, first_batch.cause)) == {
        (13, "refit")
    }
    training_dir = write_inputs(
        tmp_path / "complete", **tables | {"weekly_stats": stat_lines[:-12]}
    )
    extended_tables = tables | {"weekly_stats": stat_lines + make_week_stat_lines(13)}
    features = run_sql_definition(
        write_inputs(tmp_path / "later", **extended_tables), "unfilled_features"
    ).to_pandas()
    upcoming_features = features.query("week == 13").sort_values("player_id")
    expected = brute_force.ridge(
        run_sql_definition(training_dir, "engineer_features").to_pandas(),
        upcoming_features,
    )
    assert list(first_batch.predicted) == pytest.approx(expected)

    updated_listing = make_schedule_listing(
        2024, 13, "C", "D", total_line=55.0, spread_line=1.0
    )
    append_input_files(
        tmp_path / "data",
        injuries=[report("P0", 2024, 13, "Out")],
        schedules=[updated_listing],
    )
    run_with_commit_failure(monkeypatch, run_stream, "forecast_log", committed=True)
    second_batch = ingest_and_get_forecasts(1)
    expected_causes = {"P0": "injury"} | {
        player: "lines" for player, team in team_by_player.items() if team in "CD"
    }
    assert list(second_batch.cause.items()) == sorted(expected_causes.items())
    assert second_batch.predicted["P0"] < first_batch.predicted["P0"] - 5 and set(
        second_batch.model_batch
    ) == {0}

    third_batch = ingest_and_get_forecasts(
        2, weekly_stats=make_week_stat_lines(13, active_teams="AB")
    )
    assert dict(third_batch.week) == {
        player: 14 if team in "AB" else 13 for player, team in team_by_player.items()
    }
    assert set(third_batch.model_batch) == {2}


def make_position_stat_lines(position, weeks, season=2024):
    """Build weekly stat lines for twelve players at one position, spread across four teams."""
    return [
        make_stat_line(
            f"{position}{i}",
            season,
            week,
            i + i * week % 7,
            position=position,
            recent_team=team,
        )
        for week in weeks
        for i, team in enumerate("ABCD" * 3)
    ]


SCHEDULE_LISTINGS = [
    make_schedule_listing(2024, week, *matchup)
    for week in range(1, 16)
    for matchup in ("AB", "CD")
]
PASSERS, RUNNERS = (
    make_position_stat_lines(position, range(1, 13)) for position in ("QB", "RB")
)
OUT_OF_RANGE_STAT_LINE = make_stat_line("QB0", 2025, 40, 1.0, recent_team="A")


def get_latest_forecasts(spark, base_dir, *batches):
    data_dir = append_input_files(base_dir / "data", schedules=SCHEDULE_LISTINGS)
    for stat_lines in batches:
        append_input_files(base_dir / "data", weekly_stats=stat_lines)
        time.sleep(0.01)
    forecast_log_df = jobs.stream_live_forecasts(
        spark, data_dir, base_dir, files_per_batch=1
    )
    return {
        row.player_id: (row.week, round(row.predicted, 6))
        for row in sorted(forecast_log_df.collect())
    }


def test_final_live_forecasts_are_independent_of_arrival_order(spark, tmp_path):
    arrival_orders = {
        "at once": [PASSERS + RUNNERS],
        "by position": [PASSERS, RUNNERS],
        "newest first": [
            PASSERS[-12:] + RUNNERS[-12:],
            PASSERS[:-12] + RUNNERS[20:],
            RUNNERS[:20],
        ],
        "stray week": [
            PASSERS[:120] + RUNNERS[:120] + [OUT_OF_RANGE_STAT_LINE],
            PASSERS[120:] + RUNNERS[120:],
        ],
    }
    with ThreadPoolExecutor() as pool:
        single_batch_result, *multi_batch_results = pool.map(
            lambda name: get_latest_forecasts(
                spark, tmp_path / name[:2], *arrival_orders[name]
            ),
            arrival_orders,
        )
    assert len(single_batch_result) == 24 and {
        week for week, _ in single_batch_result.values()
    } == {13}
    assert multi_batch_results == [single_batch_result] * 3


def test_single_late_correction_and_season_opener_each_trigger_refit(spark, tmp_path):
    def make_team_stat_lines(season, weeks, teams):
        return [
            make_stat_line(
                f"{team}{i}", season, week, i % 9 + i * week % 7, recent_team=team
            )
            for week in weeks
            for team in teams
            for i in range(4 if team in "AB" else 80)
        ]

    def ingest_and_get_forecasts(batch_id, **new_inputs):
        forecast_log_df = jobs.stream_live_forecasts(
            spark, append_input_files(tmp_path / "data", **new_inputs), tmp_path
        )
        return {
            row.player_id: row
            for row in forecast_log_df.where(f"batch_id = {batch_id}").collect()
        }

    history = make_team_stat_lines(2024, range(1, 16), "ABCD")
    next_season_schedule = [
        make_schedule_listing(2025, week, *matchup)
        for week in (1, 2)
        for matchup in ("AB", "CD")
    ]
    initial_forecasts = ingest_and_get_forecasts(
        0, weekly_stats=history, schedules=SCHEDULE_LISTINGS + next_season_schedule
    )
    corrected_forecasts = ingest_and_get_forecasts(
        1, weekly_stats=[make_stat_line("C0", 2024, 2, 500.0, recent_team="C")]
    )
    assert (
        len(history) > 2000 and corrected_forecasts.keys() == initial_forecasts.keys()
    )
    assert corrected_forecasts["A0"].model_batch == 1
    assert (
        abs(corrected_forecasts["A0"].predicted - initial_forecasts["A0"].predicted)
        > 0.01
    )

    new_season_forecasts = ingest_and_get_forecasts(
        2, weekly_stats=make_team_stat_lines(2025, [1], "AB")
    )
    assert {
        (row.season, row.week, row.model_batch) for row in new_season_forecasts.values()
    } == {(2025, 2, 2)}
    assert len(new_season_forecasts) == 8


def test_live_forecasts_start_without_optional_feeds_and_ingest_them_on_arrival(
    spark, tmp_path
):
    data_dir = append_input_files(tmp_path / "data", weekly_stats=PASSERS)
    assert jobs.stream_live_forecasts(spark, data_dir, tmp_path).isEmpty()
    append_input_files(tmp_path / "data", schedules=SCHEDULE_LISTINGS)
    assert jobs.stream_live_forecasts(spark, data_dir, tmp_path).count() == 12


@pytest.mark.parametrize("job", [jobs.stream_player_form, jobs.stream_live_forecasts])
def test_single_row_batch_prunes_partitions_in_every_history_scan(
    spark, tmp_path, request, job
):
    prior_season_stats = make_position_stat_lines(
        "QB", range(1, 4), 2022
    ) + make_position_stat_lines("QB", range(1, 7), 2023)
    append_input_files(
        tmp_path / "data",
        injuries=[report("QB0", 2023, 1, "Out")],
        schedules=SCHEDULE_LISTINGS,
    )
    data_dir = append_input_files(
        tmp_path / "data", weekly_stats=prior_season_stats + PASSERS[:-1]
    )
    job(spark, data_dir, tmp_path)
    append_input_files(tmp_path / "data", weekly_stats=PASSERS[-1:])
    plans = request.getfixturevalue("written_plans")

    job(spark, data_dir, tmp_path)

    scans = re.findall(
        r"Location: .*/(\w+)/commits-0-0-.*\n(PartitionFilters)?", "".join(plans)
    )
    assert "player_weeks" in dict(scans)
    assert [table for table, pruned in scans if not pruned] == []


def test_player_form_lookback_spans_short_seasons_and_applies_late_corrections(
    spark, tmp_path
):
    career_stats = [
        make_stat_line("P", season, 1, season - 2010.0) for season in range(2012, 2022)
    ]
    for stat_lines in (
        career_stats,
        [make_stat_line("P", 2017, 1, 50.0), make_stat_line("P", 2010, 1, 99.0)],
    ):
        data_dir = append_input_files(tmp_path / "data", weekly_stats=stat_lines)
        form_df = jobs.stream_player_form(spark, data_dir, tmp_path)
    assert collect_sorted_rows(form_df) == [
        ("P", 11, 2021, 1, 11, 10, (50 + 8 + 9 + 10 + 11) / 5, 11)
    ]
