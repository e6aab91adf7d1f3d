"""Tests for recovering missing player IDs by fuzzy name matching. All names are synthetic."""

import random
from collections import defaultdict

import pytest

from panelcast.operators.fuzzy import candidates, fuzzy_match
from panelcast.plans.loading import player_id_recovery
from panelcast.sources import recovery
from panelcast.sources.scratch import create_local_table
from panelcast.sources.tables import read_table
from panelcast.sources.workspace import Workspace
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_sql_definition,
    make_stat_line,
    collect_sorted_rows,
    write_inputs,
)

NAME_SCHEMA = "team int, name string"


def compute_edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def add_typos(rng, name, alphabet):
    for _ in range(rng.randrange(4)):
        index = rng.randrange(len(name) + 1)
        name = (
            name[:index]
            + rng.choice(["", *alphabet])
            + name[index + rng.randrange(2) :]
        )
    return name


def compute_reference_links(orphans, weekly):
    def normalize_name(row):
        return (row["player_name"] or "").strip(" ").lower()

    def get_blocking_key(row):
        return row["season"], row["position"], row["recent_team"]

    for orphan in orphans:
        ids_by_distance = defaultdict(set)
        for known in weekly:
            if get_blocking_key(known) == get_blocking_key(orphan) and all(
                map(normalize_name, [known, orphan])
            ):
                ids_by_distance[
                    compute_edit_distance(normalize_name(known), normalize_name(orphan))
                ].add(known["player_id"])
        distance = min(ids_by_distance, default=3)
        if distance > 2 or orphan["recent_team"] is None:
            yield orphan["stat_id"], "unmatched", None, None, 0
        elif len(nearest_ids := ids_by_distance[distance]) > 1:
            yield orphan["stat_id"], "ambiguous", None, distance, len(nearest_ids)
        else:
            yield orphan["stat_id"], "linked", *nearest_ids, distance, 1


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_fuzzy_match_agrees_with_brute_force(spark, max_distance):
    rng = random.Random(max_distance)
    alphabet = "abé😀"
    known = {(n % 2, "".join(rng.choices(alphabet, k=n % 14))) for n in range(200)}
    probes = {
        (team, add_typos(rng, name, alphabet)) for team, name in sorted(known) * 2
    }
    null_rows = [(None, "a"), (0, None)]
    dfs = (
        create_local_table(spark, [*rows, *null_rows], NAME_SCHEMA)
        for rows in (probes, known)
    )

    result_df = fuzzy_match(*dfs, ["team"], "name", max_distance)

    pairs = (
        (team, a, b, compute_edit_distance(a, b))
        for team, a in probes
        for known_team, b in known
        if known_team == team
    )
    assert collect_sorted_rows(result_df) == sorted(
        pair for pair in pairs if pair[3] <= max_distance
    )


def test_large_block_with_shared_surname_produces_few_candidates(spark):
    rng = random.Random(7)
    names = [
        "".join(rng.choices("abcdefghijklmnop", k=8)) + " smith" for _ in range(3000)
    ]
    df = create_local_table(spark, [(0, name) for name in names], NAME_SCHEMA)
    assert (
        candidates(df.limit(300), df, ["team"], "name", 2).count() < 0.002 * 300 * 3000
    )


def test_high_frequency_name_is_aggregated_to_one_row(spark):
    blocking_key_exprs = ("2024 AS season", "'WR' AS position", "'FA' AS recent_team")
    name_expr = "if(id % 3 = 0, 'J.Smith', md5(string(id))) AS player_name"
    weekly = spark.range(9000).selectExpr(
        *blocking_key_exprs, "string(id) AS player_id", name_expr
    )
    assert collect_sorted_rows(
        recovery._group_name_variants(weekly).filter("_name = 'j.smith'"), "players"
    ) == [(3000,)]
    linked_df = recovery.link_players(weekly.filter("player_name = 'J.Smith'"), weekly)
    assert collect_sorted_rows(linked_df.groupBy("outcome", "n_nearest").count()) == [
        ("ambiguous", 3000, 3000)
    ]


def test_recovery_matches_python_reference_and_rerun_overwrites_tables(
    spark, no_rows, tmp_path
):
    rng = random.Random(8)
    names = [
        "J.Ørvik",
        "j.ørvik",
        "T.Ørvik",
        " K.İlhan ",
        "ΟΔΥΣ",
        "A",
        "Roy, Jr.",
        "\tB.Tab",
        "",
    ]

    def make_random_stat_line(player_id, name, week):
        return make_stat_line(
            player_id,
            rng.choice([2023, 2024, 2024, 2026]),
            week,
            float("nan"),
            player_name=rng.choice([name, add_typos(rng, name, "aÉ "), None]),
            position=rng.choice(["QB", "QB", "QB", "RB", "K"]),
            recent_team=rng.choice(["FA", "FA", "FA", "fa", None]),
        )

    known = [
        make_random_stat_line(f"P{n}", name, week)
        for n, name in enumerate(names)
        for week in [1, 2, 3] * 4
    ]
    orphans = [make_random_stat_line(None, name, 5) for name in names * 20]
    known += [
        make_stat_line(name, 2024, 1, player_name=name, recent_team="A")
        for name in ("A.Roe", "B.Roe")
    ]
    orphans += [
        make_stat_line(None, 2024, 2, player_name=name, recent_team="A")
        for name in ("Roe", "a.ro")
    ]
    data_dir = write_inputs(
        tmp_path / "data", weekly_stats=known + orphans + orphans[:50]
    )

    result_df = player_id_recovery(spark, data_dir, tmp_path)

    eligible_orphans = [
        row for row in orphans if row["season"] < 2026 and row["position"] != "K"
    ]
    expected = list(
        compute_reference_links(
            eligible_orphans, run_sql_definition(data_dir, "weekly_source").to_pylist()
        )
    )
    assert collect_sorted_rows(result_df.drop("season", "week")) == expected
    assert {link[1] for link in expected} == {"linked", "ambiguous", "unmatched"}

    def read_output(name):
        return read_table(
            spark, Workspace(spark, tmp_path).edition("recovery").path(name)
        )

    expected_linked = [
        row | {"player_id": link[2]}
        for row, link in zip(eligible_orphans, expected)
        if link[2]
    ]
    assert_same_rows(
        read_output("linked"), make_arrow_table("weekly_stats", expected_linked)
    )
    expected_unresolved = [link[:2] for link in expected if not link[2]]
    assert (
        collect_sorted_rows(read_output("unresolved"), "stat_id", "outcome")
        == expected_unresolved
    )
    assert player_id_recovery(spark, no_rows, tmp_path).collect() == []
    assert read_output("linked").collect() == []


def test_recovery_result_remains_readable_without_workspace(spark, tmp_path):
    stat_lines = [
        make_stat_line(player_id, 2024, 1, player_name="A.Roe", recent_team="A")
        for player_id in ("P", None)
    ]
    result_df = player_id_recovery(
        spark, write_inputs(tmp_path, weekly_stats=stat_lines)
    )
    assert collect_sorted_rows(result_df, "outcome", "player_id") == [("linked", "P")]


def test_candidate_generation_does_not_broadcast(spark, capsys):
    names = create_local_table(
        spark, [(1, "ann lee"), (1, "anne lee")], "team int, name string"
    )
    pairs = candidates(names, names, ["team"], "name", 2)
    assert len(pairs.collect()) == 4
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
