"""Tests that opponent effects match whether a group is fitted in one task or across many."""

from panelcast.operators.effects import fit_opponent_effects
from tests.support import assert_same_rows


def test_only_large_groups_use_distributed_fit(spark, written_plans):
    matchups_df = spark.range(90).selectExpr(
        "int(id < 30) AS season",
        "id % 29 AS player",
        "id % 7 AS opponent",
        "sin(id) AS value",
    )
    single_task_df = fit_opponent_effects(matchups_df, ["season"], 10.0)
    assert not any("Window" in plan for plan in written_plans)
    mixed_df = fit_opponent_effects(matchups_df, ["season"], 10.0, task_rows=30)
    assert any("Window" in plan for plan in written_plans)
    columns = ("season", "opponent", "n", "mean", "base", "effect")
    assert_same_rows(mixed_df.select(*columns), single_task_df.select(*columns), 2e-8)
