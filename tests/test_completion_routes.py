"""Tests that only rows with missing values go through low-rank imputation."""

from panelcast.models import completion
from panelcast.operators.low_rank import complete
from tests.support import assert_same_rows, run_sql_definition


def test_rows_without_nulls_skip_imputation(spark, league, monkeypatch):
    df = completion.build_unimputed_rows(
        spark.createDataFrame(run_sql_definition(league, "unfilled_features"))
    )
    calls = []

    def spy_complete(*args):
        calls.append(args)
        return complete(*args)

    monkeypatch.setattr(completion, "complete", spy_complete)
    result_df = completion.impute_low_rank(df)

    ((model_input_df, *model_args),) = calls
    incomplete_df = df.filter("exists(features, x -> x IS NULL)")
    assert 0 < model_input_df.count() == incomplete_df.count() < df.count()
    assert_same_rows(result_df.drop("n_filled"), complete(df, *model_args))
