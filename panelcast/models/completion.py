"""Impute a player-week's missing features from its observed ones instead of a global median."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.football import HOLDOUT_SEASON, PLAYER_WEEK_KEY, TARGET
from panelcast.functions.numeric import double_literal
from panelcast.models.experiment import HOLDOUT_ERA, feature_names, split_train_holdout
from panelcast.operators.joins import join_dimension
from panelcast.operators.low_rank import complete, fit_low_rank
from panelcast.operators.quantiles import exact_quantiles
from panelcast.sources.scratch import materialize, materialize_for_join

# Fraction of the observed holdout values to mask in a backtest.
MASK_FRACTION = 0.1

_TRAINING_FILTER = f"era < {HOLDOUT_ERA}"


def build_unimputed_rows(
    unimputed_df: DataFrame, holdout_season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Return the labeled training and holdout rows, leaving missing features null."""
    labeled_df = unimputed_df.filter(f"{TARGET} IS NOT NULL")
    return materialize(split_train_holdout(labeled_df, holdout_season, missing="null"))


def impute_low_rank(df: DataFrame) -> DataFrame:
    """Impute the output of :func:`build_unimputed_rows` with a low-rank model per position.

    Adds ``n_filled``, the number of imputed values in each row. The models are fit on training
    rows only, without labels. Features never observed in training are imputed as 0. The result can
    be used to plan an experiment, just like median-imputed rows.

    Complete rows bypass the Python workers. They are also kept separate from the high-cardinality
    imputed values so that their files retain dictionary encoding.
    """
    models = fit_low_rank(df.filter(_TRAINING_FILTER), "position", "features")
    counted_df = df.withColumn(
        "n_filled", F.expr("size(features) - size(array_compact(features))")
    )
    imputed_df = complete(
        counted_df.filter("n_filled > 0"), "position", "features", models
    )
    combined_df = counted_df.filter("(n_filled > 0) IS NOT TRUE").unionByName(
        imputed_df
    )
    return combined_df.withColumn(
        "features", F.expr("transform(features, x -> coalesce(x, 0D))")
    )


def backtest_imputation(df: DataFrame, share: float = MASK_FRACTION) -> DataFrame:
    """Compare low-rank and median imputation by masking a fraction of observed holdout values.

    Returns ``rmse_low_rank`` and ``rmse_median`` over the ``n_hidden`` masked values of each
    position and feature. Medians are computed per position from its training rows.
    """
    train_df = df.filter(_TRAINING_FILTER)
    values_df = train_df.select(
        "position", F.posexplode("features").alias("i", "value")
    )
    medians_df = materialize_for_join(
        exact_quantiles(values_df, ["position", "i"], "value", {"median": 0.5}).drop(
            "n"
        )
    )

    uniform_sql = (
        f"pmod(xxhash64({', '.join(PLAYER_WEEK_KEY)}, i), 1L << 52) / (1L << 52)"
    )
    masked_sql = f"transform(features, (x, i) -> if({uniform_sql} < {double_literal(share)}, null, x))"
    masked_df = df.filter(f"NOT {_TRAINING_FILTER}").selectExpr(
        "position", "features", f"{masked_sql} AS shown"
    )
    models = fit_low_rank(train_df, "position", "features")
    imputed_df = (
        complete(
            masked_df.withColumn("guesses", F.col("shown")),
            "position",
            "guesses",
            models,
        )
        .select("*", F.posexplode(feature_names()).alias("i", "feature"))
        .filter("shown[i] IS NULL AND features[i] IS NOT NULL")
    )
    return (
        join_dimension(imputed_df, medians_df, ["position", "i"], "inner")
        .groupBy("position", "feature")
        .agg(
            F.expr("count(*) AS n_hidden"),
            F.expr("sqrt(avg(pow(guesses[i] - features[i], 2))) AS rmse_low_rank"),
            F.expr("sqrt(avg(pow(median - features[i], 2))) AS rmse_median"),
        )
    )
