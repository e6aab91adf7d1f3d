"""Collocations: phrases whose parts co-occur far more often than expected by chance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.de_bruijn import PhraseGraph, first_words
from panelcast.operators.joins import join_dimension
from panelcast.operators.ranking import number_rows
from panelcast.sources.scratch import materialize

_SCORE_SQL = (
    "(CAST(a AS decimal(38, 0)) * n * 1000) DIV (CAST(l AS decimal(38, 0)) * r)"
)


def score_phrases(graph: PhraseGraph, subsumption_percent: int = 100) -> DataFrame:
    """Compute a ``score`` for every frequent ``phrase`` of two or more words in each ``lang``.

    A phrase occurs ``a`` times among ``n`` words. Each split into two parts, occurring ``l`` and
    ``r`` times, scores ``floor(1000 * a * n / (l * r))`` in exact arithmetic. The lowest-scoring
    split is used, with ties going to the earliest. A phrase is dropped if a longer frequent phrase
    containing it accounts for at least ``subsumption_percent`` of its occurrences. ``path_words``
    is the length of the unary path containing the phrase, if any; a long path indicates a repeated
    passage rather than an idiom.

    An empty graph gives no rows.
    """
    phrases = materialize(graph.phrases())
    candidates = phrases.filter("length >= 2").withColumnRenamed("count", "a")

    # Checking one-word extensions is enough: if any longer phrase subsumes this one, so does one
    # of them.
    subphrases = F.array(
        first_words(F.expr("length - 1")), first_words(F.expr("1 - length"))
    )
    extensions = (
        candidates.filter("length >= 3")
        .select("lang", F.explode(subphrases).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("extended"))
    )
    unsubsumed = candidates.join(extensions, ["lang", "phrase"], "left").filter(
        F.col("extended").isNull()
        | (100 * F.col("extended") < subsumption_percent * F.col("a"))
    )

    splits = unsubsumed.withColumn(
        "k", F.expr("explode(sequence(1, length - 1))")
    ).withColumns(
        {"head": first_words(F.col("k")), "tail": first_words(F.expr("k - length"))}
    )
    for part_column, count_column in (("head", "l"), ("tail", "r")):
        counts = phrases.selectExpr(
            "lang", f"phrase AS {part_column}", f"count AS {count_column}"
        )
        splits = join_dimension(splits, counts, ["lang", part_column], "inner")
    totals = phrases.filter("length = 0").selectExpr("lang", "count AS n")
    return (
        join_dimension(splits, totals, ["lang"], "inner")
        .groupBy("lang", "phrase", "a", "n", "path_words")
        .agg(F.expr(f"min(struct({_SCORE_SQL} AS score, k, l, r)) AS cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score", "path_words")
    )


def get_top_phrases(scored: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` rows of :func:`score_phrases` per language, with a one-based ``rank``.

    Score ties are broken by descending frequency, then by phrase in ascending byte order.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    return number_rows(scored, ["lang"], order, "rank", start=1).filter(
        F.col("rank") <= top_k
    )
