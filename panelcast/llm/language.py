"""Language identification: predict the language whose byte model compresses a text best."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.numeric import deterministic_uniform
from panelcast.llm.ppm import MAX_ORDER, ContextTree, iter_ngram_slices
from panelcast.llm.rows import (
    annotate,
    column,
    let,
    nondeterministic_udf,
    text_or_empty,
)
from panelcast.operators.batches import (
    coalesce_batches,
    from_matrix,
    set_default_batch_bytes,
    split_by,
)
from panelcast.sources.scratch import create_local_table

UNDETERMINED = "und"

# Approximate size of the training sample. A model has at most one n-gram per sampled byte.
SAMPLE_BYTES = 16 * 1024 * 1024

# Every text is scored once per language, so a column with more labels is treated as an error.
MAX_LANGUAGES = 10_000

# The sample grows by a factor of 2 ** (1 / _STEPS) per step, so it overshoots by about 2%.
_STEPS = 32

# Code lengths are quantized to this step so that sums and ties do not depend on summation order.
_BIT_STEP = 2.0**-28

# Approximate number of counts that a task pre-aggregates before emitting them to Spark.
_MAX_BUFFERED_COUNTS = 400_000


@dataclass(frozen=True)
class LanguageModel:
    """Byte n-gram frequencies: the ``count`` of each ``gram`` of ``order`` + 1 bytes per ``lang``."""

    order: int
    counts: pa.Table

    @property
    def languages(self) -> list[str]:
        return sorted(self.counts["lang"].unique().to_pylist())


def train_language_model(
    docs: DataFrame,
    order: int = 3,
    sample_bytes: int = SAMPLE_BYTES,
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Count the byte n-grams in the sample from :func:`sample_training_texts`, without pruning.

    Rows with a null text or language are ignored, and duplicate texts are counted once. Empty input
    produces a model with no languages. Only the text and language columns are read.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}.")
    set_default_batch_bytes(docs.sparkSession)
    labelled = docs.select(
        column(lang_column).cast("string").alias("lang"),
        text_or_empty(text_column).alias("text"),
    ).filter("lang IS NOT NULL AND text != ''")
    counts = (
        sample_training_texts(labelled, sample_bytes)
        .mapInArrow(partial(_count_ngrams, order), "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    return LanguageModel(order, counts.toArrow())


def sample_training_texts(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample about ``sample_bytes`` of distinct, complete texts, stratified equally by ``lang``.

    Each language's texts are selected in hash order until its quota is reached, so even the rarest
    language is represented and the sample is deterministic.
    """
    step = F.floor(_STEPS * F.log2(deterministic_uniform("text") + 2.0**-53))
    prior_bytes = "sum(bytes) OVER (PARTITION BY lang ORDER BY step) - bytes AS before"
    steps_by_lang = (
        labelled.select("lang", F.xxhash64("text"), step, F.octet_length("text"))
        .toDF("lang", "digest", "step", "bytes")
        .distinct()
        .groupBy("lang", "step")
        .agg(F.sum("bytes").alias("bytes"))
        .selectExpr("lang", "step", prior_bytes)
        .groupBy("lang")
        .agg(F.expr("collect_list((step, before))"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(steps_by_lang) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")
    last_steps = [
        (
            lang,
            max(
                step
                for step, prior_bytes in steps
                if prior_bytes * len(steps_by_lang) <= sample_bytes
            ),
        )
        for lang, steps in steps_by_lang
    ]
    cutoffs = F.broadcast(
        create_local_table(labelled.sparkSession, last_steps, "lang string, last long")
    )
    return (
        labelled.join(cutoffs, "lang")
        .filter(step <= F.col("last"))
        .drop("last")
        .distinct()
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
    wanted: Collection[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``bits_per_byte`` and ``accepted`` to each row.

    Only the text column is read, without truncation. ``lang_pred`` is the language with the
    shortest code length, with ties broken by name. ``score`` is its posterior probability under a
    uniform prior. A text is accepted if its score is above ``min_score`` and it takes fewer than
    ``max_bits_per_byte``; text in an unknown script does not compress at all. If ``wanted`` is
    given, the prediction must also be one of those languages. All texts are scored in one pass.

    A text that is null or has no letters is labelled ``und`` with score 0 and rejected. A model
    with no languages labels all texts ``und``, but accepts any that contain a letter. Duplicate
    rows get the same result, empty input produces empty output, and the new columns replace any of
    the same name.
    """
    set_default_batch_bytes(docs.sparkSession)
    text = text_or_empty(text_column)
    has_letter = text.rlike(r"\p{L}")

    def build_predictions(code_lengths: Column) -> dict[str, Column]:
        min_bits = F.array_min(code_lengths)
        languages = F.lit(model.languages).cast("array<string>")
        lang = F.get(
            languages, F.array_position(code_lengths, min_bits).cast("int") - 1
        )
        odds = let(
            min_bits,
            lambda best: F.transform(
                code_lengths, lambda bits: F.pow(2.0, best - bits)
            ),
        )
        score = 1 / F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)
        bits_per_byte = F.try_divide(min_bits, F.octet_length(text))
        meets_criteria = (score > min_score) & (bits_per_byte < max_bits_per_byte)
        if wanted is not None:
            meets_criteria &= lang.isin(*wanted)
        return {
            "lang_pred": F.coalesce(F.when(has_letter, lang), F.lit(UNDETERMINED)),
            "score": F.coalesce(F.when(has_letter, score), F.lit(0.0)),
            "bits_per_byte": bits_per_byte,
            "accepted": has_letter & F.coalesce(meets_criteria, F.lit(True)),
        }

    if not model.languages:
        return annotate(docs, F.lit(None).cast("array<double>"), build_predictions)
    return annotate(
        docs, _code_lengths(docs.sparkSession, text, model), build_predictions
    )


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_partial_counts() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (lang,), rows in split_by(batch, ["lang"]):
                for ngrams, _ in iter_ngram_slices(rows["text"], order):
                    gram, count = pc.value_counts(ngrams).flatten()
                    columns = {
                        "lang": pa.repeat(lang, len(gram)),
                        "gram": gram,
                        "count": count,
                    }
                    yield pa.record_batch(columns)

    for counts in coalesce_batches(iter_partial_counts(), _MAX_BUFFERED_COUNTS):
        groups = pa.table(counts).group_by(["lang", "gram"], use_threads=False)
        totals = groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        yield from totals.to_batches()


def _code_lengths(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Return the text's code length in bits under each language's model."""
    broadcast_state = spark.sparkContext.broadcast({"counts": model.counts})
    order = model.order

    def score_texts(texts: pa.Array) -> pa.Array:
        # Workers cache broadcast values across tasks, so each worker builds the trees only once.
        state = broadcast_state.value
        if "trees" not in state:
            counts_by_lang = dict(split_by(state["counts"], ["lang"]))
            state["trees"] = [
                ContextTree(rows["gram"].to_numpy(), rows["count"].to_numpy(), order)
                for rows in map(counts_by_lang.get, sorted(counts_by_lang))
            ]
        return _compute_code_lengths(texts, state["trees"], order)

    return nondeterministic_udf(score_texts, "array<double>")(text)


def _compute_code_lengths(
    texts: pa.Array, trees: list[ContextTree], order: int
) -> pa.Array:
    bits = np.zeros((len(texts), len(trees)))
    for ngrams, text_ids in iter_ngram_slices(texts, order):
        # Counts are frozen, so an n-gram's code length is constant; score each distinct one once.
        encoded = pa.array(ngrams).dictionary_encode()
        distinct_ngrams = encoded.dictionary.to_numpy()
        ngram_ids = encoded.indices.to_numpy()
        starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
        for lang_index, tree in enumerate(trees):
            lengths = (
                np.rint(tree.code_lengths(distinct_ngrams) / _BIT_STEP) * _BIT_STEP
            )
            bits[text_ids[starts], lang_index] += np.add.reduceat(
                lengths.take(ngram_ids), starts
            )
    return from_matrix(bits).cast(pa.list_(pa.float64()))
