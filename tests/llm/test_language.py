import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm import queries
from panelcast.llm.language import (
    identify_language,
    train_language_model,
    sample_training_texts,
)
from panelcast.llm.ppm import ContextTree, iter_ngram_slices
from panelcast.sources.scratch import create_local_table
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, documents

ENGLISH = "the weather is nice and the children play in the garden with their friends "
GERMAN = "das wetter ist schön und die kinder spielen mit ihren freunden im garten "


def compute_reference_code_length(training_texts, text, order):
    """Compute the code length in bits, byte by byte, using PPM method C with exclusion."""
    counts_by_context = defaultdict(Counter)
    for sample in training_texts:
        sample = b" " * order + sample
        for pos in range(order, len(sample)):
            for depth in range(order + 1):
                counts_by_context[sample[pos - depth : pos]][sample[pos]] += 1
    bits, text = 0.0, b" " * order + text
    for pos in range(order, len(text)):
        excluded = set()
        for depth in range(order, -1, -1):
            if counts := counts_by_context.get(text[pos - depth : pos]):
                total = sum(
                    n for byte, n in counts.items() if byte not in excluded
                ) + len(counts)
                bits += math.log2(total / counts.get(text[pos], len(counts)))
                if text[pos] in counts:
                    break
                excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def extract_ngrams(texts, order):
    return np.concatenate(
        [ngrams for ngrams, _ in iter_ngram_slices(pa.array(texts, pa.binary()), order)]
    )


def build_context_tree(texts, order):
    return ContextTree(
        *np.unique(extract_ngrams(texts, order), return_counts=True), order
    )


TEXT_STRATEGY = st.text("ab é", min_size=1, max_size=30).map(str.encode)


@settings(deadline=None)
@given(
    st.lists(TEXT_STRATEGY, min_size=1, max_size=3),
    TEXT_STRATEGY | st.binary(min_size=1),
    st.integers(0, 6),
)
def test_code_lengths_match_python_reference(training_texts, text, order):
    bits = (
        build_context_tree(training_texts, order)
        .code_lengths(extract_ngrams([text], order))
        .sum()
    )
    assert bits == pytest.approx(
        compute_reference_code_length(training_texts, text, order)
    )


@pytest.mark.parametrize("training", [ENGLISH.encode(), bytes(range(256)) + b"then"])
def test_probabilities_sum_to_one_in_every_context(training):
    tree = build_context_tree([training], 3)
    for context in (b"the", b"xhe", b"xxe", b"\xff\xfe\xfd"):
        ngrams = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (ENGLISH, "en"),
        (ENGLISH, "en"),
        (GERMAN, "de"),
        (None, "fr"),
        ("sans langue", None),
    ]
    return create_local_table(spark, rows, "text string, lang string")


def test_handles_edge_cases_long_texts_and_unseen_languages(spark, labelled):
    cases = {
        "the children and the garden": ("en", True),
        "die kinder und der garten": ("de", True),
        ENGLISH * 10 + GERMAN * 30_000: ("de", True),
        None: ("und", False),
        "": ("und", False),
        "12 + 34 😀": ("und", False),
    }
    model = train_language_model(labelled)
    assert model.languages == ["de", "en"]
    docs_df = corpus.add_conflicting_columns(
        documents(spark, [*cases, "日本語の文章"]), "score"
    )
    rows = identify_language(docs_df.union(docs_df), model).collect()
    corpus.assert_conflicting_columns_preserved(rows)
    predictions = {row.doc_id: row for row in rows}
    assert len(rows) == 2 * len(predictions)
    for doc_id, (lang, accepted) in enumerate(cases.values()):
        assert (predictions[doc_id].lang_pred, predictions[doc_id].accepted) == (
            lang,
            accepted,
        )
        assert predictions[doc_id].score == pytest.approx(float(accepted))
    assert not predictions[len(cases)].accepted
    text = next(iter(cases)).encode()
    bits = compute_reference_code_length([ENGLISH.encode()], text, 3)
    assert predictions[0].bits_per_byte == pytest.approx(bits / len(text))


def test_breaks_ties_alphabetically(spark):
    same_text_df = create_local_table(
        spark, [(ENGLISH, "us"), (ENGLISH, "gb")], "text string, lang string"
    )
    row = identify_language(same_text_df, train_language_model(same_text_df)).first()
    assert (row.lang_pred, row.score) == ("gb", 0.5)


def test_accepts_only_requested_languages(spark, labelled):
    docs_df = documents(spark, [ENGLISH, GERMAN, None])
    predictions = collect_by_id(
        identify_language(docs_df, train_language_model(labelled), wanted=["de", "fr"])
    )
    assert [predictions[doc_id].accepted for doc_id in range(3)] == [False, True, False]


def test_training_sample_is_bounded_and_covers_every_language(spark):
    rows = [("en", f"{index:050}") for index in range(20_000)] + [
        ("en", "x" * 50)
    ] * 10_000
    rows += [("rare", "one"), ("rare", "two"), ("long", "y" * 100_000)]
    sample_df = sample_training_texts(
        create_local_table(spark, rows, "lang string, text string"), 60_000
    )
    chars_by_lang = dict(
        sample_df.groupBy("lang").agg(F.sum(F.length("text"))).collect()
    )
    assert 20_000 <= chars_by_lang.pop("en") < 22_000 and chars_by_lang == {
        "rare": 6,
        "long": 100_000,
    }


def test_small_sample_model_is_accurate_and_scores_in_one_pass(spark, medium_data):
    docs_df = queries.read_documents(spark, medium_data)
    model = train_language_model(docs_df.filter("doc_id % 2 = 0"), sample_bytes=400_000)
    predictions_df = identify_language(docs_df.filter("doc_id % 2 = 1"), model)
    plan = corpus.get_executed_plan(predictions_df)
    assert (
        plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions_df.collect()]) >= 0.97
    )


def test_handles_empty_input_and_empty_training_set(spark, labelled):
    assert (
        identify_language(
            documents(spark, []), train_language_model(labelled)
        ).collect()
        == []
    )
    empty_model = train_language_model(labelled.limit(0))
    predictions = collect_by_id(
        identify_language(documents(spark, ["a", "1"]), empty_model)
    )
    assert [(row.lang_pred, row.score) for row in predictions.values()] == [
        ("und", 0)
    ] * 2
    assert (predictions[0].accepted, predictions[1].accepted) == (True, False)


def test_query_is_accurate_on_holdout_without_label_leakage(
    spark, medium_data, tmp_path
):
    docs_df = queries.read_documents(spark, medium_data)
    predictions = collect_by_id(queries.language_id(spark, medium_data))
    held_out = [doc for doc in docs_df.collect() if predictions[doc.doc_id].held_out]
    assert 0.2 < len(held_out) / len(predictions) < 0.3
    assert (
        np.mean([predictions[doc.doc_id].lang_pred == doc.lang for doc in held_out])
        >= 0.97
    )

    is_held_out = F.col("doc_id").isin([doc.doc_id for doc in held_out])
    relabelled_df = docs_df.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(docs_df["lang"])
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    rerun_predictions = collect_by_id(queries.language_id(spark, str(tmp_path)))
    assert all(
        rerun_predictions[doc_id].lang_pred == row.lang_pred
        for doc_id, row in predictions.items()
    )
