import random
from collections import Counter

import pytest

from panelcast.llm import queries
from panelcast.llm.definitions import QUALITY_COUNTS_SQL
from panelcast.llm.quality import QualityRule, apply_rules
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    words,
)


def generate_sentences(count, seed=0):
    rng = random.Random(seed)
    return [" ".join(["the", *generate_words(rng, 9)]) for _ in range(count)]


def test_each_rule_detects_its_violation(spark):
    # Synthetic texts with deliberately injected quality defects.
    clean = generate_sentences(10)
    cases = {
        "\n".join(clean): [],
        "\n".join(clean[:5]): [],
        " ".join(words(" ".join(clean))[:49]): ["too_short"],
        " ".join(clean[:6] + clean[:2]): [],
        " ".join(clean[:6] + clean[:2] + ["the"]): ["repeated_phrases"],
        " ".join(generate_sentences(10_001)): ["too_long"],
        " ".join(clean).replace("w", "w" * 12): ["odd_word_length"],
        "###".join(clean) + " the end of it": ["many_symbols"],
        " ".join(clean).replace("the", "xyz"): ["few_stop_words"],
        " ".join(clean).replace("w", "7"): ["few_words_with_letters"],
        "\n".join(clean + ["again"] * 13): ["repeated_lines"],
        "\n".join(f"- {line}" for line in clean): ["bullet_list"],
        "...\n".join(clean): ["cut_off_lines"],
    }
    actual = collect_by_id(apply_rules(documents(spark, cases)))
    for doc_id, expected in enumerate(cases.values()):
        assert (actual[doc_id].failed_rules, actual[doc_id].kept) == (
            expected,
            not expected,
        )


def test_signals_match_hand_computed_counts(spark):
    text = "a b c <é>\n \na b c <é>\nThe a a a a\r\n"
    signals = apply_rules(documents(spark, [text])).first().signals
    assert (signals.n_words, signals.word_chars, signals.n_symbols) == (13, 19, 4)
    assert (signals.n_lines, signals.n_dup_lines, signals.n_repeat_words) == (3, 1, 12)
    assert signals.n_stop_words == 7


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] * 2
    actual = apply_rules(
        corpus.add_conflicting_columns(corpus.make_docs_df(spark, rows), "signals")
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.signals.n_words == len(words(row.text))
        assert row.signals.word_chars == len("".join(words(row.text)))
        assert None not in row.signals and row.kept is False
    corpus.assert_conflicting_columns_preserved(actual, "kept")


def test_custom_rules(spark):
    docs = documents(spark, ["uno dos", "uno dos tres"])
    rules = [QualityRule("plain", "stop_word_ratio", least=0.5, most=0.5)]
    actual = collect_by_id(apply_rules(docs, rules, stop_words=["uno"]))
    assert (actual[0].kept, actual[1].kept) == (True, False)
    assert all(row.kept for row in apply_rules(docs, []).collect())
    with pytest.raises(ValueError, match="colour"):
        apply_rules(docs, [QualityRule("odd", "colour", most=1)])


def test_empty_table(spark):
    assert apply_rules(documents(spark, [])).collect() == []


def test_query_matches_sql_without_udfs_or_shuffle(spark, medium_data):
    result_df = queries.run_quality_rules(spark, medium_data)
    assert "Exchange" not in corpus.assert_no_python_udfs(result_df)
    corpus.assert_matches_sql(result_df, medium_data, QUALITY_COUNTS_SQL)


def test_filter_decisions_match_labels(spark, medium_data):
    labels = spark.read.parquet(f"{medium_data}/labels.parquet")
    labelled_rows = (
        queries.run_quality_rules(spark, medium_data).join(labels, "doc_id").collect()
    )
    assert not any(row.kept for row in labelled_rows if row.base_failed)
    high_quality_passed = [
        row.kept for row in labelled_rows if row.quality and not row.base_failed
    ]
    low_quality_passed = [row.kept for row in labelled_rows if not row.quality]
    assert sum(high_quality_passed) >= 0.99 * len(high_quality_passed)
    assert sum(low_quality_passed) <= 0.1 * len(low_quality_passed)


def plain_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    )


def test_query_matches_python_reference_on_edge_cases(spark, tmp_path):
    rng, alphabet = random.Random(4), [*"abA#<😀\xa0", " ", " ", "\n", "\r\n", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=n * n)) for n in range(60)),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_id(queries.run_quality_rules(spark, str(tmp_path)))
    assert [actual[doc_id][1:7] for doc_id in range(len(texts))] == list(
        map(plain_counts, texts)
    )
