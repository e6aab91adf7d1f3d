import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm import queries
from panelcast.llm.mixing import cycled_weights, mix_sources, explode_epochs
from panelcast.llm.routing import compute_capped_targets, min_cost_max_flow
from panelcast.llm.rows import document_key, text_or_empty
from panelcast.sources.scratch import create_local_table
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, words

COLUMNS = "doc_id long, text string, source string"
PATTERNS = [("a",), ("a", "b"), ("b", "c"), ("c",)]


def test_excess_over_cap_is_fully_redistributed():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert compute_capped_targets(sizes, weights, 1000, 3) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "d": 0,
    }


def score_flow(flow, supply):
    """Return a sort key preferring max flow, then min cost. Each unit in epoch k costs 2k - 1."""
    outflow = Counter()
    for (pattern, _), amount in flow.items():
        outflow[pattern] += amount
    units = (
        (pattern, unit) for pattern, amount in outflow.items() for unit in range(amount)
    )
    return -outflow.total(), sum(
        2 * (unit // supply[pattern]) + 1 for pattern, unit in units
    )


def is_feasible(flow, supply, quotas):
    loads = Counter()
    for arc, amount in flow.items():
        loads.update(dict.fromkeys(arc, amount))
    capacities = quotas | {pattern: 2 * size for pattern, size in supply.items()}
    return all(load <= capacities[node] for node, load in loads.items())


@settings(deadline=None, max_examples=40)
@given(st.tuples(*[st.integers(1, 2)] * 4), st.tuples(*[st.integers(0, 4)] * 3))
def test_min_cost_max_flow_matches_brute_force(sizes, demands):
    supply = dict(zip(PATTERNS, sizes))
    quotas = dict(zip("abc", demands))
    arcs = [(pattern, source) for pattern in PATTERNS for source in pattern]
    choices = product(
        *(
            range(min(quotas[source], 2 * supply[pattern]) + 1)
            for pattern, source in arcs
        )
    )
    flows = (dict(zip(arcs, amounts)) for amounts in choices)
    best_score = min(
        score_flow(flow, supply) for flow in flows if is_feasible(flow, supply, quotas)
    )
    actual = min_cost_max_flow(supply, quotas, max_epochs=2, steps=1)
    assert (
        is_feasible(actual, supply, quotas) and score_flow(actual, supply) == best_score
    )


def test_shared_documents_are_routed_to_minimize_repetition(spark):
    memberships = (
        [["web"]] * 200
        + [["wiki", "web"], ["web", "wiki", "web"]] * 50
        + [["wiki"]] * 20
    )
    rows = [
        (doc_id, "word " * 10, sources) for doc_id, sources in enumerate(memberships)
    ]
    docs = create_local_table(
        spark, rows, "doc_id long, text string, source array<string>"
    )
    mix = mix_sources(docs, {"web": 1, "wiki": 3})
    assert {
        (tuple(row.pattern), row.source): row.words for row in mix.routes.collect()
    } == {
        (("web",), "web"): 800,
        (("web", "wiki"), "wiki"): 2000,
        (("wiki",), "wiki"): 400,
    }
    copies = Counter(
        (len(set(row.source)), row.copies) for row in mix.documents.collect()
    )
    assert copies == {(1, 0): 120, (1, 1): 80, (2, 2): 100, (1, 2): 20}
    assert Counter(row.epoch for row in explode_epochs(mix.documents).collect()) == {
        0: 200,
        1: 120,
    }


def test_selection_depends_on_seed_but_not_partitioning(spark):
    rng = random.Random(7)
    rows = [
        (doc_id, "w " * rng.randrange(1, 90), "ab"[doc_id % 2]) for doc_id in range(400)
    ]
    docs = create_local_table(spark, rows, COLUMNS)
    weights = {"a": 1, "b": 2}
    baseline, repartitioned, reseeded = (
        sorted(mix_sources(df, weights, share=0.5, seed=seed).documents.collect())
        for df, seed in [(docs, 0), (docs.repartition(5), 0), (docs, 1)]
    )
    assert baseline == repartitioned != reseeded


def take_units_within_budget(units, budget):
    """Greedily select (hash, word count) units in order; return them and the remaining budget."""
    selected = []
    for sample_hash, size in units:
        if size <= budget:
            selected.append((sample_hash, size))
            budget -= size
    return selected, budget


def select_units_sequentially(units, budget):
    selected, shortfall = take_units_within_budget(units, budget)
    if not shortfall:
        return selected
    smallest = min(set(units) - set(selected), key=lambda unit: unit[1])
    removed, excess = take_units_within_budget(selected[::-1], smallest[1] - shortfall)
    return (
        [*(set(selected) - set(removed)), smallest] if excess < shortfall else selected
    )


def test_selection_matches_sequential_reference(spark):
    sizes = random.Random(11).sample(range(10, 400), 120)
    rows = [
        (doc_id, "w " * size, "abcdefghij"[doc_id % 10])
        for doc_id, size in enumerate(sizes)
    ]
    rows += [
        (None, "w " * 9, None),
        (None, "w " * 8, None),
        (1, None, "a"),
        (2, "", "b"),
    ]
    rows += [(-1, "w " * 7, "c")] * 60
    mix = mix_sources(
        create_local_table(spark, rows, COLUMNS), cycled_weights([5, 2, 1]), 0.9, seed=3
    )
    key = document_key("doc_id", text_or_empty("text"), F.to_json(F.array("source")))
    actual = mix.documents.withColumn("draw", F.xxhash64(F.lit(3), key)).collect()
    assert len(actual) == len(rows)
    for source, routed in mix.sources.select("source", "routed").collect():
        source_rows = [row for row in actual if row.source == source]
        units = Counter()
        for row in source_rows:
            units[row.draw] += len(words(row.text))
        epochs, remainder = divmod(routed, units.total())
        selected = dict(select_units_sequentially(sorted((+units).items()), remainder))
        for row in source_rows:
            assert row.copies == (
                epochs + (row.draw in selected) if words(row.text) else 0
            )


@pytest.mark.parametrize("share", [0.5, 0.8])
def test_target_is_met_with_heavily_duplicated_row_or_long_text_at_cutoff(spark, share):
    """The duplicated row or long text is a third of its source: 0.8 requires it, 0.5 does not."""
    rows, sources = [], "abcdefghijkl"
    for i, source in enumerate(sources):
        rows += [(doc_id, "w " * 10, source) for doc_id in range(4_000)]
        rows += (
            [(-1, "w " * 10, source)] * 2_000
            if i % 2
            else [(-1, "w " * 20_000, source)]
        )
    mix = mix_sources(
        create_local_table(spark, rows, COLUMNS), cycled_weights([1]), share=share
    )
    sampled_words = Counter()
    for row in mix.documents.drop("text").collect():
        sampled_words[row.source] += row.size * row.copies
    assert dict(sampled_words) == dict.fromkeys(sources, share * 60_000)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, text, None) for text in EDGE_CASE_TEXTS] + [
        (1, "a b c", "twice")
    ] * 2
    rows += [(2, None, "blank"), (3, "w " * 300_000, "Long"), (3, "x y", "é")]
    docs = corpus.add_conflicting_columns(
        create_local_table(spark, rows, COLUMNS), "copies", "pattern"
    )
    mix = mix_sources(docs, cycled_weights([5, 2, 1]))
    sources = [
        (row.source, row.source_size, row.weight) for row in mix.sources.collect()
    ]
    assert sources == [
        ("Long", 300_000, 5),
        ("blank", 0, 2),
        ("twice", 6, 1),
        ("é", 2, 5),
        (None, 7, 2),
    ]
    actual = mix.documents.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.size == len(words(row.text))
        assert row.copies == (0 if not row.size else 1 if row.source == "Long" else 3)
    corpus.assert_conflicting_columns_preserved(actual, "size")


def test_accepts_empty_table_and_rejects_too_many_patterns(spark):
    mix = mix_sources(create_local_table(spark, [], COLUMNS), {"a": 1})
    assert (
        mix.documents.collect() == mix.sources.collect() == mix.routes.collect() == []
    )
    docs = create_local_table(spark, [(1, "x", "a"), (2, "y", "b")], COLUMNS)
    with pytest.raises(ValueError, match="patterns"):
        mix_sources(docs, {"a": 1}, max_patterns=1)


def test_query_meets_source_targets_within_tolerance(spark, medium_data):
    actual = collect_by_id(queries.source_mixing(spark, medium_data))
    sizes, sampled_words = Counter(), Counter()
    for doc in queries.read_documents(spark, medium_data).collect():
        row = actual.pop(doc.doc_id)
        assert row.size == len(words(doc.text)) and row.taken <= 3 * row.size
        sizes[doc.source, row.source_size, row.target] += row.size
        sampled_words[doc.source] += row.taken
    assert not actual
    weights = cycled_weights([5, 2, 1])(sorted(sampled_words))
    for (source, source_size, target), size in sizes.items():
        assert source_size == size
        assert target == pytest.approx(
            sizes.total() * weights[source] / sum(weights.values())
        )
        assert sampled_words[source] == pytest.approx(target, rel=0.02)
