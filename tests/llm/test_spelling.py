import random
import re
import string
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import queries, spelling
from panelcast.llm.bit_slices import PositionIndex
from panelcast.llm.spelling import count_words, group_variants, extract_words
from panelcast.sources.scratch import create_local_table
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import collect_sorted_rows

WORD_COUNT_SCHEMA = "word string, n long"
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def is_spelling_neighbor(left, right):
    shorter, longer = sorted([left, right], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    deletion_positions = range(len(longer)) if len(longer) == len(shorter) + 1 else ()
    return any(longer[:i] + longer[i + 1 :] == shorter for i in deletion_positions)


def extract_reference_words(text):
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(ASCII_LOWERCASE_MAP))


def compute_reference_variants(counts):
    neighbors = {word: [] for word in counts}
    for left, right in combinations(counts, 2):
        if is_spelling_neighbor(left, right):
            neighbors[left].append(right)
            neighbors[right].append(left)
    top_neighbors = {
        word: min(neighbors[word], key=lambda x: (-counts[x], x), default=None)
        for word in counts
    }
    parents = {
        word: top
        for word, top in top_neighbors.items()
        if top and counts[top] >= 10 * counts[word]
    }
    for word, n in sorted(counts.items()):
        root, parent = word, parents.get(word)
        while root in parents:
            root = parents[root]
        yield word, parent, root, n, len(neighbors[word]), counts.get(parent)


@settings(deadline=None)
@given(st.integers(1, 5), st.data())
def test_index_finds_exactly_the_pairs_at_edit_distance_one(width, data):
    word_strategy = st.text("ab\0😀", min_size=width, max_size=width + 1)
    words = data.draw(st.lists(word_strategy, min_size=1, max_size=150, unique=True))
    starts = np.zeros(len(words), int)
    ends = np.full(len(words), len(words))
    pair_batches = PositionIndex(words, width).near_pairs(starts, ends)
    actual = [tuple(sorted(pair)) for batch in pair_batches for pair in zip(*batch)]
    neighbors = [
        (i, j)
        for i, j in combinations(range(len(words)), 2)
        if is_spelling_neighbor(words[i], words[j])
    ]
    assert sorted(actual) == [
        (i, j) for i, j in neighbors if width in (len(words[i]), len(words[j]))
    ]


@pytest.fixture(scope="module")
def counts():
    """Return word counts for a dense vocabulary over a small alphabet.

    A third of the words share a long prefix, and many counts are tied.
    """
    rng = random.Random(13)
    words = {"".join(rng.choices("abé😀", k=rng.randint(1, 7))) for _ in range(900)}
    words |= {
        "overwhelming" + "".join(suffix)
        for n in (3, 4)
        for suffix in product("wxyz", repeat=n)
    }
    return {
        word: rng.choice([1, 2, 10, 20, 100, 1000, 10**12]) for word in sorted(words)
    }


@pytest.mark.parametrize("block_words", [6, spelling.BLOCK_WORDS])
def test_variant_groups_match_brute_force(spark, counts, block_words):
    vocabulary = corpus.add_conflicting_columns(
        create_local_table(spark, counts.items(), WORD_COUNT_SCHEMA), "block", "form"
    )
    with corpus.small_batches(spark, 100):
        result_df = group_variants(vocabulary, block_words=block_words)
    assert collect_sorted_rows(result_df) == list(compute_reference_variants(counts))


def test_oversized_blocks_are_split_until_within_limit(spark, counts):
    block_dfs = spelling._generate_blocks(
        create_local_table(spark, counts.items(), WORD_COUNT_SCHEMA), 25
    )
    sizes = [
        row["count"]
        for df in block_dfs
        for row in df.groupBy("block").count().collect()
    ]
    assert 1 < min(sizes) and max(sizes) <= 25


def test_handles_edge_cases_variant_chains_and_long_words(spark):
    long_word = "ab" * 10_000
    rows = [("x" * n, 10**n) for n in range(1, 9)] + [
        (long_word, 5),
        (long_word, 5),
        (long_word[1:], 1),
    ]
    rows += [(None, 7), ("", 7), ("y", None), ("z", 0)]
    actual = corpus.collect_by_id(
        group_variants(create_local_table(spark, rows, WORD_COUNT_SCHEMA)), "word"
    )
    assert len(actual) == 10
    assert tuple(actual["x"]) == ("x", "xx", "x" * 8, 10, 1, 100)
    assert tuple(actual[long_word[1:]]) == (
        long_word[1:],
        long_word,
        long_word,
        1,
        1,
        10,
    )
    assert tuple(actual[long_word]) == (long_word, None, long_word, 10, 1, None)


def test_extracts_words_as_maximal_letter_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ÉCOLE École×x éCOLE-école42écoles Āb",
        "many words " * 50_000,
    ]
    docs = corpus.add_conflicting_columns(documents(spark, texts), "word", "_word")
    words_df = extract_words(docs.union(docs), 3)
    corpus.assert_conflicting_columns_preserved(words_df.take(5))
    expected = Counter(
        word
        for text in texts * 2
        for word in extract_reference_words(text)
        if len(word) > 2
    )
    assert dict(count_words(words_df, 1, 1).collect()) == expected
    assert dict(count_words(words_df, 5, 3).collect()) == {"école": 4, "words": 100_000}


def test_empty_table(spark):
    assert (
        group_variants(count_words(extract_words(documents(spark, [])))).collect() == []
    )


def test_query_matches_brute_force(spark, small_data):
    texts = (row.text for row in queries.read_documents(spark, small_data).collect())
    counts = Counter(
        word
        for text in texts
        for word in extract_reference_words(text)
        if len(word) >= 7
    )
    expected = compute_reference_variants(
        {word: n for word, n in counts.items() if n >= 2}
    )
    assert collect_sorted_rows(
        queries.run_spelling_variants(spark, small_data)
    ) == list(expected)
