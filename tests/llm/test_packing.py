import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelcast.llm import bins, queries, tokens
from panelcast.llm.packing import pack_documents, assemble_sequences
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words


def compute_expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece_tokens = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def get_sequence_lengths(pieces, capacity):
    """Return each sequence's length, asserting its pieces are contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_packs_edge_case_long_and_duplicate_rows_without_token_loss(spark):
    rng = random.Random(5)
    texts = [" ".join(generate_words(rng, rng.randrange(40))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        " ".join(generate_words(rng, 30_000)),
        "x" * 5_000,
    ]
    rows = [
        *enumerate(texts),
        *[(3, texts[3])] * 50,
        (None, "no id"),
        (4, "shares an id"),
    ]
    docs = corpus.add_conflicting_columns(
        corpus.make_docs_df(spark, rows), "length", "group"
    )
    packed_df = pack_documents(
        docs, queries.tokenizer_file(), 1, capacity=64, group_bytes=50_000
    )
    pieces = packed_df.collect()
    assert Counter(tuple(row)[:5] for row in pieces) == Counter(
        compute_expected_pieces(rows, 64)
    )
    sequence_lengths = get_sequence_lengths(pieces, 64)
    sequences = corpus.collect_by_id(assemble_sequences(packed_df), "sequence_id")
    assert {
        sequence_id: sum(row.lengths) for sequence_id, row in sequences.items()
    } == sequence_lengths
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )


def test_empty_table(spark):
    assert (
        pack_documents(documents(spark, []), queries.tokenizer_file(), 1).collect()
        == []
    )


def test_query_matches_tokenizer_and_packs_near_optimally(spark, medium_data):
    table = pq.read_table(f"{medium_data}/documents.parquet")
    rows = zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in compute_expected_pieces(rows, 4096)
    ]
    pieces = queries.sequence_packing(spark, medium_data).collect()
    assert sorted(tuple(row)[:5] for row in pieces) == sorted(expected)
    sequence_lengths = get_sequence_lengths(pieces, 4096)
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) // 4096 + 2


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    encoder = tokens.Encoder(tokenizer_json)
    assert encoder.by_words == request.param.startswith("word")
    return encoder, Tokenizer.from_str(tokenizer_json)


EDGE_CASE_STRATEGY = st.sampled_from(
    [" ", "\n", "'s", "Σ", "\u0301", "\u00a0", "İ", "<|endoftext|>", "a", "."]
)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_STRATEGY | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(texts))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_preserves_items_and_never_decreases_squared_load(lengths):
    initial = bins.best_fit(lengths, 30)
    improved = bins.improve_packing(initial, 30)
    assert sum(sum(sizes) ** 2 for sizes in improved) >= sum(
        sum(sizes) ** 2 for sizes in initial
    )
    packed = bins.pack(lengths, 30)
    assert len(packed) == len(improved) <= len(initial)
    assert sorted(item for items in packed for item in items) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[item] for item in items) <= 30 for items in packed)


def test_local_search_uses_fewer_bins_than_best_fit():
    lengths = [4, 4, 3, 3, 3, 3] * 30
    assert (len(bins.best_fit(lengths, 10)), len(bins.pack(lengths, 10))) == (70, 60)
    rng = random.Random(6)
    random_lengths = [rng.randrange(1000, 2000) for _ in range(3_000)]
    assert len(bins.pack(random_lengths, 4096)) < 0.97 * len(
        bins.best_fit(random_lengths, 4096)
    )


def compute_min_bins(lengths, capacity):
    """Return the optimal bin count via bitmask DP, storing (bin count, last bin load) per subset."""
    dp = [(0, capacity)]
    for subset in range(1, 1 << len(lengths)):
        candidates = [
            (*dp[subset ^ 1 << i], size)
            for i, size in enumerate(lengths)
            if subset >> i & 1
        ]
        dp.append(
            min(
                (n, f + s) if f + s <= capacity else (n + 1, s)
                for n, f, s in candidates
            )
        )
    return dp[-1][0]


def test_packing_is_optimal_for_most_small_inputs():
    rng = random.Random(7)
    cases = [[rng.randrange(15, 60) for _ in range(10)] for _ in range(200)]
    excess_bins = Counter(
        len(bins.pack(case, 100)) - compute_min_bins(case, 100) for case in cases
    )
    assert excess_bins.keys() <= {0, 1} and excess_bins[0] >= 190


def test_local_search_runs_until_convergence(monkeypatch):
    rng = random.Random(0)
    results = []
    sweep = bins._sweep
    monkeypatch.setattr(
        bins, "_sweep", lambda *args: results.append(sweep(*args)) or results[-1]
    )
    bins.pack([rng.randrange(1100, 1601) for _ in range(4_000)], 4096)
    assert len(results) > 13 and not results[-1]
