"""Exact substring deduplication across a corpus, using seed-and-extend matching.

1. *Winnowing.* Each window of ``length`` words selects an anchor: the minimum hash of its n-grams
   of ``anchor_words`` words. Identical windows select the same anchor, and adjacent windows usually
   do too, so a small set of anchors covers all windows without missing a duplicate.
2. *Seeding.* Only anchors that occur more than once can be part of a duplicate. Each occurrence
   becomes a seed holding the words of the windows that selected it. Seeds are shuffled by anchor.
3. *Extension.* For each of its windows, a seed is paired only with the earliest seed containing
   that window. The match is extended from the anchor in both directions by comparing words.
4. *Merging.* Overlapping matches in a document are merged into maximal duplicate spans.

Hashes only generate candidate pairs, which are verified word by word. To mitigate skew, seeds of
hot anchors are keyed by individual window instead, and deduplicated map-side before the shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.memory import chunk_batches
from panelcast.llm.rows import (
    annotate,
    annotate_from,
    column,
    document_key,
    nondeterministic_udf,
    text_or_empty,
    unique_column_name,
)
from panelcast.llm.words import Words, concat_ranges, run_starts, mix64, sequence_hashes
from panelcast.operators.batches import set_default_batch_bytes
from panelcast.operators.joins import join_dimension
from panelcast.sources.scratch import materialize_and_clean_up, materialize

# Rows with non-null words are seeds. The rest are matches already resolved map-side.
_SEEDS_SCHEMA = (
    "key long, id long, tag long, start int, end int, anchor int, words string"
)
_MATCHES_SCHEMA = "id long, tag long, start int, end int"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_WORD_WITH_WHITESPACE = re.compile(rb"\S+\s*")
_SEED_WORDS = 400_000


def deduplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    anchor_words: int | None = None,
    skew_threshold: int = 500,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word in a window of ``length`` words that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document.
    Windows are compared on the original input, so the first occurrence of a passage is always kept.
    ``anchor_words`` (default: two fifths of ``length``) and ``skew_threshold`` (the occurrence
    count above which an anchor is split as a hot key) affect only performance.

    Returns every row with its deduplicated text and three added columns, which overwrite any of the
    same name: ``n_words`` (before removal), ``n_removed``, and ``repeats`` (the removed spans as
    ``[start, end)`` word offsets). Words are removed with their trailing whitespace; all other
    bytes are preserved.

    Null, empty and short texts are returned unchanged, and long texts are never truncated. Null ids
    sort last. Rows with the same id are ordered by text hash, and exact duplicate rows are treated
    as one document and get the same result. Empty input produces empty output.
    """
    anchor_words = max(1, 2 * length // 5) if anchor_words is None else anchor_words
    if not 1 <= anchor_words <= length:
        raise ValueError("anchor_words must lie between 1 and length.")
    set_default_batch_bytes(docs.sparkSession)
    winnower = Winnower(length, anchor_words)
    text = text_or_empty(text_column)
    doc_key = document_key(id_column, text)
    texts = docs.select(doc_key.alias("doc"), text.alias("text")).select(
        "doc.*", "text"
    )

    shared_anchors = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_shared_anchors(texts, winnower, skew_threshold)
    )
    matches = materialize(
        join_dimension(texts, shared_anchors, ["tag"], "inner")
        .mapInArrow(partial(_generate_seeds, winnower), _SEEDS_SCHEMA)
        .repartition("key")
        .sortWithinPartitions("key", "id", "tag", "start")
        .mapInArrow(partial(_extend_sorted_seeds, length), _MATCHES_SCHEMA)
        .groupBy("id", "tag")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        .select(
            F.struct("id", "tag").alias("key"), F.sort_array("spans").alias("spans")
        )
    )

    spans_column = unique_column_name(docs, "_spans")
    docs_with_spans = annotate_from(
        docs, doc_key, matches, lambda match: {spans_column: match["spans"]}
    )
    remove_spans_udf = nondeterministic_udf(
        _remove_spans_batch,
        "text string, n_words long, n_removed long, repeats array<struct<start:int, end:int>>",
    )
    return annotate(
        docs_with_spans,
        remove_spans_udf(text, F.col(spans_column)),
        lambda result: {
            text_column: F.coalesce(result["text"], column(text_column)),
            **{name: result[name] for name in ("n_words", "n_removed", "repeats")},
        },
    ).drop(spans_column)


@dataclass(frozen=True)
class Windows:
    """All sliding windows in a batch of texts. Positions are word offsets across the batch."""

    text: np.ndarray
    place: np.ndarray
    anchor_place: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class Winnower:
    length: int
    anchor_words: int

    def windows(self, words: Words, hashes: np.ndarray) -> Windows:
        """Return every window with its anchor, breaking hash ties by leftmost position."""
        counts = np.maximum(words.counts - self.length + 1, 0)
        positions = concat_ranges(words.offsets[:-1], counts)
        ngram_hashes = sequence_hashes(hashes, self.anchor_words)
        position_mask = np.uint64(0xFFFFFFFF)
        rolling_min = (ngram_hashes & ~position_mask) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        ngrams_per_window = self.length - self.anchor_words + 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width += step
        anchor_positions = (rolling_min[positions] & position_mask).astype(np.int64)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        return Windows(
            text_idx,
            positions,
            anchor_positions,
            ngram_hashes[anchor_positions].view(np.int64),
        )


def _find_shared_anchors(
    texts: DataFrame, winnower: Winnower, skew_threshold: int
) -> DataFrame:
    """Return each document's anchors that repeat in the corpus, and the subset that are hot."""
    anchors = materialize(
        texts.select("tag", "text").mapInArrow(
            partial(_extract_anchors, winnower), "anchor long, tag long, uses int"
        )
    )
    repeated_anchors = (
        anchors.groupBy("anchor").agg(F.sum("uses").alias("total")).filter("total > 1")
    )
    return (
        join_dimension(anchors.drop("uses"), repeated_anchors, ["anchor"], "inner")
        .groupBy("tag")
        .agg(
            F.collect_set("anchor").alias("shared"),
            F.collect_set(
                F.when(F.col("total") > skew_threshold, F.col("anchor"))
            ).alias("crowded"),
        )
    )


def _extract_anchors(
    winnower: Winnower, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "text"):
        words = Words.split(batch["text"])
        windows = winnower.windows(words, words.hashes())
        is_new_anchor = run_starts(windows.anchor_place)
        anchors = windows.anchor[is_new_anchor]
        tags = batch["tag"].to_numpy()[windows.text[is_new_anchor]]
        first_idx = np.flatnonzero(run_starts(anchors, tags))
        counts = np.diff(first_idx, append=len(anchors)).astype(np.int32)
        yield pa.record_batch(
            {"anchor": anchors[first_idx], "tag": tags[first_idx], "uses": counts}
        )


@dataclass(frozen=True)
class Seeds:
    """Runs of consecutive windows around an anchor. Seeds sharing a window are in corpus order."""

    words: Words
    id: np.ndarray
    tag: np.ndarray
    start: np.ndarray
    anchor: np.ndarray

    def extend(self, length: int) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return matches with earlier seeds and a mask of seeds with a window's first occurrence."""
        codes = self.words.codes
        offsets = self.words.offsets
        counts = self.words.counts - length + 1
        seed_idx = np.repeat(np.arange(len(counts)), counts)
        positions = concat_ranges(offsets[:-1], counts)
        first_idx = _first_occurrence_indices(
            sequence_hashes(mix64(codes), length)[positions]
        )
        is_duplicate = first_idx != np.arange(len(first_idx))

        # Exclude self-matches: exact duplicate rows match each other at the same word offset.
        shift = self.start - offsets[:-1]
        doc_positions = positions + shift[seed_idx]
        dup_idx = np.flatnonzero(
            (doc_positions != doc_positions[first_idx])
            | (self.tag[seed_idx] != self.tag[seed_idx[first_idx]])
        )
        current = seed_idx[dup_idx]
        earlier = seed_idx[first_idx[dup_idx]]
        lag = positions[dup_idx] - positions[first_idx[dup_idx]]
        is_new_pair = run_starts(current, earlier, lag)
        current = current[is_new_pair]
        earlier = earlier[is_new_pair]
        lag = lag[is_new_pair]

        anchor_positions = offsets[current] + self.anchor[current]
        left_bound = np.maximum(offsets[current], offsets[earlier] + lag) - 1
        right_bound = np.minimum(offsets[current + 1], offsets[earlier + 1] + lag)
        start = (
            _find_first_mismatch(codes, anchor_positions - 1, lag, left_bound, -1) + 1
        )
        end = _find_first_mismatch(codes, anchor_positions, lag, right_bound, 1)
        matches = {
            "id": self.id[current],
            "tag": self.tag[current],
            "start": (start + shift[current]).astype(np.int32),
            "end": (end + shift[current]).astype(np.int32),
        }
        has_first_occurrence = (
            np.bincount(seed_idx[~is_duplicate], minlength=len(counts)) > 0
        )
        return (
            pa.record_batch(matches).filter(pa.array(end - start >= length)),
            has_first_occurrence,
        )


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each element's value."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    first_idx = np.full(len(values), len(values))
    np.minimum.at(first_idx, codes, np.arange(len(values)))
    return first_idx[codes]


def _find_first_mismatch(
    codes: np.ndarray, start: np.ndarray, lag: np.ndarray, bound: np.ndarray, step: int
) -> np.ndarray:
    """Scan from each start to ``bound``, stopping where a word differs from the one ``lag`` back."""
    positions = start.copy()
    active = np.flatnonzero(positions != bound)
    while len(active):
        active = active[
            codes[positions[active]] == codes[positions[active] - lag[active]]
        ]
        positions[active] += step
        active = active[positions[active] != bound[active]]
    return positions


def _isin_lists(values: np.ndarray, lists: pa.Array) -> np.ndarray:
    return pc.is_in(pa.array(values), lists.flatten()).to_numpy(zero_copy_only=False)


def _generate_seeds(
    winnower: Winnower, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield seeds for shared anchors. Seeds fully duplicated locally emit only their matches."""
    length = winnower.length
    for batch in chunk_batches(batches, "text"):
        batch = batch.sort_by([("id", "ascending"), ("tag", "ascending")])
        words = Words.split(batch["text"])
        hashes = words.hashes()
        windows = winnower.windows(words, hashes)

        is_hot = _isin_lists(windows.anchor, batch["crowded"])
        keys = windows.anchor
        if is_hot.any():
            window_hashes = sequence_hashes(hashes, length)[windows.place].view(
                np.int64
            )
            keys = np.where(is_hot, window_hashes, keys)
        first_idx = np.flatnonzero(run_starts(windows.anchor_place) | is_hot)
        sizes = np.diff(first_idx, append=len(keys)) + length - 1
        is_shared = _isin_lists(windows.anchor[first_idx], batch["shared"])
        first_idx = first_idx[is_shared]
        sizes = sizes[is_shared]

        text_idx = windows.text[first_idx]
        positions = windows.place[first_idx]
        start = (positions - words.offsets[text_idx]).astype(np.int32)
        columns = {
            "key": keys[first_idx],
            "id": batch["id"].to_numpy()[text_idx],
            "tag": batch["tag"].to_numpy()[text_idx],
            "start": start,
            "end": start + sizes.astype(np.int32),
            "anchor": (windows.anchor_place[first_idx] - positions).astype(np.int32),
        }
        # Split again: overlapping seeds can hold many times more words than their input chunk.
        split_points = np.flatnonzero(run_starts(np.cumsum(sizes) // _SEED_WORDS))[1:]
        for chunk_idx in np.split(np.arange(len(first_idx)), split_points):
            chunk_columns = {
                name: values[chunk_idx] for name, values in columns.items()
            }
            yield from _emit_matches(
                chunk_columns,
                words.spans(positions[chunk_idx], sizes[chunk_idx]),
                length,
            )


def _emit_matches(
    columns: dict[str, np.ndarray], words: Words, length: int
) -> Iterator[pa.RecordBatch]:
    seeds = Seeds(
        words, columns["id"], columns["tag"], columns["start"], columns["anchor"]
    )
    matches, has_first_occurrence = seeds.extend(length)
    unresolved_words = words.spans(
        words.offsets[:-1][has_first_occurrence], words.counts[has_first_occurrence]
    )
    unresolved_seeds = {
        name: values[has_first_occurrence] for name, values in columns.items()
    }
    yield pa.record_batch(unresolved_seeds | {"words": unresolved_words.joined()})

    matches = _merge_adjacent_matches(matches)
    shuffle_keys = mix64(matches["tag"].to_numpy() + matches["start"].to_numpy()).view(
        np.int64
    )
    resolved = matches.add_column(0, "key", pa.array(shuffle_keys))
    resolved = resolved.append_column("anchor", pa.nulls(len(matches), pa.int32()))
    yield resolved.append_column("words", pa.nulls(len(matches), pa.string()))


def _merge_adjacent_matches(matches: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each match into the previous one if it extends that span in the same document."""
    tag, start, end = (matches[name].to_numpy() for name in ("tag", "start", "end"))
    is_new_span = run_starts(tag)
    is_new_span[1:] |= (
        (start[1:] < start[:-1]) | (start[1:] > end[:-1]) | (end[1:] < end[:-1])
    )
    return matches.filter(pa.array(is_new_span)).set_column(
        3, "end", pa.array(end[np.roll(is_new_span, -1)])
    )


def _extend_sorted_seeds(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Match seeds sorted by key and corpus order, buffering only the last key's first occurrences."""
    carryover = []
    for batch in chunk_batches(batches, "words"):
        yield batch.filter(batch["words"].is_null()).select(
            ["id", "tag", "start", "end"]
        )
        seed_rows = pa.concat_batches(
            [*carryover, batch.filter(batch["words"].is_valid())]
        )
        if len(seed_rows):
            columns = (
                seed_rows[name].to_numpy() for name in ("id", "tag", "start", "anchor")
            )
            matches, has_first_occurrence = Seeds(
                Words.split(seed_rows["words"]), *columns
            ).extend(length)
            yield matches
            keys = seed_rows["key"].to_numpy()
            carryover = [
                seed_rows.filter(pa.array(has_first_occurrence & (keys == keys[-1])))
            ]


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge and remove each text's sorted spans. The output text is null if there are no spans."""
    flat_spans = spans.flatten()
    span_iter = zip(
        flat_spans.field("start").to_numpy().tolist(),
        flat_spans.field("end").to_numpy().tolist(),
    )
    deduped_texts = []
    word_counts = []
    removed_counts = []
    removed_spans = []
    for raw, n_spans in zip(
        texts.cast(pa.binary()), spans.value_lengths().fill_null(0).to_numpy()
    ):
        text, merged = raw.as_py(), []
        for _, (start, end) in zip(range(n_spans), span_iter):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        deduped_texts.append(_remove_spans(text, merged) if merged else None)
        word_counts.append(len(text.split()))
        removed_counts.append(sum(end - start for start, end in merged))
        removed_spans.append(merged)
    return pa.StructArray.from_arrays(
        [
            pa.array(deduped_texts, pa.binary()).view(pa.string()),
            pa.array(word_counts, pa.int64()),
            pa.array(removed_counts, pa.int64()),
            pa.array(removed_spans, _SPANS_TYPE),
        ],
        ["text", "n_words", "n_removed", "repeats"],
    )


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    words = _WORD_WITH_WHITESPACE.findall(text)
    for start, end in spans:
        words[start:end] = [b""] * (end - start)
    return text[: len(text) - len(text.lstrip())] + b"".join(words)
