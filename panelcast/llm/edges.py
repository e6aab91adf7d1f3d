"""Task-local extraction of word-level de Bruijn graph edges, and n-gram counts derived from them.

Every word starts one *run*: that word and the following ones, up to the maximum phrase length or
the end of the segment. A full-length run is an edge. A shorter run marks the end of a segment.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.words import Words, lengths_to_offsets, mix64, sequence_hashes

# Phrases never span these characters.
SEGMENT_DELIMITERS = ".,;:!?\n\v\f\r"

_SEGMENT_TRANSLATION = bytes.maketrans(
    (string.ascii_uppercase + SEGMENT_DELIMITERS).encode(),
    (string.ascii_lowercase + "\n" * len(SEGMENT_DELIMITERS)).encode(),
)


@dataclass(frozen=True)
class Runs:
    """Tokenized segments, with the length of the run starting at each word."""

    words: Words
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, max_length: int) -> "Runs":
        """Build runs from non-null texts, lowercasing ASCII letters."""
        text_bytes = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        normalized = pa.array(
            [b"\n".join(text_bytes).translate(_SEGMENT_TRANSLATION)]
        ).view(pa.string())
        words = words_by_line(normalized)
        remaining = np.repeat(words.offsets[1:], words.counts) - np.arange(
            len(words.codes)
        )
        return cls(words, remaining.clip(max=max_length))

    def prefix_hashes(self, max_depth: int) -> Iterator[np.ndarray]:
        """Yield the hash of every run's prefix, for each prefix length from 1 to ``max_depth``."""
        hashes = self.words.hashes()
        return (mix64(sequence_hashes(hashes, depth + 1)) for depth in range(max_depth))

    def sizes(self) -> np.ndarray:
        """Return the size in bytes of each run when serialized as text."""
        word_bytes = pc.binary_length(self.words.vocabulary).to_numpy()
        byte_offsets = lengths_to_offsets(word_bytes[self.words.codes] + 1)
        return (
            byte_offsets[np.arange(len(self.lengths)) + self.lengths]
            - byte_offsets[:-1]
        )

    def distinct(self, starts: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Deduplicate the runs at ``starts``; return the text, count and one position of each."""
        encoded = (
            self.words.spans(starts, self.lengths[starts]).joined().dictionary_encode()
        )
        run_ids = encoded.indices.to_numpy()
        return (
            encoded.dictionary,
            np.bincount(run_ids),
            _pick_representatives(run_ids, starts),
        )


def words_by_line(texts: pa.Array) -> Words:
    """Tokenize the texts, treating each line as a separate text."""
    return Words.split(pc.split_pattern(texts, "\n").flatten())


def count_ngrams(
    runs: Words, weights: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length, longest first, with the start positions and counts of its distinct n-grams.

    An n-gram is either followed by a word or ends its segment. Its count is therefore its weighted
    out-degree (the total count of its one-word extensions) plus the weight of the runs that end
    with it. The n-gram of length 0 carries the total word count.
    """
    levels, lengths = [], runs.counts
    rows = np.arange(len(lengths))
    ngram_ids = np.zeros(len(lengths), np.int64)
    for length in range(1, lengths.max() + 1):
        long_enough = lengths[rows] >= length
        rows = rows[long_enough]
        prefix_ids = ngram_ids[long_enough]
        ngram_keys = (
            prefix_ids * len(runs.vocabulary)
            + runs.codes[runs.offsets[rows] + length - 1]
        )
        encoded = pa.array(ngram_keys).dictionary_encode()
        ngram_ids = encoded.indices.to_numpy().astype(np.int64)
        terminal_counts = np.bincount(
            ngram_ids, weights[rows] * (lengths[rows] == length)
        )
        parent_ids = encoded.dictionary.to_numpy() // len(runs.vocabulary)
        levels.append(
            (
                length,
                _pick_representatives(ngram_ids, runs.offsets[rows]),
                parent_ids,
                terminal_counts,
            )
        )

    out_degrees = np.zeros(0)
    for length, starts, parent_ids, terminal_counts in reversed(levels):
        counts = (
            np.pad(out_degrees, (0, len(terminal_counts) - len(out_degrees)))
            + terminal_counts
        )
        yield length, starts, counts.astype(np.int64)
        out_degrees = np.bincount(parent_ids, counts)
    yield 0, np.zeros(1, np.int64), out_degrees.astype(np.int64)


def _pick_representatives(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    representatives = np.zeros(group_ids.max() + 1, values.dtype)
    representatives[group_ids] = values
    return representatives
