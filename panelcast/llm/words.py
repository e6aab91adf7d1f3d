"""ASCII whitespace tokenization and word hashing for Spark columns and Arrow arrays."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: Column) -> Column:
    """Split a text column into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for values in columns:
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by numeric keys so that no key spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_key_start = np.flatnonzero(
            run_starts(*(combined[name].to_numpy() for name in keys))
        )[-1]
        if last_key_start:
            yield combined.slice(0, last_key_start)
        pending = [combined.slice(last_key_start)]
    yield from pending


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one index array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function that makes all output bits pseudorandom."""
    values = (values.astype(np.uint64) + _HASH_MULTIPLIER) * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def sequence_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window that starts at each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(window_size - 1, np.uint64)])
    window_hashes = np.zeros(len(hashes), np.uint64)
    for offset in range(window_size):
        window_hashes += padded[offset : offset + len(hashes)]
        window_hashes *= _HASH_MULTIPLIER
    return window_hashes


@dataclass(frozen=True)
class Words:
    """Tokenized, dictionary-encoded texts: text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        words = tokens.flatten()
        offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
        # Leading or trailing whitespace produces empty tokens.
        non_empty = pc.binary_length(words).to_numpy() > 0
        if not non_empty.all():
            words = words.filter(non_empty)
            offsets = lengths_to_offsets(non_empty)[offsets]
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def spans(self, starts: np.ndarray, lengths: np.ndarray) -> "Words":
        """Extract each span of words as a separate text."""
        return Words(
            self.vocabulary,
            self.codes[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths),
        )

    def joined(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        words = self.vocabulary.take(self.codes)
        return pc.binary_join(pa.ListArray.from_arrays(self.offsets, words), " ")
