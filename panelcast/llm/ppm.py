"""Prediction by partial matching (PPM) with static counts (Cleary and Witten, 1984; Moffat, 1990).

An *n-gram* is a byte and its ``order`` preceding bytes, packed into one big-endian integer.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.words import lengths_to_offsets, run_starts

MAX_ORDER = 6

_SLICE_BYTES = 512 * 1024


def iter_ngram_slices(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram and text index of every byte, in slices of bounded size.

    Each text is left-padded with spaces to provide context for its first bytes.
    """
    raw = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    data = np.frombuffer((b" " * order).join([b"", *raw]), np.uint8)
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + order)
    for start in range(order, len(data), _SLICE_BYTES):
        end = min(start + _SLICE_BYTES, len(data))
        ngrams = np.zeros(end - start, np.int64)
        for lag in range(order, -1, -1):
            ngrams <<= 8
            ngrams |= data[start - lag : end - lag]
        text_indices = np.repeat(np.arange(len(raw)), np.diff(offsets.clip(start, end)))
        padding = (offsets[:-1, None] + np.arange(order)).ravel()
        is_text = np.ones(end - start, bool)
        is_text[padding[(padding >= start) & (padding < end)] - start] = False
        yield ngrams[is_text], text_indices[is_text]


@dataclass(frozen=True)
class _Level:
    """The contexts at one depth of a context tree, with their next-byte counts."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    # Total count of each context's successor bytes in its parent, the next shorter context.
    in_parent: np.ndarray


class ContextTree:
    """A variable-order byte model using PPM escape method C with exclusion.

    A byte is coded in the longest known context. If it was never seen there, an escape is coded,
    whose count is the number of distinct bytes seen in that context. Those bytes are then excluded
    from the next shorter context, and so on down to a uniform distribution. The probabilities of
    the 256 bytes sum to 1 in every context, so code lengths match an ideal arithmetic coder.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self.levels: list[_Level] = []
        for depth in range(order + 1):
            suffixes, inverse = np.unique(
                _last_bytes(ngrams, depth + 1), return_inverse=True
            )
            suffix_counts = np.bincount(inverse, counts)
            starts = np.flatnonzero(run_starts(suffixes >> 8))
            in_parent = np.zeros(len(suffixes))
            if depth:
                parent = self.levels[-1]
                in_parent = parent.counts[
                    parent.grams.searchsorted(_last_bytes(suffixes, depth))
                ]
            self.levels.append(
                _Level(
                    suffixes,
                    suffix_counts,
                    suffixes[starts] >> 8,
                    np.add.reduceat(suffix_counts, starts),
                    np.diff(starts, append=len(suffixes)),
                    np.add.reduceat(in_parent, starts),
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_count, excluded_symbols = np.zeros((2, len(ngrams)))
        for depth, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(ngrams[pending], depth + 1)
            node, has_context = _search_sorted(level.contexts, suffixes >> 8)
            active = pending[has_context]
            node = node[has_context]
            entry, seen = _search_sorted(level.grams, suffixes[has_context])
            n_symbols = level.kinds[node]
            escape = np.where(n_symbols < 256, n_symbols, 0)
            total = level.totals[node] - excluded_count[active] + escape
            bits[active] += np.log2(total / np.where(seen, level.counts[entry], escape))
            excluded_count[active], excluded_symbols[active] = (
                level.in_parent[node],
                n_symbols,
            )
            pending = np.concatenate([pending[~has_context], active[~seen]])
        bits[pending] += np.log2(256 - excluded_symbols[pending])
        return bits


def _last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * n_bytes) - 1)


def _search_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = sorted_keys.searchsorted(values).clip(max=len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == values
