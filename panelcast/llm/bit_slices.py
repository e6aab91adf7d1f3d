"""A bit-sliced positional index that finds words at edit distance 1, testing 64 words at a time.

For each position and letter, a bitset marks the words with that letter at that position. A search
scans the query's letters and maintains three state bitsets, following Wu and Manber (1992) but
across the vocabulary instead of along a text:

    exact'    = exact & matched
    replaced' = replaced & matched | exact & ~matched
    inserted' = (inserted | exact) & shifted

``matched`` is the bitset of the query's letter at the current position, ``shifted`` at the next.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from panelcast.llm.words import concat_ranges

# Sentinel that pads the last position of the shorter words.
_END = 0

# Number of 64-bit blocks per state bitset in a search batch, sized to fit the CPU cache.
_SET_WORDS = 131_072


class PositionIndex:
    """Positional index over distinct words of length ``width`` or ``width + 1``."""

    def __init__(self, words: Sequence[str], width: int) -> None:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        alphabet, letters = np.unique(code_points, return_inverse=True)
        self.kinds = len(alphabet) + 1
        self.letters = np.full((width + 1, len(words)), _END, np.int32)
        self.letters.T[np.arange(width + 1) < lengths[:, None]] = letters + 1

    def near_pairs(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each shorter word ``i`` with the words in ``starts[i]:ends[i]`` at edit distance 1.

        Range bounds must be non-decreasing. Equal-length words are paired in one direction only.
        """
        queries = np.flatnonzero(self.letters[-1] == _END)
        batch_ids = np.cumsum((ends - starts)[queries] // 64 + 2) // _SET_WORDS
        for batch in np.split(queries, np.flatnonzero(np.diff(batch_ids)) + 1):
            if len(batch):
                query, neighbor = self._search(batch, starts[batch], ends[batch])
                in_range = (starts[query] <= neighbor) & (neighbor < ends[query])
                keep_mask = in_range & (
                    (query < neighbor) | (self.letters[-1, neighbor] != _END)
                )
                yield query[keep_mask], neighbor[keep_mask]

    def slices(self, start: int, end: int) -> Iterator[np.ndarray]:
        """Yield the per-letter bitsets for each position, covering the words in ``start:end``.

        Slices are built lazily so that their memory use does not grow with word length.
        """
        block, bit_offset = np.divmod(np.arange(end - start), 64)
        bits = np.uint64(1) << bit_offset.astype(np.uint64)
        n_blocks = block[-1] + 1
        for letters in self.letters[:, start:end]:
            bitsets = np.zeros(self.kinds * n_blocks, np.uint64)
            np.add.at(bitsets, letters * n_blocks + block, bits)
            yield bitsets.reshape(self.kinds, n_blocks)

    def _search(
        self, queries: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        base = starts[0]
        first_block = (starts - base) // 64
        last_block = (ends - base - 1) // 64
        block_counts = last_block - first_block + 1
        query = np.repeat(queries, block_counts)
        block = concat_ranges(first_block, block_counts)

        exact = np.full(len(query), ~np.uint64(0))
        replaced, inserted = np.zeros((2, len(query)), np.uint64)
        slices = pairwise(self.slices(base, ends[-1]))
        for letters, (bitsets, next_bitsets) in zip(self.letters, slices):
            flat_indices = (
                np.repeat(letters[queries] * bitsets.shape[1], block_counts) + block
            )
            matched = bitsets.take(flat_indices)
            shifted = next_bitsets.take(flat_indices)
            inserted = (inserted | exact) & shifted
            replaced = replaced & matched | exact & ~matched
            exact &= matched

        is_short = next_bitsets[_END, block]
        neighbors = replaced & is_short | (inserted | exact) & ~is_short
        nonzero = np.flatnonzero(neighbors)
        bits = np.unpackbits(
            neighbors[nonzero].astype("<u8").view(np.uint8), bitorder="little"
        )
        idx, bit_offset = np.divmod(np.flatnonzero(bits), 64)
        return query[nonzero[idx]], base + 64 * block[nonzero[idx]] + bit_offset
