"""Shingle sets, their MinHash signatures, and a sequential Bayesian test on those signatures."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from panelcast.llm.words import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    mix64,
    sequence_hashes,
)

# Collision probability of unrelated MinHash values, since signatures store one byte per value.
_CHANCE = 1 / 256

# Approximate number of shingles per block when computing signatures, sized to fit the CPU cache.
_BLOCK = 65_536

# Posteriors are evaluated at the midpoints of this many equal-width similarity intervals.
_STEPS = 4000
_GRID = (np.arange(_STEPS) + 0.5) / _STEPS


def isin_sorted(shingles: np.ndarray, sorted_shingles: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the shingles that are present in ``sorted_shingles``."""
    if not len(sorted_shingles):
        return np.zeros(len(shingles), bool)
    return (
        sorted_shingles.take(sorted_shingles.searchsorted(shingles), mode="clip")
        == shingles
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH settings for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their ``shingle_words``-word shingle
    sets is at least ``threshold``. Signatures have ``hashes`` values and are compared ``batch``
    values at a time. ``miss_probability`` bounds both the probability that a near-duplicate pair
    shares no band, and the posterior probability that a pruned candidate is a near-duplicate pair.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    hashes: int = 256
    batch: int = 32
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError("threshold and miss_probability must lie between 0 and 1.")
        if min(self.shingle_words, self.hashes, self.batch) < 1:
            raise ValueError("shingle_words, hashes and batch must be positive.")
        if self.band_miss(1) > self.miss_probability:
            raise ValueError("This miss_probability needs more hashes.")

    def band_miss(self, width: int) -> float:
        """Return the probability that a pair at the threshold matches in no band of this width."""
        return (1 - self.threshold**width) ** (self.hashes // width)

    @cached_property
    def band_width(self) -> int:
        """The largest (most selective) band width that satisfies ``miss_probability``."""
        widths = range(1, self.hashes + 1)
        return max(
            width for width in widths if self.band_miss(width) <= self.miss_probability
        )

    @property
    def bands(self) -> int:
        return self.hashes // self.band_width

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches needed to keep a candidate, keyed by the number of values compared.

        With a uniform prior, fewer matches put the upper posterior bound of the similarity below
        the threshold (Satuluri and Parthasarathy, 2012).
        """
        is_similar = _GRID >= min(self.threshold, _GRID[-1])
        return {
            num_compared: min(
                num_compared,
                int(
                    (posterior[:, is_similar].sum(axis=1) < self.miss_probability).sum()
                ),
            )
            for num_compared, posterior in self._posteriors()
        }

    @cached_property
    def upper_bounds(self) -> dict[int, np.ndarray]:
        """The upper posterior bound per match count, keyed by the number of values compared."""
        bounds = {}
        for num_compared, posterior in self._posteriors():
            upper_tail = np.cumsum(posterior[:, ::-1], axis=1)
            bounds[num_compared] = (
                np.count_nonzero(upper_tail >= self.miss_probability, axis=1) / _STEPS
            )
            bounds[num_compared][num_compared] = 1.0
        return bounds

    def with_tables(self) -> Self:
        """Return ``self`` with the posterior tables cached, so tasks do not recompute them."""
        _ = self.least_matches, self.upper_bounds
        return self

    def _posteriors(self) -> Iterator[tuple[int, np.ndarray]]:
        """For each batch, yield the number of values compared and the posterior per match count."""
        match_prob = _GRID + (1 - _GRID) * _CHANCE
        for num_compared in [*range(self.batch, self.hashes, self.batch), self.hashes]:
            matches = np.arange(num_compared + 1)[:, None]
            log_likelihood = matches * np.log(match_prob) + (
                num_compared - matches
            ) * np.log1p(-match_prob)
            likelihood = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            yield num_compared, likelihood / likelihood.sum(axis=1, keepdims=True)

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the signature pairs that pass every batch of the sequential test."""
        active = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        start = 0
        for num_compared, min_matches in self.least_matches.items():
            values = signatures[:, start:num_compared]
            matches = matches + (values[left[active]] == values[right[active]]).sum(
                axis=1
            )
            active = active[matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = num_compared
            if not len(active):
                break
        return active

    @cached_property
    def _exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reached[Count: (int, np.ndarray, Column)](
        self, intersection: Count, union: Count
    ) -> Count:
        """Check whether ``intersection / union`` meets the threshold, using integer arithmetic."""
        return (
            intersection * self._exact_threshold.denominator
            >= union * self._exact_threshold.numerator
        )

    def leeway(self, sizes: np.ndarray) -> np.ndarray:
        """Return the mismatch tolerance for each set size, padded for rounding error.

        The symmetric difference of two near duplicates is at most the sum of their tolerances.
        """
        return (
            sizes * float((1 - self._exact_threshold) / (1 + self._exact_threshold))
            + 1e-6
        )

    def confirms(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two sorted, non-empty shingle sets meet the Jaccard threshold."""
        intersection = np.count_nonzero(isin_sorted(left, right))
        return self.reached(intersection, len(left) + len(right) - intersection)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes and the offsets of these sets.

        Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words produces
        one shingle, and a text with no words produces an empty set.
        """
        words = Words.split(pc.ascii_lower(texts))
        counts = words.counts
        padding = self.shingle_words - 1
        starts = lengths_to_offsets(counts + padding)
        padded_hashes = np.zeros(starts[-1], np.uint64)
        padded_hashes[concat_ranges(starts[:-1], counts)] = words.hashes()
        sizes = np.maximum(counts - padding, counts > 0)
        shingles = sequence_hashes(padded_hashes, self.shingle_words)[
            concat_ranges(starts[:-1], sizes)
        ]

        offsets = lengths_to_offsets(sizes)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        distinct_mask = run_starts(shingles)
        distinct_mask[offsets[:-1][sizes > 0]] = True
        return shingles[distinct_mask], lengths_to_offsets(distinct_mask)[offsets]

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a MinHash signature of ``hashes`` bytes per set. Empty sets get all zeros."""
        hash_seeds = np.arange(self.hashes, dtype=np.uint64) + mix64(
            np.array([self.seed])
        )
        multipliers = mix64(hash_seeds).astype(np.uint32) | np.uint32(1)
        values = (mix64(shingles) >> np.uint64(32)).astype(np.uint32)
        non_empty_indices = np.flatnonzero(np.diff(offsets))
        signatures = np.zeros((len(offsets) - 1, self.hashes), np.uint8)
        for set_indices in np.array_split(
            non_empty_indices, max(1, math.ceil(len(values) / _BLOCK))
        ):
            if len(set_indices):
                block = values[offsets[set_indices[0]] : offsets[set_indices[-1] + 1]]
                starts = offsets[set_indices] - offsets[set_indices[0]]
                min_hashes = [
                    np.minimum.reduceat(block * multiplier, starts)
                    for multiplier in multipliers
                ]
                signatures[set_indices] = mix64(np.stack(min_hashes, axis=1)).astype(
                    np.uint8
                )
        return signatures
