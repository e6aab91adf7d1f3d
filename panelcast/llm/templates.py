"""Near-duplicate candidate pruning for texts generated from the same template.

Such texts have pairwise similarities just below the threshold, so MinHash signatures of their full
shingle sets prune almost nothing. They are therefore sketched again on their deviations: the
symmetric difference between each text's shingles and the template. For any choice of template, two
texts differ exactly where their deviations do. The similarity threshold thus translates into a
threshold on the deviations, which most pairs fall well below.
"""

from collections.abc import Sequence

import numpy as np

from panelcast.llm.minhash import SimilarityConfig, isin_sorted
from panelcast.llm.words import lengths_to_offsets


class DeviationSketch:
    """MinHash sketch of how sorted shingle sets differ from the shingles shared by the majority."""

    def __init__(
        self, shingle_sets: Sequence[np.ndarray], similarity: SimilarityConfig
    ) -> None:
        self.similarity = similarity
        shingles, doc_freq = np.unique(np.concatenate(shingle_sets), return_counts=True)
        template = shingles[2 * doc_freq > len(shingle_sets)]
        deviations = [
            np.setxor1d(shingle_set, template, assume_unique=True)
            for shingle_set in shingle_sets
        ]
        # Two sets are near-duplicates if their deviations overlap by at least their summed `need`.
        self.need = (_sizes(deviations) - similarity.leeway(_sizes(shingle_sets))) / 2

        recurring_shingles = shingles[
            np.minimum(doc_freq, len(shingle_sets) - doc_freq) > 1
        ]
        shared_deviations = [
            deviation[isin_sorted(deviation, recurring_shingles)]
            for deviation in deviations
        ]
        self.size = _sizes(shared_deviations)
        signatures = similarity.signatures(
            np.concatenate(shared_deviations), lengths_to_offsets(self.size)
        )
        self.values = np.ascontiguousarray(signatures.T)

    def survivors(
        self, left: np.ndarray, right: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs in a ``left`` by ``right`` candidate mask that pass every hash batch."""
        min_overlap = self.need[left, None] + self.need[right]
        active = candidates & (
            min_overlap <= np.minimum(self.size[left, None], self.size[right])
        )
        has_candidates = active.any(axis=0)
        right, min_overlap, active = (
            np.compress(has_candidates, array, axis=-1)
            for array in (right, min_overlap, active)
        )
        union_size = self.size[left, None] + self.size[right] - min_overlap
        threshold = np.divide(
            min_overlap, union_size, out=np.full(active.shape, np.inf), where=active
        )

        match_counts = np.zeros(active.shape, np.intp)
        start = 0
        for end, bounds in self.similarity.upper_bounds.items():
            if not active.any():
                break
            match_counts += _count_matches(self.values[start:end], left, right)
            active &= bounds.take(match_counts, mode="clip") >= threshold
            start = end
        left_idx, right_idx = np.nonzero(active)
        return left[left_idx], right[right_idx]


def _sizes(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    return np.array([len(shingle_set) for shingle_set in shingle_sets])


def _count_matches(
    values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the rows of ``values`` that match for each pair of left and right columns."""
    match_counts = np.zeros((len(left), len(right)), np.min_scalar_type(len(values)))
    for left_values, right_values in zip(
        values.take(left, axis=1), values.take(right, axis=1)
    ):
        match_counts += (left_values[:, None] == right_values).view(np.uint8)
    return match_counts
