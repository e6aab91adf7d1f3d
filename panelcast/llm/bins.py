"""Bin packing for a bounded group of items: best-fit decreasing, then swap-based local search."""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations


def pack(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into the fewest bins found and return each bin's indices into ``lengths``."""
    bins = improve_packing(best_fit(lengths, capacity), capacity)
    unassigned = defaultdict(list)
    for idx in reversed(range(len(lengths))):
        unassigned[lengths[idx]].append(idx)
    return [
        [unassigned[length].pop() for length in sorted(items, reverse=True)]
        for items in bins
    ]


class _BinSizeIndex:
    """Sorted index from size to bin IDs, with floor and ceiling lookups."""

    def __init__(self) -> None:
        self.sizes: list[int] = []
        self.bins: dict[int, list[int]] = {}

    def add(self, size: int, bin_id: int) -> None:
        if size not in self.bins:
            insort(self.sizes, size)
        insort(self.bins.setdefault(size, []), bin_id)

    def remove(self, size: int, bin_id: int) -> None:
        bin_ids = self.bins[size]
        del bin_ids[bisect_left(bin_ids, bin_id)]
        if not bin_ids:
            del self.bins[size], self.sizes[bisect_left(self.sizes, size)]

    def at_least(self, size: int) -> int | None:
        idx = bisect_left(self.sizes, size)
        return self.sizes[idx] if idx < len(self.sizes) else None

    def at_most(self, size: int) -> int:
        idx = bisect_right(self.sizes, size)
        return self.sizes[idx - 1] if idx else 0


def best_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Assign each item, longest first, to the fullest bin it fits in (best-fit decreasing)."""
    bins, free_space_index = [], _BinSizeIndex()
    for length in sorted(lengths, reverse=True):
        free_space = free_space_index.at_least(length)
        if free_space is None:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        else:
            bin_id = free_space_index.bins[free_space][-1]
            free_space_index.remove(free_space, bin_id)
        bins[bin_id].append(length)
        free_space_index.add(free_space - length, bin_id)
    return bins


def improve_packing(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Swap items between underfull bins while doing so increases the sum of squared loads.

    Each swap shifts load toward a fuller bin, concentrating free space in the least loaded bins
    until they are empty and can be dropped. The search stops when a sweep makes no changes or the
    bin count reaches its lower bound.
    """
    lower_bound = max(
        -(-sum(map(sum, bins)) // capacity),
        sum(2 * length > capacity for items in bins for length in items),
    )
    bins = [list(items) for items in bins]
    while len(bins) > lower_bound:
        underfull = sorted(
            (items for items in bins if sum(items) < capacity), key=sum, reverse=True
        )
        if not _sweep(underfull, capacity):
            break
        bins = [items for items in bins if items]
    return bins


def _sweep(bins: list[list[int]], capacity: int) -> bool:
    """Fill each bin in place, fullest first, from later bins. Return whether any item moved."""
    donor_index, changed = _BinSizeIndex(), False
    for bin_id, items in enumerate(bins):
        for length in items:
            donor_index.add(length, bin_id)
    for bin_id, items in enumerate(bins):
        for length in items:
            donor_index.remove(length, bin_id)
        while swap := _find_best_swap(items, capacity, bins, donor_index):
            donor, incoming, outgoing = swap
            for length in incoming:
                bins[donor].remove(length)
                donor_index.remove(length, donor)
            for length in outgoing:
                items.remove(length)
                donor_index.add(length, donor)
            items += incoming
            bins[donor] += outgoing
            changed = True
    return changed


def _find_best_swap(
    items: list[int], capacity: int, bins: list[list[int]], donor_index: _BinSizeIndex
) -> tuple[int, tuple[int, ...], tuple[int, ...]] | None:
    """Return the ``(donor, incoming, outgoing)`` swap that best fills the bin ``items``, if any."""
    load = sum(items)
    best_swap, best_gain = None, 0
    if 0 < load < capacity:
        for donor, incoming, outgoing in _candidate_swaps(
            items, capacity - load, bins, donor_index
        ):
            gain = sum(incoming) - sum(outgoing)
            # The sum of squares increases only if the new load exceeds the donor's previous load.
            if gain > best_gain and load + gain > sum(bins[donor]):
                best_swap = (donor, incoming, outgoing)
                best_gain = gain
                if load + gain == capacity:
                    break
    return best_swap


def _candidate_swaps(
    items: list[int], free_space: int, bins: list[list[int]], donor_index: _BinSizeIndex
) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
    """Yield feasible moves, 1-for-1 swaps and 2-for-1 swaps, each with the least loaded donor."""
    singles = [(length,) for length in dict.fromkeys(items)]
    for outgoing in [(), *singles, *_distinct_pairs(items)]:
        limit = free_space + sum(outgoing)
        if longest := donor_index.at_most(limit):
            yield donor_index.bins[longest][-1], (longest,), outgoing
    for outgoing in singles:
        limit = free_space + outgoing[0]
        if half_length := donor_index.at_most(limit // 2):
            donor = donor_index.bins[half_length][-1]
            yield from (
                (donor, pair, outgoing)
                for pair in _distinct_pairs(bins[donor])
                if sum(pair) <= limit
            )


def _distinct_pairs(items: list[int]) -> list[tuple[int, int]]:
    """Return a bin's distinct length pairs. Few distinct lengths fit a bin, so this is small."""
    distinct = list(dict.fromkeys(items))
    equal_pairs = [(length, length) for length in distinct if items.count(length) > 1]
    return [*combinations(distinct, 2), *equal_pairs]
