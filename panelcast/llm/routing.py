"""Source quotas and min-cost allocation of documents shared between sources."""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping
from fractions import Fraction

Source = Hashable
Pattern = tuple[Source, ...]


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over ``max_epochs * size``."""
    caps = {source: max_epochs * size for source, size in sizes.items()}
    shares = {
        source: Fraction(weights[source]) for source in sizes if weights[source] > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining = Fraction(total)
    remaining_weight = sum(shares.values())
    for source in sorted(shares, key=lambda source: caps[source] / shares[source]):
        target = min(caps[source], remaining * shares[source] / remaining_weight)
        targets[source] = float(target)
        remaining = remaining - target
        remaining_weight = remaining_weight - shares[source]
    return targets


def min_cost_max_flow(
    supply: Mapping[Pattern, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
    steps: int,
) -> dict[tuple[Pattern, Source], int]:
    """Compute the min-cost maximum flow from each membership pattern to each of its sources.

    Each epoch of a pattern's supply is split into ``steps`` arcs, and a unit on its k-th arc costs
    2k - 1, so the cost is quadratic in the repetition. All other arcs have zero cost. A shortest
    augmenting path therefore starts on the cheapest arc that can still reach an unfilled quota,
    and the successive shortest paths are found by processing arcs in order of cost.
    """
    network = _FlowNetwork(quotas)
    allocated = dict.fromkeys(supply, 0)
    active = list(supply)
    for arc in range(1, max_epochs * steps + 1):
        next_active = []
        for pattern in active:
            capacity = supply[pattern] * arc // steps - allocated[pattern]
            sent = network.send(pattern, capacity)
            allocated[pattern] += sent
            if sent == capacity:
                next_active.append(pattern)
        active = next_active
    return {
        (pattern, source): amount
        for source, inflow in network.inflow.items()
        for pattern, amount in inflow.items()
    }


class _FlowNetwork:
    """The current inflow and remaining quota of each source."""

    def __init__(self, quotas: Mapping[Source, int]) -> None:
        self.lacking = dict(quotas)
        self.inflow: dict[Source, dict[Pattern, int]] = defaultdict(dict)
        self._dead_ends: set[Source] = set()

    def send(self, pattern: Pattern, capacity: int) -> int:
        """Send up to ``capacity`` from a pattern to unfilled quotas and return the amount sent."""
        sent = 0
        while sent < capacity and (path := self._path(pattern)):
            # Each pattern after the first reroutes flow from the previous source to its own.
            reverse_arcs = [
                (node, source) for (_, source), (node, _) in zip(path, path[1:])
            ]
            end = path[-1][1]
            residuals = (self.inflow[source][node] for node, source in reverse_arcs)
            amount = min(capacity - sent, self.lacking[end], *residuals)
            for arcs, delta in ((path, amount), (reverse_arcs, -amount)):
                for node, source in arcs:
                    self.inflow[source][node] = self.inflow[source].get(node, 0) + delta
                    if not self.inflow[source][node]:
                        del self.inflow[source][node]
            self.lacking[end] -= amount
            sent += amount
        return sent

    def _path(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Find a shortest residual path to an unfilled quota by BFS. Return [] if none exists."""
        queue, visited = deque([(start, [])]), set()
        seen_patterns = {start}
        while queue:
            pattern, prefix = queue.popleft()
            unvisited = [
                s for s in pattern if s not in visited and s not in self._dead_ends
            ]
            if unfilled := [source for source in unvisited if self.lacking[source] > 0]:
                return [*prefix, (pattern, max(unfilled, key=self.lacking.get))]
            for source in unvisited:
                visited.add(source)
                neighbors = [
                    node for node in self.inflow[source] if node not in seen_patterns
                ]
                seen_patterns.update(neighbors)
                queue.extend((node, [*prefix, (pattern, source)]) for node in neighbors)
        self._dead_ends |= visited
        return []
