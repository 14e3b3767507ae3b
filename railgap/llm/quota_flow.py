"""Fill the quotas of overlapping sources with as little repetition as possible.

A *pattern* groups the documents that belong to the same set of sources. In the flow network, words flow
from each pattern to any of its sources, then to the sink up to the source's quota. The marginal cost of
a word rises with its pattern's usage, so the cost is convex and repetition is spread as evenly as
source memberships allow.
"""

from collections import deque
from collections.abc import Hashable, Mapping
from fractions import Fraction

# Number of times the per-word cost increases during one pass over a pattern.
STEPS_PER_PASS = 16

Source = Hashable
Pattern = tuple[Source, ...]


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_repeats: int,
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over ``max_repeats`` times a source's size."""
    targets = dict.fromkeys(sizes, 0.0)
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    budget = Fraction(total)
    weight_sum = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda name: sizes[name] / active_weights[name]
    ):
        target = min(
            max_repeats * sizes[source], budget * active_weights[source] / weight_sum
        )
        targets[source], budget, weight_sum = (
            float(target),
            budget - target,
            weight_sum - active_weights[source],
        )
    return targets


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Pattern, dict[Source, int]]:
    """Return the word count allocated from each pattern to each of its sources by a min-cost max flow.

    Uses the successive shortest path algorithm. Only a path's first arc has a cost, so the shortest
    paths are those that start with the cheapest step of any pattern that can still send flow.
    """
    network = _FlowNetwork(sizes, quotas)
    for step in range(max_repeats * STEPS_PER_PASS):
        for pattern, size in sizes.items():
            supply = size * (step + 1) // STEPS_PER_PASS - size * step // STEPS_PER_PASS
            while supply and (pushed := network.augment(pattern, supply)):
                supply -= pushed
    return network.flow


class _FlowNetwork:
    def __init__(self, patterns: Mapping[Pattern, int], quotas: Mapping[Source, int]):
        self.flow = {pattern: dict.fromkeys(pattern, 0) for pattern in patterns}
        self._missing = {
            source: quotas.get(source, 0) for pattern in patterns for source in pattern
        }
        self._feeders: dict[Source, list[Pattern]] = {
            source: [] for source in self._missing
        }
        for pattern in patterns:
            for source in pattern:
                self._feeders[source].append(pattern)
        # A source with no path to the sink never regains one, so later searches skip it.
        self._closed: set[Source] = set()

    def augment(self, start: Pattern, limit: int) -> int:
        """Push up to ``limit`` words along one augmenting path, rerouting other patterns' flow as needed."""
        parents = {source: None for source in start if source not in self._closed}
        queue = deque(parents)
        while queue:
            source = queue.popleft()
            if self._missing[source] > 0:
                return self._push(start, parents, source, limit)
            for pattern in self._feeders[source]:
                for neighbor in pattern if self.flow[pattern][source] else ():
                    if neighbor not in parents and neighbor not in self._closed:
                        parents[neighbor] = (pattern, source)
                        queue.append(neighbor)
        self._closed.update(parents)
        return 0

    def _push(self, start: Pattern, parents: dict, end: Source, limit: int) -> int:
        path, source = [], end
        while parents[source]:
            pattern, previous = parents[source]
            path.append((pattern, previous, source))
            source = previous
        bottleneck = min(
            limit,
            self._missing[end],
            *(self.flow[pattern][old] for pattern, old, _ in path),
        )
        for pattern, old, new in path:
            self.flow[pattern][old] -= bottleneck
            self.flow[pattern][new] += bottleneck
        self.flow[start][source] += bottleneck
        self._missing[end] -= bottleneck
        return bottleneck
