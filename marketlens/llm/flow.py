"""Allocate words from overlapping document pools to per-source quotas using min-cost max-flow.

The network has edges from a supply node to each pool, from a pool to each source that its documents
belong to, and from a source to the sink with its quota as the capacity. Only supply edges have a
cost, and each additional fraction of a pass over a pool costs more per word than the last. The
cheapest path therefore starts with the cheapest fraction that has residual capacity, so successive
shortest paths reduces to adding the fractions in order and augmenting. The result is optimal for
any such convex cost: no document is repeated while an eligible substitute has been used less.
"""

from collections import deque
from collections.abc import Mapping

# A nullable source name, and the source membership pattern that identifies a document pool.
SourceName = str | None
Pattern = tuple[SourceName, ...]

PARTS_PER_PASS = 32


def allocate_quotas(
    pool_sizes: Mapping[Pattern, int], quotas: Mapping[SourceName, int], max_passes: int
) -> dict[SourceName, dict[Pattern, int]]:
    """Return the word count allocated to each source per pool, meeting all quotas if feasible."""
    network = _FlowNetwork(quotas)
    flow_by_pool = dict.fromkeys(pool_sizes, 0)
    for part in range(1, max_passes * PARTS_PER_PASS + 1):
        for pool in list(flow_by_pool):
            capacity = pool_sizes[pool] * part // PARTS_PER_PASS
            if network.push(pool, capacity - flow_by_pool[pool]):
                flow_by_pool[pool] = capacity
            else:
                del flow_by_pool[pool]
    return network.drawn


class _FlowNetwork:
    def __init__(self, quotas: Mapping[SourceName, int]):
        self.drawn: dict[SourceName, dict[Pattern, int]] = {
            source: {} for source in quotas
        }
        # Remaining quotas. A source is permanently removed once it has no path to the sink.
        self._missing = dict(quotas)

    def push(self, pool: Pattern, num_words: int) -> bool:
        """Push up to `num_words` more from `pool` to the sink, and return whether all fit."""
        while num_words:
            path = self._find_path(pool)
            if not path:
                return False
            reverse_capacities = [
                self.drawn[prev_source][via_pool]
                for via_pool, prev_source, _ in path[:-1]
            ]
            bottleneck = min(num_words, self._missing[path[0][2]], *reverse_capacities)
            self._missing[path[0][2]] -= bottleneck
            num_words -= bottleneck
            for via_pool, _, source in path:
                self.drawn[source][via_pool] = (
                    self.drawn[source].get(via_pool, 0) + bottleneck
                )
            for via_pool, prev_source, _ in path[:-1]:
                self.drawn[prev_source][via_pool] -= bottleneck
                if not self.drawn[prev_source][via_pool]:
                    del self.drawn[prev_source][via_pool]
        return True

    def _find_path(self, pool: Pattern) -> list[tuple[Pattern, SourceName, SourceName]]:
        """Find an augmenting path by BFS, as (pool, old source, new source) steps in reverse."""
        visited = {
            source: (pool, source, source) for source in pool if source in self._missing
        }
        queue = deque(visited)
        while queue:
            source = queue.popleft()
            if self._missing[source]:
                path = [visited[source]]
                while path[-1][1] != path[-1][2]:
                    path.append(visited[path[-1][1]])
                return path
            for via_pool in self.drawn[source]:
                for next_source in via_pool:
                    if next_source in self._missing and next_source not in visited:
                        visited[next_source] = via_pool, source, next_source
                        queue.append(next_source)
        for source in visited:
            del self._missing[source]
        return []
