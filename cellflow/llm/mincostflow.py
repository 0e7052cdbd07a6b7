"""Minimum-cost flow on small networks, by successive cheapest paths."""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Hashable


class Network:
    """Arcs with whole-number capacities and costs; parallel arcs are allowed."""

    def __init__(self) -> None:
        self.arcs: list[list] = []  # end, capacity left, cost; arc i ^ 1 is the way back
        self.out: dict[Hashable, list[int]] = defaultdict(list)

    def add(self, start: Hashable, end: Hashable, capacity: int, cost: int) -> None:
        for a, b, room, price in ((start, end, capacity, cost), (end, start, 0, -cost)):
            self.out[a].append(len(self.arcs))
            self.arcs.append([b, room, price])

    def _cheapest_path(self, start: Hashable, end: Hashable) -> list[int] | None:
        cost, via = {start: 0}, {}
        queue, queued = deque([start]), {start}
        while queue:
            node = queue.popleft()
            queued.discard(node)
            for i in self.out[node]:
                to, room, price = self.arcs[i]
                if room > 0 and cost[node] + price < cost.get(to, float("inf")):
                    cost[to], via[to] = cost[node] + price, i
                    if to not in queued:
                        queue.append(to)
                        queued.add(to)
        if end not in via:
            return None
        path = []
        while end != start:
            path.append(via[end])
            end = self.arcs[via[end] ^ 1][0]
        return path

    def solve(self, start: Hashable, end: Hashable) -> int:
        """Send as much as possible at the least total cost; returns the amount."""
        total = 0
        while path := self._cheapest_path(start, end):
            amount = min(self.arcs[i][1] for i in path)
            for i in path:
                self.arcs[i][1] -= amount
                self.arcs[i ^ 1][1] += amount
            total += amount
        return total

    def flows(self) -> dict[tuple[Hashable, Hashable], int]:
        """Amount sent between each pair of nodes, parallel arcs together."""
        out: dict[tuple[Hashable, Hashable], int] = defaultdict(int)
        for i in range(0, len(self.arcs), 2):
            out[self.arcs[i ^ 1][0], self.arcs[i][0]] += self.arcs[i ^ 1][1]
        return dict(out)
