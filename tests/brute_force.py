"""Brute-force reference implementations, suitable only for small inputs."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable


def components(nodes: Iterable[int], edges: Iterable[tuple[int, int]]) -> list[tuple]:
    groups = {node: {node} for node in nodes}
    for source, target in edges:
        merged = groups[source] | groups[target]
        groups.update(dict.fromkeys(merged, merged))
    return sorted((node, min(group), len(group)) for node, group in groups.items())


def page_rank(
    nodes: list[int], edges: list[tuple[int, int]], iterations: int
) -> dict[int, float]:
    out_degrees = Counter(source for source, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        sink_share = sum(scores[node] for node in nodes if not out_degrees[node]) / len(
            nodes
        )
        contributions = dict.fromkeys(nodes, sink_share)
        for source, target in edges:
            contributions[target] += scores[source] / out_degrees[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def nearest_sources_by_member(
    memberships: Iterable[tuple], sources: Iterable[int]
) -> dict[int, tuple]:
    """Run a BFS from each source and return the minimum (distance, source) per reachable member."""
    groups = defaultdict(set)
    for member, *group in memberships:
        groups[tuple(group)].add(member)
    nearest = {}
    for source in sources:
        visited, frontier, distance = set(), {source}, 0
        while frontier:
            for member in frontier:
                nearest[member] = min(
                    nearest.get(member, (math.inf,)), (distance, source)
                )
            visited |= frontier
            frontier = {
                neighbour
                for group in groups.values()
                if group & frontier
                for neighbour in group
            } - visited
            distance += 1
    return nearest


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def nearest_neighbours(points: dict[int, tuple], k: int) -> list[tuple]:
    def euclidean_distance(left: tuple, right: tuple) -> float:
        squared_distance = 0.0
        for a, b in zip(left, right, strict=True):
            squared_distance += (a - b) * (a - b)
        return math.sqrt(squared_distance)

    rows = []
    for key, point in sorted(points.items()):
        neighbours = sorted(
            (euclidean_distance(point, points[other]), other)
            for other in points
            if other != key
        )
        rows += [
            (key, rank, other, distance)
            for rank, (distance, other) in enumerate(neighbours[:k], start=1)
        ]
    return rows
