"""Brute-force reference implementations of the graph metrics, for graphs that fit in memory."""

from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

Edges = list[tuple[int, int]]


def successors(edges: Iterable[tuple[int, int]]) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            adjacency[src].add(dst)
    return dict(adjacency)


def predecessors(edges: Edges) -> dict[int, set[int]]:
    return successors((dst, src) for src, dst in edges)


def neighbours(edges: Edges) -> dict[int, set[int]]:
    return successors([*edges, *((dst, src) for src, dst in edges)])


def bfs_distances(source: int, adjacency: dict[int, set[int]]) -> dict[int, int]:
    distances, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbour in adjacency.get(vertex, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[vertex] + 1
                queue.append(neighbour)
    return distances


def pagerank(edges: Edges, iterations: int = 20) -> list[tuple]:
    edges = [(src, dst) for src, dst in edges if src != dst]
    out_degree = Counter(src for src, _ in edges)
    vertices = list(neighbours(edges))
    scores = dict.fromkeys(vertices, 1 / len(vertices))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            vertices,
            sum(scores[v] for v in vertices if not out_degree[v]) / len(vertices),
        )
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            vertex: 0.15 / len(vertices) + 0.85 * contributions[vertex]
            for vertex in vertices
        }
    return list(scores.items())


def hubs_and_authorities(edges: Edges, iterations: int = 20) -> list[tuple]:
    def propagate_scores(scores: dict, adjacency: dict) -> dict:
        sums = {
            vertex: sum(scores[neighbour] for neighbour in adjacency.get(vertex, ()))
            for vertex in scores
        }
        total = sum(sums.values())
        return {vertex: value / total for vertex, value in sums.items()}

    hub = authority = dict.fromkeys(neighbours(edges), 1.0)
    for _ in range(iterations):
        authority = propagate_scores(hub, predecessors(edges))
        hub = propagate_scores(authority, successors(edges))
    return [(vertex, authority[vertex], hub[vertex]) for vertex in hub]


def components(edges: Edges, vertices: Iterable[int]) -> list[tuple]:
    adjacency, rows = neighbours(edges), {}
    for vertex in vertices:
        if vertex not in rows:
            component = bfs_distances(vertex, adjacency)
            rows |= {
                member: (member, min(component), len(component)) for member in component
            }
    return list(rows.values())


def strong_components(edges: Edges) -> list[tuple]:
    forward = successors(edges)
    backward = predecessors(edges)
    rows = {}
    for vertex in {endpoint for edge in edges for endpoint in edge}:
        if vertex not in rows:
            component = (
                bfs_distances(vertex, forward).keys()
                & bfs_distances(vertex, backward).keys()
            )
            rows |= {
                member: (member, min(component), len(component)) for member in component
            }
    return list(rows.values())


def propagate_labels(
    edges: Edges, iterations: int = 10, max_voter_neighbours: int = 100
) -> list[tuple]:
    adjacency = neighbours(edges)
    labels = {vertex: vertex for vertex in adjacency}
    for _ in range(iterations):
        votes = {
            vertex: Counter(
                [
                    labels[vertex],
                    *(
                        labels[v]
                        for v in nbrs
                        if len(adjacency[v]) <= max_voter_neighbours
                    ),
                ]
            )
            for vertex, nbrs in adjacency.items()
        }
        labels = {
            vertex: min((-count, label) for label, count in votes[vertex].items())[1]
            for vertex in adjacency
        }
    sizes = Counter(labels.values())
    return [(vertex, label, sizes[label]) for vertex, label in labels.items()]


def modularity(edges: Edges, community: dict[int, int]) -> float:
    adjacency = neighbours(edges)
    degree_sum, internal_degree = Counter(), Counter()
    for vertex, nbrs in adjacency.items():
        degree_sum[community[vertex]] += len(nbrs)
        internal_degree[community[vertex]] += sum(
            community[neighbour] == community[vertex] for neighbour in nbrs
        )
    total_degree = degree_sum.total()
    return sum(
        internal_degree[label] / total_degree - (degree_sum[label] / total_degree) ** 2
        for label in degree_sum
    )


def triangles(edges: Edges) -> list[tuple]:
    adjacency, rows = neighbours(edges), []
    for vertex, nbrs in adjacency.items():
        num_triangles = sum(len(nbrs & adjacency[neighbour]) for neighbour in nbrs) // 2
        degree = len(nbrs)
        rows.append(
            (
                vertex,
                degree,
                num_triangles,
                num_triangles / (degree * (degree - 1) / 2) if degree > 1 else 0.0,
            )
        )
    return rows


def core_numbers(edges: Edges) -> list[tuple]:
    adjacency = neighbours(edges)
    remaining, rows, core = set(adjacency), [], 1
    while remaining:
        peeled = {
            vertex for vertex in remaining if len(adjacency[vertex] & remaining) <= core
        }
        rows += [(vertex, len(adjacency[vertex]), core) for vertex in peeled]
        remaining -= peeled
        core += not peeled
    return rows


def distances_to(edges: Edges, targets: Iterable[int]) -> list[tuple]:
    backward = predecessors(edges)
    candidates_by_vertex = defaultdict(list)
    for target in targets:
        for vertex, hops in bfs_distances(target, backward).items():
            candidates_by_vertex[vertex].append((hops, target))
    return [
        (vertex, *min(candidates))
        for vertex, candidates in candidates_by_vertex.items()
    ]


def reach_counts(edges: Edges) -> dict[int, list[int]]:
    backward = predecessors(edges)
    distances = {
        vertex: bfs_distances(vertex, backward).values() for vertex in backward
    }
    return {
        v: [sum(0 < hops <= limit for hops in lengths) for limit in (1, 2, 3)]
        for v, lengths in distances.items()
    }


def betweenness(edges: Edges) -> dict[int, float]:
    adjacency = neighbours(edges)
    vertices = list(adjacency)
    n = len(vertices)
    hops = np.full((n, n), np.inf)
    path_counts = np.zeros((n, n))
    for row, source in enumerate(vertices):
        distances, counts = bfs_distances(source, adjacency), {source: 1}
        for vertex in list(distances)[1:]:
            counts[vertex] = sum(
                counts[v] for v in adjacency[vertex] if distances[v] < distances[vertex]
            )
        hops[row] = [distances.get(vertex, np.inf) for vertex in vertices]
        path_counts[row] = [counts.get(vertex, 0) for vertex in vertices]
    np.fill_diagonal(path_counts, 0)

    def raw_betweenness(i: int) -> float:
        on_shortest_path = (hops[i][:, None] + hops[i] == hops) & (path_counts > 0)
        return float(
            (
                np.outer(path_counts[i], path_counts[i])[on_shortest_path]
                / path_counts[on_shortest_path]
            ).sum()
        )

    return {
        vertex: raw_betweenness(i) / max((n - 1) * (n - 2), 1)
        for i, vertex in enumerate(vertices)
    }
