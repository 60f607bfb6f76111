"""Small test graphs and single-machine reference implementations of the distributed graph algorithms."""

import functools
import itertools
import math
import random
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

Edge = tuple[int, int]


def make_edge_case_graph() -> list[Edge]:
    """Build two bridged cliques with a tail and a star, a separate ring, and an isolated edge with extreme IDs."""
    cliques = [
        *itertools.combinations(range(6), 2),
        *itertools.combinations(range(6, 12), 2),
        (5, 6),
    ]
    tail = list(itertools.pairwise(range(11, 17)))
    star = [(0, 20), *((20, leaf) for leaf in range(21, 45))]
    ring = [*itertools.pairwise(range(50, 59)), (50, 58)]
    return [*cliques, *tail, *star, *ring, (-(2**62), 2**62 + 1)]


def make_random_graph(n_nodes: int, n_edges: int, seed: int) -> list[Edge]:
    pairs = np.sort(
        np.random.default_rng(seed).integers(0, n_nodes, (n_edges, 2))
    ).tolist()
    return sorted({(a, b) for a, b in pairs if a != b})


def build_adjacency(edges: Iterable[Edge]) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return dict(adjacency)


def compute_bfs_distances(
    adjacency: dict[int, set[int]], source: int
) -> dict[int, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency.get(node, set()) - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def compute_components(edges: Iterable[Edge]) -> dict[int, int]:
    adjacency, labels = build_adjacency(edges), {}
    for node in sorted(adjacency):
        if node not in labels:
            labels.update(dict.fromkeys(compute_bfs_distances(adjacency, node), node))
    return labels


def compute_diameter(edges: Iterable[Edge]) -> int:
    adjacency = build_adjacency(edges)
    return max(
        max(compute_bfs_distances(adjacency, node).values()) for node in adjacency
    )


def compute_exact_walk_scores(
    edges: list[Edge], beta: float = 0.001
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the sorted nodes and four all-pairs walk score matrices, computed by dense matrix inversion."""
    nodes, edge_index = np.unique(np.transpose(edges), return_inverse=True)
    adjacency = np.zeros((len(nodes), len(nodes)))
    adjacency[*edge_index] = adjacency[*edge_index[::-1]] = 1
    identity = np.eye(len(nodes))
    degree = adjacency.sum(axis=1)
    invert = functools.partial(np.linalg.pinv, hermitian=True)
    restart_scores = 0.3 * invert(np.diag(degree) - 0.7 * adjacency) * degree
    return nodes, {
        "katz": invert(identity - beta * adjacency) - identity,
        "rooted_pagerank": 0.99 * invert(np.diag(degree) - 0.01 * adjacency) * degree,
        "restart_walk": restart_scores + restart_scores.T,
        "matrix_forest": invert(np.diag(degree + 1) - adjacency),
    }


def compute_code_length(edges: list[Edge], labels: dict[int, int]) -> float:
    """Compute the two-level map equation code length in bits."""

    def sum_plogp(counts: Iterable[int]) -> float:
        return sum(
            n / (2 * len(edges)) * math.log2(n / (2 * len(edges))) for n in counts if n
        )

    degrees = Counter(node for edge in edges for node in edge)
    volumes = Counter(labels[node] for edge in edges for node in edge)
    exits = Counter(
        labels[node] for a, b in edges if labels[a] != labels[b] for node in (a, b)
    )
    module_terms = sum_plogp((exits + volumes).values()) - 2 * sum_plogp(exits.values())
    return sum_plogp([exits.total()]) + module_terms - sum_plogp(degrees.values())


def search_min_code_length(edges: list[Edge], n_starts: int = 3) -> float:
    """Return the lowest code length over several greedy searches that move single nodes, then whole communities."""

    def compute_cost(
        exits: Counter, volumes: Counter, communities: Iterable[int], total_exits: int
    ) -> float:
        terms = [
            (1, total_exits),
            *((-2, exits[c]) for c in communities),
            *((1, exits[c] + volumes[c]) for c in communities),
        ]
        return sum(factor * count * math.log(count) for factor, count in terms if count)

    def apply_greedy_moves(
        labels: dict[int, int], node_groups: list[list[int]]
    ) -> bool:
        volumes = Counter(labels[node] for edge in edges for node in edge)
        exits = Counter(
            labels[node] for a, b in edges if labels[a] != labels[b] for node in (a, b)
        )
        has_moved = False
        for group in map(set, node_groups):
            source = labels[min(group)]
            volume = sum(len(adjacency[node]) for node in group)
            edge_counts = Counter(
                labels[neighbour]
                for node in group
                for neighbour in adjacency[node]
                if neighbour not in group
            )
            best_move = (-1e-7, None)
            total_exits = exits.total()
            for target in edge_counts.keys() - {source}:
                exit_deltas = {
                    source: 2 * edge_counts[source] - edge_counts.total(),
                    target: edge_counts.total() - 2 * edge_counts[target],
                }
                new_exits = {
                    community: exits[community] + delta
                    for community, delta in exit_deltas.items()
                }
                new_volumes = {
                    source: volumes[source] - volume,
                    target: volumes[target] + volume,
                }
                new_cost = compute_cost(
                    new_exits,
                    new_volumes,
                    exit_deltas,
                    total_exits + sum(exit_deltas.values()),
                )
                best_move = min(
                    best_move,
                    (
                        new_cost
                        - compute_cost(exits, volumes, exit_deltas, total_exits),
                        target,
                        exit_deltas,
                    ),
                )
            if best_move[1] is not None:
                exits.update(best_move[2])
                volumes.update({source: -volume, best_move[1]: volume})
                labels.update(dict.fromkeys(group, best_move[1]))
                has_moved = True
        return has_moved

    def search(rng: random.Random) -> float:
        labels = {node: node for node in adjacency}
        while True:
            while apply_greedy_moves(
                labels,
                [[node] for node in rng.sample(sorted(adjacency), len(adjacency))],
            ):
                pass
            communities = itertools.groupby(sorted(labels, key=labels.get), labels.get)
            if not apply_greedy_moves(
                labels, [list(members) for _, members in communities]
            ):
                return compute_code_length(edges, labels)

    adjacency = defaultdict(list)
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    return min(
        compute_code_length(edges, compute_components(edges)),
        *(search(random.Random(seed)) for seed in range(n_starts)),
    )
