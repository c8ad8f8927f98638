"""Brute-force reference implementations used to compute expected test results."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction

Pair = tuple[int, int, float]


def get_feature_set(node: Sequence) -> frozenset[int]:
    """Return the feature set used to compute a node row's similarity."""
    _, *int_features, stored_value, is_valuable = node
    rounded = (
        [math.floor(Fraction(stored_value) + Fraction(1, 2))]
        if -(2**63) <= stored_value < 2**63
        else []
    )
    return frozenset([*int_features, *rounded, int(is_valuable)])


def similar_pairs(
    observed: Iterable[Sequence], base: Iterable[Sequence], threshold: float = 0.5
) -> list[Pair]:
    """Return ``(obs_id, base_id, score)`` for pairs with Jaccard similarity above the threshold, highest first."""
    base_features = [(row[0], get_feature_set(row)) for row in base]
    obs_features = [(row[0], get_feature_set(row)) for row in observed]
    scored = (
        (o, b, len(left & right) / len(left | right))
        for o, left in obs_features
        for b, right in base_features
    )
    return sort_by_rank(pair for pair in scored if pair[2] > threshold)


def sort_by_rank(pairs: Iterable[Pair]) -> list[Pair]:
    """Sort pairs by descending score, then base id, then observed id."""
    return sorted(pairs, key=lambda pair: (-pair[2], pair[1], pair[0]))


def match_greedily(pairs: Iterable[Pair]) -> list[Pair]:
    """Build a one-to-one matching by accepting, in rank order, each pair whose nodes are both unmatched."""
    matches_by_obs_id, matched_base_ids = {}, set()
    for obs_id, base_id, score in sort_by_rank(pairs):
        if obs_id not in matches_by_obs_id and base_id not in matched_base_ids:
            matches_by_obs_id[obs_id] = (obs_id, base_id, score)
            matched_base_ids.add(base_id)
    return list(matches_by_obs_id.values())


def build_adjacency_lists(edges: Iterable[Sequence]) -> dict[int, list[int]]:
    """Map each vertex to its out-neighbors, keeping duplicates."""
    neighbors = defaultdict(list)
    for src, dst, *_ in edges:
        neighbors[src].append(dst)
    return neighbors


def compute_hop_distances(
    neighbors: dict[int, list[int]], start: int
) -> dict[int, int]:
    """Return the hop distance from ``start`` to every reachable vertex, using breadth-first search."""
    distances, queue = {start: 0}, [start]
    for vertex in queue:
        for neighbor in neighbors.get(vertex, ()):
            if neighbor not in distances:
                distances[neighbor] = distances[vertex] + 1
                queue.append(neighbor)
    return distances


def find_strong_components(
    vertices: Iterable[int], edges: Iterable[Sequence]
) -> dict[int, frozenset[int]]:
    """Map each vertex to its strongly connected component."""
    edges = list(edges)
    successors = build_adjacency_lists(edges)
    predecessors = build_adjacency_lists((e[1], e[0]) for e in edges)
    components = {}
    for vertex in vertices:
        if vertex not in components:
            members = frozenset(
                compute_hop_distances(successors, vertex).keys()
                & compute_hop_distances(predecessors, vertex).keys()
            )
            components |= dict.fromkeys(members, members)
    return components


def weak_components(
    vertices: Iterable[int], edges: Iterable[Sequence]
) -> dict[int, frozenset[int]]:
    """Map each vertex to its weakly connected component."""
    return find_strong_components(
        vertices, (pair for src, dst, *_ in edges for pair in ((src, dst), (dst, src)))
    )


def find_nearest_targets(
    edges: Iterable[Sequence], targets: Iterable[int]
) -> dict[int, tuple[int, int]]:
    """Map each vertex that can reach a target to ``(hops, target)`` for the nearest one."""
    predecessors = build_adjacency_lists((e[1], e[0]) for e in edges)
    nearest = {}
    for target in targets:
        for vertex, hops in compute_hop_distances(predecessors, target).items():
            nearest[vertex] = min(nearest.get(vertex, (hops, target)), (hops, target))
    return nearest


def compute_outcome_probabilities(
    neighbors: dict[int, list[int]],
    outcomes: dict[int, str],
    vertices: set[int],
    walk_length: int,
) -> dict:
    """Return the distribution of ``(has_success, has_failure)`` for a random walk from each vertex."""
    vertex_flags = {
        v: (outcomes.get(v) == "success", outcomes.get(v) == "failed") for v in vertices
    }
    probs = {v: Counter({vertex_flags[v]: 1.0}) for v in vertices}
    for _ in range(walk_length - 1):
        prev_probs, probs = probs, {
            v: Counter() if neighbors.get(v) else probs[v] for v in vertices
        }
        for vertex in vertices:
            for neighbor in neighbors.get(vertex, ()):
                for (has_success, has_failure), prob in prev_probs[neighbor].items():
                    walk_flags = (
                        has_success or vertex_flags[vertex][0],
                        has_failure or vertex_flags[vertex][1],
                    )
                    probs[vertex][walk_flags] += prob / len(neighbors[vertex])
    return probs


def place_monitors_greedily(
    walks: Iterable[set[int]], n_monitors: int
) -> list[tuple[int, int, int, int]]:
    """Select monitors by greedy maximum coverage of the walks and return ``(pick_no, node_id, n_new, n_caught)`` rows."""
    walks, selected, n_covered = [walk for walk in walks if walk], [], 0
    while walks and len(selected) < n_monitors:
        counts = Counter(node for walk in walks for node in walk)
        best_node = min(counts, key=lambda node: (-counts[node], node))
        n_covered += counts[best_node]
        selected.append((len(selected) + 1, best_node, counts[best_node], n_covered))
        walks = [walk for walk in walks if best_node not in walk]
    return selected


def assert_valid_walk(
    path: list[int],
    neighbors: dict[int, list[int]],
    blocked: set[int],
    max_length: int = 10,
) -> None:
    """Assert that the walk follows edges, avoids blocked nodes, and stops at ``max_length`` or an earlier dead end."""
    if path[0] in blocked:
        assert len(path) == 1
        return
    assert not blocked.intersection(path)
    assert all(dst in neighbors[src] for src, dst in zip(path, path[1:], strict=False))
    assert len(path) == max_length or (
        len(path) < max_length and blocked.issuperset(neighbors[path[-1]])
    )


def assert_valid_walk_sequence(
    paths: list[list[int]],
    neighbors: dict[int, list[int]],
    matched: set[int],
    coverage_target: float,
    max_length: int = 10,
) -> set[int]:
    """Assert that each walk is valid given earlier walks and starts below the coverage target. Return the covered nodes."""
    covered = set()
    for path in paths:
        assert len(covered) < coverage_target
        assert_valid_walk(path, neighbors, covered, max_length)
        covered |= matched.intersection(path)
    return covered


def compute_roc_auc(labelled_scores: Iterable[tuple[float, bool]]) -> float:
    """Return the probability that a positive scores higher than a negative, counting ties as half."""
    counts = Counter(labelled_scores)
    n_concordant = n_negative = n_positive = 0
    for score in sorted({score for score, _ in counts}):
        n_concordant += counts[score, True] * (n_negative + counts[score, False] / 2)
        n_negative += counts[score, False]
        n_positive += counts[score, True]
    return n_concordant / (n_positive * n_negative)


def find_dominators(
    edges: Iterable[Sequence], targets: set[int]
) -> dict[int, set[int]]:
    """Map each vertex that can reach a target to its strict dominators, the other vertices on all of its paths to a target."""
    predecessors = build_adjacency_lists((dst, src) for src, dst, *_ in edges)

    def find_vertices_reaching_targets(removed: int | None) -> set[int]:
        visited = set(queue := list(targets - {removed}))
        for vertex in queue:
            queue += (discovered := set(predecessors[vertex]) - visited - {removed})
            visited |= discovered
        return visited

    dominators = {vertex: set() for vertex in find_vertices_reaching_targets(None)}
    for removed in dominators:
        for vertex in (
            dominators.keys() - find_vertices_reaching_targets(removed) - {removed}
        ):
            dominators[vertex].add(removed)
    return dominators


def find_immediate_dominators(dominators: dict[int, set[int]]) -> dict[int, int | None]:
    """Map each vertex to its immediate dominator, the one dominated by all of its other dominators."""
    return {
        vertex: max(candidates, key=lambda x: len(dominators[x]), default=None)
        for vertex, candidates in dominators.items()
    }


def align_by_links(
    seeds: Iterable[Sequence], observed: tuple, base: tuple
) -> list[tuple[int, int, int]]:
    """Align two ``(node_ids, edges)`` snapshots from seed pairs and return ``(obs_id, base_id, round_no)`` rows."""
    neighbors = [
        build_adjacency_lists([*edges, *((dst, src) for src, dst in edges)])
        for _, edges in (observed, base)
    ]
    aligned, new_pairs, round_no = [], [pair[:2] for pair in seeds], 0
    while new_pairs:
        aligned += [(*pair, round_no) for pair in new_pairs]
        unaligned = [
            nodes - {row[side] for row in aligned}
            for side, (nodes, _) in enumerate((observed, base))
        ]
        votes = Counter(
            (o, b)
            for obs_id, base_id, _ in aligned
            for o in unaligned[0].intersection(neighbors[0][obs_id])
            for b in unaligned[1].intersection(neighbors[1][base_id])
        )
        candidates = {pair: n for pair, n in votes.items() if n >= 3}
        new_pairs = [
            (o, b)
            for (o, b), n in candidates.items()
            if all(
                n > other_n
                for (other_o, other_b), other_n in candidates.items()
                if (other_o == o) != (other_b == b)
            )
        ]
        round_no += 1
    return aligned
