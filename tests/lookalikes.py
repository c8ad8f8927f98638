"""Test data for two synthetic snapshots whose nodes form clusters of similar nodes."""

import random
from collections import defaultdict

N_NODES = 120
PAIR_SCHEMA = "obs_id BIGINT, base_id BIGINT, score DOUBLE"


def make_cluster_pairs() -> list[tuple[int, int, float]]:
    """Return all scored pairs within each 20-node cluster, plus one pair whose nodes have no edges."""
    pairs = [
        (a, b, 0.6 + (a + 2 * b) % 5 / 10)
        for a in range(N_NODES)
        for b in range(N_NODES)
        if a // 20 == b // 20
    ]
    return [*pairs, (-1, -1, 1.0)]


def make_cluster_edges(seed: int) -> list[tuple[int, int]]:
    """Generate random edges with self-loops and duplicates. Node 0 is a hub; node 1 has many copies of one edge."""
    rng = random.Random(seed)
    edges = [
        (src, rng.randrange(N_NODES)) for src in range(2, N_NODES) for _ in range(12)
    ]
    return [
        *edges,
        *((0, dst) for dst in rng.sample(range(N_NODES), 80)),
        *[(1, 2)] * 70,
    ]


def successors(edges: list[tuple[int, int]]) -> dict[int, set[int]]:
    """Map each node to the distinct destinations of its outgoing edges."""
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def neighbors(edges: list[tuple[int, int]]) -> dict[int, set[int]]:
    """Map each node to its undirected neighbors, ignoring self-loops."""
    return successors(
        [pair for src, dst in edges if src != dst for pair in [(src, dst), (dst, src)]]
    )
