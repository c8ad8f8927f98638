"""Tests for embedding near-duplicate detection against brute-force pairwise cosine similarity."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from decoytrail.frames import create_local_df
from decoytrail.llm import queries
from decoytrail.llm.embedding_dedup import (
    EmbeddingSettings,
    embedding_duplicates,
    find_nearby_cells,
)
from decoytrail.llm.grids import assign_pairwise_tiles
from decoytrail.llm.quantization import Quantized, normalize_rows
from tests.llm.corpora import with_colliding_columns
from tests.support import assert_same_rows, collect_sorted_rows


def make_embeddings_df(spark, rows, element_type="DOUBLE"):
    return with_colliding_columns(
        create_local_df(
            spark, rows, f"vec_id BIGINT, embedding ARRAY<{element_type}>, label INT"
        )
    )


def cluster_brute_force(rows, threshold=0.98):
    valid_vectors = {
        index: (
            label,
            len(vector),
            np.array(vector) / 2.0 ** math.frexp(max(map(abs, vector)))[1],
        )
        for index, (_, vector, label) in enumerate(rows)
        if label is not None
        and vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    }
    degrees = Counter()
    components = [{index} for index in range(len(rows))]
    for (i, (*group_key, u)), (j, (*other_group_key, v)) in combinations(
        valid_vectors.items(), 2
    ):
        if (
            group_key == other_group_key
            and u @ v / (math.sqrt(u @ u) * math.sqrt(v @ v)) >= threshold
        ):
            degrees.update([i, j])
            if components[i] is not components[j]:
                for index in (merged := components[i] | components[j]):
                    components[index] = merged
    for index, (vec_id, *_) in enumerate(rows):
        min_id = min(
            (
                rows[member][0]
                for member in components[index]
                if rows[member][0] is not None
            ),
            default=None,
        )
        yield vec_id, degrees[index], min_id, vec_id == min_id


@pytest.mark.parametrize("width", [1, 3, 64, 2000])
def test_quantized_cosine_bounds_are_tight_upper_bounds(width):
    rng = np.random.default_rng(width)
    unit_vectors = normalize_rows(
        np.vstack(
            [rng.normal(size=(150, width)), 1 + rng.normal(size=(150, width)) / 1000]
        )
    )
    indices = np.arange(len(unit_vectors))
    slack = (
        Quantized.of(unit_vectors).cosine_bounds(indices, indices)
        - unit_vectors @ unit_vectors.T
    )
    assert 0 < slack.min() and slack.max() < 0.04


def test_similar_vectors_share_a_cell_and_distant_clusters_do_not():
    rng = np.random.default_rng(1)
    unit_vectors = normalize_rows(rng.normal(size=(1500, 4)))
    primary_cells, probe_mask = find_nearby_cells(unit_vectors, unit_vectors[:40], 0.98)
    higher, lower = np.nonzero(
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (primary_cells[:, None] > primary_cells)
    )
    assert len(higher) > 100 and probe_mask[higher, primary_cells[lower]].all()

    clustered = normalize_rows(
        np.tile(rng.normal(size=(40, 64)), (30, 1)) + rng.normal(size=(1200, 64)) / 3
    )
    assert not find_nearby_cells(clustered, clustered[:40], 0.98)[1].any()


def test_tiles_cover_each_pair_exactly_once_unless_both_are_passive(spark):
    members = [(n, n % 2, n * 7919 // 5, 1, n % 3 == 0) for n in range(60)]
    members_df = create_local_df(
        spark, members, "id INT, group INT, draw BIGINT, load INT, is_passive BOOLEAN"
    )
    assignments = collect_sorted_rows(
        assign_pairwise_tiles(members_df, capacity=7).select(
            "tile", "id", "on_left", "on_right"
        )
    )
    tile_pairs = {
        (left_tile, min(left_id, right_id), max(left_id, right_id))
        for left_tile, left_id, on_left, _ in assignments
        for right_tile, right_id, _, on_right in assignments
        if left_tile == right_tile and on_left and on_right and left_id != right_id
    }
    expected = [
        (a[0], b[0])
        for a, b in combinations(members, 2)
        if a[1] == b[1] and not (a[4] and b[4])
    ]
    assert sorted(tile_pair[1:] for tile_pair in tile_pairs) == expected


@pytest.mark.parametrize(
    "layout", [{"block_rows": 16}, {"block_rows": 300, "max_pivots": 0}]
)
def test_dense_clusters_chains_and_exact_duplicates_match_brute_force(spark, layout):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=8)
    plane = np.linalg.qr(rng.normal(size=(8, 2)))[0]
    dense_cluster = centre + rng.normal(size=(400, 8)) * np.linalg.norm(centre) / 14
    chain = [
        plane @ [math.cos(step * 0.19), math.sin(step * 0.19)] for step in range(25)
    ]
    vectors = [
        *dense_cluster,
        *chain,
        *[dense_cluster[0]] * 100,
        *rng.normal(size=(150, 8)),
    ]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (ids[n], vector.tolist(), int(n % 9 == 0 and n < 400))
        for n, vector in enumerate(vectors)
    ]
    assert_same_rows(
        embedding_duplicates(
            make_embeddings_df(spark, rows), EmbeddingSettings(**layout)
        ),
        cluster_brute_force(rows),
    )


def test_handles_edge_case_vectors_and_cosine_exactly_at_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    rows += [
        (30, [1e300, 2e300], 1),
        (31, [1e-310, 2e-310], 1),
        (None, [1.0, 2.0], 1),
        (None, [-1.0, -2.0], 1),
    ]
    rows += [
        (40, [1.0, 0.0, 0.0, 0.0], 1),
        (41, [49.0, 7.0, 7.0, 1.0], 1),
        (42, [49.0, -7.0, -7.0, -1.000001], 1),
    ]
    rows += [(50, [5.0], 1), (50, [5.0], 1)]
    expected = list(cluster_brute_force(rows))
    assert {
        (31, 2, 30, False),
        (41, 1, 40, False),
        (42, 0, 42, True),
        (50, 1, 50, True),
    } <= set(expected)
    assert_same_rows(
        embedding_duplicates(
            make_embeddings_df(spark, rows), EmbeddingSettings(block_rows=1)
        ),
        expected,
    )


def test_query_matches_brute_force_on_sample_and_handles_empty_input(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding", "label")
        .collect()
    )
    assert_same_rows(
        queries.embedding_components(spark, sample_dir), cluster_brute_force(rows)
    )
    assert embedding_duplicates(make_embeddings_df(spark, [], "FLOAT")).isEmpty()
