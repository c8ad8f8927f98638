"""Test signatures, similarities and near-duplicate clusters against reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest

from decoytrail import settings
from decoytrail.llm import near_dedup
from decoytrail.llm.batches import WordHasher, mix64
from decoytrail.llm.near_dedup import (
    NearDuplicateSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from decoytrail.llm.parities import build_signature_columns, similarity_upper_bounds
from decoytrail.llm.probminhash import (
    ShingleBag,
    probability_jaccard,
    build_shingle_bags,
    compute_signatures,
)
from tests import brute_force
from tests.llm.corpora import (
    corpus,
    replace_random_words,
    compute_expected_clusters,
    generate_text,
    compute_probability_jaccard,
    weighted_shingles,
)
from tests.support import assert_same_rows, measured


def generate_random_words(rng, count):
    return [f"w{rng.getrandbits(40)}" for _ in range(count)]


def compute_pairwise_bounds(bags):
    indices = np.arange(len(bags))
    return np.array(
        list(
            similarity_upper_bounds(
                pa.record_batch(build_signature_columns(bags)), indices, indices
            )
        )
    )


def test_similarity_matches_reference_and_respects_upper_bound():
    rng = random.Random(1)
    texts = [
        "",
        "a",
        "A\u00a0",
        *(" ".join(rng.choices("ab", [5, 1], k=rng.randrange(80))) for _ in range(25)),
    ]
    bags = build_shingle_bags(texts, WordHasher(), 5)
    exact = np.array([[probability_jaccard(x, y) for y in bags] for x in bags])
    reference_bags = list(map(weighted_shingles, texts))
    assert exact == pytest.approx(
        np.array(
            [
                [compute_probability_jaccard(x, y) for y in reference_bags]
                for x in reference_bags
            ]
        )
    )
    assert (exact <= compute_pairwise_bounds(bags) + 1e-9).all()


def test_bounds_are_tight_near_threshold_across_parity_widths():
    rng = random.Random(6)
    words = generate_random_words(rng, 400)
    texts = [
        replace_random_words(
            rng,
            " ".join(words[: rng.randint(320, 400)]),
            generate_random_words(rng, n % 6),
        )
        for n in range(60)
    ]
    bags = build_shingle_bags(texts, WordHasher(), 5)
    exact = np.array([[probability_jaccard(x, y) for y in bags] for x in bags])
    assert len(set(map(len, build_signature_columns(bags)["parity"]))) == 2
    assert (
        -1e-9 < (compute_pairwise_bounds(bags) - exact).min()
        and (compute_pairwise_bounds(bags) - exact)[exact > 0.75].mean() < 0.015
    )


def test_signatures_estimate_probability_jaccard_and_sample_by_weight():
    keys = np.sort(mix64(np.arange(1, 5, dtype=np.uint64)))
    n_slots = 8000
    bags = [
        ShingleBag(keys[:3], np.array([6.0, 3, 1])),
        ShingleBag(keys[1:], np.array([1.0, 5, 2])),
    ]
    left, right = compute_signatures(bags, n_slots, seed=1)
    assert (left == right).mean() == pytest.approx(probability_jaccard(*bags), abs=0.02)
    assert [(left == key).mean() for key in keys] == pytest.approx(
        [0.6, 0.3, 0.1, 0], abs=0.02
    )


def test_early_stopping_does_not_change_signature():
    [full_bag] = build_shingle_bags(
        [generate_text(random.Random(2), 5000)], WordHasher(), 5
    )
    [signature] = compute_signatures([full_bag], 64, seed=1)
    in_signature = np.isin(full_bag.keys, signature)
    assert (
        compute_signatures(
            [
                ShingleBag(full_bag.keys[in_signature], full_bag.weights[in_signature]),
                full_bag,
            ],
            64,
            seed=1,
        )
        == signature
    ).all()


def test_tile_of_near_duplicates_limits_candidate_pairs_per_document():
    rng = random.Random(3)
    base_text = generate_text(rng, 300)
    bags = build_shingle_bags(
        [
            replace_random_words(rng, base_text, generate_random_words(rng, 1))
            for _ in range(80)
        ],
        WordHasher(),
        5,
    )
    columns = dict.fromkeys(["circle", "node", "draw", "label"], np.arange(80))
    tile = pa.record_batch(
        columns
        | dict.fromkeys(["on_left", "on_right"], [True] * 80)
        | build_signature_columns(bags)
    )
    assert near_dedup.propose_partners(0.8, 1, tile)["dst"].to_pylist() == [
        1,
        2,
        0,
        2,
        *[0, 1] * 78,
    ]


def test_clusters_templated_pages_with_bounded_shuffle_size(spark):
    rng = random.Random(7)
    template_parts = [
        (" ".join(generate_random_words(rng, 8)), generate_random_words(rng, 2))
        for _ in range(60)
    ]
    choices = np.random.default_rng(7).integers(2, size=(1000, 60))
    choices[-30:, :40] = choices[:30, :40]
    texts = [
        " ".join(
            f"{boilerplate} {words[n]}"
            for (boilerplate, words), n in zip(
                template_parts, page_choices, strict=True
            )
        )
        for page_choices in choices
    ]
    bags = list(map(weighted_shingles, texts))
    candidate_pairs = zip(
        *np.nonzero(np.triu((choices[:, None] != choices).sum(axis=2) < 15, 1)),
        strict=True,
    )
    edges = [
        (int(a), int(b))
        for a, b in candidate_pairs
        if compute_probability_jaccard(bags[a], bags[b]) >= 0.8
    ]
    clusters = brute_force.weak_components(range(1000), edges)
    assert 970 < len(set(map(min, clusters.values()))) < 995

    with measured(spark) as metrics:
        result_df = near_duplicate_classes(corpus(spark, enumerate(texts))).select(
            "doc_id", "class_id"
        )
        assert_same_rows(
            result_df, [(doc_id, min(members)) for doc_id, members in clusters.items()]
        )
    assert 0 < metrics.shuffled_bytes < 3 * sum(map(len, texts))


@pytest.mark.parametrize(
    ("block_shingles", "task_rows"), [(1 << 18, 100_000), (2048, 90)]
)
def test_clusters_match_brute_force_across_block_sizes(
    spark, configure, block_shingles, task_rows
):
    configure({settings.TASK_ROWS_KEY: task_rows})
    rng = random.Random(4)
    base_text = generate_text(rng, 120)
    shared_prefix = generate_text(rng, 90)
    edit_chain = [generate_text(rng, 100)]
    for _ in range(8):
        edit_chain.append(
            replace_random_words(rng, edit_chain[-1], generate_random_words(rng, 2))
        )
    texts = [
        replace_random_words(
            rng, base_text, generate_random_words(rng, rng.choice([1, 2, 2, 2, 3]))
        )
        for _ in range(60)
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(6, 40))}" for _ in range(40)
    ]
    texts += [
        *edit_chain,
        *[edit_chain[0].upper()] * 60,
        *(generate_text(rng, 50) for _ in range(10)),
    ]
    rng.shuffle(texts)
    dedup_settings = NearDuplicateSettings(block_shingles=block_shingles)
    expected = compute_expected_clusters(dict(enumerate(texts)))
    assert_same_rows(
        near_duplicate_classes(corpus(spark, enumerate(texts)), dedup_settings),
        expected,
    )


def test_clusters_and_deduplicates_edge_case_rows(spark):
    rng = random.Random(5)
    prefix = generate_text(rng, 20_000)
    words = generate_random_words(rng, 14)
    long_text = f"{prefix} {generate_text(rng, 30_000)}"
    clusters = [
        [(1, None), (2, ""), (3, " \n")],
        [(4, "two words"), (5, "Two\tWORDS"), (None, "two  words")],
        [(6, "two words more"), (6, "two words more")],
        [(6, "another text under the same id")],
        [(None, "alone and without an id")],
        [(7, long_text), (8, f"{long_text} and an ending")],
        [(9, f"{prefix} {generate_text(rng, 30_000)}")],
        # Eight of ten shingles are shared, so the similarity is exactly at the threshold.
        [(10, " ".join(words)), (11, " ".join(words[:-2]))],
    ]
    docs_df = corpus(spark, [row for cluster in clusters for row in cluster])
    expected = [
        (row[0], cluster[0][0], len(cluster), row == cluster[0])
        for cluster in clusters
        for row in cluster
    ]
    assert_same_rows(near_duplicate_classes(docs_df), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [cluster[0] for cluster in clusters]
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(corpus(spark, [])).isEmpty()
