"""Tests for exact deduplication against a plain Python group-by."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest

from decoytrail.llm import exact_dedup
from decoytrail.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    fingerprint,
    merge_sorted_runs,
)
from tests.llm.corpora import corpus
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("keep", "fan_in", "n_rounds"), [("smallest", 2, 4), ("largest", 4, 2)]
)
def test_groups_match_brute_force_after_multiple_merge_rounds(
    spark, monkeypatch, keep, fan_in, n_rounds
):
    monkeypatch.setattr(exact_dedup, "MERGE_ROWS", 30)
    rng = random.Random(1)
    texts = ["hot"] * 200 + [str(rng.randrange(300)) for _ in range(400)]
    rows = list(
        zip(
            [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), 598)],
            texts,
            strict=True,
        )
    )
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text].append(doc_id)
    select_id = min if keep == "smallest" else max
    expected = [
        (
            n,
            select_id(ids_by_text[t]),
            len(ids_by_text[t]),
            n == select_id(ids_by_text[t]),
            hashlib.sha256(t.encode()).digest(),
        )
        for n, t in rows
    ]

    groups_df = exact_duplicate_groups(
        corpus(spark, rows).repartition(11), keep, fan_in=fan_in
    )
    assert_same_rows(groups_df, expected)
    assert (
        groups_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("FlatMapGroupsInArrow")
        == n_rounds
    )


def test_deduplicates_edge_case_rows(spark):
    long_text = "word " * 400_000
    groups = [
        [(2, ""), (1, None)],
        [(4, "Été"), (3, "ÉTé"), (None, "Été")],
        [(5, "été")],
        [(6, "twice"), (6, "twice")],
        [(6, "twice ")],
        [(None, "no id")],
        [(8, long_text), (7, long_text.upper())],
        [(9, f"{long_text}!")],
    ]
    docs_df = corpus(spark, [row for group in groups for row in group])
    expected = [
        (doc_id, group[0][0], len(group), doc_id == group[0][0])
        for group in groups
        for doc_id, _ in group
    ]
    assert_same_rows(
        exact_duplicate_groups(docs_df, "largest", ignore_ascii_case=True).drop(
            "digest"
        ),
        expected,
    )
    deduplicated_df = drop_exact_duplicates(docs_df, "largest", ignore_ascii_case=True)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [group[0] for group in groups]
    )


def test_digest_collision_does_not_merge_distinct_texts():
    # Simulate a hash collision by giving every text the same digest.
    fingerprints = [
        bytes(32) + fingerprint(text)[32:]
        for text in (b"one", b"two", b"one", b"three")
    ]
    columns = {
        "doc_id": [4, 3, 2, 1],
        "checksum": [0] * 4,
        "group_size": [1] * 4,
        "leaves": [[0], [0], [1], [1]],
    }
    merged = merge_sorted_runs(
        pa.table({"fingerprint": fingerprints, **columns}), "smallest"
    )
    assert_same_rows(
        merged.select(["doc_id", "group_size", "leaves"]),
        [(1, 1, [1]), (2, 2, [0, 1]), (3, 1, [0])],
    )


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicate_groups(corpus(spark, [])).isEmpty()
