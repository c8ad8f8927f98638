"""Test the named corpus queries on sample tables with added edge cases, and the pipeline on a synthetic corpus."""

import random
import zlib
from collections import Counter
from itertools import cycle
from pathlib import Path
from statistics import fmean

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from decoytrail import settings
from decoytrail.frames import create_local_df, run_concurrently
from decoytrail.llm import queries, queries_sql
from tests.llm.corpora import (
    INSULTS,
    corpus,
    replace_random_words,
    compute_expected_clusters,
    encode_reference,
    generate_text,
)
from tests.support import assert_same_rows, collect_sorted_rows

# Synthetic rows appended to the sample tables.
EDGE_CASE_ROWS = {
    "documents": """(VALUES (-1, NULL, NULL, NULL), (-2, '', 'en', 'empty'), (-3, ' 12 ', NULL, NULL),
                            (-4, repeat('the very long text ', 9000), 'en', NULL)) odd(doc_id, text, lang, source)""",
    "labels": "(VALUES (-1, 0), (-2, NULL), (-9, 1)) odd(doc_id, toxic)",
    "pages": "(VALUES (-1, NULL), (-2, 'example.com/en/'), (-3, 'x://A.NET/es/?a#b')) odd(page_id, url)",
    "embeddings": """(VALUES (-50, NULL), (-100, ['nan'::FLOAT]), (-1, [1, NULL]::FLOAT[]),
                             (-2, [1e7::FLOAT FOR n IN range(64)])) odd(vec_id, embedding)""",
}


@pytest.fixture(scope="module")
def data_dir(sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    for table_name, edge_case_sql in EDGE_CASE_ROWS.items():
        query = f"FROM '{sample_dir}/{table_name}.parquet' UNION ALL BY NAME SELECT *, 'extra' AS score FROM {edge_case_sql}"
        duckdb.sql(f"COPY ({query}) TO '{output_dir}/{table_name}.parquet'")
    return str(output_dir)


@pytest.fixture(scope="module")
def database(data_dir):
    connection = duckdb.connect()
    for table_name in ("documents", "labels", "pages", "embeddings"):
        connection.sql(
            f"CREATE VIEW {table_name} AS FROM read_parquet('{data_dir}/{table_name}.parquet')"
        )
    return connection


@pytest.fixture(scope="module")
def texts(database):
    return dict(
        database.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    )


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


@pytest.mark.parametrize(
    "name", ["url_verdicts", "exact_duplicates", "nearest_vectors"]
)
def test_query_matches_reference_sql(spark, data_dir, database, name):
    result_df = getattr(queries, name)(spark, data_dir)
    expected = database.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


def test_language_id_is_accurate_on_held_out_documents(
    spark, data_dir, vocabulary_dir, database
):
    languages = dict(database.sql("SELECT doc_id, lang FROM documents").fetchall())
    rows = queries.language_id(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in languages
    }
    assert (
        fmean(row.lang_pred == languages[row.doc_id] for row in rows if row.held_out)
        >= 0.95
    )


def test_token_files_store_token_ids_in_order(spark, data_dir, tokenizer, texts):
    expected, offset = [], 0
    for doc_id, text in texts.items():
        token_ids = encode_reference(tokenizer, text, end_id=2)
        expected.append((doc_id, offset, len(token_ids), checksum(token_ids)))
        offset += len(token_ids)
    assert_same_rows(queries.token_files(spark, data_dir), expected)


def test_packed_piece_checksums_match_token_ids(spark, data_dir, tokenizer, texts):
    tokens_by_doc = {
        doc_id: encode_reference(tokenizer, text, end_id=0)
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    n_tokens = sum(map(len, tokens_by_doc.values()))
    assert all(
        row.ids_crc32 == checksum(tokens_by_doc[row.doc_id][row.start :][: row.length])
        for row in pieces
    )
    assert sum(row.length for row in pieces) == n_tokens
    assert {row.sequence_id for row in pieces} == set(range(-(-n_tokens // 1024)))


def test_toxicity_scores_have_no_false_positives(spark, data_dir, database, texts):
    labels = dict(database.sql("SELECT doc_id, toxic FROM labels").fetchall())
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in texts
    }
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    assert {
        labels[row.doc_id] for row in rows if row.predicted and row.doc_id in labels
    } == {1}


def test_toxicity_scores_have_high_held_out_recall_on_largest_sample(spark, sample_dir):
    largest_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    labelled_scores_df = queries.toxicity_scores(spark, largest_sample_dir).join(
        queries.read_table(spark, largest_sample_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        labelled_scores_df.filter("held_out")
        .groupBy("toxic")
        .avg("predicted")
        .collect()
    )
    assert positive_rates[1] >= 0.9 and positive_rates[0] <= 0.01


def test_near_duplicates_match_brute_force(spark, data_dir, texts):
    assert_same_rows(
        queries.near_duplicates(spark, data_dir), compute_expected_clusters(texts)
    )


def compute_redistributed_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([3, 1, 2]),
        )
    )
    capped = {}
    while True:
        rate = (1.5 * source_sizes.total() - sum(capped.values())) / sum(
            weights[source] for source in source_sizes.keys() - capped
        )
        targets = {source: weight * rate for source, weight in weights.items()} | capped
        if not (
            newly_capped := {
                source: 2 * size
                for source, size in source_sizes.items()
                if targets[source] > 2 * size
            }
        ):
            return targets
        capped |= newly_capped


def test_source_mix_approximates_each_target(spark, data_dir, texts):
    rows = queries.source_mix(spark, data_dir).collect()
    source_sizes = Counter()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len((texts[doc_id] or "").encode().split()) for doc_id in texts
    }
    for row in rows:
        source_sizes[row.source] += row.size
    targets = {row.source: row.target for row in rows}
    assert targets == pytest.approx(compute_redistributed_targets(source_sizes))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def run_pipeline(spark, input_dir, rows, labels):
    corpus(spark, rows, "source STRING").write.parquet(
        str(input_dir / "documents.parquet")
    )
    create_local_df(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        str(input_dir / "labels.parquet")
    )
    return corpus_pipeline.run(spark, str(input_dir))


def test_pipeline_filters_toxic_documents_deduplicates_and_packs(
    spark, tokenizer, tmp_path
):
    rng = random.Random(1)
    clean = {n: generate_text(rng, 120) for n in range(100, 200)} | {
        200: generate_text(rng, 20_000),
        None: "without an id",
    }
    toxic = {
        n: replace_random_words(rng, generate_text(rng, 120), INSULTS)
        for n in range(300, 340)
    }
    duplicates = {
        1: clean[100].upper(),
        400: replace_random_words(rng, clean[101], ["changed"]),
        401: None,
        402: "",
    }
    rows = [
        (doc_id, text, None)
        for doc_id, text in [*(clean | toxic | duplicates).items(), (102, clean[102])]
    ]
    labels = [(n, 0) for n in range(100, 180)] + [(n, 1) for n in range(300, 330)]

    token_counts = Counter()
    for doc_id, length in (
        run_pipeline(spark, tmp_path, rows, labels).select("doc_id", "length").collect()
    ):
        token_counts[doc_id] += length
    assert token_counts.keys() == clean.keys()
    assert {
        token_counts[doc_id] / len(encode_reference(tokenizer, text))
        for doc_id, text in clean.items()
    } == {1, 2}


def test_individual_stages_with_multiple_sources_and_too_many_keys_to_broadcast(
    spark, configure, tokenizer, tmp_path
):
    configure({settings.TASK_ROWS_KEY: 20})
    rng, sources = random.Random(2), ["a", "b", None]
    clean = [(n, generate_text(rng, 100), sources[n % 3]) for n in range(100, 220)]
    toxic = [
        (n, replace_random_words(rng, generate_text(rng, 100), INSULTS), "a")
        for n in range(300, 330)
    ]
    duplicates = [
        (doc_id - 100, text.upper(), "b") for doc_id, text, _ in clean[:30]
    ] + clean[:2]
    near_duplicates = [
        (doc_id + 300, f"{text} more", "b") for doc_id, text, _ in clean[20:50]
    ]
    labels = [(row[0], int(row in toxic)) for row in clean + toxic[:20]]
    create_local_df(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    def run_stage(stage, rows, columns=("doc_id", "text", "source")):
        return collect_sorted_rows(
            stage(spark, corpus(spark, rows, "source STRING"), str(tmp_path)).select(
                *columns
            )
        )

    *filtered, mixed, packed = run_concurrently(
        spark,
        lambda: run_stage(corpus_pipeline.without_toxic, clean + toxic),
        lambda: run_stage(corpus_pipeline.without_copies, clean + duplicates),
        lambda: run_stage(corpus_pipeline.without_near_copies, clean + near_duplicates),
        lambda: run_stage(corpus_pipeline.mixed, clean),
        lambda: run_stage(
            corpus_pipeline.packed,
            [(1, "one id", None), (1, "two texts", None)],
            ["ids_crc32"],
        ),
    )
    assert filtered == [clean] * 3
    # The budget is 180 documents. The first source is capped at 80, so the other two split the remainder 1:2.
    assert set(mixed) <= set(clean) and Counter(row[2] for row in mixed) == {
        "a": 80,
        "b": 33,
        None: 67,
    }
    assert packed == sorted(
        (checksum(encode_reference(tokenizer, text, end_id=0)),)
        for text in ("one id", "two texts")
    )


def test_pipeline_handles_empty_tables(spark, vocabulary_dir, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []).isEmpty()
