"""Build packed training sequences from raw documents: filter toxic texts, deduplicate, mix sources and pack.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains ``documents.parquet`` and ``labels.parquet``. Each stage takes the session, the previous stage's
output and that directory. Every stage except the last preserves the document schema.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decoytrail.llm.exact_dedup import drop_exact_duplicates
from decoytrail.llm.mixing import assign_cyclic_weights, mix_sources
from decoytrail.llm.near_dedup import drop_near_duplicates
from decoytrail.llm.packing import pack_documents
from decoytrail.llm.queries import MIX, MIX_WEIGHTS, TOKENIZER_FILE, read_table
from decoytrail.llm.tokens import Tokenization, vocabulary_path
from decoytrail.llm.toxicity import drop_toxic, score_toxicity
from decoytrail.settings import session_setting
from decoytrail.storage.scratch import StagedTable, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Cap the batch size: executors retain their peak batch memory, in both the JVM and Python, through all later stages.
ARROW_BATCH_BYTES = 8 << 20


def in_small_batches(apply_stage: Stage) -> Stage:
    """Decorate a stage to limit the Arrow batches it sends to Python to ``ARROW_BATCH_BYTES`` plus one text."""

    @wraps(apply_stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        with session_setting(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES
        ):
            return apply_stage(spark, docs, sf_dir)

    return wrapper


@in_small_batches
def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled ones. A label alone never drops a row.

    Texts are scored without truncation. Null and empty texts are treated like any text with no toxic words, and
    duplicate rows are kept or dropped together. Extra columns pass through regardless of name, and empty input gives
    empty output.
    """
    return drop_toxic(
        docs, score_toxicity(docs, read_table(spark, sf_dir, "labels")).scores
    )


@in_small_batches
def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping the largest id. A null text is treated as empty.

    Texts are compared without truncation. Duplicate rows collapse to one, and a null id is kept only if its group has
    no other id. Extra columns pass through regardless of name, and empty input gives empty output.
    """
    return drop_exact_duplicates(docs, keep="largest", ignore_ascii_case=True)


@in_small_batches
def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Null texts and texts without words form one cluster.

    Texts are compared without truncation. Duplicate rows collapse to one, and a null id is kept only if its cluster has
    no other id. Extra columns pass through regardless of name, and empty input gives empty output.
    """
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Texts without words are dropped.

    Texts are never truncated. A null source is treated as its own source, and duplicate rows count as one document.
    Extra columns pass through regardless of name, and empty input gives empty output.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, MIX_WEIGHTS), MIX)


@in_small_batches
def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 1,024-token sequences. Return segments with token ids and a checksum.

    A null or empty text yields only the end token, and a long text spans multiple sequences. Ties in the curve ordering
    are broken by id. Extra columns are ignored regardless of name, and empty input gives empty output.
    """
    tokenization = Tokenization.from_file(vocabulary_path(TOKENIZER_FILE), end_id=0)
    return pack_documents(docs, tokenization).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_tables = []
    for _, apply_stage in STAGES:
        with scratch_scope() as scope:
            result = StagedTable(apply_stage(spark, docs, sf_dir))
            scope.keep(result)
            scope.extend(previous_tables)
        docs, previous_tables = result.rows, [result]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder for the pieces")
    arguments = parser.parse_args()
    run(SparkSession.builder.getOrCreate(), arguments.data_dir).write.parquet(
        arguments.output
    )
