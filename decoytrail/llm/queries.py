"""Named queries for the corpus operators. Each takes a Spark session and a directory of Parquet tables.

The queries read ``documents (doc_id, text, lang, source)``, ``labels (doc_id, toxic)``, ``pages (page_id, url)`` and
``embeddings (vec_id, embedding, label)``, plus vocabulary files from the directory specified by ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from decoytrail.frames import aggregate, create_local_df
from decoytrail.llm.embedding_dedup import EmbeddingSettings, embedding_duplicates
from decoytrail.llm.exact_dedup import exact_duplicate_groups
from decoytrail.llm.language import fit_languages
from decoytrail.llm.mixing import MixSettings, assign_cyclic_weights, plan_mix
from decoytrail.llm.near_dedup import near_duplicate_classes
from decoytrail.llm.packing import pack_documents
from decoytrail.llm.segmentation import Vocabulary
from decoytrail.llm.threshold_search import quantize_vector, top_inner_products
from decoytrail.llm.token_alignment import align_tokens, with_agreement
from decoytrail.llm.token_files import read_token_files, write_token_files
from decoytrail.llm.tokens import Tokenization, vocabulary_path
from decoytrail.llm.toxicity import score_toxicity
from decoytrail.llm.url_filter import judge_urls
from decoytrail.storage.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"

MIX_WEIGHTS = [3.0, 1.0, 2.0]
MIX = MixSettings(budget=1.5, max_epochs=2.0)

# URL filter rules as (verdict, host, path).
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(1, n_folds=3)
    model = fit_languages(
        docs.filter(~is_held_out), Vocabulary.from_ranks(vocabulary_path(PIECES_FILE))
    )
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.identify("text").alias("best")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "best.lang AS lang_pred", "best.score"
    )


def token_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write documents as Arrow files of token ids, then read back each document's offset, token count and checksum."""
    output_dir = output or new_scratch_path(spark, "tokens")
    tokenization = Tokenization.from_file(vocabulary_path(TOKENIZER_FILE), end_id=2)
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, tokenization
    )
    stored_tokens = read_token_files(spark, output_dir)
    return stored_tokens.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the URL rules to allow or block each page. Pages that match no rule are allowed."""
    rules = create_local_df(
        spark, URL_RULES, "verdict STRING, host STRING, path STRING"
    )
    return judge_urls(read_table(spark, data_dir, "pages"), rules)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the toxicity probability of every document, holding out one fifth of the labels from training."""
    is_held_out = _in_fold(0, n_folds=5)
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), train_labels
    ).scores
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class, using five-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest ``doc_id`` with the same text, ignoring ASCII case."""
    groups = exact_duplicate_groups(
        read_table(spark, data_dir, "documents"), keep="largest", ignore_ascii_case=True
    )
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    tokenization = Tokenization.from_file(vocabulary_path(TOKENIZER_FILE), end_id=0)
    return pack_documents(
        read_table(spark, data_dir, "documents"), tokenization
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document across the shards of a weighted source mix."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, MIX_WEIGHTS), MIX)
    sampled = aggregate(
        plan.draws,
        ["row_key"],
        words="sum(size)",
        shards="sort_array(collect_list(shard))",
    )
    return plan.documents.join(sampled, "row_key", "left").selectExpr(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(words, 0) AS taken",
        "source",
        "concat_ws(',', CAST(shards AS ARRAY<STRING>)) AS shards",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors of every 50th embedding by inner product, with components quantized in steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector("embedding", 256).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how common those links are in the corpus."""
    count_columns = ["n_a", "n_b", "n_groups", "n_links"]
    vocabulary_paths = map(vocabulary_path, (TOKENIZER_FILE, SENTENCEPIECE_FILE))
    aligned = align_tokens(
        read_table(spark, data_dir, "documents"),
        *vocabulary_paths,
        outputs=[*count_columns, "groups", "id_pairs"],
    )
    hashed = aligned.withColumn(
        "groups_sha256", F.expr("IF(n_groups > 0, sha2(groups, 256), '')")
    ).drop("groups")
    return with_agreement(hashed).select(
        "doc_id", *count_columns, "n_best", "count_sum", "groups_sha256"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links within its label at a cosine threshold of 0.98, and its group's retained vector."""
    return embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), EmbeddingSettings(threshold=0.98)
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
