"""Synthetic corpora and brute-force reference implementations of the corpus operators."""

import math
import random
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from decoytrail.frames import create_local_df
from tests import brute_force

END_ID = 2

SYLLABLES = {
    "en": ["the", "ing", "er", "wh", "ly", "sh", "ou", "ed"],
    "de": ["sch", "ung", "ü", "ein", "keit", "ß", "ver", "ge"],
    "ru": ["по", "ни", "ст", "ов", "ра", "ть"],
}

# Column names that the operators use internally.
COLLIDING_COLUMNS = """row row_key label level node content tile leaf place digest fingerprint size target epoch shard name
              weight score held_out ids position lap checksum host path salt id outcome variant rank
              _key _slice""".split()

# Invented words that mark a text as toxic.
INSULTS = ["blorf", "snargle", "grutwit", "dunz"]


def generate_text(rng: random.Random, n_words: int, language: str = "en") -> str:
    """Generate ``n_words`` words of one to four random syllables each."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(
    rng: random.Random, text: str, replacements: Sequence[str]
) -> str:
    """Replace one randomly chosen word of the text with each of ``replacements``."""
    words = text.split()
    for index, word in zip(
        rng.sample(range(len(words)), len(replacements)), replacements, strict=True
    ):
        words[index] = word
    return " ".join(words)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, plus one with a dot in its name."""
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in [*COLLIDING_COLUMNS, "a.b"]
            if name not in df.columns
        ),
    )


def corpus(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text, ...)`` rows and add the colliding columns."""
    return with_colliding_columns(
        create_local_df(
            spark, rows, f"doc_id BIGINT, text STRING, {extra_schema}".rstrip(", ")
        )
    )


def encode_reference(
    tokenizer: Tokenizer, text: str | None, end_id: int = END_ID
) -> list[int]:
    """Encode a document directly with the ``tokenizers`` library and append ``end_id``."""
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    """Decode token ids packed as unsigned little-endian 32-bit integers."""
    return np.frombuffer(packed_ids, "<u4").tolist()


def weighted_shingles(text: str | None) -> dict[tuple, float]:
    """Map each five-word shingle of the text to its weight, ``1 + log(count)``."""
    words = (text or "").lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def compute_probability_jaccard(x: dict[tuple, float], y: dict[tuple, float]) -> float:
    """Compute the probability Jaccard similarity directly from its definition."""
    weight_pairs = Counter((x.get(j, 0), y.get(j, 0)) for j in x | y)
    return sum(
        n / sum(m * max(a / p, b / q) for (a, b), m in weight_pairs.items())
        for (p, q), n in weight_pairs.items()
        if p * q
    )


def compute_expected_clusters(texts: dict[int, str | None]) -> list[tuple]:
    """Assign each text to its near-duplicate cluster by comparing all pairs."""
    shingles = {doc_id: weighted_shingles(text) for doc_id, text in texts.items()}
    candidate_pairs = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if not shingles[a].keys().isdisjoint(shingles[b])
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if compute_probability_jaccard(shingles[a], shingles[b]) >= 0.8 - 1e-9
    ]
    return [
        (n, min(cluster), len(cluster), n == min(cluster))
        for n, cluster in brute_force.weak_components(shingles, edges).items()
    ]
