"""URL allowlist and blocklist matching using equi-joins on hashes.

Each URL is expanded into all lookup expressions that a rule could match: a host suffix followed by a path prefix. A
semi join on the first four bytes of the SHA-256 digest cheaply discards nearly all expressions. The remaining
candidates are verified against the full digest, and the longest matching rule determines the verdict.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decoytrail.frames import aggregate
from decoytrail.operators.joins import skew_safe_join
from decoytrail.settings import get_max_narrow_rows
from decoytrail.storage.scratch import StagedTable, tidy

VERDICTS = ("allow", "block")
PREFIX_BYTES = 4

# Captures the host and path that follow the first "://" in a URL.
URL_PARTS = r"://([^/?#]*)([^?#]*)"

# Number of salt buckets per (host, path), so that a very frequent URL does not overload a single task.
SALTS = 4096


@tidy
def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
) -> DataFrame:
    """Assign each row of ``pages`` the verdict of the longest rule that matches its ``url``.

    A rule ``(host, path, verdict)`` matches that host and its subdomains when the URL path starts with the rule's path.
    Hosts are ASCII case-insensitive and include any port; paths are compared exactly. Ties in rule length go to
    ``block``, then to the longer host. A rule without a path matches every path, and one without a host or verdict is
    ignored. ``rules`` can be any size: hash prefixes are broadcast only if their row count is small enough.

    Returns the ID, ``host``, ``path``, ``rule`` and ``verdict``, one row per row of ``pages``, including duplicates.
    A URL that is null or has no ``://`` gets an empty host and path. If no rule matches, ``rule`` is null and the
    verdict is ``default``. URL expansion is bounded by the rules, so a very long URL costs no more than any other.
    Other columns are ignored regardless of their names, and empty input produces an empty result.
    """
    staged_rules = _listed(rules)
    if staged_rules["n_invalid"] or default not in VERDICTS:
        raise ValueError(
            f"a verdict must be one of {VERDICTS}, and a rule's path must be empty or start with a slash"
        )
    parsed_urls = pages.select(
        F.col(id_column).alias("id"),
        F.pmod(F.xxhash64(id_column), F.lit(SALTS)).alias("salt"),
        _lower_ascii(
            F.coalesce(F.regexp_extract("url", URL_PARTS, 1), F.lit(""))
        ).alias("host"),
        F.coalesce(F.regexp_extract("url", URL_PARTS, 2), F.lit("")).alias("path"),
    )
    join_keys = ["salt", "host", "path"]
    expressions = _with_digest(
        _build_lookup_expressions(
            parsed_urls.select(*join_keys).distinct(), staged_rules
        ),
        "expression",
    )

    hash_prefixes = staged_rules.rows.select("prefix")
    if staged_rules.count <= get_max_narrow_rows(pages.sparkSession):
        hash_prefixes = F.broadcast(hash_prefixes)
    candidates = skew_safe_join(
        expressions, hash_prefixes, ["prefix"], "left_semi"
    ).select(*join_keys, "digest")
    matches = skew_safe_join(
        candidates,
        staged_rules.rows.select("digest", "rule", "verdict", "n_labels"),
        ["digest"],
    )
    best_matches = aggregate(
        matches, join_keys, best="max(struct(length(rule), verdict, n_labels, rule))"
    )
    return parsed_urls.join(best_matches, join_keys, "left").select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "best.rule",
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _with_digest(df: DataFrame, text: str) -> DataFrame:
    hashed_df = df.withColumn("digest", F.unhex(F.sha2(text, 256)))
    return hashed_df.withColumn("prefix", F.substring("digest", 1, PREFIX_BYTES))


def _listed(rules: DataFrame) -> StagedTable:
    """Stage the hashed rules with the stats that bound URL expansion: max labels, max slashes, other path lengths."""
    normalized_rules = rules.filter("host != '' AND verdict IS NOT NULL").select(
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    distinct_rules = normalized_rules.distinct().selectExpr(
        "*", "host || path AS rule", "size(split(host, '[.]')) AS n_labels"
    )
    return StagedTable(
        _with_digest(distinct_rules, "rule"),
        n_invalid=f"count_if(verdict NOT IN {VERDICTS} OR left(path, 1) NOT IN ('', '/'))",
        most_labels="coalesce(max(n_labels), 1)",
        most_slashes="coalesce(max(IF(endswith(path, '/'), regexp_count(path, '/'), 0)), 0)",
        other_lengths="collect_set(IF(endswith(path, '/'), NULL, length(path)))",
    )


def _build_lookup_expressions(urls: DataFrame, staged_rules: StagedTable) -> DataFrame:
    host, path = F.col("host"), F.col("path")
    host_suffixes = f"transform(sequence(1, {staged_rules['most_labels']}), n -> substring_index(host, '.', -n))"
    dir_lengths = f"transform(sequence(0, {staged_rules['most_slashes']}), n -> length(substring_index(path, '/', n)) + 1)"
    prefix_lengths = F.array_union(
        F.expr(dir_lengths),
        F.lit(sorted(staged_rules["other_lengths"])).cast("array<int>"),
    )
    path_prefixes = F.transform(
        F.filter(prefix_lengths, lambda n: n <= F.length(path)),
        lambda n: F.left(path, n),
    )
    return (
        urls.filter(host != "")
        .withColumn("suffix", F.explode(F.array_distinct(F.expr(host_suffixes))))
        .withColumn("start", F.explode(path_prefixes))
        .select(*urls.columns, F.concat("suffix", "start").alias("expression"))
    )
