"""Resolve "not modified" revisit records to the content of the responses they refer to.

When a server returns 304, a crawler stores a revisit record without a payload. Its content is that of the latest
earlier full response for the same URL, provided that the validators of the two records match (RFC 9111, sections 3.2
and 4.3.4).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decoytrail.llm.warc import HEADERS_TYPE
from decoytrail.operators.joins import skew_safe_join
from decoytrail.operators.ordering import OrderedGroups
from decoytrail.storage.scratch import stage, tidy

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Headers that a 304 response must not update: hop-by-hop headers and those that describe the stored payload.
PROTECTED_HEADERS = [
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
]

# Patterns for parsing a URL (scheme, host with port, path, query) and for matching tracking query parameters.
URL_PARTS_PATTERN = (
    r"^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]+)([^?#]*)\??([^#]*)"
)
TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|gclid|fbclid)(=|$)"


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if the input is not an absolute URL.

    The scheme and host are lowercased. Angle brackets, credentials, default ports, the fragment and tracking parameters
    are removed, an empty path becomes ``/``, and the remaining parameters are sorted.
    """
    scheme, host, path, query = (
        F.regexp_extract(F.btrim(url, F.lit("<> ")), URL_PARTS_PATTERN, n)
        for n in (1, 2, 3, 4)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, F.lit("://"), host)),
        r"^(http:.*):80$|^(https:.*):443$",
        "$1$2",
    )
    parameters = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    base_url = F.concat(origin, F.coalesce(F.nullif(path, F.lit("")), F.lit("/")))
    sorted_query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(scheme != "", F.concat_ws("?", base_url, sorted_query))


@tidy
def resolve_revisits(records: DataFrame) -> DataFrame:
    """Match each revisit in ``records`` (the output of ``warc.parse_records``) to its latest earlier full response.

    A full response has status 200 and is neither truncated nor segmented. It must be strictly earlier than the
    revisit; timestamp ties go to the largest record id. The as-of join is a running maximum over range-partitioned
    narrow rows, so a URL may have any number of captures and payloads are shuffled only once.

    Returns one row per revisit with its ``record_id``, ``url``, ``canonical_url`` and ``date``; the ``response_id``
    and ``response_date`` of the matched response; and an ``outcome``, which is one of:

    * ``resolved``: ``validator`` is the strongest matching validator, ``payload`` is the complete response payload
      (even if empty or very large), and ``headers`` are the response headers updated with the revisit's allowed
      headers. These three columns are null for all other outcomes.
    * ``validator_mismatch``: the content changed between the two captures. There is no fallback to older responses.
    * ``no_validator``: the two records have no validator type in common.
    * ``no_earlier_response``: no response was matched, including when the revisit has no valid URL or date.
    * ``other_profile``: the revisit does not have the server-not-modified profile.

    Duplicate revisits each produce a row, while duplicate responses have no effect. The result is empty if there are
    no revisits.
    """
    is_full_response = (
        "type = 'response' AND status = 200 AND truncated IS NULL AND segment IS NULL"
    )
    captures = stage(
        records.filter(f"type = 'revisit' OR {is_full_response}").select(
            F.monotonically_increasing_id().alias("row"),
            F.expr("type = 'response' AS is_response"),
            canonical_url(F.col("url")).alias("canonical_url"),
            F.coalesce("headers", F.array().cast(HEADERS_TYPE)).alias("headers"),
            F.xxhash64("headers", "payload").alias("checksum"),
            *["record_id", "url", "date", "profile", "payload_digest", "payload"],
        )
    )
    responses = captures.filter("is_response").selectExpr(
        "row AS response_row",
        "struct(record_id, date, headers, payload_digest, payload) AS response",
    )
    revisits = (
        captures.filter("NOT is_response")
        .drop("payload")
        .join(_match_latest_responses(captures), "row", "left")
    )
    # Unmatched revisits use their own row id as the join key: it matches nothing and avoids skew on null keys.
    revisits = revisits.withColumn("response_row", F.coalesce("response_row", "row"))
    classified = _with_outcome(
        skew_safe_join(revisits, responses, ["response_row"], "left")
    )

    is_resolved = F.col("outcome") == "resolved"
    return classified.select(
        "record_id",
        "url",
        "canonical_url",
        "date",
        F.col("response.record_id").alias("response_id"),
        F.col("response.date").alias("response_date"),
        "outcome",
        F.when(is_resolved, F.col("validator")).alias("validator"),
        F.when(
            is_resolved, _merge_headers(F.col("response.headers"), F.col("headers"))
        ).alias("headers"),
        F.when(is_resolved, F.col("response.payload")).alias("payload"),
    )


def _match_latest_responses(captures: DataFrame) -> DataFrame:
    """Map each revisit's ``row`` to the latest earlier ``response_row``. Revisits sort first on timestamp ties."""
    order_cols = ["date", "is_response", "record_id", "checksum", "row"]
    valid_captures = captures.filter(
        "canonical_url IS NOT NULL AND date IS NOT NULL"
    ).select("canonical_url", *order_cols)
    history = OrderedGroups.of(valid_captures, ["canonical_url"], order_cols)
    history = history.with_max_before(
        "latest", f"IF(is_response, struct({', '.join(order_cols)}), NULL)"
    )
    return history.rows.filter("NOT is_response").selectExpr(
        "row", "latest.row AS response_row"
    )


def _values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: F.lower(header["name"]) == name)["value"]


def _with_outcome(pairs: DataFrame) -> DataFrame:
    """Add the ``outcome`` and ``validator`` columns by comparing each revisit with its response.

    ETag takes precedence over Last-Modified. Payload digests must also match if they use the same algorithm.
    """
    etag, stored_etag, last_modified, stored_last_modified = (
        F.get(_values(F.col(headers_col), name), 0)
        for name in ("etag", "last-modified")
        for headers_col in ("headers", "response.headers")
    )
    digest = F.lower("payload_digest")
    stored_digest = F.lower("response.payload_digest")
    same_algorithm = F.substring_index(digest, ":", 1) == F.substring_index(
        stored_digest, ":", 1
    )
    compared = pairs.withColumns(
        {
            # A weak ETag also matches its stored strong equivalent, but a strong ETag requires an exact match.
            "same_tag": (etag == stored_etag)
            | (etag == F.concat(F.lit("W/"), stored_etag)),
            "same_date": last_modified == stored_last_modified,
            "same_digest": F.when(same_algorithm, digest == stored_digest),
        }
    )
    return compared.selectExpr(
        "*",
        f"""CASE WHEN profile IS NULL OR NOT contains(profile, '{NOT_MODIFIED_PROFILE}') THEN 'other_profile'
                 WHEN response IS NULL THEN 'no_earlier_response'
                 WHEN NOT same_digest OR NOT coalesce(same_tag, same_date) THEN 'validator_mismatch'
                 WHEN coalesce(same_digest, same_tag, same_date) THEN 'resolved'
                 ELSE 'no_validator' END AS outcome""",
        "CASE WHEN same_digest THEN 'payload_digest' WHEN same_tag THEN 'etag' ELSE 'last_modified' END AS validator",
    )


def _merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Merge the allowed new headers into the stored ones, replacing all stored headers with the same name."""
    connection_options = F.split(
        F.lower(F.array_join(_values(new_headers, "connection"), ",")), r"\s*,\s*"
    )
    excluded_names = F.concat(F.lit(PROTECTED_HEADERS), connection_options)
    allowed_headers = F.filter(
        new_headers,
        lambda header: ~F.array_contains(excluded_names, F.lower(header["name"])),
    )

    def drop_replaced(acc: Column, header: Column) -> Column:
        return F.filter(
            acc, lambda existing: F.lower(existing["name"]) != F.lower(header["name"])
        )

    return F.concat(
        F.aggregate(allowed_headers, stored_headers, drop_replaced), allowed_headers
    )
