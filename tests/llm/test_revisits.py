"""Test WARC parsing and revisit resolution on synthetic archives, some of them deliberately corrupted."""

import gzip
import random

from pyspark.sql import functions as F

from decoytrail.frames import create_local_df
from decoytrail.llm.revisits import canonical_url, resolve_revisits
from decoytrail.llm.warc import parse_records, read_records
from tests.llm.corpora import with_colliding_columns
from tests.support import assert_same_rows, make_timestamp

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/server-not-modified"
ETAG_HEADER = 'ETag: "v1"'
LAST_MODIFIED_HEADER = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"


def make_warc_record(
    kind, record_id, url, hour, status, headers, payload=b"", **fields
):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "", ""]).encode() + payload
    )
    date = None if hour is None else make_timestamp(hour).strftime("%Y-%m-%dT%H:%M:%SZ")
    warc_fields = {
        "Type": kind,
        "Record-ID": record_id,
        "Target-URI": url,
        "Date": date,
        **fields,
    }
    header_lines = [
        f"WARC-{name.replace('_', '-')}: {value}"
        for name, value in warc_fields.items()
        if value is not None
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *header_lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def response(
    record_id, url, hour, headers=(ETAG_HEADER,), payload=b"body", status=200, **fields
):
    return make_warc_record(
        "response", record_id, url, hour, status, headers, payload, **fields
    )


def revisit(
    record_id, url, hour, headers=(ETAG_HEADER,), profile=REVISIT_PROFILE, **fields
):
    return make_warc_record(
        "revisit", record_id, url, hour, 304, headers, profile=profile, **fields
    )


def resolved(spark, records):
    return resolve_revisits(
        with_colliding_columns(
            parse_records(create_local_df(spark, zip(records), "content BINARY"))
        )
    )


def test_reads_plain_and_gzipped_files_up_to_first_corrupt_record(spark, tmp_path):
    payload = b"\xff\x00\r\n\r\nWARC/1.1\r\n"
    first = response("a", "http://a.test/é", 1, ["X: folded\r\n  line"], payload)
    second = revisit("b", None, None, [])
    (tmp_path / "plain.warc").write_bytes(first + second + first[:-12])
    (tmp_path / "members.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second) + b"junk"
    )
    (tmp_path / "other.txt").write_text("no archive")
    records_df = read_records(spark, str(tmp_path))
    valid_rows = [
        (
            "a",
            "http://a.test/é",
            make_timestamp(1),
            200,
            [{"name": "X", "value": "folded line"}],
            payload,
        ),
        ("b", None, None, 304, [], b""),
    ]
    columns = ["record_id", "url", "date", "status", "headers", "payload"]
    assert_same_rows(
        records_df.filter("error IS NULL").select(*columns), valid_rows * 2
    )
    assert records_df.filter("error IS NOT NULL").count() == 3


def test_canonicalizes_urls(spark):
    cases = {
        "<HTTP://user@A.Test:80?b=2&utm_source=x&a=1#top>": "http://a.test/?a=1&b=2",
        "https://a.test:443/Path/?": "https://a.test/Path/",
        "https://a.test:80/x#?y": "https://a.test:80/x",
        **dict.fromkeys(["a.test/x", "http://", "", None]),
    }
    urls_df = create_local_df(spark, zip(cases), "url STRING")
    assert_same_rows(urls_df.select("url", canonical_url(F.col("url"))), cases.items())


def test_validator_matching_and_edge_case_records(spark):
    weak_etag = 'etag: W/"v1"'
    other_etag = 'ETag: "v2"'
    # Each case is (response overrides, revisit overrides, expected outcome, expected validator).
    cases = [
        ({}, {}, "resolved", "etag"),
        ({}, {"headers": [weak_etag]}, "resolved", "etag"),
        ({"headers": [weak_etag]}, {}, "validator_mismatch", None),
        (
            {"headers": [ETAG_HEADER, LAST_MODIFIED_HEADER]},
            {"headers": [other_etag, LAST_MODIFIED_HEADER]},
            "validator_mismatch",
            None,
        ),
        (
            {"headers": [LAST_MODIFIED_HEADER]},
            {"headers": [ETAG_HEADER, LAST_MODIFIED_HEADER]},
            "resolved",
            "last_modified",
        ),
        ({}, {"headers": [LAST_MODIFIED_HEADER]}, "no_validator", None),
        (
            {"payload_digest": "sha1:A"},
            {"payload_digest": "sha1:B"},
            "validator_mismatch",
            None,
        ),
        ({"payload_digest": "sha1:A"}, {"payload_digest": "md5:B"}, "resolved", "etag"),
        (
            {"payload_digest": "sha1:A"},
            {"payload_digest": "sha1:A", "headers": []},
            "resolved",
            "payload_digest",
        ),
        ({"payload": b""}, {}, "resolved", "etag"),
        ({"payload": bytes(range(256)) * 12_000}, {}, "resolved", "etag"),
        ({}, {"profile": None}, "other_profile", None),
        *(
            ({name: 1}, {}, "no_earlier_response", None)
            for name in ("truncated", "segment_number")
        ),
        *(
            (overrides, {}, "no_earlier_response", None)
            for overrides in ({"status": 404}, {"hour": 2}, {"hour": None})
        ),
        *(
            ({"url": None}, overrides, "no_earlier_response", None)
            for overrides in ({"url": None}, {"hour": None})
        ),
    ]
    records, expected = [None, b""], []
    for n, (response_overrides, revisit_overrides, outcome, validator) in enumerate(
        cases
    ):
        records.append(
            response(
                f"r{n}",
                **{"url": f"http://a.test/{n}", "hour": 1, **response_overrides},
            )
        )
        records.append(
            revisit(
                f"v{n}",
                **{"url": f"HTTP://A.test:80/{n}#x", "hour": 2, **revisit_overrides},
            )
        )
        expected.append(
            (
                f"v{n}",
                outcome,
                validator,
                response_overrides.get("payload", b"body") if validator else None,
            )
        )
    assert_same_rows(
        resolved(spark, records * 2).select(
            "record_id", "outcome", "validator", "payload"
        ),
        expected * 2,
    )


def test_updates_only_permitted_headers(spark):
    response_headers = [
        "Content-Length: 4",
        "Content-Encoding: gzip",
        "Link: a",
        "Link: b",
        "Server: old",
        ETAG_HEADER,
    ]
    revisit_headers = [
        "content-length: 0",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "LINK: c",
        "Link: d",
        ETAG_HEADER,
        "Age: 5",
    ]
    records = [
        response("r", "http://a.test", 1, response_headers),
        revisit("v", "http://a.test/", 2, revisit_headers),
    ]
    [row] = resolved(spark, records).collect()
    expected = [
        "Content-Length: 4",
        "Content-Encoding: gzip",
        "Server: old",
        "LINK: c",
        "Link: d",
        ETAG_HEADER,
        "Age: 5",
    ]
    assert [f"{name}: {value}" for name, value in row.headers] == expected


def test_finds_latest_prior_response_across_partitions_of_skewed_url(
    spark, as_if_large
):
    rng = random.Random(1)
    captures = [
        (f"{n:03}", f"http://a.test/{max(rng.randrange(-9, 4), 0)}", rng.randrange(40))
        for n in range(300)
    ]
    responses, revisits = captures[:30], captures[30:]
    records = [response(*capture, payload=capture[0].encode()) for capture in responses]
    expected = []
    for record_id, url, hour in revisits:
        _, latest_id = max(
            ((h, n) for n, u, h in responses if u == url and h < hour),
            default=(None, None),
        )
        expected.append((record_id, latest_id, latest_id and latest_id.encode()))
    result_df = resolved(
        spark, [*records, *(revisit(*capture) for capture in revisits)]
    )
    assert_same_rows(result_df.select("record_id", "response_id", "payload"), expected)


def test_empty_input_returns_no_rows(spark):
    assert resolved(spark, []).isEmpty()
