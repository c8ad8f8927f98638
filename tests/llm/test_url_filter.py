"""Test URL rule matching against brute-force string comparison."""

import random
from itertools import product

import pytest

from decoytrail.frames import create_local_df
from decoytrail.llm import url_filter
from decoytrail.llm.queries import URL_RULES
from decoytrail.llm.url_filter import judge_urls
from tests.llm.corpora import with_colliding_columns
from tests.support import assert_same_rows


def apply_url_rules(spark, pages, rules, **options):
    pages = with_colliding_columns(
        create_local_df(spark, pages, "page_id BIGINT, url STRING")
    )
    return judge_urls(
        pages,
        create_local_df(spark, rules, "verdict STRING, host STRING, path STRING"),
        **options,
    )


def test_example_urls_get_expected_verdicts(spark):
    long_host = "a." * 20_000 + "net"
    long_path = "/es" * 50_000
    cases = {
        "https://WWW.Example.com/en/1?x#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "block"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "block"),
        "x://É.net/fr/\n://y": ("É.net", "/fr/\n://y", "net/fr/", "block"),
        f"http://{long_host}{long_path}": (long_host, long_path, "net/es/", "block"),
        "file:///es/": ("", "/es/", None, "block"),
        **dict.fromkeys(["example.com/en/", "", None], ("", "", None, "block")),
    }
    pages = [*enumerate(cases), *enumerate(cases), *((None, url) for url in cases)]
    assert_same_rows(
        apply_url_rules(spark, pages, URL_RULES, default="block"),
        [(page_id, *cases[url]) for page_id, url in pages],
    )


def test_many_rules_with_colliding_prefixes_match_brute_force(
    spark, as_if_large, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(url_filter, "PREFIX_BYTES", 1)
    rng = random.Random(1)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3, 4)
        for labels in product(["a", "b", "ab"], repeat=n)
    ]
    paths = [
        "",
        *("/" + "".join(chars) for n in range(5) for chars in product("a/b", repeat=n)),
    ]
    rules = [
        (rng.choice(["allow", "block"]), rng.choice(hosts[:39]), rng.choice(paths[:30]))
        for _ in range(200)
    ]
    url_parts = [(rng.choice(hosts), rng.choice(paths)) for _ in range(600)] + [
        ("a.b", "/a/")
    ] * 300

    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[1]}")]
        matches = [
            (len(h + p), v, len(h), h + p)
            for v, h, p in host_rules
            if path.startswith(p)
        ]
        _, verdict, _, rule = max(matches, default=(0, "allow", 0, None))
        expected.append((page_id, host, path, rule, verdict))
    assert_same_rows(
        apply_url_rules(
            spark, enumerate(f"http://{host}{path}" for host, path in url_parts), rules
        ),
        expected,
    )


def test_handles_edge_case_rules_and_empty_tables(spark):
    pages = [(1, "http://a.test")]
    rules = [("block", "TEST", None), (None, "a.test", ""), ("allow", None, "/")]
    assert_same_rows(
        apply_url_rules(spark, pages, rules), [(1, "a.test", "", "test", "block")]
    )
    assert_same_rows(
        apply_url_rules(spark, pages, []), [(1, "a.test", "", None, "allow")]
    )
    assert apply_url_rules(spark, [], URL_RULES).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(spark, pages, [("deny", "test", "/")])
