import re

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from starloom.llm.bloom import BlockedBloomFilter
from starloom.llm.queries import URL_RULES, read, url_verdicts
from starloom.llm.urls import classify_urls
from tests.llm.support import sort_rows

RULES = [
    ("org", "/", "allow"),
    ("Example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/de/", "block"),
    ("a.com", "/d", "allow"),
    ("whole.net", None, "block"),
    (None, "/", "block"),
    ("net", "/", None),
]
# All URLs are synthetic test data.
BLOCKED_URLS = [
    "http://www.bad.net:80/a//b/?y=2&x=1&utm_source=feed#top",
    "https://listed.org/page",
    None,
    "junk",
]
CASES = [
    (
        "https://BAD.net/a/b/index.html?x=1&y=2",
        "bad.net",
        "/a/b/index.html",
        None,
        True,
        "block",
    ),
    ("https://bad.net/a/b?x=1", "bad.net", "/a/b", None, False, "allow"),
    ("https://listed.org/page", "listed.org", "/page", "org/", True, "allow"),
    (
        "http://m.EXAMPLE.org/es/7?q=/en/1",
        "m.example.org",
        "/es/7",
        "example.org/es/",
        False,
        "block",
    ),
    (
        "http://example.org/en/12#x",
        "example.org",
        "/en/12",
        "example.org/en/1",
        False,
        "block",
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", False, "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", False, "allow"),
    ("http://example.org?x=/es/", "example.org", "", None, False, "allow"),
    ("http://a.com/de/x", "a.com", "/de/x", "com/de/", False, "block"),
    ("ftp://sub.whole.net", "sub.whole.net", "", "whole.net", False, "block"),
    (
        "http://É.org/" + "p" * 50_000,
        "É.org",
        "/" + "p" * 50_000,
        "org/",
        False,
        "allow",
    ),
    ("example.org/es/", "", "", None, False, "allow"),
    ("", "", "", None, False, "allow"),
    (None, "", "", None, False, "allow"),
]


def run_judge_urls(spark, urls, blocklist=BLOCKED_URLS, rules=RULES, **options):
    pages = spark.createDataFrame(urls, "page_id long, url string").selectExpr(
        "*", "1 AS host", "2 AS keys"
    )
    blocklist = spark.createDataFrame([(url,) for url in blocklist], "url string")
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    return sort_rows(classify_urls(pages, blocklist, rules, **options).collect())


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 64])
def test_verdicts_are_exact_even_with_saturated_bloom_filter(spark, max_filter_bytes):
    cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[3])]
    blocklist = BLOCKED_URLS + [f"http://filler.net/{i}" for i in range(2000)]
    actual = run_judge_urls(
        spark,
        [(i, case[0]) for i, case in cases],
        blocklist,
        max_filter_bytes=max_filter_bytes,
    )
    assert actual == sort_rows((i, *case[1:]) for i, case in cases)


def test_url_verdicts_query_matches_brute_force(spark, medium_dir, tmp_path):
    urls = dict(read(spark, medium_dir, "pages").select("page_id", "url").collect())
    url_parts = {
        page_id: re.search(r"://([^/?#]*)([^?#]*)\??([^#]*)", url).groups()
        for page_id, url in urls.items()
    }

    def canonicalize(host, path, query):
        parameters = sorted(
            pair
            for pair in query.split("&")
            if pair and not pair.startswith(("utm_", "ref="))
        )
        return host.lower().removeprefix("www."), path.rstrip("/"), *parameters

    blocklist = {
        canonicalize(*url) for page_id, url in url_parts.items() if page_id % 3 == 0
    }
    lines = [
        f"ftp://WWW.{host}:80{path}/?gclid=1&{'&'.join(params[::-1])}"
        for host, path, *params in blocklist
    ]
    (tmp_path / "list.txt").write_text(
        "\n".join([*lines, *(f"{line}&withdrawn" for line in lines)])
    )
    expected = []
    for page_id, (host, path, query) in url_parts.items():
        host, is_blocklisted = (
            host.lower(),
            canonicalize(host, path, query) in blocklist,
        )
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        fallback = ["block" if is_blocklisted else "allow"]
        *rule, verdict = max(
            matching_rules, key=lambda rule: len(rule[0] + rule[1]), default=fallback
        )
        expected.append(
            (page_id, host, path, "".join(rule) or None, is_blocklisted, verdict)
        )
    assert sort_rows(
        url_verdicts(spark, medium_dir, str(tmp_path / "list.txt")).collect()
    ) == sort_rows(expected)


def test_empty_tables(spark):
    assert run_judge_urls(spark, []) == []
    assert run_judge_urls(spark, [(1, "http://a.org/")], [], []) == [
        (1, "a.org", "/", None, False, "allow")
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(40_000).select("id", xxhash64("id").alias("hash"))
    bloom = BlockedBloomFilter.of(
        hashes.filter("id < 10000"), bits_per_key=16, max_bytes=1 << 20
    )
    hits = bloom.may_contain(
        np.array([row.hash for row in hashes.orderBy("id").collect()])
    )
    assert hits[:10_000].all()
    assert hits[10_000:].mean() < 0.005
