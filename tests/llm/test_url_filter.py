"""Tests for URL rules, canonicalization and the Bloom filter. All URLs are fictitious."""

import pytest
from pyspark.sql import functions as F

from siltbed.llm.url_filter import (
    UrlRule,
    build_bloom_filter,
    canonical_url,
    filter_urls,
    probe_bloom_filter,
)
from tests.support import to_multiset, create_df

PAGE_SCHEMA = "page_id BIGINT, url STRING"


def create_url_df(urls):
    return create_df("url STRING", zip(urls))


def test_equivalent_urls_have_the_same_canonical_form(spark):
    expected = {
        "HTTPS://user:made-up@WWW.Shop.example.:443//a//b/?utm_source=x&z=1&&a=2#top": "shop.example/a/b?a=2&z=1",
        "http://shop.example/a/b?a=2&z=1&gclid=7": "shop.example/a/b?a=2&z=1",
        "http://shop.example:8080/A": "shop.example:8080/A",
        "http://m.www.shop.example/?": "m.www.shop.example",
        "http://É.example#a?b": "É.example",
        "shop.example/a": None,
        None: None,
    }
    assert (
        dict(
            create_url_df(expected).select("url", canonical_url(F.col("url"))).collect()
        )
        == expected
    )


def test_longest_matching_rule_overrides_shorter_rules_and_blocklist(spark):
    rules = [
        UrlRule("block", "test"),
        UrlRule("allow", "shop.test", "/en/"),
        UrlRule("block", "a.shop.test", "/e"),
    ]
    expected = {
        "http://X.Test/a?b#c": ("x.test", "/a", "test/", "block"),
        "http://test/": ("test", "/", "test/", "block"),
        "http://shop.test/en/listed": (
            "shop.test",
            "/en/listed",
            "shop.test/en/",
            "allow",
        ),
        "http://a.shop.test/en/1": ("a.shop.test", "/en/1", "shop.test/en/", "allow"),
        "http://myshop.test/en/1": ("myshop.test", "/en/1", "test/", "block"),
        "http://shop.test/EN/1": ("shop.test", "/EN/1", "test/", "block"),
        "http://shop.test?to=http://x.test/": ("shop.test", "", None, "allow"),
        "http://contest/\n"
        + "x" * 100_000: ("contest", "/\n" + "x" * 100_000, None, "allow"),
        "https://www.other.example/listed/": (
            "www.other.example",
            "/listed/",
            None,
            "block",
        ),
        "other.example/listed": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist_df = create_url_df(
        ["http://shop.test/en/listed", "http://other.example/listed", None, ""]
    )
    conflicting_columns = (
        f"1 AS {name}"
        for name in "host path rule block bits listed canonical_url count".split()
    )
    pages_df = create_df(PAGE_SCHEMA, enumerate(expected)).selectExpr(
        "*", *conflicting_columns
    )
    assert [
        row[1:5] for row in sorted(filter_urls(pages_df, blocklist_df, rules).collect())
    ] == list(expected.values())


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_verdicts_are_exact_even_when_bloom_filter_is_saturated(spark, max_blocks):
    blocklist = [f"http://site.example/{page_id}" for page_id in range(0, 3000, 3)]
    pages = [(page_id, f"http://site.example/{page_id}") for page_id in range(3000)]
    pages += [(None, blocklist[1]), (None, "http://site.example/1")] * 700
    result_df = filter_urls(
        create_df(PAGE_SCHEMA, pages),
        create_url_df(blocklist * 2),
        max_blocks=max_blocks,
    ).select("page_id", "verdict")
    assert to_multiset(result_df) == to_multiset(
        (page_id, "block" if url in set(blocklist) else "allow")
        for page_id, url in pages
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = spark.range(100_000).selectExpr(
        "id < 32000 AS listed", "'site.example/' || id AS canonical_url"
    )
    probed_df = probe_bloom_filter(
        urls_df, build_bloom_filter(urls_df.filter("listed"), 1000), 1000
    )
    hit_rates = dict(
        probed_df.groupBy("listed").agg(F.avg(F.col("possible").cast("int"))).collect()
    )
    assert hit_rates[True] == 1 and hit_rates[False] < 0.003


def test_empty_tables(spark):
    assert (
        filter_urls(
            create_df(PAGE_SCHEMA, []), create_url_df(["http://a.example"])
        ).collect()
        == []
    )
    assert (
        filter_urls(
            create_df(PAGE_SCHEMA, [(1, "http://a.example")]), create_url_df([])
        )
        .first()
        .verdict
        == "allow"
    )
