"""URL filtering by host and path rules, and by a blocklist of any size.

The blocklist is summarised in a blocked Bloom filter (Putze, Sanders and Singler, 2007): each URL hashes to one
512-bit block (a cache line) and one bit in each of its eight words. The filter is built by an aggregation and
broadcast. Pages that it rules out skip the shuffle, and only possible matches go on to an exact join with the list.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltbed.llm.frames import ascii_lower
from siltbed.operators.skew import join_totals
from siltbed.runtime import stored

BITS_PER_URL = 16
# 64 MiB of filter bits.
MAX_BLOCKS = 1 << 20

_WORDS_PER_BLOCK = 8
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Tracking parameters identify the traffic source, not the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"


@dataclass(frozen=True)
class UrlRule:
    """A rule that allows or blocks URLs on `host` and its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        rule_host = self.host.encode().lower().decode()
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(
            self.path
        )


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = BITS_PER_URL,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `canonical_url` and `listed` for each row of `pages`.

    The host runs from the first `://` of `url` to `/`, `?` or `#`, with A-Z lowercased. The path follows it up to
    `?` or `#`. The longest matching rule sets the verdict, with ties going to the first. If no rule matches, a page
    is blocked when its `canonical_url` matches that of a `url` in `blocklist`, and allowed otherwise.

    A URL that is null or has no `://` gets an empty host and path and is never listed; in the blocklist it is
    ignored. Duplicate blocklist entries have no effect, duplicate pages and null ids are preserved, and other columns
    are ignored. A blocklist too large for `max_blocks` sends more pages to the exact join but gives the same result.
    """
    blocked_urls = stored(
        blocklist.select(canonical_url(F.col("url")).alias("canonical_url"))
        .dropna()
        .distinct()
    )
    num_blocks = min(
        max(
            math.ceil(blocked_urls.count() * bits_per_url / (64 * _WORDS_PER_BLOCK)), 1
        ),
        max_blocks,
    )
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, _URL_PARTS_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _URL_PARTS_PATTERN, 2).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )
    probed = stored(
        probe_bloom_filter(
            parsed, build_bloom_filter(blocked_urls, num_blocks), num_blocks
        )
    )

    # Look up each distinct URL once, no matter how many pages share it.
    candidates = probed.filter("possible")
    lookup_results = stored(
        candidates.groupBy("canonical_url")
        .count()
        .hint("shuffle_hash")
        .join(blocked_urls.withColumn("listed", F.lit(True)), "canonical_url", "left")
    )
    annotated = (
        join_totals(candidates, lookup_results, ["canonical_url"], "count")
        .unionByName(probed.filter("NOT possible"), allowMissingColumns=True)
        .withColumns(
            {
                "listed": F.col("listed").isNotNull(),
                "rule": _longest_matching_rule(rules),
            }
        )
    )
    return annotated.selectExpr(
        "page_id",
        "host",
        "path",
        "rule.name AS rule",
        "coalesce(rule.verdict, if(listed, 'block', 'allow')) AS verdict",
        "canonical_url",
        "listed",
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no `://`.

    Strips the scheme, user info, `www.`, default port, fragment, repeated and trailing slashes, and tracking
    parameters. The host is lowercased and the remaining query parameters are sorted.
    """
    host = ascii_lower(F.regexp_extract(url, _URL_PARTS_PATTERN, 1))
    host = F.regexp_replace(host, r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = F.regexp_replace(
        F.regexp_extract(url, _URL_PARTS_PATTERN, 2), r"/(?=/|\z)", ""
    )
    parameters = F.filter(
        F.split(F.regexp_extract(url, _URL_PARTS_PATTERN, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.regexp_replace(
        F.array_join(F.sort_array(parameters), "&"), r"(?s)^(?=.)", "?"
    )
    return F.when(url.contains("://"), F.concat(host, path, query))


def build_bloom_filter(urls: DataFrame, num_blocks: int) -> DataFrame:
    """Build a Bloom filter over `canonical_url`, with one row per non-empty block."""
    word_aggs = [
        F.expr(f"bit_or({_bit_mask(word)}) AS word{word}")
        for word in range(_WORDS_PER_BLOCK)
    ]
    return _with_bloom_hashes(urls, num_blocks).groupBy("block").agg(*word_aggs)


def probe_bloom_filter(
    urls: DataFrame, bloom_filter: DataFrame, num_blocks: int
) -> DataFrame:
    """Add a `possible` column to `urls`, which is false only if `canonical_url` is not in the filter."""
    all_bits_set = " AND ".join(
        f"(word{word} & {_bit_mask(word)}) <> 0" for word in range(_WORDS_PER_BLOCK)
    )
    might_contain = F.expr(
        f"canonical_url IS NOT NULL AND ({all_bits_set}) IS TRUE AS possible"
    )
    return (
        _with_bloom_hashes(urls, num_blocks)
        .join(F.broadcast(bloom_filter), "block", "left")
        .select(*urls.columns, might_contain)
    )


def _with_bloom_hashes(urls: DataFrame, num_blocks: int) -> DataFrame:
    url_hash = F.xxhash64("canonical_url")
    return urls.withColumns(
        {"bits": url_hash, "block": F.pmod(F.xxhash64(url_hash), F.lit(num_blocks))}
    )


def _bit_mask(word: int) -> str:
    return f"shiftleft(1L, CAST(shiftright(bits, {6 * word}) & 63 AS INT))"


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    matched_rule = F.when(
        F.lit(False), F.lit(None).cast("STRUCT<name: STRING, verdict: STRING>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(
            rule.fits(F.col("host"), F.col("path")), rule_struct
        )
    return matched_rule
