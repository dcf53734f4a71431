"""Tests for quality metrics against a reference implementation, and for host blocking by smoothed failure rate."""

import random
from collections import Counter

import pytest

from siltbed.llm.host_rules import QUALITY_METRICS, BetaPrior, evaluate_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    blank_separated,
    make_documents_df,
    generate_text,
    make_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df

HOST_COUNTS_SCHEMA = "host_documents BIGINT, host_failures BIGINT"


def reference_metrics(text):
    words = blank_separated(text)
    lines = [line for line in (text or "").split("\n") if blank_separated(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_site_rows(host, num_good, num_bad):
    return make_rows(
        [generate_text((host, i)) for i in range(num_good)] + ["too short"] * num_bad,
        source=host,
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(1)
    alphabet = ["a", "A", "b", "é", "#", " ", " ", "\n", "\t"]
    rows = EDGE_CASE_ROWS + make_rows(
        "".join(rng.choices(alphabet, k=rng.randint(0, 90))) for _ in range(300)
    )
    metrics_df = evaluate_documents(
        with_conflicting_columns(make_documents_df(rows))
    ).select("doc_id", *QUALITY_METRICS)
    assert to_multiset(metrics_df) == to_multiset(
        (row[0], *reference_metrics(row[1])) for row in rows
    )


def test_reports_failed_rules_per_document(spark):
    # The low-quality samples are synthetic.
    expected = {
        generate_text(1, 50): [],
        generate_text(1, 49): ["too_short"],
        None: ["too_short"],
        f"{generate_text(2, 30)} {generate_text(2, 30)}": ["repeated_phrases"],
        generate_text(3, 200) + "\nmenu" * 5: ["repeated_lines"],
        generate_text(4).replace(" ", "$ "): ["many_symbols"],
        " ".join(f"{i:020d}" for i in range(60)): ["odd_word_length"],
    }
    results = sorted(
        evaluate_documents(
            make_documents_df(make_rows(expected)), max_host_rate=1
        ).collect()
    )
    assert [row.failed_rules for row in results] == list(expected.values())
    assert [row.kept for row in results] == [
        not failed_rules for failed_rules in expected.values()
    ]


def test_blocks_only_hosts_with_sufficient_evidence(spark):
    rows = [row for i in range(30) for row in make_site_rows(f"fine{i}", 18, 2)]
    rows += (
        make_site_rows("farm", 4, 36)
        + make_site_rows("unlucky", 1, 2)
        + make_site_rows(None, 4, 36)
    )
    results = evaluate_documents(make_documents_df(rows)).collect()
    assert {row.host for row in results if row.host_blocked} == {"farm"}
    assert Counter(
        row.host for row in results if not row.failed_rules and not row.kept
    ) == {"farm": 4}
    failure_rates = {row.host: row.host_rate for row in results}
    assert (
        0.1
        < failure_rates["fine0"]
        < failure_rates["unlucky"]
        < 0.5
        < failure_rates["farm"]
        < 0.9
    )


def test_fit_recovers_beta_prior_with_skewed_host_sizes(spark):
    rng = random.Random(2)
    host_sizes = [10**7, *(rng.choice([1, 3, 20, 400]) for _ in range(20_000))]
    prior = BetaPrior.fit(
        create_df(
            HOST_COUNTS_SCHEMA,
            [
                (size, rng.binomialvariate(size, rng.betavariate(2, 8)))
                for size in host_sizes
            ],
        )
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.15)


@pytest.mark.parametrize(
    "hosts",
    [[], [(9, 3)], [(1, 0), (1, 1)], [(5, 0), (7, 0)], [(50, 0), (50, 50)]],
    ids=str,
)
def test_beta_prior_is_valid_for_degenerate_host_counts(spark, hosts):
    prior = BetaPrior.fit(create_df(HOST_COUNTS_SCHEMA, hosts))
    assert 0 <= prior.mean <= 1 and 2 <= prior.strength <= 1000


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(make_documents_df([])).collect() == []
