"""Tests for boilerplate line removal, checked against a pure-Python reference implementation."""

import random
from collections import Counter

import pytest

from siltbed.llm import line_dedup
from siltbed.llm.line_dedup import drop_boilerplate_lines
from siltbed.operators import skew
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset


def reference_line_dedup(rows, max_ratio, min_pages):
    def split_and_strip(text):
        return (
            [] if text is None else [line.strip(" \t\r") for line in text.split("\n")]
        )

    pages_per_site = Counter(row[3] for row in rows)
    pages_per_line = Counter(
        (row[3], line) for row in rows for line in set(split_and_strip(row[1])) - {""}
    )
    boilerplate = {
        key
        for key, count in pages_per_line.items()
        if count >= min_pages and count / pages_per_site[key[0]] > max_ratio
    }
    for doc_id, text, _, site, _ in rows:
        lines = split_and_strip(text)
        retained_lines = [
            line
            for line, stripped in zip((text or "").split("\n"), lines)
            if (site, stripped) not in boilerplate
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(
    ("broadcast_lines", "hot_keys"),
    [(0, 3), (40, 3), (9999, 9999)],
    ids=["none", "some", "all"],
)
def test_output_matches_reference_regardless_of_broadcast_limits(
    spark, monkeypatch, broadcast_lines, hot_keys
):
    monkeypatch.setattr(line_dedup, "BROADCAST_LINES", broadcast_lines)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", hot_keys)
    rng, rows = random.Random(4), list(EDGE_CASE_ROWS)
    for doc_id in range(100, 400):
        lines = [
            "",
            " ",
            "menu",
            " menu\r",
            "Menu",
            *(f"line {rng.randint(0, 60)}" for _ in range(9)),
        ]
        text = "\n".join(rng.choices(lines, k=rng.randint(1, 7)))
        rows.append(
            (
                doc_id,
                text,
                "xa",
                rng.choice(["hot", "hot", "hot", "a", "b", "c", None, f"own{doc_id}"]),
                0,
            )
        )
    expected = list(reference_line_dedup(rows, 0.06, 3))
    assert 0 < sum(row[3] for row in expected) < sum(row[2] for row in expected)

    docs = with_conflicting_columns(make_documents_df(rows))
    cleaned_df = drop_boilerplate_lines(docs, max_ratio=0.06)
    assert cleaned_df.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert to_multiset(
        cleaned_df.filter("lines = 'extra'").select(
            "doc_id", "text", "n_lines", "n_dropped"
        )
    ) == to_multiset(expected)


def test_line_is_dropped_only_in_sources_where_it_exceeds_max_ratio(spark):
    above_ratio = make_rows(
        ["own\nfooter\nfooter"] + ["footer"] * 2 + [None] * 2, source="above"
    )
    at_ratio = make_rows(["footer"] * 3 + ["x", "y", "z"], source="at")
    below_min_pages = make_rows(["footer"] * 2, source="too few")
    cleaned_df = drop_boilerplate_lines(
        make_documents_df(above_ratio + at_ratio + below_min_pages), max_ratio=0.5
    )
    assert to_multiset(
        cleaned_df.filter("n_dropped > 0").select("source", "text", "n_dropped")
    ) == to_multiset([("above", "own", 2), ("above", "", 1), ("above", "", 1)])


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate_lines(make_documents_df([])).collect() == []
