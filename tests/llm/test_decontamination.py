"""Tests for winnowing-based decontamination against a brute-force lookup of every window."""

import random
from collections import defaultdict

import numpy as np
import pytest

from siltbed.llm.decontamination import drop_contaminated, find_overlaps, winnow
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    alphanumeric,
    make_documents_df,
    generate_text,
    make_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df

ITEM_SCHEMA = "item_id BIGINT, text STRING"


def reference_overlaps(rows, items, window_words):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = alphanumeric(text)
        for start in range(max(len(words) - window_words + 1, bool(words))):
            item_ids_by_window[tuple(words[start : start + window_words])].add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text, *_ in rows:
        words = alphanumeric(text)
        matched_positions = set()
        matched_item_ids = set()
        for width in set(map(len, item_ids_by_window)):
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_window.get(
                    tuple(words[start : start + width])
                ):
                    matched_positions.update(range(start, start + width))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), ",".join(
            sorted(matched_item_ids)
        ), bool(matched_positions)


def compute_overlaps(rows, items, **options):
    overlaps_df = find_overlaps(
        with_conflicting_columns(make_documents_df(rows)),
        create_df(ITEM_SCHEMA, items),
        **options,
    )
    return to_multiset(
        overlaps_df.selectExpr(
            "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')", "contaminated"
        )
    )


@pytest.mark.parametrize(
    ("window", "gram", "shard_bytes"),
    [(10, 5, 9999), (10, 5, 300), (7, 1, 9999), (6, 6, 9999)],
)
def test_finds_all_overlaps_with_three_word_vocabulary(
    spark, window, gram, shard_bytes
):
    rng = random.Random(window)

    def sample_text(min_words, max_words):
        return " ".join(
            rng.choices(["a", "B,", "é"], k=rng.randint(min_words, max_words))
        )

    items = [(i, sample_text(6, 25)) for i in range(20)]
    rows = make_rows(sample_text(0, 120) for _ in range(300))
    expected = list(reference_overlaps(rows, items, window))
    assert {row[-1] for row in expected} == {True, False}
    assert compute_overlaps(
        rows, items, window_words=window, gram_words=gram, shard_bytes=shard_bytes
    ) == to_multiset(expected)


def test_edge_case_overlaps_match_reference(spark):
    long_text_suffix = " ".join(EDGE_CASE_TEXTS[-1].split()[-12:])
    items = [
        (1, None),
        (2, "..."),
        (3, "two words"),
        (None, "ONE"),
        (10, "a " * 40),
        (9, "a a"),
        (9, long_text_suffix),
    ]
    assert compute_overlaps(EDGE_CASE_ROWS, items * 2) == to_multiset(
        reference_overlaps(EDGE_CASE_ROWS, items, 10)
    )


def test_spans_cover_copied_text_and_ignore_matches_shorter_than_window(spark):
    item_words = [f"q{i}" for i in range(40)]
    excerpts = [
        item_words[5:30],
        item_words[:9],
        item_words[:10] + ["changed"] + item_words[11:25],
    ]
    docs_df = make_documents_df(
        make_rows(
            f"{generate_text(1, 7)} {' '.join(excerpt)} {generate_text(2)}"
            for excerpt in excerpts
        )
    )
    benchmark_df = create_df(ITEM_SCHEMA, [(4, " ".join(item_words))])
    spans = [
        row.spans for row in sorted(find_overlaps(docs_df, benchmark_df).collect())
    ]
    assert spans == [[(7, 32, "4")], [], [(7, 17, "4"), (18, 32, "4")]]
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        docs_df.filter("doc_id = 1")
    )


def test_windows_do_not_cross_document_boundaries(spark):
    docs_df = make_documents_df(make_rows(["1 2 3 4 5", "6 7 8 9 10"])).coalesce(1)
    assert (
        drop_contaminated(
            docs_df, create_df(ITEM_SCHEMA, [(1, "1 2 3 4 5 6 7 8 9 10")])
        ).count()
        == 2
    )


def test_fingerprint_density_is_about_two_sevenths():
    word_ids = np.random.default_rng(1).integers(1, 5000, 50_000).astype(np.uint32)
    fingerprints, window_counts = winnow(word_ids, np.arange(len(word_ids) - 9), 10, 5)
    assert window_counts.sum() == len(word_ids) - 9 and len(fingerprints) / len(
        word_ids
    ) == pytest.approx(2 / 7, rel=0.05)


def test_handles_empty_inputs(spark):
    assert compute_overlaps([], [(1, "a b")]) == to_multiset([])
    assert compute_overlaps(make_rows(["a b"]), []) == to_multiset(
        [(0, 2, 0, "", False)]
    )
