"""Tests for the license containment join, checked against a brute-force block-by-template comparison."""

import random
import textwrap
from fractions import Fraction

import pytest

from siltbed.llm import queries
from siltbed.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from siltbed.llm.licenses import find_matching_blocks, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    alphanumeric,
    make_documents_df,
    generate_text,
    make_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset


def reference_phrase_matches(text):
    words = alphanumeric(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1])
def test_containment_join_returns_every_match_exactly_once(spark, threshold):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(25)]

    def random_text(max_words):
        return " ".join(
            rng.choices(words, range(25, 0, -1), k=rng.randint(1, max_words))
        )

    templates = [LicenseTemplate(f"t{i}", "any", random_text(12)) for i in range(30)]
    texts = [
        "\n".join(random_text(20) + " other" for _ in range(rng.randint(1, 4)))
        for _ in range(120)
    ]
    expected = [
        (doc_id, block_id, template_id, len(overlap))
        for doc_id, text in enumerate(texts)
        for block_id, line in enumerate(text.split("\n"))
        for template_id, template in enumerate(templates)
        if len(overlap := template.tokens & set(line.split()))
        >= Fraction(str(threshold)) * len(template.tokens)
    ]
    matches_df = find_matching_blocks(
        make_documents_df(make_rows(texts)), templates, threshold
    )
    assert expected and to_multiset(
        matches_df.select("doc_id", "block", "template", "overlap")
    ) == to_multiset(expected)


def test_phrases_are_found_across_lines_and_at_the_end_of_a_long_text(spark):
    texts = [
        "MIT\nLicense, mit-license; Apache license",
        "license mit",
        "general public",
        "MİT license",
    ]
    rows = EDGE_CASE_ROWS + make_rows(
        [*texts, generate_text(1, 100_000) + " General Public License"]
    )
    result_df = scan_licenses(
        with_conflicting_columns(make_documents_df(rows))
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_phrases",
        "first_word",
        "last_word",
        "array_join(phrase_labels, ',')",
    )
    assert to_multiset(result_df) == to_multiset(
        (row[0], *reference_phrase_matches(row[1])) for row in rows
    )


def test_notices_are_not_mislabelled_as_similar_licenses(spark):
    texts = [
        f"{generate_text(i)}\n{template.text.upper()}\n{generate_text(-i)}"
        for i, template in enumerate(TEMPLATES)
    ]
    for template, row in zip(
        TEMPLATES,
        sorted(scan_licenses(make_documents_df(make_rows(texts))).collect()),
        strict=True,
    ):
        assert (row.labels, row.score) == (
            sorted({template.label, *row.phrase_labels}),
            1,
        )


def test_modified_multiline_notice_matches_with_paragraph_separator(spark):
    (bsd,) = (template for template in TEMPLATES if template.label == "bsd")
    wrapped = bsd.text.replace("binary", "compiled").replace(", ", ",\n")
    docs = make_documents_df(
        make_rows([f"{generate_text(1)}\n\n{wrapped}", generate_text(2)])
    )
    assert [row.labels for row in scan_licenses(docs).collect()] == [[], []]
    matched, unmatched = sorted(
        scan_licenses(docs, block_separator=r"\n\s*\n").collect()
    )
    assert (
        matched.labels,
        matched.n_matches,
        unmatched.labels,
        unmatched.score,
        unmatched.n_matches,
    ) == (["bsd"], 1, [], 0, 0)
    assert matched.score == pytest.approx(1 - 1 / len(bsd.tokens))


def test_query_gives_wrapped_and_single_line_headers_the_same_labels(
    spark, monkeypatch
):
    headers = [template for template in TEMPLATES if len(template.text) > 80]
    layouts = [(999, ""), (80, " * "), (72, "")]
    texts = [
        f"{generate_text(1)}\n{textwrap.fill(header.text, width, initial_indent=prefix, subsequent_indent=prefix)}\n{generate_text(2)}"
        for header in headers
        for width, prefix in layouts
    ]
    texts += [
        "All\n\nrights\n#\nreserved",
        "Licensed under the CC BY 4.0 license\nsa maison mit Garten",
    ]
    monkeypatch.setattr(
        queries, "read_table", lambda *_: make_documents_df(make_rows(texts))
    )
    *header_rows, fragmented_row, single_line_row = sorted(
        queries.license_labels(spark, "").collect()
    )
    for header, row in zip(
        (header for header in headers for _ in layouts), header_rows, strict=True
    ):
        assert (set(row.labels.split(",")), row.score) == (
            {header.label, *row.base_labels.split(",")} - {""},
            1,
        )
    assert (
        fragmented_row.labels,
        single_line_row.labels,
        single_line_row.n_matches,
    ) == ("", "cc-by", 1)


def test_empty_input_returns_no_rows_and_empty_templates_raise(spark):
    assert scan_licenses(make_documents_df([])).collect() == []
    with pytest.raises(ValueError, match="templates"):
        scan_licenses(make_documents_df([]), templates=[])
