"""Tests for the compression classifier on held-out text. The low-quality samples are synthetic."""

import random

import numpy as np
import pytest
import zstandard

from siltbed.llm.compression_classifier import (
    CHUNK_BYTES,
    COMPRESSION_LEVEL,
    PRIOR_BYTES,
    CompressionClassifier,
    _fit_logistic_regression,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    make_rows,
    with_conflicting_columns,
)
from tests.support import create_df

LABEL_SCHEMA = "doc_id BIGINT, quality INT"


def generate_labeled_text(seed, is_good, num_words=150):
    text = generate_text(seed, num_words)
    return (
        text
        if is_good
        else text.upper().replace(" ", random.Random(seed).choice("|$!") * 2)
    )


QUALITY_LABELS = [int(doc_id % 4 > 0) for doc_id in range(600)]
TRAINING_ROWS = make_rows(
    generate_labeled_text(doc_id, label) for doc_id, label in enumerate(QUALITY_LABELS)
)


def fit_classifier(
    rows=TRAINING_ROWS, labels=tuple(enumerate(QUALITY_LABELS)), **options
):
    return CompressionClassifier.fit(
        with_conflicting_columns(make_documents_df(rows)),
        create_df(LABEL_SCHEMA, labels),
        **options,
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_classifier(dictionary_bytes=8000)


def test_classifies_held_out_texts_of_varying_length(classifier):
    cases = [(label, num_words) for label in (0, 1) for num_words in (20, 150, 50_000)]
    texts = [
        generate_labeled_text(-i - 1, label, num_words)
        for i, (label, num_words) in enumerate(cases)
    ]
    scored_rows = sorted(
        classifier.score(make_documents_df(make_rows(texts))).collect()
    )
    assert [round(row.score) for row in scored_rows] == [label for label, _ in cases]


def test_very_short_texts_are_not_classified_as_low_quality(classifier):
    texts = [generate_text(("short", i), 1 + i % 2) for i in range(200)]
    assert all(
        row.score > 0.5
        for row in classifier.score(make_documents_df(make_rows(texts))).collect()
    )


def test_edge_case_scores_match_full_text_compression_reference(classifier):
    good_compressor, bad_compressor = (
        zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        for dictionary in (classifier.good, classifier.bad)
    )
    scored_rows = classifier.score(
        with_conflicting_columns(make_documents_df(EDGE_CASE_ROWS))
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    for row in scored_rows:
        content = (row.text or "").encode()
        chunks = [
            content[offset : offset + CHUNK_BYTES]
            for offset in range(0, len(content), CHUNK_BYTES)
        ]
        bytes_saved = sum(
            len(bad_compressor.compress(chunk)) - len(good_compressor.compress(chunk))
            for chunk in chunks
        )
        margin = (
            (bytes_saved + classifier.typical * PRIOR_BYTES)
            / (len(content) + PRIOR_BYTES)
            if content
            else 0
        )
        assert row.score == pytest.approx(
            1 / (1 + np.exp(-classifier.slope * margin - classifier.intercept))
        )


def test_fit_ignores_row_order_duplicates_and_invalid_labels(classifier):
    invalid_labels = [(None, 1), (900, 1), (901, 0), (901, 1), (902, None), (903, 2)]
    extra_rows = [
        (doc_id, "some text", None, None, None) for doc_id in (None, 901, 902, 903)
    ]
    labels = [*enumerate(QUALITY_LABELS)] * 2 + invalid_labels
    assert (
        fit_classifier(
            TRAINING_ROWS[::-1] * 2 + extra_rows, labels, dictionary_bytes=8000
        )
        == classifier
    )


def test_fit_respects_sample_byte_limit(spark):
    model = fit_classifier(sample_rows=200, sample_bytes=5000)
    assert (
        0 < len(model.good) <= 5000 and 0 < len(model.bad) <= 5000 and model.slope > 0
    )


def test_logistic_regression_recovers_known_coefficients():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 0.05, 50_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(-40 * margins - 1))
    assert _fit_logistic_regression(margins, labels.astype(float)) == pytest.approx(
        (40, 1), rel=0.05
    )


def test_handles_single_class_and_empty_inputs(spark):
    single_class_model = fit_classifier(
        EDGE_CASE_ROWS, [(row[0], 1) for row in EDGE_CASE_ROWS]
    )
    assert all(
        0.5 < row.score < 1
        for row in single_class_model.score(make_documents_df(EDGE_CASE_ROWS)).collect()
    )
    empty_model = fit_classifier([], [])
    assert {
        row.score
        for row in empty_model.score(make_documents_df(EDGE_CASE_ROWS)).collect()
    } == {0.5}
    assert empty_model.score(make_documents_df([])).collect() == []
