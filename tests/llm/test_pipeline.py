"""Tests for the corpus pipeline: each stage on edge-case rows, and end to end on data with known defects."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from siltbed.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    limit_arrow_batches,
    apply_text_kernel,
)
from siltbed.llm.language_id import LanguageProfiles, rejection_thresholds
from siltbed.queries.inputs import read_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_arrow_table, to_multiset

QUESTION = generate_text("question", 30)
FOOTER = generate_text("footer", 8)

CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 80, lang), lang, "big" if doc_id % 9 else "small", 0)
    for doc_id, lang in enumerate(["xa", "xb"] * 45)
]
DIRTY_ROWS = [
    (200, "12345 !!!", "xa", "big", 0),
    (201, "日本語 " * 60, None, "big", 0),
    # These three rows become duplicates only after the footer is removed.
    (202, f"{generate_text('copied', 12)}\n{FOOTER}", "xa", "small", 0),
    (203, f"{FOOTER}\n{generate_text('copied', 12).upper()}", "xa", "small", 0),
    (204, f"{FOOTER}\n{generate_text('copied', 12).title()}", "xa", "small", 0),
    (205, f"{generate_text('leak')} {QUESTION}", "xa", "small", 0),
]

parametrize_stages = pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        create_arrow_table(DOCUMENT_SCHEMA, CLEAN_ROWS + DIRTY_ROWS),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        create_arrow_table("item_id BIGINT, text STRING", [(1, QUESTION)]),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_pipeline_applies_each_stage_to_previous_stage_output(spark, tables):
    mixed_rows = sorted(
        corpus_pipeline.run(spark, tables).collect(), key=lambda row: row.position
    )
    assert [row.position for row in mixed_rows] == list(range(len(CLEAN_ROWS) + 1))
    assert {row[:2] for row in mixed_rows} - {row[:2] for row in CLEAN_ROWS} == {
        (202, generate_text("copied", 12))
    }
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    assert (
        abs(
            Counter(row.source for row in mixed_rows)["small"]
            - len(mixed_rows) * 11**0.5 / (11**0.5 + 80**0.5)
        )
        < 1
    )


@parametrize_stages
def test_stage_handles_edge_case_rows(spark, tables, name, stage):
    docs = with_conflicting_columns(make_documents_df(EDGE_CASE_ROWS))
    result_df = stage(spark, docs, tables)
    output_ids = to_multiset(result_df.select("doc_id"))
    input_ids = to_multiset(row[:1] for row in EDGE_CASE_ROWS)
    if name == "source_mixing":
        assert output_ids.total() == len(EDGE_CASE_ROWS) and set(output_ids) <= set(
            input_ids
        )
        return
    assert result_df.dtypes == docs.dtypes and to_multiset(
        result_df.select("score", "row").distinct()
    ) == to_multiset([("extra", "extra")])
    if name == "language_id":
        assert all(row.text.strip() for row in result_df.collect()) and (
            output_ids[-(2**63),],
            output_ids[None,],
        ) == (3, 2)
    elif name == "simhash_near_dedup":
        assert input_ids - output_ids == to_multiset(
            [(1,), (2,), (3,), (None,), (-(2**63),), (-(2**63),)]
        )
    else:
        assert output_ids == input_ids


@parametrize_stages
def test_stage_preserves_clean_documents_and_accepts_empty_input(
    spark, tables, name, stage
):
    assert stage(spark, make_documents_df([]), tables).collect() == []
    single_source_rows = [row for row in CLEAN_ROWS if row[3] == "big"]
    assert to_multiset(
        row[:4]
        for row in stage(spark, make_documents_df(single_source_rows), tables).collect()
    ) == to_multiset(row[:4] for row in single_source_rows)


def test_language_filter_rejects_unknown_latin_script_languages_and_keeps_known_ones(
    spark, data_dir
):
    # Synthetic Italian and Polish sentences.
    unknown_texts = [
        "Domani mattina andremo al mercato per comprare frutta fresca e poi torneremo a casa a preparare il pranzo.",
        "Jutro rano pójdziemy na targ kupić świeże owoce, a potem wrócimy do domu przygotować obiad dla całej rodziny.",
    ]
    known_df = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = known_df.union(
        make_documents_df(
            [(None, text, None, None, None) for text in unknown_texts]
        ).select(known_df.columns)
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, data_dir)
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        known_df.select("doc_id")
    )


def test_language_filter_rejects_nothing_without_language_labels(spark, tables):
    docs = make_documents_df([(1, "some text", None, None, None)])
    assert corpus_pipeline.keep_known_languages(spark, docs, tables).count() == 1


@pytest.mark.parametrize(
    "name", ["language_id", "simhash_near_dedup", "decontamination"]
)
def test_stage_limits_arrow_batch_size(spark, tables, name):
    session = spark.newSession()
    dict(corpus_pipeline.STAGES)[name](
        session, read_table(session, tables, "documents"), tables
    )
    texts_df = session.range(0, 2000, 1, 1).selectExpr("repeat('word ', 2000) AS text")
    batch_stats = apply_text_kernel(
        lambda texts: [[texts.nbytes] * len(texts)], "bytes BIGINT", piece_bytes=1 << 30
    )
    assert (
        max(size for (size,) in texts_df.select(batch_stats["bytes"]).collect())
        < 1.1 * BATCH_BYTES
    )


def test_configured_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "20m")
    limit_arrow_batches(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "20m"


def test_rejection_thresholds_score_each_held_out_text_once(spark, tables, monkeypatch):
    scored_count = spark.sparkContext.accumulator(0)

    def predict(texts):
        scored_count.add(len(texts))
        return ["xa"] * len(texts), [0.9] * len(texts)

    monkeypatch.setattr(
        LanguageProfiles,
        "prediction",
        lambda _: apply_text_kernel(predict, "lang_pred STRING, score DOUBLE"),
    )
    docs = read_table(spark, tables, "documents")
    assert rejection_thresholds(docs) == {"xa": pytest.approx(0.6)}
    assert scored_count.value == docs.filter("pmod(xxhash64(text), 4) = 0").count()
