"""Tests for corpus query schemas and results, checked against SQL, reference models and held-out labels."""

import zlib
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.types import StructType

from siltbed.llm import licenses, line_dedup, mixing, queries, queries_sql
from siltbed.runtime import stored
from tests.llm.test_host_rules import reference_metrics
from tests.llm.test_licenses import reference_phrase_matches
from tests.llm.test_simhash import components_by_hand, reference_fingerprint
from tests.llm.test_suffix_tree import ReferenceSuffixTree, tokenize
from tests.support import assert_matches_sql, query_duckdb, explain_plan

OUTPUT_SCHEMAS = {
    queries.host_quality: """n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT,
        n_repeat_words BIGINT, base_failed BOOLEAN, kept BOOLEAN, failed_rules STRING, host STRING, host_rate DOUBLE,
        host_blocked BOOLEAN""",
    queries.suffix_tree_scores: """held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, train_tokens BIGINT,
        base_score DOUBLE, score DOUBLE, perplexity DOUBLE""",
    queries.license_labels: """n_words BIGINT, n_base BIGINT, first_word BIGINT, last_word BIGINT, base_labels STRING,
        labels STRING, score DOUBLE, n_matches BIGINT""",
    queries.simhash_components: "fingerprint STRING, component_id BIGINT, component_size BIGINT",
    queries.source_mix: """source STRING, weight DOUBLE, epoch BIGINT, block BIGINT, release BIGINT, deadline BIGINT,
        slot BIGINT, position BIGINT""",
    queries.benchmark_overlap: """n_words BIGINT, n_hit BIGINT, n_items BIGINT, items_sha256 STRING,
        contaminated BOOLEAN""",
    queries.texts_without_boilerplate: "source STRING, text STRING, n_lines BIGINT, n_dropped BIGINT",
    queries.predicted_languages: "held_out BOOLEAN, lang_pred STRING, score DOUBLE",
    queries.quality_scores: "held_out BOOLEAN, score DOUBLE, predicted INT, margin DOUBLE",
}


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(query_duckdb(data_dir, "SELECT doc_id, text FROM documents"))


@pytest.fixture
def run(spark, data_dir):
    """Return a function that runs a query and validates its output schema."""

    def run_and_check_schema(query):
        result_df = query(spark, data_dir)
        assert (
            result_df.schema.simpleString()
            == StructType.fromDDL(
                f"doc_id BIGINT, {OUTPUT_SCHEMAS[query]}"
            ).simpleString()
        )
        return result_df

    return run_and_check_schema


@pytest.fixture
def per_document(run, texts):
    """Return a function that collects a query's sorted rows and asserts there is exactly one per document."""

    def collect_rows(query):
        rows = sorted(run(query).collect())
        assert [row.doc_id for row in rows] == sorted(texts)
        return rows

    return collect_rows


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_quality_rules_keep_high_quality_documents_that_meet_min_length(
    per_document, texts, data_dir
):
    quality_labels = dict(query_duckdb(data_dir, "SELECT doc_id, quality FROM labels"))
    for row in per_document(queries.host_quality):
        n_words, word_chars, n_symbols, _, n_dup_lines, n_repeat_words = (
            reference_metrics(texts[row.doc_id])
        )
        assert row[1:7] == (
            n_words,
            word_chars,
            n_symbols,
            n_dup_lines,
            n_repeat_words,
            n_words < 50 or 2 * n_repeat_words > n_words,
        )
        assert row.doc_id not in quality_labels or row.kept == (
            quality_labels[row.doc_id] == 1 and not row.base_failed
        )


def test_suffix_tree_outperforms_unigram_baseline_on_held_out_documents(
    per_document, texts
):
    train_texts = [text for doc_id, text in texts.items() if assign_fold(doc_id, 10)]
    reference = ReferenceSuffixTree(train_texts)
    train_tokens = sum(len(tokenize(text)) for text in train_texts)
    rows = per_document(queries.suffix_tree_scores)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            assign_fold(row.doc_id, 10) == 0,
            train_tokens,
        )
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            reference.score(texts[row.doc_id])
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_license_lines_are_labelled(per_document, texts):
    for row in per_document(queries.license_labels):
        text = texts[row.doc_id]
        assert row[1:6] == reference_phrase_matches(text)
        has_notice = {
            "cc-by-nc": "CC BY-NC 4.0" in text,
            "all-rights-reserved": "All rights reserved" in text,
        }
        assert set(row.labels.split(",")) - {""} == {
            *row.base_labels.split(","),
            *filter(has_notice.get, has_notice),
        } - {""}


def test_simhash_components_match_brute_force(per_document, texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = components_by_hand(fingerprints.values(), 4)
    min_doc_ids = {}
    for row in per_document(queries.simhash_components):
        fingerprint = fingerprints[row.doc_id]
        assert (row.fingerprint, row.component_id) == (
            f"{fingerprint % 2**64:016x}",
            min_doc_ids.setdefault(components[fingerprint], row.doc_id),
        )


def test_source_mix_matches_corpus_size_and_target_weights(run, texts):
    rows = run(queries.source_mix).collect()
    sampled_rows = [row for row in rows if row.position is not None]
    assert {row.doc_id for row in rows} == set(texts)
    assert sorted(row.position for row in sampled_rows) == list(range(len(texts)))
    for (_, weight), count in Counter(
        (row.source, row.weight) for row in sampled_rows
    ).items():
        assert abs(count - weight * len(texts)) < 1


def test_benchmark_overlap_matches_sql(run, data_dir):
    assert_matches_sql(
        run(queries.benchmark_overlap), data_dir, queries_sql.BENCHMARK_OVERLAP
    )


def test_texts_without_boilerplate_matches_sql(run, data_dir):
    assert_matches_sql(
        run(queries.texts_without_boilerplate),
        data_dir,
        queries_sql.TEXTS_WITHOUT_BOILERPLATE,
    )


def test_language_id_accuracy_on_held_out_documents(per_document, data_dir):
    languages = dict(query_duckdb(data_dir, "SELECT doc_id, lang FROM documents"))
    rows = per_document(queries.predicted_languages)
    assert all(
        row.held_out == (assign_fold(row.doc_id, 4) == 2) and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        mean(row.lang_pred == languages[row.doc_id] for row in rows if row.held_out)
        > 0.98
    )


def test_quality_classifier_recall_on_held_out_documents(per_document, data_dir):
    quality_labels = dict(query_duckdb(data_dir, "SELECT doc_id, quality FROM labels"))
    rows = per_document(queries.quality_scores)
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    for label, min_recall in ((1, 0.95), (0, 0.75)):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and quality_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) / len(predictions) > min_recall


@pytest.mark.parametrize(
    ("module", "query"),
    [
        (licenses, queries.license_labels),
        (mixing, queries.source_mix),
        (line_dedup, queries.texts_without_boilerplate),
    ],
    ids=["licenses", "mixing", "line_dedup"],
)
def test_sql_operators_avoid_python_udfs_and_cross_joins(
    run, monkeypatch, module, query
):
    plans = []
    monkeypatch.setattr(
        module, "stored", lambda df: plans.append(explain_plan(df)) or stored(df)
    )
    plans.append(explain_plan(run(query)))
    for node in ("Python", "Arrow", "ExistingRDD", "Cartesian", "NestedLoop"):
        assert not any(node in plan for plan in plans)


@pytest.mark.parametrize(
    "query",
    [queries.benchmark_overlap, queries.predicted_languages, queries.quality_scores],
)
def test_scoring_is_one_pass_without_a_shuffle(run, query):
    plan = explain_plan(run(query))
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
