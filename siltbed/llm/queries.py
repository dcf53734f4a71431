"""Queries that run the corpus operators on a directory of tables: `documents`, `labels` and `benchmark`.

Models are trained with one fold of the documents excluded. That fold is flagged `held_out` for evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltbed.llm.compression_classifier import CompressionClassifier
from siltbed.llm.decontamination import find_overlaps
from siltbed.llm.host_rules import evaluate_documents
from siltbed.llm.language_id import LanguageProfiles
from siltbed.llm.licenses import scan_licenses
from siltbed.llm.line_dedup import drop_boilerplate_lines
from siltbed.llm.mixing import mix_sources, compute_temperature_weights
from siltbed.llm.simhash import find_near_duplicates
from siltbed.llm.suffix_tree import SuffixTreeModel
from siltbed.queries.inputs import read_table

MIN_QUALITY = 0.3


def held_out(num_folds: int, fold: int) -> Column:
    """Return whether `doc_id` falls in `fold`, based on the CRC-32 of its string form. Null ids are always held out."""
    return F.expr(
        f"coalesce(crc32(CAST(doc_id AS STRING)) % {num_folds} = {fold}, true)"
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it and its host pass. `base_failed` flags short or repetitive text."""
    return evaluate_documents(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repeated_phrases')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host",
        "host_rate",
        "host_blocked",
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model trained on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(10, 0)
    model = SuffixTreeModel.fit(docs.filter(~is_held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document mentions (`base_labels`) and those it mentions or quotes (`labels`)."""
    return scan_licenses(
        read_table(spark, data_dir, "documents"), paragraphs=True
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_phrases AS n_base",
        "first_word",
        "last_word",
        "array_join(phrase_labels, ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
        "n_matches",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its connected component of near-duplicates."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "component_size",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's positions in a corpus-sized mix that weights sources by the square root of their size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, compute_temperature_weights(docs))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matched item ids."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_overlaps(
        docs.select("doc_id", "text"), benchmark, window_words=10
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the boilerplate lines found on more than 2% of its source's pages."""
    return drop_boilerplate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(4, 2)
    profiles = LanguageProfiles.fit(docs.filter(~is_held_out))
    return profiles.identify(docs).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using a classifier trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = held_out(5, 0)
    classifier = CompressionClassifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return classifier.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "margin"
    )
