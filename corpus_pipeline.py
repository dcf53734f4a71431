"""Five-stage pipeline that turns raw documents into an ordered training mix.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except
the last preserves its input columns, including extra columns with any name. Empty input produces empty output.
Texts are never truncated. Stages that send text to Python workers set a small Arrow batch size on the session
unless one is already configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltbed.llm.batches import limit_arrow_batches
from siltbed.llm.decontamination import drop_contaminated
from siltbed.llm.language_id import LanguageProfiles, rejection_thresholds
from siltbed.llm.line_dedup import drop_boilerplate_lines
from siltbed.llm.mixing import mix_sources, compute_temperature_weights
from siltbed.llm.simhash import drop_near_duplicates
from siltbed.queries.inputs import read_table
from siltbed.runtime import stored

# Lower bound on every language's threshold, and the default for languages with no held-out text to calibrate on.
MIN_LANGUAGE_SCORE = 0.2


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the languages labeled in `lang`.

    A text must meet the threshold of its predicted language, which is calibrated on that language's held-out scores.

    Prediction uses only the text, so duplicates get the same result and a null `lang` is allowed. If no language
    profile can be fitted, all rows are kept.
    """
    limit_arrow_batches(spark)
    profiles = LanguageProfiles.fit(docs)
    if not profiles.languages:
        return docs
    calibrated = rejection_thresholds(docs)
    prediction = profiles.prediction()
    languages = list(profiles.languages)
    thresholds = F.map_from_arrays(
        F.lit(languages),
        F.lit([calibrated.get(language, 0.0) for language in languages]),
    )
    threshold = F.greatest(
        F.try_element_at(thresholds, prediction["lang_pred"]), F.lit(MIN_LANGUAGE_SCORE)
    )
    return docs.filter(prediction["score"] >= threshold)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines from its documents and recompute `n_chars`.

    All rows are kept, including duplicates and documents that become empty. Null texts stay null, and rows with a
    null source are grouped as one source.
    """
    return drop_boilerplate_lines(docs, counts=False).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the lowest id (nulls last).

    Null texts and texts with no words are treated as duplicates of each other.
    """
    limit_arrow_batches(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item. Null and empty texts are kept."""
    limit_arrow_batches(spark)
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents into training order, weighting each source by the square root of its size.

    The row count is preserved: small sources are upsampled and large ones downsampled. Rows with a null source are
    grouped as one source, and duplicate rows count as separate documents. Schedule columns such as `position` are
    added, replacing any input columns with the same names.
    """
    return (
        mix_sources(docs, compute_temperature_weights(docs))
        .filter("position IS NOT NULL")
        .orderBy("position")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so losing an executor
    only reruns tasks of the current stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
