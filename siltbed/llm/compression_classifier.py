"""A text quality classifier based on which of two zstandard dictionaries compresses a text better.

One dictionary is trained on text labelled good and the other on text labelled bad. A text's margin is the number of
bytes the good dictionary saves over the bad one, per byte of text. A logistic regression, fitted on labelled texts
held out from dictionary training, converts the margin to a probability.

The full text is compressed in independent chunks. Otherwise a long text would mostly be compressed against its own
earlier content, and its margin would shrink with length. Short texts are dominated by noise, so every margin is
smoothed with a prior of `PRIOR_BYTES` bytes at the median savings rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltbed.functions.expressions import quote_identifier
from siltbed.functions.literals import create_literal_df
from siltbed.llm.batches import apply_text_kernel
from siltbed.runtime import stored

COMPRESSION_LEVEL = 3
CHUNK_BYTES, PRIOR_BYTES = 1024, 256

# Fixed segment (k) and dmer (d) sizes let the dictionary trainer skip its parameter search.
_SEGMENT_BYTES, _MATCH_BYTES = 256, 6
_NEWTON_STEPS, _RIDGE = 100, 1e-6


@dataclass(frozen=True)
class CompressionClassifier:
    """A fitted model: both dictionaries, the median savings per byte, and the logistic regression coefficients."""

    good: bytes
    bad: bytes
    typical: float
    slope: float
    intercept: float

    @staticmethod
    def fit(
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        sample_rows: int = 20_000,
        sample_bytes: int = 8 << 20,
        dictionary_bytes: int = 110 << 10,
    ) -> CompressionClassifier:
        """Train on documents labelled 1 (good) or 0 (bad) in the `label` column of `labels`, joined on `doc_id`.

        At most `sample_rows` documents are sampled by id hash. Up to half of each class, capped at `sample_bytes` of
        whole texts, is collected to train that class's dictionary. The rest is held out to calibrate the score.
        Duplicate texts always land in the same split.

        Empty texts, null ids, other label values and ids with conflicting labels are ignored, and duplicate rows
        count once. A class with too little text to train a dictionary uses its raw text as the dictionary. Without
        calibration data, every score is 0.5.
        """
        sample_df = stored(_labelled_sample(docs, labels, label, sample_rows))
        training_texts = [
            _collect_training_texts(
                sample_df.filter(F.col("label") == value), sample_bytes
            )
            for value in (0, 1)
        ]
        bad_dict, good_dict = (
            _build_dictionary(list(texts.values()), dictionary_bytes)
            for texts in training_texts
        )
        training_hashes = create_literal_df(
            docs.sparkSession,
            ({"draw": text_hash} for texts in training_texts for text_hash in texts),
            "draw BIGINT",
        )
        holdout_df = sample_df.join(F.broadcast(training_hashes), "draw", "left_anti")
        rows = sorted(
            holdout_df.withColumn("sizes", _compression_savings(good_dict, bad_dict))
            .select("sizes.*", "label")
            .collect()
        )
        savings, lengths, targets = (
            np.array([row for row in rows if row.length], float).reshape(-1, 3).T
        )
        median_rate = float(np.median(savings / lengths)) if len(lengths) else 0.0
        return CompressionClassifier(
            good_dict,
            bad_dict,
            median_rate,
            *_fit_logistic_regression(_margin(savings, lengths, median_rate), targets),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `margin` and `score` (0 to 1) to `docs`, replacing any existing columns with those names.

        Both depend only on `text`, so no shuffle is needed. Null and empty texts have margin 0.
        """
        sizes = _compression_savings(self.good, self.bad)
        margin = F.when(
            sizes["length"] > 0, _margin(sizes["saved"], sizes["length"], self.typical)
        ).otherwise(0.0)
        return docs.withColumns(
            {
                "margin": margin,
                "score": 1 / (1 + F.exp(-self.slope * margin - self.intercept)),
            }
        )


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Sample at most `max_rows` rows with the columns `label`, `text` and `draw` (the text hash)."""
    sampled_labels = (
        labels.select(
            "doc_id", F.col(quote_identifier(label)).try_cast("int").alias("label")
        )
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.selectExpr("doc_id", "coalesce(CAST(text AS STRING), '') AS text")
        .join(F.broadcast(stored(sampled_labels)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("label", "text", F.xxhash64("text").alias("draw"))
    )


def _collect_training_texts(sample_df: DataFrame, max_bytes: int) -> dict[int, bytes]:
    """Collect whole texts with an even hash (`draw`), keyed by hash in ascending order, up to `max_bytes` in total."""
    size = F.octet_length("text")
    candidates_df = sample_df.filter((F.col("draw") % 2 == 0) & (size <= max_bytes))
    size_by_hash = dict(sorted(candidates_df.select("draw", size).collect()))
    selected_hashes = [
        text_hash
        for text_hash, total in zip(size_by_hash, accumulate(size_by_hash.values()))
        if total <= max_bytes
    ]
    if not selected_hashes:
        return {}
    selected_df = candidates_df.filter(F.col("draw") <= selected_hashes[-1]).selectExpr(
        "draw", "CAST(text AS BINARY)"
    )
    return dict(sorted(selected_df.distinct().collect()))


def _build_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    if sum(map(len, texts)) > size:
        try:
            return zstandard.train_dictionary(
                size, texts, k=_SEGMENT_BYTES, d=_MATCH_BYTES, level=COMPRESSION_LEVEL
            ).as_bytes()
        except zstandard.ZstdError:
            # Training fails when there are too few samples, regardless of their length.
            pass
    return b"".join(texts)[-size:]


def _margin[T: (Column, np.ndarray)](
    saved_bytes: T, length: T, median_rate: float
) -> T:
    return (saved_bytes + median_rate * PRIOR_BYTES) / (length + PRIOR_BYTES)


def _compression_savings(good_dict: bytes, bad_dict: bytes) -> Column:
    """Return a struct of the bytes `saved` on `text` by `good_dict` over `bad_dict`, and the text's byte `length`."""

    def compute_savings(texts: pa.Array) -> tuple[np.ndarray, list[int]]:
        contents = texts.cast(pa.large_binary()).tolist()
        return _compressed_sizes(contents, bad_dict) - _compressed_sizes(
            contents, good_dict
        ), list(map(len, contents))

    return apply_text_kernel(compute_savings, "saved BIGINT, length BIGINT")


def _compressed_sizes(contents: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL, dict_data=zstd_dict, write_dict_id=False
    ).compress

    def compressed_size(content: bytes) -> int:
        return sum(
            len(compress(content[offset : offset + CHUNK_BYTES]))
            for offset in range(0, len(content), CHUNK_BYTES)
        )

    return np.array([compressed_size(content) for content in contents], np.int64)


def _fit_logistic_regression(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept with the damped Newton method.

    A small L2 penalty keeps both finite when the classes are perfectly separable. Label smoothing would too, but it
    would let clearly bad texts, far from the decision boundary, flatten the curve.
    """
    features = np.column_stack([margins, np.ones(len(margins))])

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + _RIDGE * weights @ weights / 2
        )

    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T * (probs * (1 - probs)) @ features + _RIDGE * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (probs - labels) + _RIDGE * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.allclose(step, 0):
            break
    return float(weights[0]), float(weights[1])
