"""Language identification with rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile ranks the most frequent character n-grams of a text or a language. A text's out-of-place distance from a
language is the sum, over the n-grams in the text's profile, of their rank differences between the two profiles.

N-grams are one to three characters long and are extracted from lowercased words padded with a space on each side.
Any character other than a letter or combining mark separates words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltbed.llm.batches import segment_offsets, apply_text_kernel, pieces, segment_sums

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
# A language's rejection threshold is this fraction of the score at this quantile of its own texts.
REJECTION_FRACTION = 2 / 3
REJECTION_QUANTILE = 0.01

# N-grams are packed into integers, with this many bits per code point.
_BITS, _BLANK = 21, ord(" ")
# A text's n-grams use about 70 times as much memory as the text itself.
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageProfiles:
    """The profiles of `languages` as parallel arrays sorted by n-gram: `grams`, `owners` (language index), `ranks`."""

    languages: tuple[str, ...]
    size: int
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray

    @staticmethod
    def fit(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
        """Learn the `size` most frequent n-grams of each `lang` from all of its texts.

        Rows with a null `lang` or no letters are ignored, and duplicate rows all count. Frequency ties are broken
        by n-gram length, then by code point, both ascending. Counts are pre-aggregated before the shuffle, and only
        the profiles are collected. Raises `ValueError` if they exceed the size of `MAX_LANGUAGES` full profiles.
        """
        labelled_df = docs.selectExpr(
            "CAST(lang AS STRING) AS lang", "CAST(text AS STRING) AS text"
        ).dropna()
        frequency_window = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
        entries = (
            labelled_df.mapInArrow(_count_ngrams, "lang STRING, gram BIGINT, n BIGINT")
            .groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
            .select(
                "lang", "gram", F.row_number().over(frequency_window).alias("place")
            )
            .filter(F.col("place") <= size)
            .limit(MAX_LANGUAGES * size + 1)
            .toArrow()
            .sort_by("gram")
        )
        if entries.num_rows > MAX_LANGUAGES * size:
            raise ValueError(f"the column lang has more than {MAX_LANGUAGES} languages")
        languages = sorted(pc.unique(entries["lang"]).tolist())
        language_idx = pc.index_in(
            entries["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        ngrams = entries["gram"].to_numpy()
        ranks = entries["place"].to_numpy() - 1
        return LanguageProfiles(tuple(languages), size, ngrams, language_idx, ranks)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score` from `prediction` to `docs`, replacing any existing columns with those names."""
        prediction = self.prediction()
        return docs.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )

    def prediction(self, text_size: int = 300) -> Column:
        """Predict the nearest language using only the `text_size` most frequent n-grams of the `text` column.

        The struct's `score` is 1 - distance / maximum distance, where an n-gram missing from the language incurs a
        penalty of the full profile size. Ties go to the first language in sorted order. Texts that are null or have
        no letters get `UNDETERMINED` and score 0, as do all texts if no language was learned.
        """
        predict = partial(self._predict, text_size=min(text_size, self.size))
        return apply_text_kernel(
            predict, "lang_pred STRING, score DOUBLE", _CHUNK_BYTES
        )

    def _predict(self, texts: pa.Array, text_size: int) -> tuple[list[str], np.ndarray]:
        code_points, bounds, has_letter = _code_points(texts)
        predictions = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        for text_idx, (start, stop) in enumerate(pairwise(bounds.tolist())):
            if has_letter[text_idx] and self.languages:
                ngrams, counts = np.unique(
                    _extract_ngrams(code_points[start:stop]), return_counts=True
                )
                similarity = self._closeness(
                    ngrams[np.argsort(-counts, kind="stable")[:text_size]]
                )
                predictions[text_idx], scores[text_idx] = (
                    self.languages[similarity.argmax()],
                    similarity.max(),
                )
        return predictions, scores

    def _closeness(self, profile: np.ndarray) -> np.ndarray:
        """Return each language's similarity to `profile`: 1 minus the normalised out-of-place distance."""
        low = np.searchsorted(self.grams, profile)
        match_counts = np.searchsorted(self.grams, profile, "right") - low
        text_ranks = np.repeat(np.arange(len(profile)), match_counts)
        entry_idx = (
            np.arange(len(text_ranks))
            + (low - segment_offsets(match_counts)[:-1])[text_ranks]
        )
        match_scores = self.size - np.abs(self.ranks[entry_idx] - text_ranks)
        return np.bincount(
            self.owners[entry_idx], match_scores, len(self.languages)
        ) / (self.size * len(profile))


def rejection_thresholds(docs: DataFrame, num_folds: int = 4) -> dict[str, float]:
    """Return the score threshold for each `lang`, below which a prediction of that language is rejected.

    Texts are split into `num_folds` folds, with duplicates in the same fold. One fold is held out and scored with
    profiles fitted on the rest. The threshold is set well below a low quantile of the language's holdout scores, so
    its own atypical texts are kept. Languages with no correctly identified holdout text are omitted.
    """
    is_holdout = F.pmod(F.xxhash64(F.col("text").cast("string")), F.lit(num_folds)) == 0
    scored_df = LanguageProfiles.fit(docs.filter(~is_holdout)).identify(
        docs.filter(is_holdout).select("lang", "text")
    )
    # Using this as a filter would duplicate the prediction UDF and start a second Python worker in every task.
    is_correct = F.expr("lang_pred = CAST(lang AS STRING) AND score > 0")
    # Rounding keeps the exact percentile's table of distinct values small.
    low_quantile = F.percentile(
        F.when(is_correct, F.round("score", 3)), REJECTION_QUANTILE
    )
    thresholds = scored_df.groupBy("lang_pred").agg(
        (low_quantile * REJECTION_FRACTION).alias("threshold")
    )
    return dict(thresholds.filter("threshold IS NOT NULL").collect())


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            for chunk in pieces(
                batch["text"].filter(pc.equal(batch["lang"], language)), _CHUNK_BYTES
            ):
                ngrams, counts = np.unique(
                    _extract_ngrams(_code_points(chunk)[0]), return_counts=True
                )
                yield pa.record_batch(
                    [pa.repeat(language, len(ngrams)), ngrams, counts],
                    ["lang", "gram", "n"],
                )


def _code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalised code points, the text boundaries, and a mask of the texts that contain a letter.

    Texts are lowercased and padded with spaces, and separators are replaced with spaces.
    """
    padded = [
        f" {text.decode(errors='replace').lower()} "
        for text in texts.cast(pa.large_binary()).tolist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    bounds = segment_offsets(np.array([len(text) for text in padded], np.int64))

    counts = np.bincount(code_points)
    unique_code_points = np.flatnonzero(counts)
    categories = np.zeros(len(counts), "U1")
    categories[unique_code_points] = [
        unicodedata.category(chr(code_point))[0]
        for code_point in unique_code_points.tolist()
    ]
    translation_table = np.where(
        (categories == "L") | (categories == "M"), np.arange(len(categories)), _BLANK
    )
    return (
        translation_table[code_points],
        bounds,
        segment_sums((categories == "L")[code_points], bounds) > 0,
    )


def _extract_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Return every n-gram that contains a letter and does not span two words."""
    in_word = code_points != _BLANK
    bigrams = code_points[:-1] << _BITS | code_points[1:]
    trigrams = bigrams[:-1] << _BITS | code_points[2:]
    return np.concatenate(
        [
            code_points[in_word],
            bigrams[in_word[:-1] | in_word[1:]],
            trigrams[in_word[1:-1]],
        ]
    )
