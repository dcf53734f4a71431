"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each window of words is fingerprinted by the minimum hash of its k-grams. Adjacent windows usually select the same
k-gram, so a text has few fingerprints. Equal windows always have equal fingerprints, so no shared span of at least
one window is missed. Document fingerprints are joined with the benchmark's. Each match is expanded to the windows
that selected it, these are verified word by word, and overlapping windows are merged into spans.

The join runs as a broadcast join inside the tasks that read the corpus, so the corpus is not shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltbed.llm.batches import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    enumerate_segments,
    index_in,
    apply_text_kernel,
)
from siltbed.llm.frames import document_key, pack_row, unpack_row
from siltbed.runtime import stored

SHARD_BYTES = 32 << 20

_OVERLAP_SCHEMA = (
    "n_words BIGINT, spans ARRAY<STRUCT<start: BIGINT, stop: BIGINT, item_id: STRING>>"
)
_WORDS_IN_SORTED_SPANS = """
    aggregate(spans, named_struct('words', 0L, 'reach', 0L), (so_far, span) -> named_struct(
        'words', so_far.words + greatest(span.stop - greatest(span.start, so_far.reach), 0),
        'reach', greatest(span.stop, so_far.reach)
    )).words
"""
# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate `docs` with the passages they share with the items (`item_id`, `text`) of `benchmark`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is `window_words`
    consecutive words of an item, or the whole item if it is shorter. The following columns are added, replacing any
    existing columns with the same names:

    - `n_words`: the document's word count
    - `spans`: sorted word ranges (zero-based `start`, exclusive `stop`), each covered by windows of one `item_id`
    - `n_hit`: the number of words covered by any span
    - `item_ids`: the matched item ids, as distinct, sorted strings
    - `contaminated`: whether any item matched

    Null texts have no words. Items without words never match, items sharing an id count as one, and a null item id
    becomes the empty string. Each input row produces one output row, regardless of its id.

    At most about `shard_bytes` of benchmark text is broadcast at once. A larger benchmark is searched in shards,
    which gives the same result but takes one pass over the corpus per shard.
    """
    overlaps_df = _find_overlap_spans(
        docs, benchmark, window_words, gram_words, shard_bytes
    ).withColumn("spans", F.sort_array("spans"))
    return unpack_row(
        overlaps_df,
        n_words=F.col("n_words"),
        spans=F.col("spans"),
        n_hit=F.expr(_WORDS_IN_SORTED_SPANS),
        item_ids=F.expr("sort_array(array_distinct(spans.item_id))"),
        contaminated=F.size("spans") > 0,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    gram_words: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the rows of `docs` that have no benchmark overlap, unchanged. See `find_overlaps`."""
    return unpack_row(
        _find_overlap_spans(
            docs, benchmark, window_words, gram_words, shard_bytes
        ).filter("size(spans) = 0")
    )


def _find_overlap_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    gram_words: int,
    shard_bytes: int,
) -> DataFrame:
    if not 1 <= gram_words <= window_words:
        raise ValueError("a k-gram needs at least one word, and must fit into a window")
    items = benchmark.selectExpr(
        "coalesce(CAST(item_id AS STRING), '') AS item_id",
        "CAST(text AS STRING) AS text",
    )
    items = items.filter("text <> ''").distinct()
    num_shards = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // shard_bytes + 1

    def search_shard(shard: int) -> Column:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        return apply_text_kernel(
            _BenchmarkIndex.of(shard_items.toArrow(), window_words, gram_words).search,
            _OVERLAP_SCHEMA,
        )

    overlaps_df = pack_row(docs, key=document_key(), found=search_shard(0)).select(
        "row", "key", "found.*"
    )
    for shard in range(1, num_shards):
        shard_spans_df = stored(
            docs.select(
                document_key().alias("key"), search_shard(shard)["spans"].alias("more")
            )
        )
        overlaps_df = overlaps_df.join(
            shard_spans_df.filter("size(more) > 0").distinct(), "key", "left"
        ).selectExpr(
            "row", "key", "n_words", "concat(spans, coalesce(more, array())) AS spans"
        )
    return overlaps_df


def _hash_windows(word_ids: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Hash the `width` consecutive word ids at each offset in `starts`."""
    hashes = np.full(len(starts), _HASH_MULTIPLIER)
    for offset in range(width):
        hashes = (hashes ^ hashes >> 29 ^ word_ids[starts + offset]) * _HASH_MULTIPLIER
    return hashes


def winnow(
    word_ids: np.ndarray, starts: np.ndarray, width: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint the `width`-word windows at `starts`, run-length encoded as (fingerprints, run lengths)."""
    min_hashes = _hash_windows(
        word_ids, np.arange(len(word_ids) - gram_size + 1), gram_size
    )
    for _ in range(width - gram_size):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    min_hashes = min_hashes[starts]
    run_starts = np.flatnonzero(np.diff(min_hashes, prepend=~min_hashes[:1]))
    return min_hashes[run_starts], np.diff(run_starts, append=len(min_hashes))


@dataclass(frozen=True)
class _WindowIndex:
    """An index of benchmark windows of one width: sorted `fingerprints`, and start offsets sorted by window hash."""

    width: int
    gram: int
    fingerprints: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Benchmark items encoded as word ids (one-based indices into `vocabulary`), with a window index per width."""

    item_ids: pa.Array
    vocabulary: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray
    windows: list[_WindowIndex]

    @classmethod
    def of(cls, items: pa.Table, window_words: int, gram_words: int) -> _BenchmarkIndex:
        words = TokenizedTexts.of(
            pc.ascii_lower(items["text"].combine_chunks()), NON_ALPHANUMERIC
        )
        encoded = pc.dictionary_encode(words.values)
        word_ids = (encoded.indices.to_numpy() + 1).astype(np.uint32)
        item_idx = words.owners
        widths = np.minimum(words.counts, window_words)
        window_indexes = []
        for width in np.unique(widths[widths > 0]).tolist():
            gram_size = min(gram_words, width)
            starts = words.window_starts(width)
            starts = starts[widths[item_idx[starts]] == width]
            fingerprints = np.unique(winnow(word_ids, starts, width, gram_size)[0])
            starts = starts[
                np.argsort(_hash_windows(word_ids, starts, width), kind="stable")
            ]
            # Deduplicate windows within each item, or a repetitive document would match every copy.
            current, previous = starts[1:], starts[:-1]
            is_duplicate = (item_idx[current] == item_idx[previous]) & _windows_equal(
                word_ids, current, word_ids, previous, width
            )
            starts = starts[np.append(True, ~is_duplicate)]
            window_indexes.append(
                _WindowIndex(
                    width,
                    gram_size,
                    fingerprints,
                    _hash_windows(word_ids, starts, width),
                    starts,
                )
            )
        return cls(
            items["item_id"].combine_chunks(),
            encoded.dictionary,
            word_ids,
            words.bounds,
            window_indexes,
        )

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the word count and overlap spans of each text."""
        words = TokenizedTexts.of(pc.ascii_lower(texts), NON_ALPHANUMERIC)
        word_ids = (index_in(words.values, self.vocabulary) + 1).astype(np.uint32)
        matches = np.hstack(
            [
                np.empty((4, 0), np.int64),
                *(self._spans(words, word_ids, index) for index in self.windows),
            ]
        )
        text_idx, start, stop, item_idx = matches[
            :, np.argsort(matches[0], kind="stable")
        ]
        spans = pa.StructArray.from_arrays(
            [start, stop, self.item_ids.take(item_idx)], ["start", "stop", "item_id"]
        )
        return words.counts, pa.LargeListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), spans
        )

    def _spans(
        self, words: TokenizedTexts, word_ids: np.ndarray, index: _WindowIndex
    ) -> np.ndarray:
        """Merge each item's overlapping or adjacent matches into spans, stacked as (text, start, stop, item)."""
        text_offsets, benchmark_offsets = self._occurrences(words, word_ids, index)
        text_idx = np.searchsorted(words.bounds, text_offsets, "right") - 1
        item_idx = np.searchsorted(self.bounds, benchmark_offsets, "right") - 1
        text_idx, start, item_idx = np.stack(
            [text_idx, text_offsets - words.bounds[text_idx], item_idx]
        )[:, np.lexsort((text_offsets, item_idx))]
        is_new_span = (np.diff(item_idx, prepend=-1) != 0) | (
            np.diff(text_idx, prepend=-1) != 0
        )
        is_new_span |= np.diff(start, prepend=0) > index.width
        return np.stack(
            [
                text_idx[is_new_span],
                start[is_new_span],
                start[np.roll(is_new_span, -1)] + index.width,
                item_idx[is_new_span],
            ]
        )

    def _occurrences(
        self, words: TokenizedTexts, word_ids: np.ndarray, index: _WindowIndex
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word offsets of each matching window in the texts and in the benchmark."""
        starts = words.window_starts(index.width)
        fingerprints, run_lengths = winnow(word_ids, starts, index.width, index.gram)
        nearest = index.fingerprints.take(
            np.searchsorted(index.fingerprints, fingerprints), mode="clip"
        )
        starts = starts[np.repeat(nearest == fingerprints, run_lengths)]

        hashes = _hash_windows(word_ids, starts, index.width)
        low, high = (
            np.searchsorted(index.hashes, hashes, side) for side in ("left", "right")
        )
        candidate_idx, match_idx = enumerate_segments(high - low)
        text_offsets = starts[candidate_idx]
        benchmark_offsets = index.starts[low[candidate_idx] + match_idx]
        is_match = _windows_equal(
            word_ids, text_offsets, self.numbers, benchmark_offsets, index.width
        )
        return text_offsets[is_match], benchmark_offsets[is_match]


def _windows_equal(
    left_ids: np.ndarray,
    left_starts: np.ndarray,
    right_ids: np.ndarray,
    right_starts: np.ndarray,
    width: int,
) -> np.ndarray:
    return np.all(
        [
            left_ids[left_starts + offset] == right_ids[right_starts + offset]
            for offset in range(width)
        ],
        axis=0,
    )
