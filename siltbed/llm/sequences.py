"""Count word sequences (n-grams) in encoded texts and join them with a lookup table.

A corpus has more sequences than words, so shuffling one row per sequence would dominate the cost. Instead, tasks
pack encoded sequences into one shuffle block per bucket, and the bucket count scales to keep each bucket small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.llm.batches import segment_offsets, split_by_size
from siltbed.llm.coded_words import (
    ENCODED_COLUMNS,
    EncodedWords,
    to_binary,
    from_binary,
)
from siltbed.runtime import get_shuffle_partitions

_TOKENS_PER_PIECE = 750_000
_TOKENS_PER_BUCKET = 1_500_000
_KEY_BATCHES_PER_CHUNK = 16

# A shuffle block's `values` hold sequence counts, lookup table values, or row offsets from `home` (the row group start).
_SHUFFLE_BLOCK_SCHEMA = (
    f"bucket INT, length INT, home BIGINT, {ENCODED_COLUMNS}, values BINARY"
)
_ROWS_PER_HOME, _NO_HOME = 4096, -1


@dataclass(frozen=True)
class SequenceBloomFilter:
    """A blocked Bloom filter of sequences. It has no false negatives."""

    blocks: np.ndarray

    @classmethod
    def of(
        cls, table: DataFrame, alphabet: pa.Array, max_blocks: int
    ) -> SequenceBloomFilter:
        num_blocks = min(table.count() // 4 + 1, max_blocks)

        def compute_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for *_, hashes in _iter_encoded_keys(batches, alphabet):
                block_ids, masks = cls._places(hashes, num_blocks)
                yield pa.record_batch(
                    [block_ids.astype(np.int32), masks], ["block", "bits"]
                )

        masks_df = table.select("key").mapInArrow(
            compute_masks, "block INT, bits BIGINT"
        )
        nonempty_blocks = (
            masks_df.groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        blocks = np.zeros(num_blocks, np.int64)
        blocks[nonempty_blocks["block"].to_numpy()] = nonempty_blocks["bits"].to_numpy()
        return cls(blocks)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        block_ids, masks = self._places(hashes, len(self.blocks))
        return self.blocks[block_ids] & masks == masks

    @staticmethod
    def _places(hashes: np.ndarray, num_blocks: int) -> tuple[np.ndarray, np.ndarray]:
        masks = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (hashes >> 12 & 63)
        return ((hashes >> 32) * num_blocks >> 32).view(np.int64), masks.view(np.int64)


def find_frequent_sequences(
    texts: DataFrame,
    num_tokens: int,
    alphabet: pa.Array,
    length: int,
    shorter_filter: SequenceBloomFilter,
    min_count: int,
) -> DataFrame:
    """Return each sequence of `length` with at least `min_count` occurrences in `texts`, as `key` and count `n`.

    `texts` must be encoded. Only sequences whose prefix and suffix both pass `shorter_filter` are counted. Tasks
    pre-aggregate before the shuffle, so very frequent sequences do not skew their buckets.
    """
    num_buckets = _bucket_count(texts, num_tokens)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for words in map(
            EncodedWords.of_columns, _iter_chunks(batches, _TOKENS_PER_PIECE)
        ):
            *_, suffix_hashes, hashes = words.hashes(length)
            maybe_frequent = shorter_filter.may_hold(suffix_hashes)
            ends = np.flatnonzero(
                maybe_frequent & np.roll(maybe_frequent, 1) & words.can_end(length)
            )
            indices, counts = _count_occurrences(words.numbers(ends, length))
            ends = ends[indices]
            yield _build_shuffle_blocks(
                words, ends, length, hashes[ends], num_buckets, counts.astype(np.uint32)
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            blocks = pa.concat_batches(partition_batches)
            words = EncodedWords.of_columns(blocks)
            ends = words.sequence_ends(length)
            indices, counts = _count_occurrences(
                words.numbers(ends, length), from_binary(blocks["values"], np.uint32)
            )
            frequent = words.sequences(ends[indices[counts >= min_count]], length)
            yield pa.record_batch(
                [frequent.keys(length, alphabet), counts[counts >= min_count]],
                ["key", "n"],
            )

    blocks_df = texts.mapInArrow(
        emit_partial_counts, _SHUFFLE_BLOCK_SCHEMA
    ).repartitionById(num_buckets, "bucket")
    return blocks_df.mapInArrow(merge_counts, "key STRING, n BIGINT")


def join_and_sum_sequences(
    texts: DataFrame,
    num_tokens: int,
    alphabet: pa.Array,
    max_length: int,
    table: DataFrame,
    table_filter: SequenceBloomFilter,
    columns: Sequence[str],
) -> DataFrame:
    """Join the sequences in the encoded `texts` to `table` on `key`, and sum its `columns` for each `row`.

    Unmatched rows are dropped. For each token, `settled` is the length up to which sequences ending at that token
    are skipped, stored in the smallest dtype that fits `max_length`. `table_filter` contains the multi-word keys.
    """
    num_buckets = _bucket_count(texts, num_tokens + table.count())

    def emit_build_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, length, words, hashes in _iter_encoded_keys(batches, alphabet):
            values = np.column_stack([chunk[name].to_numpy() for name in columns])
            yield _build_shuffle_blocks(
                words, words.sequence_ends(length), length, hashes, num_buckets, values
            )

    def emit_probe_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_groups = (
            batch[start:stop]
            for batch in batches
            for start, stop in pairwise(_row_group_offsets(batch["row"]))
        )
        for chunk in _iter_chunks(row_groups, _TOKENS_PER_PIECE):
            words = EncodedWords.of_columns(chunk)
            skip_lengths = from_binary(chunk["settled"], np.min_scalar_type(max_length))
            group_starts, row_offsets = _to_row_groups(chunk["row"].to_numpy())
            row_offsets = np.repeat(row_offsets, _uint16_counts(chunk["codes"]))
            for length, hashes in enumerate(words.hashes(max_length), 1):
                ends = np.flatnonzero((skip_lengths < length) & words.can_end(length))
                if length > 1:
                    ends = ends[table_filter.may_hold(hashes[ends])]
                yield _build_shuffle_blocks(
                    words,
                    ends,
                    length,
                    hashes[ends],
                    num_buckets,
                    row_offsets[ends],
                    group_starts[0],
                )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Build-side (lookup table) blocks sort first and are the only ones held in memory.
        build_blocks = []
        for blocks in _iter_chunks(batches, 2 * _TOKENS_PER_BUCKET):
            build_blocks.append(blocks.filter(pc.equal(blocks["home"], _NO_HOME)))
            if (probe_blocks := blocks[build_blocks[-1].num_rows :]).num_rows:
                row_ids, sums = _sums_by_row(
                    *_matches(
                        pa.concat_batches(build_blocks), probe_blocks, len(columns)
                    )
                )
                (group_starts, row_offsets), bounds = _to_row_groups(
                    row_ids
                ), _row_group_offsets(row_ids)
                arrays = [
                    group_starts[bounds[:-1]],
                    to_binary(row_offsets, bounds),
                    *(to_binary(column, bounds) for column in sums),
                ]
                yield pa.record_batch(arrays, ["home", "values", *columns])

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, _TOKENS_PER_PIECE, "values"):
            row_ids, sums = _sums_by_row(
                _decode_row_ids(chunk),
                [from_binary(chunk[name], np.float64) for name in columns],
            )
            yield pa.record_batch([row_ids, *sums], ["row", *columns])

    build_df = table.select(
        "key", *(F.col(name).cast("double") for name in columns)
    ).mapInArrow(emit_build_blocks, _SHUFFLE_BLOCK_SCHEMA)
    return (
        build_df.union(
            texts.select("row", "codes", "spelled", "settled").mapInArrow(
                emit_probe_blocks, _SHUFFLE_BLOCK_SCHEMA
            )
        )
        .repartitionById(num_buckets, "bucket")
        .sortWithinPartitions("home")
        .mapInArrow(
            join_partition,
            ", ".join(
                ["home BIGINT", *(f"{name} BINARY" for name in ("values", *columns))]
            ),
        )
        .hint("rebalance", "home")
        .sortWithinPartitions("home")
        .mapInArrow(
            merge_sums,
            ", ".join(["row BIGINT", *(f"{name} DOUBLE" for name in columns)]),
        )
        .groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in columns))
    )


def _bucket_count(texts: DataFrame, num_tokens: int) -> int:
    return max(
        num_tokens // _TOKENS_PER_BUCKET, get_shuffle_partitions(texts.sparkSession)
    )


def _uint16_counts(column: pa.Array) -> np.ndarray:
    """Return the number of uint16 elements in each binary value."""
    return pc.binary_length(column).to_numpy() // 2


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int, column: str = "codes"
) -> Iterator[pa.RecordBatch]:
    """Split the batches into chunks with about `size` uint16 elements in `column`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in split_by_size(_uint16_counts(batch[column]), size)
    )


def _iter_encoded_keys(
    batches: Iterator[pa.RecordBatch], alphabet: pa.Array
) -> Iterator[tuple[pa.RecordBatch, int, EncodedWords, np.ndarray]]:
    """Group rows by the word count of `key`, and yield each group's rows, length, encoded words and hashes."""
    for chunk in map(pa.concat_batches, batched(batches, _KEY_BATCHES_PER_CHUNK)):
        lengths = pc.count_substring(chunk["key"], " ").to_numpy() + 1
        for length in np.unique(lengths).tolist():
            group = chunk.filter(lengths == length)
            words = EncodedWords.of_keys(group["key"], alphabet)
            *_, hashes = words.hashes(length)
            yield group, length, words, hashes[length - 1 :: length]


def _build_shuffle_blocks(
    words: EncodedWords,
    ends: np.ndarray,
    length: int,
    hashes: np.ndarray,
    num_buckets: int,
    values: np.ndarray,
    group_start: int = _NO_HOME,
) -> pa.RecordBatch:
    """Hash-partition the sequences ending at `ends`, with their `values`, into one block per non-empty bucket."""
    bucket_ids = (hashes % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    sizes = np.bincount(bucket_ids)
    nonempty_buckets = np.flatnonzero(sizes)
    bounds = segment_offsets(sizes[nonempty_buckets])
    codes, literals = words.sequences(ends[order], length).columns(bounds * length)
    return pa.record_batch(
        {
            "bucket": nonempty_buckets.astype(np.int32),
            "length": np.full(len(nonempty_buckets), length, np.int32),
            "home": np.full(len(nonempty_buckets), group_start, np.int64),
            "codes": codes,
            "spelled": literals,
            "values": to_binary(values[order], bounds),
        }
    )


def _count_occurrences(
    ids: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence and the count for each id. `ids` must be dense (no gaps)."""
    counts = np.bincount(ids, weights).astype(np.int64)
    indices = np.empty(len(counts), np.int64)
    indices[ids] = np.arange(len(ids))
    return indices, counts


def _to_row_groups(row_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each row id into the start of its row group and its offset within that group."""
    row_offsets = row_ids % _ROWS_PER_HOME
    return row_ids - row_offsets, row_offsets.astype(np.uint16)


def _row_group_offsets(row_ids: np.ndarray | pa.Array) -> np.ndarray:
    return np.append(
        np.flatnonzero(
            np.diff(np.asarray(row_ids) // _ROWS_PER_HOME, prepend=_NO_HOME)
        ),
        len(row_ids),
    )


def _decode_row_ids(blocks: pa.RecordBatch) -> np.ndarray:
    group_starts = np.repeat(
        blocks["home"].to_numpy(), _uint16_counts(blocks["values"])
    )
    return group_starts + from_binary(blocks["values"], np.uint16)


def _matches(
    build_blocks: pa.RecordBatch, probe_blocks: pa.RecordBatch, num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join the blocks on sequence, and return each match's probe-side row id and build-side values."""
    row_ids, values = [], []
    for length in pc.unique(probe_blocks["length"]).tolist():
        build, probe = (
            blocks.filter(pc.equal(blocks["length"], length))
            for blocks in (build_blocks, probe_blocks)
        )
        columns = from_binary(build["values"], np.float64).reshape(-1, num_columns).T
        words = EncodedWords.of_columns(pa.concat_batches([build, probe]))
        sequence_ids = words.numbers(words.sequence_ends(length), length)
        build_count = columns.shape[1]
        build_index_by_id = np.full(sequence_ids.max() + 1, -1)
        build_index_by_id[sequence_ids[:build_count]] = np.arange(build_count)
        match_indices = build_index_by_id[sequence_ids[build_count:]]
        row_ids.append(_decode_row_ids(probe)[match_indices >= 0])
        values.append(columns.take(match_indices[match_indices >= 0], axis=1))
    return np.concatenate(row_ids), np.concatenate(values, axis=1)


def _sums_by_row(
    row_ids: np.ndarray, columns: Iterable[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct `row_ids` and the sum of each column per row id."""
    order = np.argsort(row_ids, kind="stable")
    starts = np.flatnonzero(np.diff(row_ids[order], prepend=-1))
    return row_ids[order[starts]], [
        np.add.reduceat(column[order], starts) for column in columns
    ]
