"""Lossless dictionary encoding of tokens: two-byte codes for common words, strings for out-of-vocabulary (OOV) ones."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siltbed.llm.batches import (
    segment_offsets,
    enumerate_segments,
    index_in,
    utf8_bytes,
)

# A word's code is its index in the vocabulary (`alphabet`), with the end token first. OOV words share the last code.
END, SPELLED = 0, 0xFFFF
ENCODED_COLUMNS = "codes BINARY, spelled STRING"

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the rows of `values` between adjacent `offsets` into binary values that are opaque to Spark."""
    row_bytes = values.itemsize * math.prod(values.shape[1:])
    buffers = [None, pa.py_buffer(offsets * row_bytes), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(column: pa.Array, dtype: np.dtype) -> np.ndarray:
    return utf8_bytes(column)[0].view(dtype)


@dataclass(frozen=True)
class EncodedWords:
    """A flat array of encoded words: either whole texts, each with an end token, or n-grams of equal length.

    OOV words have the code `SPELLED` and are stored in order in `spelled`.
    """

    codes: np.ndarray
    spelled: pa.Array

    @classmethod
    def of(cls, words: pa.Array, token_ids: np.ndarray) -> EncodedWords:
        """Encode `words` using `token_ids`, which holds each word's vocabulary index, or -1 if it has none."""
        codes = np.where(
            (token_ids < 0) | (token_ids > SPELLED), SPELLED, token_ids
        ).astype(np.uint16)
        return cls(codes, words.filter(codes == SPELLED))

    @classmethod
    def of_keys(cls, keys: pa.Array, alphabet: pa.Array) -> EncodedWords:
        words = pc.split_pattern(keys.cast(pa.string()), " ").flatten()
        return cls.of(words, index_in(words, alphabet))

    @classmethod
    def of_columns(cls, batch: pa.RecordBatch) -> EncodedWords:
        oov_column = batch["spelled"].cast(pa.string())
        oov_words = pc.split_pattern(
            oov_column.filter(pc.not_equal(oov_column, "")), " "
        ).flatten()
        return cls(from_binary(batch["codes"], np.uint16), oov_words)

    def columns(self, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Serialize to `ENCODED_COLUMNS`, with one row per segment delimited by `offsets`."""
        oov_offsets = np.searchsorted(self._spelled_places, offsets).astype(np.int32)
        oov_lists = pa.ListArray.from_arrays(oov_offsets, self.spelled)
        return to_binary(self.codes, offsets), pc.binary_join(oov_lists, " ")

    def keys(self, length: int, alphabet: pa.Array) -> pa.Array:
        """Decode the stored n-grams of `length` words into space-separated string keys."""
        indices = self.codes.astype(np.int64)
        indices[self._spelled_places] = len(alphabet) + np.arange(len(self.spelled))
        words = pa.concat_arrays([alphabet, self.spelled])
        return pc.binary_join_element_wise(
            *(words.take(indices[i::length]) for i in range(length)), " "
        )

    def sequences(self, end_indices: np.ndarray, length: int) -> EncodedWords:
        """Extract the n-grams ending at `end_indices`. Indexing before the first text wraps to the last end token."""
        indices = np.column_stack(
            [end_indices - lag for lag in reversed(range(length))]
        ).ravel()
        codes = self.codes[indices]
        return EncodedWords(
            codes,
            self.spelled.take(
                self._in_spelled[indices[np.flatnonzero(codes == SPELLED)]]
            ),
        )

    def sequence_ends(self, length: int) -> np.ndarray:
        """Return the index of the last word in each stored n-gram of `length` words."""
        return np.arange(length - 1, len(self.codes), length)

    def can_end(self, length: int) -> np.ndarray:
        """Return a mask of the tokens with enough preceding context in their text to end an n-gram of `length`."""
        has_context = np.ones(len(self.codes), bool)
        for lag in range(1, length - 1):
            has_context &= np.roll(self.codes, lag) != END
        return has_context

    def hashes(self, max_length: int) -> Iterator[np.ndarray]:
        """Yield hashes of the n-grams ending at each token, for each length from 1 to `max_length`.

        Hashes can collide, so they are used for filtering and partitioning but never as unique keys.
        """
        words = self.codes.astype(np.uint64)
        hashes = np.full(len(self.codes), _HASH_MULTIPLIER)
        words[self._spelled_places] = _word_hashes(self.spelled)
        for _ in range(max_length):
            hashes = np.roll(hashes, 1)
            hashes += words
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> 32
            yield hashes

    def numbers(self, end_indices: np.ndarray, length: int) -> np.ndarray:
        """Assign compact, collision-free ids to the n-grams of `length` words ending at `end_indices`.

        Equal n-grams share an id. When `length` is greater than 1, the ids are contiguous and start at 0.
        """
        token_ids = self.codes.astype(np.int32)
        oov_encoded = pc.dictionary_encode(self.spelled)
        token_ids[self._spelled_places] = SPELLED + oov_encoded.indices.to_numpy()
        ngram_ids = token_ids[end_indices].astype(np.int64)
        for lag in range(1, length):
            ngram_ids *= SPELLED + len(oov_encoded.dictionary)
            ngram_ids += token_ids[end_indices - lag]
            ngram_ids = dense_ranks(ngram_ids)
        return ngram_ids

    @cached_property
    def _spelled_places(self) -> np.ndarray:
        return np.flatnonzero(self.codes == SPELLED)

    @cached_property
    def _in_spelled(self) -> np.ndarray:
        """A lookup from each OOV word's position in `codes` to its index in `spelled`."""
        indices = np.zeros(len(self.codes), np.int32)
        indices[self._spelled_places] = np.arange(len(self.spelled))
        return indices


def dense_ranks(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value. Values must be non-negative 64-bit integers."""
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(values, return_inverse=True)[1]
    # Sorting values with their index packed into the low bits is faster than an argsort or a hash table.
    sort_keys = values << index_bits
    sort_keys |= np.arange(len(values))
    sort_keys.sort()
    indices = sort_keys & ((1 << index_bits) - 1)
    sort_keys >>= index_bits
    ranks = np.zeros(len(values), np.int64)
    ranks[indices[1:]] = np.cumsum(sort_keys[1:] != sort_keys[:-1])
    return ranks


def _word_hashes(words: pa.Array) -> np.ndarray:
    """Hash all bytes of each word in 8-byte chunks. Words must be non-empty."""
    data, offsets = utf8_bytes(words)
    uint64_windows = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    chunk_counts = (np.diff(offsets) + 7) // 8
    word_indices, chunk_indices = enumerate_segments(chunk_counts)
    starts = offsets[word_indices] + 8 * chunk_indices
    excess_bits = 8 * np.maximum(starts + 8 - offsets[1:][word_indices], 0)
    terms = uint64_windows[starts] << excess_bits.view(np.uint64)
    terms ^= terms >> 32
    terms *= np.cumprod(np.full(chunk_counts.max(initial=0), _HASH_MULTIPLIER))[
        chunk_indices
    ]
    terms ^= terms >> 32
    return np.add.reduceat(terms, segment_offsets(chunk_counts)[:-1])
