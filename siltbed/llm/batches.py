"""Executor-side text helpers that split Arrow batches into size-bounded chunks and tokenize them."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PIECE_BYTES, BATCH_BYTES = 1 << 20, 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Word separator sets: ASCII whitespace, or every non-alphanumeric ASCII character.
WHITE_SPACE = string.whitespace.encode()
NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to about `BATCH_BYTES` of whole rows, unless the session already configures a size.

    Spark's default lets a batch of texts reach tens of megabytes. The JVM and every Python worker hold several
    off-heap copies of a batch and retain that memory for later jobs. The batch size does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def apply_text_kernel(
    kernel: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    piece_bytes: int = PIECE_BYTES,
) -> Column:
    """Apply `kernel` to the `text` column as an Arrow UDF, returning a struct with the fields in `schema_ddl`.

    The kernel receives chunks of about `piece_bytes` of whole texts, with nulls replaced by empty strings, and
    returns one array per field. Only the `text` column is sent to Python.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_schema(schema))

    def process_chunk(chunk: pa.Array) -> pa.Array:
        arrays = [
            pa.array(values).cast(field.type)
            for values, field in zip(kernel(chunk), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def measure_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_chunk(chunk) for chunk in pieces(texts, piece_bytes)]
        )

    return F.arrow_udf(measure_texts, schema)(F.col("text").cast("string"))


def pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about `piece_bytes` without splitting a text. Nulls become empty strings."""
    for chunk_slice in split_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), piece_bytes
    ):
        yield texts[chunk_slice].fill_null("")


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices by size. A slice may exceed `limit` by less than its last element's size."""
    split_points = np.flatnonzero(np.diff(segment_offsets(sizes)[:-1] // limit)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(sizes)])
    ]


def segment_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_segments(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within that segment, given consecutive segment sizes."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - segment_offsets(sizes)[segment_ids],
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum `values` within each segment delimited by `offsets`, which must span the whole array."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def index_in(
    values: pa.Array | np.ndarray, value_set: pa.Array | np.ndarray
) -> np.ndarray:
    """Return each value's index among the distinct values in `value_set`, or -1 if it is not found."""
    return (
        pc.index_in(values, value_set=pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of `texts` and the offsets delimiting each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_one_of(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that belong to `byte_set`."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_set for byte in range(256))), bool
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Tokens of multiple texts in one flat array. The tokens of text i are `values[bounds[i]:bounds[i + 1]]`."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> TokenizedTexts:
        data, text_offsets = utf8_bytes(texts)
        in_token = ~is_one_of(data, separators)
        after_boundary = np.concatenate([[True], ~in_token])
        after_boundary[text_offsets] = True
        is_token_start = in_token & after_boundary[:-1]
        token_bytes = data[in_token]
        offsets = np.append(np.flatnonzero(is_token_start[in_token]), len(token_bytes))
        values = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(token_bytes)
        )
        return cls(
            values, np.searchsorted(np.flatnonzero(is_token_start), text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` tokens that fits within a single text."""
        return np.flatnonzero(
            np.arange(len(self.values)) + width
            <= np.repeat(self.bounds[1:], self.counts)
        )
