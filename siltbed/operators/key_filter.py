"""A bounded-size broadcast Bloom filter that prunes most non-matching rows of a large table before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.functions.expressions import column_list

# Maximum number of 64-bit words (one per row). Keeps the broadcast under 100 MB regardless of the key count.
WORDS = 2**21
# At this key count the false positive rate is about 40%. Beyond it the filter is not worth its cost.
USEFUL_KEYS = 32 * WORDS


@dataclass(frozen=True)
class KeyFilter:
    """A single-hash Bloom filter over keys. False positives are possible, but false negatives are not.

    Callers must therefore produce the same result despite false positives. Null is treated as a regular value.
    """

    key_hash: str
    words: DataFrame

    @staticmethod
    def of(rows: DataFrame, keys: Sequence[str]) -> KeyFilter:
        key_hash = f"xxhash64({column_list(keys)})"
        words_df = rows.groupBy(F.expr(f"{_word_index(key_hash)} AS _word")).agg(
            F.expr(f"bit_or({_bit_mask(key_hash)}) AS _bits")
        )
        return KeyFilter(key_hash, words_df)

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return all matching rows plus false positives. Rows that share a key are kept or dropped together."""
        return self._join(rows, "left_semi")

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the rows that `passing` filters out."""
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        is_bit_set = f"{_word_index(self.key_hash)} = _word AND (_bits & {_bit_mask(self.key_hash)}) <> 0"
        return rows.join(F.broadcast(self.words), F.expr(is_bit_set), how)


def _word_index(key_hash: str) -> str:
    return f"pmod(shiftright({key_hash}, 6), {WORDS})"


def _bit_mask(key_hash: str) -> str:
    return f"shiftleft(1L, CAST({key_hash} & 63 AS INT))"
