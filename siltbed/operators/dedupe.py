"""Deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. `keys` and `order_by` are SQL expressions, such as `row_id DESC` for the latter.

    Spark plans `row_number() = 1` as a window group limit before the shuffle, so each task emits at most
    one row per key and a heavily skewed key costs no more than any other.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by or keys)}"
    return (
        df.selectExpr("*", f"row_number() OVER ({window}) AS _place")
        .filter("_place = 1")
        .drop("_place")
    )
