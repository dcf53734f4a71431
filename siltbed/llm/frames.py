"""Projections and column expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltbed.functions.expressions import quote_identifier


def pack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct to avoid name collisions, and add `columns` alongside it."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unpack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Unpack the `row` struct. Each of `columns` replaces the field of the same name, or is appended if none exists."""
    fields = [
        (
            columns.pop(name.lower()).alias(name.lower())
            if name.lower() in columns
            else F.col(f"row.{quote_identifier(name)}")
        )
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(*fields, *(value.alias(name) for name, value in columns.items()))


def document_key(*extra_cols: Column) -> Column:
    """Build a non-null join key that distinguishes rows with duplicate or null ids by their text and `extra_cols`."""
    # A nullable hash keeps the key's type identical to that of its stored copies. A cast in a join would add a shuffle.
    return F.struct(
        "doc_id",
        F.when(F.col("text").isNotNull(), F.xxhash64("text", *extra_cols)).alias(
            "text_hash"
        ),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in `text`, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
