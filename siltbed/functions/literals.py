"""Literals embedded in query plans: value lists, control records and date ranges."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from siltbed.functions.expressions import literal


def nested_literal(value: Any, data_type: DataType) -> str:
    """Encode nested lists and dictionaries as a single expression that Catalyst constant-folds into a literal."""
    json_text = json.dumps(value, default=lambda dt: dt.isoformat())
    return f"from_json({literal(json_text)}, {literal(data_type.json())})"


def array_literal(values: Sequence[Any], element_type: DataType) -> str:
    return nested_literal(values, ArrayType(element_type))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few control rows, such as audit records, without using a Python worker."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.sql(f"SELECT inline({array_literal(list(rows), row_type)})")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return create_literal_df(spark, [], schema).limit(0)


def create_date_range_df(
    spark: SparkSession, start_date: date, end_date: date, column_name: str
) -> DataFrame:
    """Create a DataFrame with one row per day from `start_date` to `end_date`, inclusive."""
    day_offsets = spark.range(0, (end_date - start_date).days + 1, 1, 1)
    return day_offsets.selectExpr(
        f"date_add({literal(start_date)}, CAST(id AS INT)) AS {column_name}"
    )
