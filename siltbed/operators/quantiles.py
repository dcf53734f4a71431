"""Quantile split points that divide columns of any sortable type, including strings, into equal-frequency ranges."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from siltbed.functions.expressions import (
    any_of,
    quote_identifier,
    quote_identifiers,
    type_sql,
)
from siltbed.functions.literals import array_literal

# At this sample size, the probability of a quantile rank error above one percent is about 4 in a billion
# (Dvoretzky-Kiefer-Wolfowitz inequality).
PRECISE_SAMPLE_SIZE = 100_000


def sample_split_points(
    df: DataFrame, non_null_counts: Mapping[str, int], num_ranges: int, sample_size: int
) -> DataFrame:
    """Return a single row with an ascending array of `num_ranges - 1` quantile split points for each column.

    `non_null_counts` gives the approximate number of non-null values per column. Each column is downsampled to
    about `sample_size` values in one pass, so the cost of the sort does not grow with the table.
    """
    columns = [quote_identifier(name) for name in non_null_counts]
    sample_exprs = [
        f"if(rand({seed}) < {sample_size / max(count, 1):e}, {column}, NULL) AS {column}"
        for seed, (column, count) in enumerate(zip(columns, non_null_counts.values()))
    ]
    quantile_exprs = [
        f"transform(sequence(1, {num_ranges - 1}), "
        f"cut -> get({column}, CAST(ceil(cut / {num_ranges} * size({column})) - 1 AS INT))) AS {column}"
        for column in columns
    ]
    return (
        df.selectExpr(*sample_exprs)
        .filter(any_of(f"{column} IS NOT NULL" for column in columns))
        .selectExpr(
            *(f"sort_array(collect_list({column})) AS {column}" for column in columns)
        )
        .selectExpr(*quantile_exprs)
    )


def collect_split_points(
    df: DataFrame, non_null_counts: Mapping[str, int], num_ranges: int, sample_size: int
) -> dict[str, list[Any]]:
    """Collect `sample_split_points` as JSON values. As plan literals, they are stable when Spark recomputes a task."""
    split_points_json = (
        sample_split_points(df, non_null_counts, num_ranges, sample_size)
        .selectExpr("to_json(struct(*))")
        .first()[0]
    )
    return {
        name: [point for point in points if point is not None]
        for name, points in json.loads(split_points_json).items()
    }


def with_range_number(
    df: DataFrame, column: str, split_points: Sequence[Any], output_col: str
) -> DataFrame:
    """Add `output_col` with the number of `split_points` at or below the column's value, or 0 for null.

    `split_points` must be ascending, as returned by `collect_split_points`. The binary search is unrolled
    into one expression per level, which keeps it eligible for code generation.
    """
    data_type = df.schema.toNullable()[column].dataType
    # Cast the value to the exact type of the split points once to avoid an implicit cast at every level.
    search_exprs = [
        f"CAST({quote_identifier(column)} AS {type_sql(data_type)}) AS _sought"
    ]
    index_expr = "0"
    for level in reversed(range(len(split_points).bit_length())):
        stride = 1 << level
        pivot_expr = f"get({array_literal(split_points[stride - 1 :: 2 * stride], data_type)}, {index_expr})"
        search_exprs.append(
            f"2 * {index_expr} + if({pivot_expr} <= _sought, 1, 0) AS _level_{level}"
        )
        index_expr = f"_level_{level}"
    return df.selectExpr("*", *search_exprs).selectExpr(
        *quote_identifiers(df.columns), f"{index_expr} AS {output_col}"
    )


def range_bounds(df: DataFrame, columns: Sequence[str], num_ranges: int) -> DataFrame:
    """Return each column's approximate quantiles as `cut_no` and `<column>_bound`, within one percent rank error."""
    non_null_counts = df.selectExpr(
        *(f"count({quote_identifier(name)})" for name in columns)
    ).first()
    split_points_df = sample_split_points(
        df, dict(zip(columns, non_null_counts)), num_ranges, PRECISE_SAMPLE_SIZE
    )
    return split_points_df.selectExpr(
        f"explode(sequence(1, {num_ranges - 1})) AS cut_no", "*"
    ).selectExpr(
        "cut_no",
        *(
            f"get({quote_identifier(name)}, cut_no - 1) AS {quote_identifier(name + '_bound')}"
            for name in columns
        ),
    )
