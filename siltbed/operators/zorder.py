"""Z-order clustering, which enables data skipping on multiple columns using Parquet min/max statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from siltbed.functions.expressions import quote_identifiers
from siltbed.operators.quantiles import collect_split_points, with_range_number
from siltbed.operators.skew import SPREAD, with_salt

CELLS_PER_FILE = 64
MAX_BITS_PER_COLUMN = 12
SAMPLES_PER_RANGE = 100


def repartition_by_zorder(
    rows: DataFrame,
    columns: Sequence[str],
    num_files: int,
    row_count: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Repartition `rows` into `num_files` evenly sized partitions, Z-ordered by `columns`.

    The Z-value interleaves the bits of each column's quantile range index, which works for any data type and
    distribution. `within` lists partition columns to sort by before the Z-value. Rows with the same Z-value
    may span partitions, so a frequent value does not produce an oversized file.
    """
    bits = math.ceil(math.log2(num_files * CELLS_PER_FILE) / len(columns))
    bits = min(bits, MAX_BITS_PER_COLUMN, 62 // len(columns))
    split_points = collect_split_points(
        rows, dict.fromkeys(columns, row_count), 1 << bits, SAMPLES_PER_RANGE << bits
    )
    # Heavy row duplication is only possible if every column has a value frequent enough to repeat as a split point.
    may_have_duplicates = all(
        len(set(map(str, values))) < len(values) for values in split_points.values()
    )
    binned_df = with_salt(rows, split_copies=may_have_duplicates)
    range_columns = [f"_range_{index}" for index in range(len(columns))]
    for column, range_column in zip(columns, range_columns):
        binned_df = with_range_number(
            binned_df, column, split_points[column], range_column
        )
    z_value_expr = " | ".join(
        f"shiftleft(shiftright({range_column}, {bit}) & 1L, {bit * len(columns) + index})"
        for index, range_column in enumerate(reversed(range_columns))
        for bit in range(bits)
    )
    sort_columns = [*quote_identifiers(within), "_z"]
    return (
        binned_df.selectExpr(
            *quote_identifiers(rows.columns), f"{z_value_expr} AS _z", SPREAD
        )
        .repartitionByRange(num_files, *sort_columns, SPREAD)
        .sortWithinPartitions(*sort_columns)
        .drop("_z", SPREAD)
    )
