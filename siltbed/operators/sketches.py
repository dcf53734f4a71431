"""Cardinality and frequency estimates from fixed-size sketches, for sizing loads without shuffling their keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.functions.expressions import quote_identifier

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
HLL_PRECISION = 14
# A frequent-items sketch with k counters has an error of at most 3.5 / k of the total row count.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_distinct_keys_per_load(
    df: DataFrame, key_col: str, load_col: str
) -> DataFrame:
    """Return each load's exact `row_count` and approximate distinct key counts `ids_in_load` and `ids_to_date`.

    The cumulative union runs over just one sketch per load.
    """
    load_col = quote_identifier(load_col)
    sketches_df = df.groupBy(load_col).agg(
        F.expr("count(*) AS row_count"),
        F.expr(
            f"hll_sketch_agg({quote_identifier(key_col)}, {HLL_PRECISION}) AS sketch"
        ),
    )
    return sketches_df.selectExpr(
        load_col,
        "row_count",
        "hll_sketch_estimate(sketch) AS ids_in_load",
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY {load_col})) AS ids_to_date",
    )


def find_frequent_keys(df: DataFrame, key_col: str, share: float) -> DataFrame:
    """Return the heavy hitters: every non-null key with at least `share` of the rows, and none below `share / 2`.

    `total_rows` is exact, and the error in `estimated_rows` is at most `share * total_rows / 8`.
    """
    key_col = quote_identifier(key_col)
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR * 8 / share)
    num_candidates = math.ceil(2 / share)
    # A single task merges the per-partition sketches, so scale their number with the cluster, not the table.
    max_partitions = 4 * df.sparkSession.sparkContext.defaultParallelism
    keys_df = (
        df.select(key_col).filter(f"{key_col} IS NOT NULL").coalesce(max_partitions)
    )
    return (
        keys_df.selectExpr(
            f"approx_top_k({key_col}, {num_candidates}, {num_counters}) AS top",
            "count(*) AS total_rows",
        )
        .selectExpr(f"inline(top) AS ({key_col}, estimated_rows)", "total_rows")
        .filter(f"estimated_rows >= {0.75 * share}D * total_rows")
    )
