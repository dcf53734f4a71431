"""Coverage checks: keys that a join drops or duplicates, and dates with missing data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.functions.expressions import literal, all_not_null, quote_identifiers


def join_cardinalities(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the non-null join keys that are not one-to-one, with `left_rows`, `right_rows` and `joined_rows`.

    Only per-key counts are computed. The join itself, which may fan out, is never executed.
    """
    join_keys = quote_identifiers(on)
    combined_df = left.selectExpr(*join_keys, "true AS _is_left").unionByName(
        right.selectExpr(*join_keys, "false AS _is_left")
    )
    return (
        combined_df.filter(all_not_null(on))
        .groupBy(*join_keys)
        .agg(
            F.expr("count_if(_is_left) AS left_rows"),
            F.expr("count_if(NOT _is_left) AS right_rows"),
        )
        .filter("left_rows <> 1 OR right_rows <> 1")
        .selectExpr("*", "left_rows * right_rows AS joined_rows")
    )


def find_delivery_gaps(files_df: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Return each feed's date ranges with no usable file, between the first and last file date across all feeds.

    `files_df` has one row per file, with `feed`, `file_date` and a boolean `usable`.
    """
    # Add a sentinel date just outside each end of the range so leading and trailing gaps are detected too.
    sentinels_df = (
        files_df.selectExpr(
            "array(date_sub(min(file_date), 1), date_add(max(file_date), 1)) AS edges"
        )
        .selectExpr("explode(edges) AS file_date")
        .selectExpr(
            f"explode(array({', '.join(map(literal, feeds))})) AS feed", "file_date"
        )
    )
    return (
        files_df.filter("usable")
        .select("feed", "file_date")
        .unionByName(sentinels_df)
        .selectExpr(
            "feed",
            "date_add(file_date, 1) AS gap_start",
            "date_sub(lead(file_date) OVER (PARTITION BY feed ORDER BY file_date), 1) AS gap_end",
        )
        .filter("gap_start <= gap_end")
        .selectExpr("*", "datediff(gap_end, gap_start) + 1 AS gap_days")
    )
