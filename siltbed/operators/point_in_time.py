"""Point-in-time queries over a CDC feed: snapshots, daily totals and as-of joins.

Each operator first deduplicates to one change per key and day. This reduces hot keys before any shuffle and
limits each window partition to at most one row per calendar day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.functions.expressions import (
    column_list,
    date_array,
    column_diff_conditions,
    literal,
    concat_matching_names,
    all_not_null,
    quote_identifier,
    quote_identifiers,
)
from siltbed.functions.literals import create_date_range_df
from siltbed.operators.skew import SALT, HotKeys
from siltbed.operators.versions import ChangeLog, get_latest_changes


def rows_as_of(
    changes_df: DataFrame,
    change_log: ChangeLog,
    dates: Sequence[date],
    output_col: str = "as_of",
) -> DataFrame:
    """Return the live rows as of the end of each of `dates`, with the date in a leading `output_col` column."""
    dates = sorted(set(dates))
    if not dates:
        return changes_df.selectExpr(f"CAST(NULL AS DATE) AS {output_col}", "*").limit(
            0
        )
    start_index_cases = "".join(
        f" WHEN {change_log.day} <= {literal(as_of_date)} THEN {i}"
        for i, as_of_date in enumerate(dates, start=1)
    )
    indexed_df = changes_df.filter(
        f"{change_log.day} <= {literal(dates[-1])}"
    ).selectExpr("*", f"CASE{start_index_cases} END AS _from")
    end_index_expr = f"lead(_from, 1, {len(dates) + 1}) OVER (PARTITION BY {column_list(change_log.keys)} ORDER BY _from)"
    return (
        get_latest_changes(indexed_df, change_log, "_from")
        .selectExpr("*", f"{end_index_expr} AS _until")
        .filter(f"NOT {change_log.is_delete}")
        .selectExpr(
            f"explode(slice({date_array(dates)}, _from, _until - _from)) AS {output_col}",
            *quote_identifiers(changes_df.columns),
        )
    )


def compute_daily_totals(
    changes_df: DataFrame,
    change_log: ChangeLog,
    start_date: date,
    end_date: date,
    measures: Mapping[str, str],
) -> DataFrame:
    """Sum each integer measure over the rows that are live at the end of each `as_of` date.

    Rows are not exploded across the dates they cover. Each change contributes its delta from the key's
    previous state, and a running sum over the date range accumulates the deltas.
    """
    measures_df = changes_df.filter(
        f"{change_log.day} <= {literal(end_date)}"
    ).selectExpr(
        "*",
        f"greatest({change_log.day}, {literal(start_date)}) AS as_of",
        *(
            f"if({change_log.is_delete}, 0L, coalesce({expr}, 0L)) AS {name}"
            for name, expr in measures.items()
        ),
    )
    window = f"PARTITION BY {column_list(change_log.keys)} ORDER BY as_of"
    deltas_df = get_latest_changes(measures_df, change_log, "as_of").selectExpr(
        "as_of",
        *(f"{name} - lag({name}, 1, 0) OVER ({window}) AS {name}" for name in measures),
    )
    return (
        deltas_df.unionByName(
            create_date_range_df(
                changes_df.sparkSession, start_date, end_date, "as_of"
            ),
            allowMissingColumns=True,
        )
        .groupBy("as_of")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures))
        .selectExpr(
            "as_of",
            *(f"sum({name}) OVER (ORDER BY as_of) AS {name}" for name in measures),
        )
    )


def join_as_of(
    probe_df: DataFrame,
    date_col: str,
    changes_df: DataFrame,
    change_log: ChangeLog,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a `change` struct to each probe row with the `value_cols` of its key's latest change as of `date_col`.

    Deletes count as changes; `change` is null if there is no match. Both sides are unioned and sorted
    per key, so a probe row is never paired with more than one change. Hot keys on the probe side are salted.
    """
    hot_keys = HotKeys.find(probe_df, change_log.keys)
    key_cols = quote_identifiers(change_log.keys)
    keyed_changes_df = changes_df.filter(all_not_null(change_log.keys)).selectExpr(
        "*", f"{change_log.day} AS _day"
    )
    daily_changes_df = get_latest_changes(
        keyed_changes_df, change_log, "_day"
    ).selectExpr(
        *key_cols,
        "_day",
        "false AS _is_probe",
        f"struct({column_list(value_cols)}) AS change",
    )
    salted_probe_df = hot_keys.scatter(probe_df).selectExpr(
        "*", f"{quote_identifier(date_col)} AS _day", "true AS _is_probe"
    )
    window = f"PARTITION BY {', '.join(key_cols)}, {SALT} ORDER BY _day, _is_probe ROWS UNBOUNDED PRECEDING"
    return (
        salted_probe_df.unionByName(
            hot_keys.replicate(daily_changes_df), allowMissingColumns=True
        )
        .selectExpr(
            *quote_identifiers(probe_df.columns),
            "_is_probe",
            f"last(change, true) OVER ({window}) AS change",
        )
        .filter("_is_probe")
        .drop("_is_probe")
    )


def reconcile_snapshot(
    snapshot_df: DataFrame,
    feed_state_df: DataFrame,
    on: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return the keys that differ between a snapshot and the state derived from a feed, each with one row per key.

    `issue` is only_in_snapshot, only_in_feed or differs. For differs, `differing_columns` lists the mismatches.
    """
    join_keys = quote_identifiers(on)
    values_expr = f"struct({column_list(columns)})"
    in_both = "snapshot IS NOT NULL AND feed IS NOT NULL"
    return (
        snapshot_df.selectExpr(*join_keys, f"{values_expr} AS snapshot")
        .join(
            feed_state_df.selectExpr(*join_keys, f"{values_expr} AS feed"),
            list(on),
            "full",
        )
        .filter("snapshot IS DISTINCT FROM feed")
        .selectExpr(
            *join_keys,
            "CASE WHEN feed IS NULL THEN 'only_in_snapshot' WHEN snapshot IS NULL THEN 'only_in_feed' "
            "ELSE 'differs' END AS issue",
            f"if({in_both}, {concat_matching_names(column_diff_conditions('snapshot', 'feed', columns))}, NULL) AS differing_columns",
        )
    )
