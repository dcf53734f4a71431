"""Type 2 slowly changing dimensions (SCD2) maintained from full snapshots.

A version is valid from `from_date` (inclusive) to `to_date` (exclusive). `current` marks open versions, and
`deleted_date` is set on versions closed because their key was missing from a snapshot. A key can be flagged as
*held* in a snapshot, for example because its row was quarantined, in which case its state is left unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.functions.expressions import (
    OPEN_TIME,
    column_list,
    date_array,
    literal,
    start_of_day,
    quote_identifiers,
)

VALIDITY_COLUMNS = ("from_date", "to_date", "current", "deleted_date")
HELD = "_held"


def apply_snapshot(
    open_versions_df: DataFrame,
    snapshot_df: DataFrame,
    keys: Sequence[str],
    snapshot_date: date,
) -> DataFrame:
    """Apply the latest snapshot, taken on `snapshot_date`, and return the versions that replace the open ones.

    `snapshot_df` has one row per key and a boolean `_held`. Closed versions are not read, so the cost scales
    with the size of the snapshot rather than the history.
    """
    snapshot_ts = start_of_day(literal(snapshot_date))
    to_date_expr = f"if(_changed, {snapshot_ts}, {OPEN_TIME})"
    versions_expr = f"""array(
        struct(_stored AS _values, from_date, {to_date_expr} AS to_date, _changed AND _seen IS NULL AS _deleted),
        struct(if(_changed, _seen, NULL) AS _values, {snapshot_ts} AS from_date, {OPEN_TIME} AS to_date, false AS _deleted))"""
    spans_df = _compare_with_snapshot(open_versions_df, snapshot_df, keys).selectExpr(
        *quote_identifiers(keys), f"inline({versions_expr})"
    )
    return _spans_to_versions(spans_df, keys)


def backfill_snapshot(
    versions_df: DataFrame,
    snapshot_df: DataFrame,
    keys: Sequence[str],
    snapshot_date: date,
    later_snapshot_dates: Sequence[date],
    later_held_keys_df: DataFrame,
) -> DataFrame:
    """Rewrite `versions_df` as if a late snapshot had been applied in order, replacing any other for that date.

    `versions_df` must include all versions that end on or after `snapshot_date`. `later_snapshot_dates` lists the
    later snapshots already applied, and `later_held_keys_df` has the keys and `day` of every row held in them.
    A key's state from the late snapshot stays in effect until the next snapshot in which that key is not held.
    """
    key_cols = quote_identifiers(keys)
    snapshot_ts = start_of_day(literal(snapshot_date))
    values_expr = f"struct({column_list(_attribute_columns(versions_df, keys))})"
    held_dates_df = later_held_keys_df.groupBy(*key_cols).agg(
        F.expr("collect_set(day) AS _held_days")
    )
    restore_ts = start_of_day(
        f"array_min(array_except({date_array(later_snapshot_dates)}, coalesce(_held_days, array())))"
    )

    # Each event sets a key's values from its timestamp onward; null values mean the key is absent. On timestamp
    # ties, the lowest `_precedence` wins. The snapshot event of a held key only cancels the events it ties with.
    existing_events_df = versions_df.selectExpr(
        *key_cols,
        f"inline(array(struct(from_date, {values_expr} AS _values), struct(deleted_date AS from_date, NULL AS _values)))",
        "0 AS _precedence",
        "false AS _void",
    )
    snapshot_event_expr = f"struct({snapshot_ts} AS from_date, _seen AS _values, -1 AS _precedence, {HELD} IS TRUE AS _void)"
    restore_event_expr = f"struct({restore_ts} AS from_date, _stored AS _values, 1 AS _precedence, false AS _void)"
    backfill_events_df = (
        _compare_with_snapshot(
            versions_df.filter(
                f"from_date <= {snapshot_ts} AND {snapshot_ts} < to_date"
            ),
            snapshot_df,
            keys,
        )
        .filter(f"_changed OR {HELD}")
        .join(held_dates_df, list(keys), "left")
        .selectExpr(
            *key_cols, f"inline(array({snapshot_event_expr}, {restore_event_expr}))"
        )
    )
    window = f"PARTITION BY {column_list(keys)} ORDER BY from_date, _precedence"
    spans_df = (
        existing_events_df.unionByName(backfill_events_df)
        .filter("from_date IS NOT NULL")
        .selectExpr("*", f"lag(from_date) OVER ({window}) <=> from_date AS _overruled")
        .filter("NOT (_overruled OR _void)")
        .selectExpr("*", f"lag(_values) OVER ({window}) <=> _values AS _repeats")
        .filter("NOT _repeats")
        .selectExpr(
            *key_cols,
            "_values",
            "from_date",
            f"lead(from_date, 1, {OPEN_TIME}) OVER ({window}) AS to_date",
            f"lead(_values IS NULL, 1, false) OVER ({window}) AS _deleted",
        )
    )
    return _spans_to_versions(spans_df, keys)


def _attribute_columns(versions_df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [
        name for name in versions_df.columns if name not in (*keys, *VALIDITY_COLUMNS)
    ]


def _compare_with_snapshot(
    versions_df: DataFrame, snapshot_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key's existing values (`_stored`), `from_date`, snapshot values (`_seen`) and `_changed` flag."""
    values_expr = f"struct({column_list(_attribute_columns(versions_df, keys))})"
    existing_df = versions_df.selectExpr(
        *quote_identifiers(keys), f"{values_expr} AS _stored", "from_date"
    )
    incoming_df = snapshot_df.selectExpr(
        *quote_identifiers(keys), f"{values_expr} AS _seen", HELD
    )
    return existing_df.join(incoming_df, list(keys), "full").selectExpr(
        "*", f"{HELD} IS NOT TRUE AND _stored IS DISTINCT FROM _seen AS _changed"
    )


def _spans_to_versions(spans_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return spans_df.filter("_values IS NOT NULL").selectExpr(
        *quote_identifiers(keys),
        "_values.*",
        "from_date",
        "to_date",
        f"to_date = {OPEN_TIME} AS current",
        "if(_deleted, to_date, NULL) AS deleted_date",
    )
