"""Row-level change feeds between table versions, and incremental updates of aggregates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.functions.expressions import column_list, quote_identifiers

VERSION = "_commit_version"
CHANGE_TYPE = "_change_type"
# Change types: an inserted row, a deleted row, and an updated row before and after the update.
INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"


def build_change_feed(
    snapshots: DataFrame, keys: Sequence[str], last_version: int
) -> DataFrame:
    """Build a change feed from full table snapshots, numbered consecutively in `_commit_version`.

    Each snapshot has one row per key, and the first is compared with an empty table. All snapshots are
    compared in one shuffle, using a window with one row per version. Comparisons are null-safe.
    """
    value_columns = [name for name in snapshots.columns if name not in (VERSION, *keys)]
    window_spec = f"PARTITION BY {column_list(keys)} ORDER BY {VERSION}"
    windowed = snapshots.selectExpr(
        *quote_identifiers(keys),
        VERSION,
        f"struct({column_list(value_columns)}) AS _row",
    ).selectExpr(
        "*",
        f"if(lag({VERSION}) OVER ({window_spec}) = {VERSION} - 1, lag(_row) OVER ({window_spec}), NULL) AS _before",
        f"lead({VERSION}, 1, {last_version + 1}) OVER ({window_spec}) > {VERSION} + 1 AS _vanishes",
    )
    is_updated = "_before IS NOT NULL AND _before IS DISTINCT FROM _row"
    change_types = f"""array(if(_before IS NULL, '{INSERT}', NULL), if({is_updated}, '{PREIMAGE}', NULL),
                      if({is_updated}, '{POSTIMAGE}', NULL), if(_vanishes, '{DELETE}', NULL))"""
    return (
        windowed.selectExpr("*", f"explode({change_types}) AS {CHANGE_TYPE}")
        .filter(f"{CHANGE_TYPE} IS NOT NULL")
        .selectExpr(
            f"CAST({VERSION} + if({CHANGE_TYPE} = '{DELETE}', 1, 0) AS BIGINT) AS {VERSION}",
            CHANGE_TYPE,
            *quote_identifiers(keys),
            *(
                f"if({CHANGE_TYPE} = '{PREIMAGE}', _before, _row).{name} AS {name}"
                for name in quote_identifiers(value_columns)
            ),
        )
    )


def diff(
    before: DataFrame, after: DataFrame, keys: Sequence[str], version: int
) -> DataFrame:
    """Return the changes from `before` to `after` as commit `version`. Missing columns are treated as null."""
    snapshots = after.selectExpr("*", f"{version} AS {VERSION}").unionByName(
        before.selectExpr("*", f"{version - 1} AS {VERSION}"), allowMissingColumns=True
    )
    return build_change_feed(snapshots, keys, version).filter(f"{VERSION} = {version}")


def update_totals_incrementally(
    totals: DataFrame,
    changes: DataFrame,
    group_columns: Sequence[str],
    count_column: str,
    sums: Mapping[str, str],
) -> DataFrame:
    """Update per-group totals from a change feed, without reading the source table.

    `count_column` holds each group's row count, and `sums` maps columns to the integer expressions
    they sum. Groups with no remaining rows are dropped.
    """
    sign = f"if({CHANGE_TYPE} IN ('{INSERT}', '{POSTIMAGE}'), 1L, -1L)"
    measures = {count_column: "1", **sums}
    deltas = changes.selectExpr(
        *quote_identifiers(group_columns),
        *(f"{sign} * coalesce({expr}, 0) AS {name}" for name, expr in measures.items()),
    )
    return (
        totals.unionByName(deltas)
        .groupBy(*quote_identifiers(group_columns))
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in measures))
        .filter(f"{count_column} > 0")
    )
