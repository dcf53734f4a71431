"""CDC feed reports: actions per load, attribute changes, and late, duplicate or out-of-order records.

A load is the set of rows that share a value of a date column. Each report describes the effect of applying
the loads sequentially, but runs as a single query over the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.functions.expressions import (
    column_list,
    column_diff_conditions,
    literal,
    concat_matching_names,
    all_not_null,
    quote_identifier,
    quote_identifiers,
)
from siltbed.operators.skew import semi_join_keys
from siltbed.operators.timeline import Timeline
from siltbed.operators.versions import DELETE, INSERT, IS_DELETE, UPDATE, ChangeLog


def count_actions(
    changes_df: DataFrame, change_log: ChangeLog, load_col: str, loads_df: DataFrame
) -> DataFrame:
    """Count the inserted, updated, deleted and unchanged keys per load, and the `live_ids` after each load.

    `loads_df` lists every load to report in `load_col`, including loads with no changes. Changes are first
    aggregated to one row per key and load, so no window partition has more rows than there are loads.
    """
    time_col = quote_identifier(change_log.time)
    load_col = quote_identifier(load_col)
    latest_per_load_df = changes_df.groupBy(
        *quote_identifiers(change_log.keys), load_col
    ).agg(
        F.expr(f"max({time_col}) AS newest"),
        F.expr(f"max(if({change_log.is_delete}, {time_col}, NULL)) AS newest_delete"),
    )
    window = f"PARTITION BY {column_list(change_log.keys)} ORDER BY {load_col}"
    states_df = latest_per_load_df.selectExpr(
        "*",
        f"max(struct(newest AS time, newest <=> newest_delete AS deleted)) OVER ({window}) AS after",
    ).selectExpr(load_col, "after", f"lag(after) OVER ({window}) AS before")
    action_expr = """CASE WHEN coalesce(before.deleted, true) THEN if(after.deleted, 'unchanged', 'inserted')
                     WHEN after.deleted THEN 'deleted'
                     WHEN after.time > before.time THEN 'updated'
                     ELSE 'unchanged' END"""
    actions = ("inserted", "updated", "deleted", "unchanged")
    return (
        states_df.selectExpr(load_col, f"{action_expr} AS action")
        .unionByName(loads_df, allowMissingColumns=True)
        .groupBy(load_col)
        .agg(
            *(
                F.expr(f"count_if(action = '{action}') AS {action}")
                for action in actions
            )
        )
        .selectExpr(
            "*", f"sum(inserted - deleted) OVER (ORDER BY {load_col}) AS live_ids"
        )
    )


def get_history_appends(
    changes_df: DataFrame, change_log: ChangeLog, load_col: str
) -> DataFrame:
    """Return the changes written to an insert-only history, with the load that appends them as `appended_on`.

    Deletes and changes already superseded on arrival are appended immediately, with `origin` incoming. The rest
    stay in the current table until the first load with a newer change, and have `origin` current.
    """
    load_col = quote_identifier(load_col)
    appended_on_arrival = f"{IS_DELETE} OR _superseded_on <= {load_col}"
    return (
        change_log.timeline(changes_df)
        .scan(least_before={"_superseded_on": load_col})
        .filter(f"{IS_DELETE} OR _superseded_on IS NOT NULL")
        .selectExpr(
            *quote_identifiers(changes_df.columns),
            f"if({appended_on_arrival}, {load_col}, _superseded_on) AS appended_on",
            f"if({appended_on_arrival}, 'incoming', 'current') AS origin",
        )
    )


def find_attribute_changes(
    changes_df: DataFrame, change_log: ChangeLog, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per change and `attribute` whose value differs from the key's previous change.

    The previous values are in the struct `old`. Deletes, and changes directly after a delete, are not compared.
    """
    values_expr = f"if({IS_DELETE}, NULL, struct({column_list(attributes)}))"
    changed_attributes_sql = ", ".join(
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in column_diff_conditions("old", "new", attributes).items()
    )
    return (
        change_log.timeline(changes_df, newest_first=False)
        .scan(previous={"old": values_expr})
        .filter(f"old IS NOT NULL AND NOT {IS_DELETE}")
        .selectExpr("*", f"{values_expr} AS new")
        .selectExpr(
            *quote_identifiers(changes_df.columns),
            "old",
            f"explode(array({changed_attributes_sql})) AS attribute",
        )
        .filter("attribute IS NOT NULL")
    )


def find_sequence_anomalies(changes_df: DataFrame, change_log: ChangeLog) -> DataFrame:
    """Return changes whose CDC flag is inconsistent with the key's `previous_flag`, with the `anomaly` type."""
    was_live = f"coalesce(previous_flag <> '{DELETE}', false)"
    anomaly_expr = f"""CASE WHEN {change_log.has_flag(INSERT)} AND {was_live} THEN 'repeated_insert'
                       WHEN {change_log.has_flag(INSERT)} AND previous_flag = '{DELETE}' THEN 'reinsert'
                       WHEN {change_log.has_flag(UPDATE)} AND NOT {was_live} THEN 'update_without_row'
                       WHEN {change_log.has_flag(DELETE)} AND NOT {was_live} THEN 'delete_without_row' END"""
    return (
        change_log.timeline(changes_df, newest_first=False)
        .scan(previous={"previous_flag": quote_identifier(change_log.flag)})
        .selectExpr(
            *quote_identifiers(changes_df.columns),
            "previous_flag",
            f"{anomaly_expr} AS anomaly",
        )
        .filter("anomaly IS NOT NULL")
    )


def find_conflicting_duplicates(
    changes_df: DataFrame,
    change_log: ChangeLog,
    attributes: Sequence[str],
    arrival_col: str,
) -> DataFrame:
    """Return duplicate changes with conflicting attributes, with `copies`, `variants` and `differing_columns`.

    `first_<arrival_col>` and `last_<arrival_col>` hold the earliest and latest arrival among the duplicates.
    Most changes arrive once, so duplicates are identified first and only their attributes are shuffled.
    """
    dedup_keys = [*quote_identifiers([*change_log.keys, change_log.time]), "is_delete"]
    first_col = quote_identifier(f"first_{arrival_col}")
    last_col = quote_identifier(f"last_{arrival_col}")
    flagged_df = changes_df.selectExpr("*", f"{change_log.is_delete} AS is_delete")
    duplicate_keys_df = (
        flagged_df.groupBy(*dedup_keys).count().filter("count > 1").drop("count")
    )
    arrival_aggs = [
        "count(*) AS copies",
        f"min({quote_identifier(arrival_col)}) AS {first_col}",
        f"max({quote_identifier(arrival_col)}) AS {last_col}",
    ]
    variants_df = (
        semi_join_keys(flagged_df, duplicate_keys_df)
        .groupBy(*dedup_keys, *quote_identifiers(attributes))
        .agg(*map(F.expr, arrival_aggs))
    )
    diff_conditions = {
        name: f"min({column}) <> max({column}) OR count({column}) NOT IN (0, count(*))"
        for name, column in zip(attributes, quote_identifiers(attributes))
    }
    summary_aggs = [
        "sum(copies) AS copies",
        "count(*) AS variants",
        f"min({first_col}) AS {first_col}",
        f"max({last_col}) AS {last_col}",
        f"{concat_matching_names(diff_conditions)} AS differing_columns",
    ]
    return (
        variants_df.groupBy(*dedup_keys)
        .agg(*map(F.expr, summary_aggs))
        .filter("variants > 1")
    )


def count_late_arrivals(
    changes_df: DataFrame, change_log: ChangeLog, load_col: str
) -> DataFrame:
    """Count late, early and out-of-order rows per load.

    Late and early rows are dated before and after their load, respectively. A row is out of order if an
    earlier load contained a newer change for its key.
    """
    key_cols = quote_identifiers(change_log.keys)
    time_col = quote_identifier(change_log.time)
    load_date_col = quote_identifier(load_col)
    has_key_and_time = all_not_null([*change_log.keys, change_log.time])
    delay_aggs = [
        "count(*) AS total_rows",
        "count_if(delay > 0) AS late_rows",
        "count_if(delay < 0) AS early_rows",
        "greatest(max(delay), 0) AS max_days_late",
    ]
    delay_stats_df = (
        changes_df.selectExpr(
            load_date_col,
            f"if({has_key_and_time}, datediff({load_date_col}, {change_log.day}), NULL) AS delay",
        )
        .groupBy(load_date_col)
        .agg(*map(F.expr, delay_aggs))
    )
    # Later loads sort first on timestamp ties, so a preceding row from an earlier load is always strictly newer.
    out_of_order_df = (
        Timeline.of(
            changes_df.filter(has_key_and_time).select(
                *key_cols, time_col, load_date_col
            ),
            change_log.keys,
            change_log.time,
            ties=[load_col],
        )
        .reduced(lambda df: df.groupBy(*quote_identifiers(df.columns)).count())
        .scan(least_before={"_first_newer_load": load_date_col})
        .filter(f"_first_newer_load < {load_date_col}")
        .groupBy(load_date_col)
        .agg(
            F.expr("sum(count) AS _rows"),
            F.expr(f"count(DISTINCT {', '.join(key_cols)}) AS _keys"),
        )
    )
    return delay_stats_df.join(out_of_order_df, load_col, "left").selectExpr(
        *quote_identifiers(delay_stats_df.columns),
        "coalesce(_rows, 0) AS out_of_order_rows",
        "coalesce(_keys, 0) AS out_of_order_ids",
    )
