"""Queries over the typed CDC feed."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession

from siltbed.customers import ATTRIBUTES, CHANGE_COLUMNS, CHANGE_LOG, TEXT_ATTRIBUTES
from siltbed.functions.expressions import to_cents, literal
from siltbed.operators import feed_checks, point_in_time, versions
from siltbed.operators.linking import find_linked_groups
from siltbed.operators.sketches import (
    estimate_distinct_keys_per_load,
    find_frequent_keys,
)
from siltbed.operators.skew import semi_join_keys
from siltbed.queries.inputs import (
    VERSIONED,
    deduplicate_snapshots,
    read_table,
    timeslices,
    filter_valid_changes,
)

# Match daily load behaviour: deduplicate each change to the first load that delivers it.
CHANGE_LOG_BY_LOAD = replace(CHANGE_LOG, prefer=("timeslice", "row_id"))

_IDENTITY_COLUMNS = ("row_id", "id", "extract_date", "load_flag")


def latest_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the latest load by recomputing versions for its rows and the same customers' stored rows."""
    feed = read_table(spark, data_dir, "cdc_feed")
    latest_timeslice = feed.selectExpr("max(timeslice)").first()[0]
    changes = filter_valid_changes(feed)
    is_incoming = f"timeslice = {literal(latest_timeslice or date.max)}"
    affected_df = semi_join_keys(
        changes, changes.filter(is_incoming).select("id").distinct()
    )
    preview = versions.preview_change_set(affected_df, CHANGE_LOG_BY_LOAD, is_incoming)
    return preview.select(
        versions.ORIGIN, "row_id", *CHANGE_COLUMNS, *versions.VALIDITY_COLUMNS
    )


def ranked_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's distinct change keys by time, flagging superseded keys and ties."""
    return versions.rank_key_versions(
        read_table(spark, data_dir, "cdc_feed"), CHANGE_LOG
    )


def combined_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows across the current and history tables, ordered by customer and version."""
    preview = versions.get_first_versions(
        _read_valid_changes(spark, data_dir).drop("timeslice"), CHANGE_LOG, 20
    )
    table_name_expr = f"if(active, '{VERSIONED}', '{VERSIONED}_history') AS table_name"
    return preview.selectExpr(
        "row_no", table_name_expr, "row_id", *CHANGE_COLUMNS, *versions.VALIDITY_COLUMNS
    )


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers that each daily load inserts, updates and deletes in the current table."""
    feed = read_table(spark, data_dir, "cdc_feed")
    return feed_checks.count_actions(
        filter_valid_changes(feed), CHANGE_LOG, "timeslice", feed.select("timeslice")
    )


def history_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row of an append-only history table with its origin and the daily load that appends it."""
    changes = _read_valid_changes(spark, data_dir).select(
        *_IDENTITY_COLUMNS, "timeslice"
    )
    return feed_checks.get_history_appends(
        changes, CHANGE_LOG_BY_LOAD, "timeslice"
    ).drop("timeslice")


def attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert row-level history into an attribute-level change log with old and new values."""
    changes = feed_checks.find_attribute_changes(
        _read_valid_changes(spark, data_dir), CHANGE_LOG, ATTRIBUTES
    )
    old_text, new_text = (
        "CASE attribute "
        + " ".join(f"WHEN '{name}' THEN {prefix}{name}" for name in TEXT_ATTRIBUTES)
        + " END"
        for prefix in ("old.", "")
    )
    return changes.selectExpr(
        "row_id",
        "attribute",
        "id",
        "extract_date",
        f"{old_text} AS old_text",
        f"{new_text} AS new_text",
        "if(attribute = 'amount', old.amount, NULL) AS old_amount",
        "if(attribute = 'amount', amount, NULL) AS new_amount",
    )


def sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that violate the customer lifecycle, such as an update after a delete."""
    return feed_checks.find_sequence_anomalies(
        _read_valid_changes(spark, data_dir).select(*_IDENTITY_COLUMNS), CHANGE_LOG
    )


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate changes with conflicting values, which a history load silently ignores."""
    return feed_checks.find_conflicting_duplicates(
        _read_valid_changes(spark, data_dir), CHANGE_LOG, ATTRIBUTES, "row_id"
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and the number of out-of-order changes for each daily load."""
    return feed_checks.count_late_arrivals(
        read_table(spark, data_dir, "cdc_feed"), CHANGE_LOG, "timeslice"
    )


def customers_at_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer table as of the end of June, July and August 2022."""
    month_ends = [date(2022, 6, 30), date(2022, 7, 31), date(2022, 8, 31)]
    return point_in_time.rows_as_of(
        _read_valid_changes(spark, data_dir).select("row_id", *CHANGE_COLUMNS),
        CHANGE_LOG,
        month_ends,
    )


def daily_live_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count and total amount of active customers from June through August 2022."""
    measures = {"live_ids": "1", "total_cents": to_cents("amount")}
    start_date = date(2022, 6, 1)
    end_date = date(2022, 8, 31)
    return point_in_time.compute_daily_totals(
        _read_valid_changes(spark, data_dir), CHANGE_LOG, start_date, end_date, measures
    )


def preferences_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each consent preference to the customer version that was valid at the end of that day."""
    preferences = read_table(spark, data_dir, "preference_feed")
    joined_df = point_in_time.join_as_of(
        preferences,
        "timeslice",
        _read_valid_changes(spark, data_dir),
        CHANGE_LOG,
        ["row_id", "load_flag", "email", "amount"],
    )
    is_deleted = CHANGE_LOG.has_flag(versions.DELETE, "change")
    return joined_df.selectExpr(
        "id",
        "timeslice",
        "allow_contact",
        f"CASE WHEN change IS NULL THEN 'unknown' WHEN {is_deleted} THEN 'deleted' ELSE 'live' END AS status",
        "change.row_id AS change_row_id",
        f"if({is_deleted}, NULL, change.email) AS email",
        f"if({is_deleted}, NULL, change.amount) AS amount",
    )


def reconcile_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all mismatches between each full snapshot and the state derived from the CDC feed for that date."""
    snapshots = read_table(spark, data_dir, "customer_snapshots")
    expected_df = point_in_time.rows_as_of(
        _read_valid_changes(spark, data_dir), CHANGE_LOG, timeslices(snapshots), "as_of"
    )
    return point_in_time.reconcile_snapshot(
        deduplicate_snapshots(snapshots),
        expected_df.selectExpr("as_of AS timeslice", "id", *ATTRIBUTES),
        ["timeslice", "id"],
        ATTRIBUTES,
    )


def ids_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-load and cumulative distinct customer counts, for sizing merges."""
    return estimate_distinct_keys_per_load(
        read_table(spark, data_dir, "cdc_feed"), "id", "timeslice"
    )


def hot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that each account for at least 1% of all changes."""
    return find_frequent_keys(read_table(spark, data_dir, "cdc_feed"), "id", share=0.01)


def linked_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of IDs that have ever shared an email address, directly or transitively.

    Addresses are trimmed and lowercased before comparison. Only A to Z are lowercased; other letters are unchanged.
    """
    email_expr = (
        f"nullif(translate(trim(email), '{ascii_uppercase}', '{ascii_lowercase}'), '')"
    )
    return find_linked_groups(read_table(spark, data_dir, "cdc_feed"), "id", email_expr)


def _read_valid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_changes(read_table(spark, data_dir, "cdc_feed"))
