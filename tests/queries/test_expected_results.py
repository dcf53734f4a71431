"""Compare each built-in query with its reference SQL."""

import pytest

from siltbed.queries import (
    changes,
    changes_sql,
    dimension,
    dimension_sql,
    exports,
    exports_sql,
    history,
    history_sql,
    landing,
    landing_sql,
    merges,
    merges_sql,
    quality,
    quality_sql,
    scans,
    scans_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from tests.queries.columns import run_and_check_schema
from tests.support import assert_matches_sql

EXPECTED_SQL = {
    landing.append_month: landing_sql.JULY_JOINED_ROWS,
    landing.overwrite_with_year: landing_sql.YEAR_JOINED_ROWS,
    landing.load_customers_only: landing_sql.CUSTOMERS_ONLY,
    landing.load_json_lines: landing_sql.JSON_JOINED_ROWS,
    landing.gated_backfill: landing_sql.JOINED_ROWS_WITHIN_THRESHOLDS,
    landing.restart_stopped_load: landing_sql.JUNE_AND_JULY_JOINED_ROWS,
    landing.run_requested_loads: landing_sql.REQUESTED_JOINED_ROWS,
    landing.run_enabled_requests: landing_sql.ENABLED_REQUESTS,
    landing.reload_refused_days: landing_sql.BACKFILL_PASSES,
    landing.reset_and_reload: landing_sql.ALL_JOINED_ROWS,
    landing.customer_directory: landing_sql.CUSTOMER_DIRECTORY,
    scans.scan_csv: scans_sql.CSV_RECORDS,
    scans.scan_json_lines: scans_sql.JSON_RECORDS,
    scans.scan_changes_with_lineage: scans_sql.CHANGES_WITH_LINEAGE,
    scans.files_per_request: scans_sql.FILES_PER_REQUEST,
    scans.infer_csv_schemas: scans_sql.CSV_FIELD_TYPES,
    quality.shared_exceptions: quality_sql.ALL_EXCEPTIONS,
    quality.reprocess_exceptions: quality_sql.REPROCESSED_EXCEPTIONS,
    quality.threshold_report: quality_sql.THRESHOLD_CHECKS,
    quality.violation_report: quality_sql.VIOLATION_COUNTS,
    quality.quarantined_changes: quality_sql.QUARANTINED_CHANGES,
    quality.release_after_raised_bound: quality_sql.ROWS_AFTER_RELEASE,
    quality.refused_loads: quality_sql.LOAD_OUTCOMES,
    quality.join_losses: quality_sql.JOIN_LOSSES,
    quality.missing_days: quality_sql.MISSING_DAYS,
    history.versioned_month: history_sql.VERSIONED_AUGUST,
    history.versioned_repeated_days: history_sql.VERSIONED_FORWARD,
    history.versioned_backward_days: history_sql.VERSIONED_BACKWARD,
    history.versioned_out_of_order_days: history_sql.VERSIONED_OUT_OF_ORDER,
    history.versioned_increment_after_bulk: history_sql.VERSIONED_WITH_INCREMENT,
    history.versioned_restart: history_sql.VERSIONED_THIRD_DAY_LAST,
    history.versioned_full_reload: history_sql.RELOADED_AUGUST,
    history.stopped_load_damage: history_sql.PARTIAL_LOAD_INCONSISTENCIES,
    history.appended_month: history_sql.APPENDED_AUGUST,
    history.appended_repeated_days: history_sql.APPENDED_FORWARD,
    history.appended_backward_days: history_sql.APPENDED_BACKWARD,
    history.appended_out_of_order_days: history_sql.APPENDED_OUT_OF_ORDER,
    history.appended_restart: history_sql.APPENDED_THIRD_DAY_LAST,
    history.corrections_win: history_sql.CORRECTED_VERSIONS,
    history.undo_load: history_sql.VERSIONS_WITHOUT_BAD_DAY,
    history.validity_view: history_sql.TIMED_VERSIONS,
    changes.latest_change_set: changes_sql.LATEST_CHANGE_SET,
    changes.ranked_keys: changes_sql.RANKED_KEYS,
    changes.combined_preview: changes_sql.FIRST_VERSIONS,
    changes.action_counts: changes_sql.ACTION_COUNTS,
    changes.history_appends: changes_sql.HISTORY_APPENDS,
    changes.attribute_changes: changes_sql.ATTRIBUTE_CHANGES,
    changes.sequence_anomalies: changes_sql.SEQUENCE_ANOMALIES,
    changes.conflicting_resends: changes_sql.CONFLICTING_RESENDS,
    changes.late_arrivals: changes_sql.LATE_ARRIVALS,
    changes.customers_at_month_ends: changes_sql.MONTH_END_CUSTOMERS,
    changes.daily_live_customers: changes_sql.DAILY_LIVE_CUSTOMERS,
    changes.preferences_with_customer: changes_sql.PREFERENCES_WITH_CUSTOMER,
    changes.reconcile_snapshots: changes_sql.SNAPSHOT_MISMATCHES,
    changes.linked_ids: changes_sql.LINKED_IDS,
    dimension.snapshot_through_sql: dimension_sql.SNAPSHOT_WITH_VALIDITY,
    dimension.upserted_dimension: dimension_sql.UPSERTED_DIMENSION,
    dimension.synchronised_table: dimension_sql.SYNCHRONISED_TABLE,
    dimension.synchronised_table_changes: dimension_sql.CHANGE_FEED,
    dimension.type2_dimension: dimension_sql.TYPE2_DIMENSION,
    dimension.type2_with_late_snapshot: dimension_sql.TYPE2_DIMENSION,
    dimension.type2_with_corrected_snapshot: dimension_sql.CORRECTED_TYPE2_DIMENSION,
    dimension.dimension_from_landing: dimension_sql.DIMENSION_FROM_LANDING,
    dimension.change_feed: dimension_sql.CHANGE_FEED,
    dimension.totals_by_job_title: dimension_sql.TOTALS_BY_JOB_TITLE,
    merges.apply_change_feed: merges_sql.APPLIED_CHANGES,
    merges.update_consent: merges_sql.UPDATED_CONSENT,
    merges.upsert_new_layout: merges_sql.UPSERTED_REDELIVERY,
    merges.ambiguous_keys: merges_sql.DUPLICATE_MERGE_KEYS,
    upkeep.create_and_describe: upkeep_sql.TABLE_DESCRIPTION,
    upkeep.append_new_layout: upkeep_sql.BOTH_DELIVERIES,
    upkeep.overwrite_with_new_layout: upkeep_sql.REDELIVERY,
    upkeep.reload_partitions: upkeep_sql.RELOADED_PARTITIONS,
    upkeep.read_one_month: upkeep_sql.CONTACTABLE_IN_JULY,
    upkeep.guard_append_only: upkeep_sql.GUARDED_WRITES,
    exports.file_inventory: exports_sql.FILE_INVENTORY,
    exports.infer_schemas: exports_sql.INFERRED_FIELDS,
    exports.schema_drift: exports_sql.SCHEMA_DRIFT,
    exports.load_all_entities: exports_sql.ENTITY_COUNTS,
    exports.upsert_salespeople: exports_sql.LATEST_SALESPEOPLE,
    exports.load_product_reviews: exports_sql.PRODUCT_REVIEWS,
    streams.landing_to_raw: landing_sql.ALL_JOINED_ROWS,
    streams.versioned_history: streams_sql.VERSIONED_FILES,
    streams.appended_history: streams_sql.APPENDED_FEED,
    streams.current_customers: streams_sql.CURRENT_CUSTOMERS,
    streams.without_resends: streams_sql.DISTINCT_CHANGES,
    streams.hourly_change_counts: streams_sql.HOURLY_COUNTS,
    streams.threshold_monitor: streams_sql.FILE_STATUS,
}

# One query for each parsing, ranking, join or merge strategy.
EDGE_CASE_QUERIES = [
    landing.overwrite_with_year,
    landing.load_json_lines,
    landing.reload_refused_days,
    scans.scan_csv,
    scans.scan_json_lines,
    scans.scan_changes_with_lineage,
    scans.infer_csv_schemas,
    quality.reprocess_exceptions,
    quality.threshold_report,
    quality.quarantined_changes,
    quality.join_losses,
    quality.missing_days,
    history.versioned_increment_after_bulk,
    history.appended_out_of_order_days,
    history.corrections_win,
    history.undo_load,
    history.validity_view,
    dimension.synchronised_table,
    dimension.type2_with_late_snapshot,
    dimension.dimension_from_landing,
    dimension.totals_by_job_title,
    merges.apply_change_feed,
    merges.update_consent,
    merges.ambiguous_keys,
    streams.without_resends,
    streams.hourly_change_counts,
    *(query for query in EXPECTED_SQL if query.__module__ == changes.__name__),
]


def short_name(query):
    return f"{query.__module__.rpartition('.')[2]}.{query.__name__}"


@pytest.mark.filterwarnings("ignore::siltbed.tables.definition.PartitioningOverridden")
@pytest.mark.parametrize("query", EXPECTED_SQL, ids=short_name)
def test_result_matches_sql(spark, data_dir, query):
    assert_matches_sql(
        run_and_check_schema(query, spark, data_dir), data_dir, EXPECTED_SQL[query]
    )


@pytest.mark.parametrize("query", EDGE_CASE_QUERIES, ids=short_name)
def test_result_matches_sql_on_edge_cases_with_hot_key_splitting(
    spark, odd_dir, splitting, query
):
    assert_matches_sql(
        run_and_check_schema(query, spark, odd_dir), odd_dir, EXPECTED_SQL[query]
    )
