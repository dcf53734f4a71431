"""Expected output schemas (column names, order and types) for all built-in queries."""

from pyspark.sql.types import StructType

from siltbed.queries import (
    changes,
    dimension,
    exports,
    history,
    landing,
    merges,
    quality,
    scans,
    streams,
    upkeep,
)

ATTRIBUTE_COLUMNS = "first_name string, last_name string, email string, gender string, job_title string, amount double"
CUSTOMER_SCHEMA = f"id bigint, {ATTRIBUTE_COLUMNS}"
CHANGE_SCHEMA = f"extract_date timestamp_ntz, load_flag string, {CUSTOMER_SCHEMA}"
CUSTOMER_CONSENT_SCHEMA = f"{CUSTOMER_SCHEMA}, allow_contact boolean"
SNAPSHOT_SCHEMA = f"row_id bigint, timeslice date, {CUSTOMER_CONSENT_SCHEMA}"
RAW_SCHEMA = f"{CUSTOMER_CONSENT_SCHEMA}, _timeslice timestamp_ntz, _partition_key int"
VALIDITY_COLUMNS = "from_date date, to_date date, version int, active boolean"
DIMENSION_SCHEMA = f"{CUSTOMER_CONSENT_SCHEMA}, from_date timestamp_ntz, to_date timestamp_ntz, current boolean, deleted_date timestamp_ntz"
VERSIONED_SCHEMA = (
    f"table_name string, {CHANGE_SCHEMA}, {VALIDITY_COLUMNS}, _filename string"
)
APPENDED_SCHEMA = f"table_name string, {CHANGE_SCHEMA}, _filename string"

EXPECTED_SCHEMAS = {
    landing.append_two_days: f"{RAW_SCHEMA}, _context_id string",
    landing.append_month: RAW_SCHEMA,
    landing.overwrite_with_year: RAW_SCHEMA,
    landing.load_customers_only: f"{CUSTOMER_CONSENT_SCHEMA}, _timeslice timestamp_ntz",
    landing.load_json_lines: RAW_SCHEMA,
    landing.gated_backfill: RAW_SCHEMA,
    landing.restart_stopped_load: RAW_SCHEMA,
    landing.run_requested_loads: f"{RAW_SCHEMA}, request_no bigint",
    landing.run_enabled_requests: """request_no bigint, load_type string, accepted boolean, written_rows bigint,
        rows_after bigint""",
    landing.reload_refused_days: """timeslice date, pass_no int, outcome string, records bigint,
        malformed_records bigint, stored_rows bigint""",
    landing.reset_and_reload: RAW_SCHEMA,
    landing.audit_log: """timeslice date, context_id string, customer_records bigint, customer_exceptions bigint,
        preference_records bigint, preference_exceptions bigint, joined_rows bigint, quarantined_rows bigint,
        written_rows bigint""",
    landing.customer_directory: f"{CHANGE_SCHEMA}, channel string",
    scans.scan_csv: f"{CUSTOMER_SCHEMA}, _corrupt_record string, _timeslice timestamp_ntz",
    scans.scan_json_lines: f"{CUSTOMER_SCHEMA}, _corrupt_record string, _timeslice timestamp_ntz",
    scans.scan_changes_with_lineage: f"""{CHANGE_SCHEMA}, _filename string, _timeslice timestamp_ntz, _correlation_id string,
        _load_timestamp timestamp_ntz""",
    scans.files_per_request: """request_no bigint, feed string, file_count bigint, record_count bigint, first_date date,
        last_date date""",
    scans.infer_csv_schemas: """file_path string, field_no int, field_name string, inferred_type string,
        saved_type string, differs boolean""",
    quality.shared_exceptions: "feed string, _filename string, _timeslice timestamp_ntz, _corrupt_record string",
    quality.reprocess_exceptions: f"{CUSTOMER_SCHEMA}, recovered boolean, _corrupt_record string, _timeslice timestamp_ntz",
    quality.threshold_report: """file_path string, level string, rule string, limit_value double, actual double,
        breached boolean""",
    quality.learned_thresholds: """timeslice date, actual_rows bigint, expected_rows double, min_rows double,
        max_rows double, breached boolean""",
    quality.violation_report: """timeslice date, rule string, checked_rows bigint, violations bigint,
        unknown_rows bigint""",
    quality.quarantined_changes: f"row_id bigint, timeslice date, {CHANGE_SCHEMA}, broken_rules string",
    quality.release_after_raised_bound: f"{SNAPSHOT_SCHEMA}, broken_rules string",
    quality.refused_loads: """timeslice date, batch_rows bigint, violating_rows bigint, accepted boolean,
        table_rows bigint""",
    quality.join_losses: """timeslice date, id bigint, customer_rows bigint, preference_rows bigint, joined_rows bigint,
        issue string""",
    quality.missing_days: "feed string, gap_start date, gap_end date, gap_days int",
    history.versioned_month: VERSIONED_SCHEMA,
    history.versioned_repeated_days: VERSIONED_SCHEMA,
    history.versioned_backward_days: VERSIONED_SCHEMA,
    history.versioned_out_of_order_days: VERSIONED_SCHEMA,
    history.versioned_increment_after_bulk: VERSIONED_SCHEMA,
    history.versioned_restart: VERSIONED_SCHEMA,
    history.versioned_full_reload: f"{VERSIONED_SCHEMA}, _correlation_id string",
    history.stopped_load_damage: "id bigint, extract_date timestamp_ntz, is_delete boolean, issue string",
    history.appended_month: APPENDED_SCHEMA,
    history.appended_repeated_days: APPENDED_SCHEMA,
    history.appended_backward_days: APPENDED_SCHEMA,
    history.appended_out_of_order_days: APPENDED_SCHEMA,
    history.appended_restart: APPENDED_SCHEMA,
    history.corrections_win: f"table_name string, row_id bigint, {CHANGE_SCHEMA}, {VALIDITY_COLUMNS}",
    history.undo_load: f"table_name string, row_id bigint, {CHANGE_SCHEMA}, {VALIDITY_COLUMNS}",
    history.validity_view: f"row_id bigint, {CHANGE_SCHEMA}, valid_to timestamp_ntz, version int, active boolean",
    changes.latest_change_set: f"data_name string, row_id bigint, {CHANGE_SCHEMA}, {VALIDITY_COLUMNS}",
    changes.ranked_keys: """id bigint, extract_date timestamp_ntz, load_flag string, version int, to_history boolean,
        tied boolean""",
    changes.combined_preview: f"row_no int, table_name string, row_id bigint, {CHANGE_SCHEMA}, {VALIDITY_COLUMNS}",
    changes.action_counts: """timeslice date, inserted bigint, updated bigint, deleted bigint, unchanged bigint,
        live_ids bigint""",
    changes.history_appends: """row_id bigint, id bigint, extract_date timestamp_ntz, load_flag string,
        appended_on date, origin string""",
    changes.attribute_changes: """row_id bigint, attribute string, id bigint, extract_date timestamp_ntz,
        old_text string, new_text string, old_amount double, new_amount double""",
    changes.sequence_anomalies: """row_id bigint, id bigint, extract_date timestamp_ntz, load_flag string,
        previous_flag string, anomaly string""",
    changes.conflicting_resends: """id bigint, extract_date timestamp_ntz, is_delete boolean, copies bigint,
        variants bigint, first_row_id bigint, last_row_id bigint, differing_columns string""",
    changes.late_arrivals: """timeslice date, total_rows bigint, late_rows bigint, early_rows bigint, max_days_late int,
        out_of_order_rows bigint, out_of_order_ids bigint""",
    changes.customers_at_month_ends: f"as_of date, row_id bigint, {CHANGE_SCHEMA}",
    changes.daily_live_customers: "as_of date, live_ids bigint, total_cents bigint",
    changes.preferences_with_customer: """id bigint, timeslice date, allow_contact boolean, status string,
        change_row_id bigint, email string, amount double""",
    changes.reconcile_snapshots: "timeslice date, id bigint, issue string, differing_columns string",
    changes.ids_per_load: "timeslice date, row_count bigint, ids_in_load bigint, ids_to_date bigint",
    changes.hot_ids: "id bigint, estimated_rows bigint, total_rows bigint",
    changes.linked_ids: "id bigint, group_id bigint, group_size bigint",
    dimension.snapshot_through_sql: f"""{CUSTOMER_CONSENT_SCHEMA}, from_datetime timestamp_ntz, to_datetime timestamp_ntz,
        current boolean, deleted_datetime timestamp_ntz""",
    dimension.upserted_dimension: DIMENSION_SCHEMA,
    dimension.synchronised_table: f"{CUSTOMER_CONSENT_SCHEMA}, inserted_on date, updated_on date",
    dimension.synchronised_table_changes: f"_commit_version bigint, _change_type string, {CUSTOMER_CONSENT_SCHEMA}",
    dimension.type2_dimension: DIMENSION_SCHEMA,
    dimension.type2_with_late_snapshot: DIMENSION_SCHEMA,
    dimension.type2_with_corrected_snapshot: DIMENSION_SCHEMA,
    dimension.dimension_from_landing: DIMENSION_SCHEMA,
    dimension.change_feed: f"_commit_version bigint, _change_type string, {CUSTOMER_CONSENT_SCHEMA}",
    dimension.totals_by_job_title: """timeslice date, job_title string, customers bigint, contactable bigint,
        total_cents bigint""",
    merges.apply_change_feed: f"{CUSTOMER_SCHEMA}, extract_date timestamp_ntz, action string",
    merges.update_consent: f"{CUSTOMER_CONSENT_SCHEMA}, updated boolean",
    merges.upsert_new_layout: f"{CUSTOMER_CONSENT_SCHEMA}, timeslice date, loyalty_tier string, signup_date date",
    merges.ambiguous_keys: "timeslice date, id bigint, source_rows bigint, first_row_id bigint, last_row_id bigint",
    upkeep.create_and_describe: "section string, name string, value string",
    upkeep.append_new_layout: f"{SNAPSHOT_SCHEMA}, loyalty_tier string, signup_date date",
    upkeep.overwrite_with_new_layout: """row_id bigint, timeslice date, email string, id bigint, last_name string,
        first_name string, loyalty_tier string, allow_contact boolean, amount double, job_title string,
        signup_date date""",
    upkeep.reload_partitions: f"{SNAPSHOT_SCHEMA}, _partition_key int",
    upkeep.read_one_month: f"{SNAPSHOT_SCHEMA}, _partition_key int",
    upkeep.zorder_by_email_and_id: f"{SNAPSHOT_SCHEMA}, file_no int",
    upkeep.clustering_bounds: "cut_no int, id_bound bigint, email_bound string",
    upkeep.compact_daily_files: """load_month int, row_count bigint, distinct_ids bigint, timeslices bigint,
        min_row_id bigint, max_row_id bigint, files_before bigint, files_after bigint, bytes_after bigint""",
    upkeep.guard_append_only: """step_no int, operation string, accepted boolean, rows_after bigint,
        nonzero_amounts bigint""",
    exports.file_inventory: """file_path string, entity string, export_id string, range_from date, range_to date,
        record_count bigint""",
    exports.infer_schemas: "entity string, field_name string, inferred_type string, nullable boolean",
    exports.schema_drift: "file_path string, entity string, field_name string, issue string, record_count bigint",
    exports.load_all_entities: """entity string, file_count bigint, loaded_rows bigint, rejected_rows bigint,
        last_modified timestamp_ntz""",
    exports.upsert_salespeople: """business_entity_id bigint, territory_id bigint, sales_quota decimal(19,4),
        bonus decimal(19,4), commission_pct decimal(19,4), sales_ytd decimal(19,4), sales_last_year decimal(19,4),
        rowguid string, modified_date timestamp_ntz""",
    exports.load_product_reviews: """product_review_id bigint, product_id bigint, reviewer_name string,
        review_date timestamp_ntz, email_address string, rating bigint, comments string, modified_date timestamp_ntz,
        range_from date, range_to date""",
    streams.landing_to_raw: RAW_SCHEMA,
    streams.versioned_history: VERSIONED_SCHEMA,
    streams.appended_history: f"table_name string, row_id bigint, {CHANGE_SCHEMA}",
    streams.current_customers: f"row_id bigint, {CHANGE_SCHEMA}",
    streams.without_resends: CHANGE_SCHEMA,
    streams.hourly_change_counts: """hour_start timestamp_ntz, inserts bigint, updates bigint, deletes bigint,
        other_rows bigint, late_rows bigint""",
    streams.threshold_monitor: """file_path string, records bigint, exceptions bigint, exception_percent double,
        status string""",
}


def run_and_check_schema(query, spark, data_dir):
    """Run the query, assert that its output has the expected schema, and return the result."""
    result = query(spark, data_dir)
    assert (
        result.schema.simpleString()
        == StructType.fromDDL(EXPECTED_SCHEMAS[query]).simpleString()
    )
    return result
