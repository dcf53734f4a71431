"""Jobs that load landing files into the raw customer table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltbed.customers import CUSTOMER_WITH_CONSENT_COLUMNS, PROJECT
from siltbed.customers.transforms import MATCH_ACROSS_DAYS
from siltbed.functions.literals import create_literal_df
from siltbed.plans.requests import build_requested_runs
from siltbed.plans.runs import AUDIT_TABLE, REFUSED, SUCCEEDED, Run
from siltbed.plans.save_modes import load_type
from siltbed.queries.inputs import dataflow, list_landing_dates, read_table
from siltbed.sources.timeslice import ALL_DATES, Timeslice
from siltbed.tables import Lake

RAW_TABLE = "raw.customer"


def read_raw_customers(lake: Lake, *extra_exprs: str) -> DataFrame:
    return (
        lake.table(RAW_TABLE)
        .read()
        .selectExpr(
            *CUSTOMER_WITH_CONSENT_COLUMNS, "_timeslice", "_partition_key", *extra_exprs
        )
    )


def append_two_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load for two days. `_context_id` identifies the run that loaded each row."""
    days = [Timeslice(2022, 7, day) for day in (11, 12)]
    flow = dataflow(spark, data_dir, "landing_to_raw", "landing_csv", dates=days)
    flow.run_all(map(Run, days))
    return read_raw_customers(flow.lake, "_context_id")


def append_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a month in one run with a wildcard timeslice, which is equivalent to loading it day by day."""
    july = Timeslice(2022, 7)
    flow = dataflow(spark, data_dir, "landing_to_raw", "landing_csv", dates=[july])
    flow.run(Run(july))
    return read_raw_customers(flow.lake)


def overwrite_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the previous year's load with a full year of customers, joined to that year's preferences on id."""
    flow = dataflow(spark, data_dir, "landing_to_raw", "landing_csv")
    flow.run_all(
        [
            Run(Timeslice(2021)),
            Run(Timeslice(2022), "overwrite", parameters={MATCH_ACROSS_DAYS: True}),
        ]
    )
    return read_raw_customers(flow.lake)


def load_customers_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a year of customer files without preferences and read the table through the catalog."""
    flow = dataflow(spark, data_dir, "landing_to_raw_customers_only", "landing_csv")
    flow.run(Run(Timeslice(2022)))
    return flow.lake.read(RAW_TABLE).select(
        *CUSTOMER_WITH_CONSENT_COLUMNS, "_timeslice"
    )


def load_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all JSON Lines files into a table with no definition, also saving bad records to dated folders."""
    flow = dataflow(spark, data_dir, "landing_json_to_raw", "landing_jsonl")
    flow.run(Run(ALL_DATES))
    return read_raw_customers(flow.lake)


def gated_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all days, rejecting any day on which a file breaches an error threshold."""
    flow = replace(
        dataflow(spark, data_dir, "landing_to_raw", "landing_csv"),
        on_error_threshold="refuse",
    )
    flow.run(Run(ALL_DATES, by_day=True))
    return read_raw_customers(flow.lake)


def restart_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load between its exceptions and target commits; retries then complete it exactly once."""
    flow = dataflow(spark, data_dir, "landing_to_raw", "landing_csv")
    flow.run(Run(Timeslice(2022, 6)))
    july_run = Run(Timeslice(2022, 7))
    flow.prepare(july_run).stop_before(RAW_TABLE)

    restarted_flow = replace(flow, lake=flow.lake.reopened())
    restarted_flow.run(july_run)
    restarted_flow.run(july_run)
    return read_raw_customers(restarted_flow.lake)


def run_requested_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load requests in order. `request_no` identifies the request that wrote each row."""
    flow = dataflow(spark, data_dir, "landing_to_raw", "landing_csv")
    flow.create_targets()
    flow.run_all(
        build_requested_runs(read_table(spark, data_dir, "load_requests")).values()
    )
    return read_raw_customers(
        flow.lake, "CAST(substring_index(_context_id, ':', -1) AS BIGINT) AS request_no"
    )


def run_enabled_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load requests with full loads disabled, reporting whether each ran and the resulting row count."""
    flow = dataflow(spark, data_dir, "landing_to_raw_incremental", "landing_csv")
    flow.create_targets()
    runs = build_requested_runs(read_table(spark, data_dir, "load_requests"))
    outcomes = [
        {
            "request_no": request_no,
            "load_type": load_type(record.targets[RAW_TABLE].save_mode),
            "accepted": record.status == SUCCEEDED,
            "written_rows": record.targets[RAW_TABLE].written,
            "rows_after": flow.lake.table(RAW_TABLE).read().count(),
        }
        for request_no, (record,) in zip(
            runs, flow.run_each(runs.values()), strict=True
        )
    ]
    schema = "request_no BIGINT, load_type STRING, accepted BOOLEAN, written_rows BIGINT, rows_after BIGINT"
    return create_literal_df(spark, outcomes, schema)


def reload_refused_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the customer files, then retry rejected days under the same run ID with a semicolon delimiter.

    Return the outcome of each pass for each day, with that day's stored row count after the pass.
    """
    flow_name = "customer_backfill"
    source = "landing.customer"
    table = "raw.backfilled_customer"
    initial_flow = dataflow(spark, data_dir, flow_name, "landing_csv")
    retry_flow = PROJECT.dataflow(
        flow_name,
        initial_flow.lake.reopened(),
        initial_flow.landing,
        source_options={source: {"separator": ";"}},
    )
    run, outcomes = Run(ALL_DATES, by_day=True), []
    for pass_no, flow in enumerate((initial_flow, retry_flow), start=1):
        audit_records = {record.timeslice: record for record in flow.run(run)}
        row_counts = dict(
            flow.lake.table(table)
            .read()
            .groupBy(F.to_date("_timeslice"))
            .count()
            .collect()
        )
        for day in list_landing_dates(flow):
            metrics = {"outcome": "skipped", "records": 0, "malformed_records": 0}
            if record := audit_records.get(run.load_name(day)):
                counts = record.sources[source]
                outcome = "refused" if record.status == REFUSED else "loaded"
                metrics = {
                    "outcome": outcome,
                    "records": counts.records,
                    "malformed_records": counts.exceptions,
                }
            outcomes.append(
                {
                    "timeslice": day,
                    "pass_no": pass_no,
                    **metrics,
                    "stored_rows": row_counts.get(day, 0),
                }
            )
    counts_ddl = "records BIGINT, malformed_records BIGINT, stored_rows BIGINT"
    return create_literal_df(
        spark, outcomes, f"timeslice DATE, pass_no INT, outcome STRING, {counts_ddl}"
    )


def reset_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all dates, drop all tables (twice, as the reset is idempotent), and rebuild from the landing files."""
    flow = dataflow(spark, data_dir, "landing_to_raw", "landing_csv")
    flow.run(Run(ALL_DATES))
    flow.lake.reset()
    flow.lake.reset()
    flow.run(Run(ALL_DATES))
    return read_raw_customers(flow.lake)


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day and return its read, rejected, joined and written row counts from the audit table."""
    flow = dataflow(spark, data_dir, "landing_to_raw", "landing_csv")
    flow.run(Run(ALL_DATES, by_day=True))
    customer_metrics = "sources['landing.customer']"
    preference_metrics = "sources['landing.customer_preferences']"
    target_metrics = f"targets['{RAW_TABLE}']"
    return (
        flow.lake.table(AUDIT_TABLE)
        .read()
        .selectExpr(
            "CAST(timeslice AS DATE) AS timeslice",
            "context_id",
            f"{customer_metrics}.records AS customer_records",
            f"{customer_metrics}.exceptions AS customer_exceptions",
            f"{preference_metrics}.records AS preference_records",
            f"{preference_metrics}.exceptions AS preference_exceptions",
            f"{target_metrics}.quarantined + {target_metrics}.written AS joined_rows",
            f"{target_metrics}.quarantined AS quarantined_rows",
            f"{target_metrics}.written AS written_rows",
        )
    )


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three source channels into a customer directory, using a config-driven dataflow with one custom transform.

    Load two years in sequence, keeping each customer's latest valid record and its `channel`.
    """
    flow = dataflow(
        spark,
        data_dir,
        "customer_directory",
        "landing_csv",
        "landing_jsonl",
        "landing_cdc",
    )
    flow.run_all(Run(Timeslice(year)) for year in (2021, 2022))
    return flow.lake.table("dw.customer_directory").read()
