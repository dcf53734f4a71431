"""Data quality jobs: exceptions, thresholds, constraints and delivery gaps."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from siltbed.customers import CHANGE_COLUMNS, CUSTOMER_COLUMNS, PROJECT
from siltbed.functions.expressions import literal
from siltbed.functions.parsing import CORRUPT
from siltbed.operators.constraints import VIOLATED_RULES, count_violations
from siltbed.operators.coverage import find_delivery_gaps, join_cardinalities
from siltbed.operators.thresholds import predict_row_count_limits
from siltbed.plans.backfill import append_valid_loads
from siltbed.plans.exceptions import to_exception_records
from siltbed.plans.quarantine import get_or_create_quarantine
from siltbed.plans.recovery import release, reprocess
from siltbed.plans.runs import SIDE_TABLE_DEFINITION, Run
from siltbed.plans.targets import Target
from siltbed.queries.inputs import read_landing_archive, dataflow, read_table
from siltbed.queries.scans import CSV_SOURCES
from siltbed.sources.feeds import filter_well_formed
from siltbed.sources.timeslice import ALL_DATES
from siltbed.tables import Lake


def shared_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect malformed lines from all landing feeds into one exceptions table, with their source files."""
    flow = dataflow(
        spark,
        data_dir,
        "collect_exceptions",
        "landing_csv",
        "landing_jsonl",
        "landing_cdc",
    )
    flow.run(Run(ALL_DATES))
    return flow.lake.read("landing.exceptions").select(
        "feed", "_filename", "_timeslice", CORRUPT
    )


def reprocess_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse customer exceptions with a semicolon delimiter and report whether each was recovered."""
    lake = Lake.scratch(spark)
    feed = PROJECT.feed("landing.customer")
    exceptions_table = lake.create("landing.customer_exceptions", SIDE_TABLE_DEFINITION)
    recovered_table = lake.create("raw.recovered_customer")
    exceptions_table.append(
        to_exception_records(
            feed.scan(read_landing_archive(spark, data_dir, "landing_csv")),
            feed.name,
            Run(ALL_DATES),
        )
    )
    reprocess(exceptions_table, replace(feed, separator=";"), recovered_table)
    return (
        recovered_table.read()
        .selectExpr("*", "true AS recovered")
        .unionByName(
            exceptions_table.read().selectExpr("*", "false AS recovered"),
            allowMissingColumns=True,
        )
        .select(*CUSTOMER_COLUMNS, "recovered", CORRUPT, "_timeslice")
    )


def threshold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landing file against its feed's warning and error thresholds."""
    files = read_landing_archive(spark, data_dir, "landing_csv")
    sources = map(PROJECT.source, CSV_SOURCES)
    report_dfs = (
        source.thresholds.report(source.feed.file_counts(files).drop("file_date"))
        for source in sources
    )
    return reduce(DataFrame.unionByName, report_dfs)


def learned_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check August's daily CDC loads against row count limits learned from earlier months."""
    return predict_row_count_limits(
        read_table(spark, data_dir, "cdc_feed"), "timeslice", date(2022, 8, 1)
    )


def violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each customer table constraint, per snapshot."""
    snapshots_df = read_table(spark, data_dir, "customer_snapshots")
    return count_violations(
        snapshots_df, PROJECT.rules("raw_customer", spark), ["timeslice"]
    )


def quarantined_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid CDC rows and return the invalid rows from the quarantine table."""
    lake = Lake.scratch(spark)
    table_name = "raw.customer_changes"
    target = Target(
        table_name,
        replace(PROJECT.definition("customer_changes", lake, table_name), bucket_by=()),
        merge_schema=True,
    )
    target.load(lake, read_table(spark, data_dir, "cdc_feed"))
    return (
        get_or_create_quarantine(lake, table_name)
        .read()
        .select("row_id", "timeslice", *CHANGE_COLUMNS, VIOLATED_RULES)
    )


def release_after_raised_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshots, raise the `amount` upper bound to a million, and release quarantined rows that now pass.

    Returns all rows, with `broken_rules` set for those still in quarantine.
    """
    lake = Lake.scratch(spark)
    table_name = "raw.customer_snapshots"
    snapshots_df = read_table(spark, data_dir, "customer_snapshots")
    target = Target(
        table_name, PROJECT.definition("customer_snapshots", lake, table_name)
    )
    target.load(lake, snapshots_df)
    lake.table(table_name).alter(
        checks={**target.definition.checks, "amount_upper_bound": "amount < 1000000"}
    )
    release(lake, target)
    quarantined_df = (
        get_or_create_quarantine(lake, table_name)
        .read()
        .select(*snapshots_df.columns, VIOLATED_RULES)
    )
    return (
        lake.table(table_name)
        .read()
        .unionByName(quarantined_df, allowMissingColumns=True)
    )


def refused_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append or reject each daily load in full, and return its outcome with the table's cumulative row count."""
    lake = Lake.scratch(spark)
    table_name = "raw.change_journal"
    table = lake.create(
        table_name, PROJECT.definition("change_journal", lake, table_name)
    )
    outcomes_df = append_valid_loads(
        lake, table, read_table(spark, data_dir, "cdc_feed"), "timeslice"
    )
    daily_counts_df = table.read().groupBy("timeslice").count()
    return outcomes_df.join(daily_counts_df, "timeslice", "left").selectExpr(
        "timeslice",
        "batch_rows",
        "violating_rows",
        "accepted",
        "sum(coalesce(count, 0)) OVER (ORDER BY timeslice) AS table_rows",
    )


def join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that the landing load's inner join drops or duplicates, per day."""
    files = read_landing_archive(spark, data_dir, "landing_csv")
    customers_df, preferences_df = (
        filter_well_formed(PROJECT.feed(name).scan(files)) for name in CSV_SOURCES
    )
    return join_cardinalities(
        customers_df, preferences_df, ["file_date", "id"]
    ).selectExpr(
        "file_date AS timeslice",
        "id",
        "left_rows AS customer_rows",
        "right_rows AS preference_rows",
        "joined_rows",
        "CASE WHEN right_rows = 0 THEN 'no_preference' WHEN left_rows = 0 THEN 'no_customer' "
        "ELSE 'multiplied' END AS issue",
    )


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a daily feed delivered no well-formed records, for backfill planning."""
    files = read_landing_archive(spark, data_dir, "landing_csv")
    feeds = [PROJECT.feed(name) for name in CSV_SOURCES]
    count_dfs = (
        feed.file_counts(files).selectExpr("*", f"{literal(feed.name)} AS feed")
        for feed in feeds
    )
    deliveries_df = reduce(DataFrame.unionByName, count_dfs).selectExpr(
        "feed", "file_date", "records > exceptions AS usable"
    )
    return find_delivery_gaps(deliveries_df, [feed.name for feed in feeds])
