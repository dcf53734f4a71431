"""Jobs that build the customer dimension and other tables from full snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from siltbed.customers import CUSTOMER_WITH_CONSENT_COLUMNS, PROJECT
from siltbed.functions.expressions import to_cents, date_array, literal
from siltbed.functions.literals import create_empty_df
from siltbed.operators.change_feed import CHANGE_TYPE, VERSION, build_change_feed
from siltbed.operators.skew import repartition_unless_skewed
from siltbed.plans.dataflow import Dataflow
from siltbed.plans.runs import Run
from siltbed.plans.summaries import StoredChangeFeed, SummaryTable
from siltbed.queries.inputs import (
    deduplicate_snapshots,
    dataflow,
    list_landing_dates,
    read_table,
    create_sql_dataflow,
    table_path,
    timeslices,
)
from siltbed.sources.timeslice import Timeslice
from siltbed.tables import Lake


def snapshot_through_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one snapshot from the view registered by the dimension's parameterised SQL source."""
    lake = Lake.scratch(spark)
    source = PROJECT.source("raw.customer_snapshots")
    lake.attach(source.name, table_path(data_dir, "customer_snapshots"))
    source.select(lake, Run(Timeslice(2022, 7, 12), load_time=datetime(2022, 7, 13, 2)))
    validity_columns = ("from_datetime", "to_datetime", "current", "deleted_datetime")
    return spark.table(source.view).select(
        *CUSTOMER_WITH_CONSENT_COLUMNS, *validity_columns
    )


def upserted_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dimension with one row per customer by upserting each snapshot in order."""
    return _read_target(
        _run_for_each_snapshot(spark, data_dir, "snapshot_to_dimension")
    )


def dimension_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline in monthly batches: landing files to the raw table, then raw to the dimension."""
    raw_flow = dataflow(spark, data_dir, "landing_to_raw", "landing_csv")
    dimension_flow = PROJECT.dataflow("raw_to_dimension", raw_flow.lake)
    dimension_flow.create_targets()
    runs = [
        Run(month)
        for month in dict.fromkeys(
            Timeslice(day.year, day.month) for day in list_landing_dates(raw_flow)
        )
    ]
    for run, _ in zip(runs, raw_flow.run_each(runs), strict=True):
        dimension_flow.run(run)
    return _read_target(dimension_flow)


def synchronised_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synchronise a table with each snapshot in order, recording when each row was inserted and last updated."""
    return _read_target(_run_for_each_snapshot(spark, data_dir, "sync_snapshot"))


def synchronised_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row-level change feed written by merging each snapshot into the synchronised table."""
    flow = _run_for_each_snapshot(spark, data_dir, "sync_snapshot_with_changes")
    empty_df = (
        _read_target(flow)
        .limit(0)
        .selectExpr(
            f"0L AS {VERSION}", f"'' AS {CHANGE_TYPE}", *CUSTOMER_WITH_CONSENT_COLUMNS
        )
    )
    changes = StoredChangeFeed.of_table(flow.lake, "raw.customer").table.read()
    return empty_df.unionByName(changes, allowMissingColumns=True).select(
        *empty_df.columns
    )


def type2_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 dimension, with one row per customer version, by loading the snapshots in order."""
    return _read_target(
        _run_for_each_snapshot(spark, data_dir, "snapshot_to_type2_dimension")
    )


def type2_with_late_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 dimension with the July 12 snapshot arriving after all the others."""
    return _read_target(
        _run_for_each_snapshot(
            spark, data_dir, "snapshot_to_type2_dimension", late=date(2022, 7, 12)
        )
    )


def type2_with_corrected_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 dimension, then replace the original snapshot for each date in `corrected_snapshot`.

    The corrections are applied twice; they are idempotent, so the second run changes nothing.
    """
    flow = _run_for_each_snapshot(spark, data_dir, "snapshot_to_type2_dimension")
    flow.lake.attach(
        "raw.corrected_snapshots", table_path(data_dir, "corrected_snapshot")
    )
    corrected_dates = timeslices(read_table(spark, data_dir, "corrected_snapshot"))
    correction_runs = [
        Run(Timeslice.of(day), parameters={"table": "corrected_snapshots"})
        for day in corrected_dates
    ]
    flow.run_all(correction_runs)
    flow.run_all(correction_runs)
    return _read_target(flow)


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the row-level changes between consecutive snapshots to a change feed and read it from version 1."""
    snapshots = read_table(spark, data_dir, "customer_snapshots")
    return _build_change_feed(
        Lake.scratch(spark), snapshots, timeslices(snapshots)
    ).since(1)


def totals_by_job_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the change feed by job title and return the totals as of each snapshot."""
    lake = Lake.scratch(spark)
    snapshots = read_table(spark, data_dir, "customer_snapshots")
    snapshot_dates = timeslices(snapshots)
    measures = {
        "contactable": "if(allow_contact, 1, 0)",
        "total_cents": f"if(amount > -1000 AND amount < 10000, {to_cents('amount')}, 0)",
    }
    feed = _build_change_feed(lake, snapshots, snapshot_dates)
    summary = SummaryTable(
        lake, "dw.job_title_totals", feed, ["job_title"], "customers", measures
    )
    snapshot_totals = (
        totals.selectExpr(f"{literal(snapshot_dates[version - 1])} AS timeslice", "*")
        for version, totals in summary.catch_up(len(snapshot_dates)).items()
    )
    schema = "timeslice DATE, job_title STRING, customers BIGINT, contactable BIGINT, total_cents BIGINT"
    return reduce(
        DataFrame.unionByName, snapshot_totals, create_empty_df(spark, schema)
    )


def _run_for_each_snapshot(
    spark: SparkSession, data_dir: str, flow_name: str, late: date | None = None
) -> Dataflow:
    """Run the named dataflow for each snapshot, oldest first with the `late` date last, and return the dataflow."""
    flow = create_sql_dataflow(spark, data_dir, flow_name, "customer_snapshots")
    flow.create_targets()
    snapshot_dates = sorted(
        timeslices(read_table(spark, data_dir, "customer_snapshots")),
        key=lambda day: day == late,
    )
    flow.run_all(
        Run(Timeslice.of(day), load_time=datetime.combine(day, time.min))
        for day in snapshot_dates
    )
    return flow


def _read_target(flow: Dataflow) -> DataFrame:
    (target,) = flow.targets
    return flow.lake.table(target.name).read()


def _build_change_feed(
    lake: Lake, snapshots: DataFrame, snapshot_dates: Sequence[date]
) -> StoredChangeFeed:
    versioned_df = deduplicate_snapshots(
        repartition_unless_skewed(snapshots.filter("id IS NOT NULL"), ["id"])
    ).selectExpr(
        f"array_position({date_array(snapshot_dates)}, timeslice) AS {VERSION}",
        *CUSTOMER_WITH_CONSENT_COLUMNS,
    )
    feed = StoredChangeFeed.open(lake, "raw.customer_change_feed")
    feed.table.append(build_change_feed(versioned_df, ["id"], len(snapshot_dates)))
    return feed
