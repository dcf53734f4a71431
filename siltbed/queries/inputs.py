"""Shared helpers for reading and preparing query input tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from siltbed.customers import CHANGE_LOG, PROJECT
from siltbed.operators.constraints import filter_valid_rows
from siltbed.operators.dedupe import first_per_key
from siltbed.plans.dataflow import Dataflow
from siltbed.plans.targets import Target
from siltbed.sources.landing import LandingFolder, LineTable
from siltbed.sources.timeslice import ALL_DATES, Timeslice
from siltbed.tables import Lake

VERSIONED = "raw.cdc_customer"
APPENDED = "raw.cdc_append_customer"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_landing_archive(
    spark: SparkSession, data_dir: str, *archives: str
) -> LineTable:
    """Read the given archive tables, which store landing files as one row per line."""
    return LineTable(
        spark.read.parquet(*(table_path(data_dir, name) for name in archives)),
        order=("line_id",),
    )


def restore(lake: Lake, data_dir: str, *archives: str) -> LandingFolder:
    """Restore archived files to a landing folder in the lake."""
    return read_landing_archive(lake.spark, data_dir, *archives).restore(
        lake.root / "_files"
    )


def dataflow(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *archives: str,
    dates: Sequence[Timeslice] = (ALL_DATES,),
) -> Dataflow:
    """Create the project dataflow `name` on an empty lake and restore its source files for `dates` from `archives`."""
    lake = Lake.scratch(spark)
    flow = PROJECT.dataflow(name, lake, LandingFolder(lake.root / "_files"))
    feeds = [source.feed for source in flow.sources]
    files = read_landing_archive(spark, data_dir, *archives).only(
        [feed.pattern for feed in feeds], dates
    )
    files.restore(
        flow.landing.root, in_order=any(feed.header is True for feed in feeds)
    )
    return flow


def list_landing_dates(flow: Dataflow) -> list[date]:
    """Return the distinct dates of a dataflow's landing files in ascending order."""
    patterns = [source.feed.pattern for source in flow.sources]
    return sorted(
        {
            pattern.date_of(path)
            for pattern in patterns
            for path in flow.landing.files(pattern)
        }
    )


def create_sql_dataflow(
    spark: SparkSession, data_dir: str, name: str, table_name: str
) -> Dataflow:
    """Create the project dataflow `name` on an empty lake and register `table_name` as its SQL source."""
    flow = PROJECT.dataflow(name, Lake.scratch(spark))
    (source,) = flow.sources
    flow.lake.attach(source.name, table_path(data_dir, table_name))
    return flow


def filter_valid_changes(feed_df: DataFrame) -> DataFrame:
    """Return the changes that pass the history tables' validation rules."""
    return filter_valid_rows(
        feed_df, PROJECT.rules("customer_changes", feed_df.sparkSession)
    )


def history_target(lake: Lake, name: str) -> Target:
    """Build an SCD Type 4 target for the typed CDC feed, where `name` is `VERSIONED` or `APPENDED`."""
    mode = "type4_merge" if name == VERSIONED else "type4_append"
    definition = PROJECT.definition("customer_changes", lake, name)
    return Target(name, definition, mode, merge_schema=True, change_log=CHANGE_LOG)


def timeslices(df: DataFrame) -> list[date]:
    """Return the distinct `timeslice` dates in ascending order."""
    return sorted(day for (day,) in df.select("timeslice").distinct().collect())


def deduplicate_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Keep the last row for each customer in each snapshot."""
    return first_per_key(
        snapshots_df.filter("id IS NOT NULL"), ["id", "timeslice"], ["row_id DESC"]
    )


def get_latest_customers(snapshots_df: DataFrame) -> DataFrame:
    """Return each customer's last row from the latest snapshot containing that customer."""
    return first_per_key(
        snapshots_df.filter("id IS NOT NULL"), ["id"], ["timeslice DESC", "row_id DESC"]
    )
