"""CDC loads into SCD Type 4 current and history tables, covering different arrival orders."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from siltbed.customers import CHANGE_COLUMNS, CHANGE_LOG
from siltbed.operators.versions import VALIDITY_COLUMNS
from siltbed.plans.dataflow import Dataflow
from siltbed.plans.runs import Run
from siltbed.plans.type4 import Type4Tables, combined_view, history_table_name
from siltbed.queries.inputs import (
    APPENDED,
    VERSIONED,
    dataflow,
    history_target,
    read_table,
    create_sql_dataflow,
    timeslices,
    filter_valid_changes,
)
from siltbed.sources.timeslice import ALL_DATES, Timeslice
from siltbed.tables import Lake

DATAFLOWS = {
    VERSIONED: "changes_to_versioned_history",
    APPENDED: "changes_to_appended_history",
}
AUGUST = Timeslice(2022, 8)


def versioned_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a month of CDC files in one run, then read both tables through the catalog as one view."""
    lake = _load(spark, data_dir, VERSIONED, [AUGUST])
    combined_df = combined_view(
        {name: lake.read(name) for name in (VERSIONED, history_table_name(VERSIONED))}
    )
    return combined_df.select(
        "table_name", *CHANGE_COLUMNS, *VALIDITY_COLUMNS, "_filename"
    )


def versioned_repeated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily loads, repeating two of them; the reruns are idempotent."""
    return read_file_history(
        _load(spark, data_dir, VERSIONED, _august_timeslices(1, 1, 2, 2, 3, 4)),
        VERSIONED,
    )


def versioned_backward_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill in reverse date order; older changes do not overwrite newer ones or restore deleted customers."""
    return read_file_history(
        _load(spark, data_dir, VERSIONED, _august_timeslices(4, 3, 2, 1)), VERSIONED
    )


def versioned_out_of_order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert late-arriving changes between existing versions, recomputing validity dates and version numbers."""
    return read_file_history(
        _load(spark, data_dir, VERSIONED, _august_timeslices(1, 4, 2, 3)), VERSIONED
    )


def versioned_increment_after_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load a month, rerun it as a no-op, then load a small daily increment."""
    return read_file_history(
        _load(spark, data_dir, VERSIONED, [AUGUST, AUGUST, Timeslice(2022, 9, 1)]),
        VERSIONED,
    )


def versioned_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry a load that was interrupted between its history and current table writes."""
    return read_file_history(_load_with_restart(spark, data_dir, VERSIONED), VERSIONED)


def versioned_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two daily loads, then rebuild both tables from scratch by overwriting them with a month of files."""
    flow = dataflow(spark, data_dir, DATAFLOWS[VERSIONED], "landing_cdc")
    reload_run = Run(AUGUST, save_mode="overwrite", run_id="reload-0001")
    flow.run_all([Run(Timeslice(2022, 8, 4)), Run(Timeslice(2022, 9, 1)), reload_run])
    return read_file_history(flow.lake, VERSIONED, "_correlation_id")


def stopped_load_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inconsistencies left by a load interrupted between its two writes, before it is retried."""
    flow, _ = _interrupt_third_load(spark, data_dir, VERSIONED)
    return Type4Tables.open(flow.lake, VERSIONED, CHANGE_LOG).inconsistencies()


def appended_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a month of CDC files in one run into a current table and an append-only history table."""
    return read_file_history(_load(spark, data_dir, APPENDED, [AUGUST]), APPENDED)


def appended_repeated_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily loads, repeating two of them; the reruns append no rows."""
    return read_file_history(
        _load(spark, data_dir, APPENDED, _august_timeslices(1, 1, 2, 2, 3, 4)), APPENDED
    )


def appended_backward_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill in reverse date order; older changes are written directly to the history table."""
    return read_file_history(
        _load(spark, data_dir, APPENDED, _august_timeslices(4, 3, 2, 1)), APPENDED
    )


def appended_out_of_order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load days out of order into a current table and an append-only history table."""
    return read_file_history(
        _load(spark, data_dir, APPENDED, _august_timeslices(1, 4, 2, 3)), APPENDED
    )


def appended_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry a load that was interrupted after its history write, without appending duplicates."""
    return read_file_history(_load_with_restart(spark, data_dir, APPENDED), APPENDED)


def corrections_win(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed CDC feed by month, replacing each stored change with its latest correction."""
    flow = create_sql_dataflow(
        spark, data_dir, "corrections_to_versioned_history", "cdc_feed"
    )
    days = timeslices(read_table(spark, data_dir, "cdc_feed"))
    months = dict.fromkeys(Timeslice(day.year, day.month) for day in days)
    flow.run_all(map(Run, months or [ALL_DATES]))
    return read_feed_history(flow.lake, VERSIONED)


def undo_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the entire typed CDC feed, then roll back one bad day's changes."""
    lake = Lake.scratch(spark)
    feed_df = read_table(spark, data_dir, "cdc_feed")
    history_target(lake, VERSIONED).load(lake, feed_df, Run(ALL_DATES))
    Type4Tables.open(lake, VERSIONED, CHANGE_LOG).withdraw(
        filter_valid_changes(feed_df), "timeslice = DATE '2022-07-19'"
    )
    return read_feed_history(lake, VERSIONED)


def validity_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed CDC feed without validity columns, then derive exact validity intervals in a view."""
    lake = Lake.scratch(spark)
    history_target(lake, APPENDED).load(
        lake, read_table(spark, data_dir, "cdc_feed"), Run(ALL_DATES)
    )
    view_name = f"{lake.catalog_prefix}customer_versions"
    Type4Tables.open(
        lake, APPENDED, CHANGE_LOG
    ).with_validity().createOrReplaceTempView(view_name)
    return spark.table(view_name).select(
        "row_id", *CHANGE_COLUMNS, "valid_to", "version", "active"
    )


def read_file_history(lake: Lake, table_name: str, *extra_columns: str) -> DataFrame:
    """Return the union of the current and history tables loaded from CDC files."""
    validity_columns = VALIDITY_COLUMNS if table_name == VERSIONED else ()
    combined_df = Type4Tables.open(lake, table_name, CHANGE_LOG).combined()
    return combined_df.select(
        "table_name", *CHANGE_COLUMNS, *validity_columns, "_filename", *extra_columns
    )


def read_feed_history(lake: Lake, table_name: str) -> DataFrame:
    """Return the union of the current and history tables loaded from the typed CDC feed."""
    validity_columns = VALIDITY_COLUMNS if table_name == VERSIONED else ()
    return (
        Type4Tables.open(lake, table_name, CHANGE_LOG)
        .combined()
        .select("table_name", "row_id", *CHANGE_COLUMNS, *validity_columns)
    )


def _august_timeslices(*days: int) -> list[Timeslice]:
    return [replace(AUGUST, day=day) for day in days]


def _load(
    spark: SparkSession, data_dir: str, table_name: str, dates: list[Timeslice]
) -> Lake:
    flow = dataflow(spark, data_dir, DATAFLOWS[table_name], "landing_cdc", dates=dates)
    flow.run_all(map(Run, dates))
    return flow.lake


def _interrupt_third_load(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[Dataflow, Run]:
    """Load August 1 and 2, then interrupt the August 4 load after it commits to the history table."""
    first_run, second_run, interrupted_run = map(Run, _august_timeslices(1, 2, 4))
    flow = dataflow(spark, data_dir, DATAFLOWS[table_name], "landing_cdc")
    flow.run_all([first_run, second_run])
    flow.prepare(interrupted_run).stop_before(table_name)
    return flow, interrupted_run


def _load_with_restart(spark: SparkSession, data_dir: str, table_name: str) -> Lake:
    flow, interrupted_run = _interrupt_third_load(spark, data_dir, table_name)
    restarted_flow = replace(flow, lake=flow.lake.reopened())
    restarted_flow.run_all([interrupted_run, *map(Run, _august_timeslices(3))])
    return restarted_flow.lake
