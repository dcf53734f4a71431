"""Streaming versions of the loads. Each input is replayed in batches, with a stream restart between batches."""

from __future__ import annotations

import zlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltbed.customers import CHANGE_COLUMNS, CHANGE_LOG, PROJECT
from siltbed.functions.expressions import literal, month_key
from siltbed.operators.thresholds import EXCEPTION_PERCENT
from siltbed.operators.versions import DELETE, INSERT, UPDATE
from siltbed.queries.history import DATAFLOWS, read_feed_history, read_file_history
from siltbed.queries.inputs import (
    APPENDED,
    VERSIONED,
    read_landing_archive,
    history_target,
    read_table,
    filter_valid_changes,
)
from siltbed.queries.landing import read_raw_customers
from siltbed.queries.scans import CSV_SOURCES
from siltbed.sources.feeds import RECORD_COUNTS
from siltbed.sources.landing import LandingFolder, LineTable
from siltbed.storage import Folder
from siltbed.streaming.jobs import create_dataflow_stream, create_target_stream
from siltbed.streaming.replay import Replay
from siltbed.streaming.state import (
    deduplicate_stream,
    upsert_latest_changes,
    upsert_running_totals,
)
from siltbed.tables import Lake

NUM_WAVES = 3
STATE_TABLE = "raw.stream_state"
# Per-hour and per-file aggregations keep little state, regardless of data volume.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


def landing_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join customer and preference files as they arrive out of order."""
    lake = Lake.scratch(spark)
    files = read_landing_archive(spark, data_dir, "landing_csv")
    replay = Replay.of_files(
        files,
        lake.root / "_files",
        NUM_WAVES,
        order=lambda path: zlib.crc32(path.encode()),
    )
    flow = PROJECT.dataflow("landing_stream_to_raw", lake, LandingFolder(replay.root))
    replay.play(create_dataflow_stream(flow, _checkpoint(lake)))
    return read_raw_customers(lake)


def versioned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current and versioned history tables as CDC files arrive, oldest first."""
    lake = Lake.scratch(spark)
    replay = Replay.of_files(
        read_landing_archive(spark, data_dir, "landing_cdc"),
        lake.root / "_files",
        NUM_WAVES,
    )
    flow = PROJECT.dataflow(DATAFLOWS[VERSIONED], lake, LandingFolder(replay.root))
    replay.play(create_dataflow_stream(flow, _checkpoint(lake)))
    return read_file_history(lake, VERSIONED)


def appended_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a current table and an append-only history table from changes in arrival order."""
    lake, replay, changes_df = _create_replay_stream(
        spark, data_dir, "cdc_feed", "row_id", in_order=True
    )
    replay.play(
        create_target_stream(
            changes_df, lake, history_target(lake, APPENDED), _checkpoint(lake)
        )
    )
    return read_feed_history(lake, APPENDED)


def current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active customers after applying a stream of out-of-order changes."""
    lake, replay, changes_df = _create_replay_stream(
        spark, data_dir, "cdc_feed", "row_id"
    )
    valid_df = filter_valid_changes(changes_df).select("row_id", *CHANGE_COLUMNS)
    replay.play(
        upsert_latest_changes(
            valid_df, CHANGE_LOG, lake, STATE_TABLE, _checkpoint(lake)
        )
    )
    return lake.table(STATE_TABLE).read().filter(f"NOT {CHANGE_LOG.is_delete}")


def without_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the CDC stream, regardless of how late a duplicate arrives."""
    lake, replay, changes_df = _create_replay_stream(
        spark, data_dir, "cdc_feed", "row_id"
    )
    replay.play(
        deduplicate_stream(
            changes_df.select(*CHANGE_COLUMNS),
            month_key("extract_date"),
            lake,
            STATE_TABLE,
            _checkpoint(lake),
        )
    )
    return lake.table(STATE_TABLE).read().select(*CHANGE_COLUMNS)


def hourly_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, updates and deletes per event-time hour, including late-arriving rows."""
    lake, replay, changes_df = _create_replay_stream(
        spark, data_dir, "cdc_feed", "row_id", small_state=True
    )
    flags = {"inserts": INSERT, "updates": UPDATE, "deletes": DELETE}
    count_aggs = [
        *(
            f"count_if({CHANGE_LOG.has_flag(flag)}) AS {name}"
            for name, flag in flags.items()
        ),
        f"count_if((load_flag IN {tuple(flags.values())}) IS NOT TRUE) AS other_rows",
        f"count_if(timeslice > {CHANGE_LOG.day}) AS late_rows",
    ]
    # Avoid date_trunc: it uses the session time zone, which skips an hour when daylight saving time starts.
    hour_expr = f"timestampadd(HOUR, hour(extract_date), CAST({CHANGE_LOG.day} AS TIMESTAMP_NTZ)) AS hour_start"
    hourly_counts_df = (
        changes_df.filter("extract_date IS NOT NULL")
        .groupBy(F.expr(hour_expr))
        .agg(*map(F.expr, count_aggs))
    )
    replay.play(
        upsert_running_totals(
            hourly_counts_df, ["hour_start"], lake, STATE_TABLE, _checkpoint(lake)
        )
    )
    return lake.table(STATE_TABLE).read()


def threshold_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each landing file's record counts and threshold status as its lines stream in."""
    lake, replay, lines_df = _create_replay_stream(
        spark, data_dir, "landing_csv", "line_id", small_state=True
    )
    sources = [PROJECT.source(name) for name in CSV_SOURCES]
    classified_dfs = (
        source.feed.classify(LineTable(lines_df))
        .drop(*source.feed.schema.names)
        .selectExpr("*", f"{literal(source.name)} AS source")
        for source in sources
    )
    status_cases = " ".join(
        f"WHEN {literal(source.name)} THEN {source.thresholds.status}"
        for source in sources
    )
    file_status_df = (
        reduce(DataFrame.unionByName, classified_dfs)
        .groupBy("file_path", "source")
        .agg(*map(F.expr, RECORD_COUNTS))
        .selectExpr("*", EXCEPTION_PERCENT)
        .selectExpr("* EXCEPT (source)", f"CASE source {status_cases} END AS status")
    )
    replay.play(
        upsert_running_totals(
            file_status_df, ["file_path"], lake, STATE_TABLE, _checkpoint(lake)
        )
    )
    return lake.table(STATE_TABLE).read()


def _create_replay_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    arrival_column: str,
    in_order: bool = False,
    small_state: bool = False,
) -> tuple[Lake, Replay, DataFrame]:
    lake = Lake.scratch(spark)
    df = read_table(spark, data_dir, table_name)
    replay = Replay.of_rows(
        df, lake.root / "_files", NUM_WAVES, arrival_column, in_order
    )
    return (
        lake,
        replay,
        replay.row_stream(df, _SMALL_STATE_CONF if small_state else None),
    )


def _checkpoint(lake: Lake) -> Folder:
    return lake.root / "_checkpoint"
