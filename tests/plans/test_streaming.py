"""Tests that streams write each micro-batch exactly once, even when Spark replays it after a post-write crash."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from siltbed import TableDefinition, Target
from siltbed.customers import PROJECT
from siltbed.plans.type4 import Type4Tables
from siltbed.queries import streams
from siltbed.sources.landing import LineTable, deliver
from siltbed.streaming import state
from siltbed.streaming.jobs import (
    StreamJob,
    create_dataflow_stream,
    create_target_stream,
)
from siltbed.streaming.replay import Replay
from tests.support import (
    CHANGE_LOG_SCHEMA,
    CHANGE_LOG,
    to_multiset,
    create_df,
    create_landing_folder,
    generate_changes,
    unreadable,
    reference_versions,
)

CHANGE_ROWS = generate_changes(1)
NAME = "raw.state"


def catch_up_with_a_crash(job):
    def store_and_crash(batch, run):
        job.store(batch, run)
        raise OSError("lost before the checkpoint")

    with pytest.raises(StreamingQueryException, match="lost before the checkpoint"):
        replace(job, store=store_and_crash).catch_up()
    job.catch_up()


def play(lake, job_factory, in_order=False):
    changes_df = create_df(CHANGE_LOG_SCHEMA, CHANGE_ROWS)
    replay = Replay.of_rows(changes_df, lake.root / "_files", 2, "arrival", in_order)
    job = job_factory(replay.row_stream(changes_df), lake.root / "_checkpoint")
    for wave in replay.waves:
        deliver(wave, replay.root)
        catch_up_with_a_crash(job)


@pytest.fixture
def state_commits(monkeypatch):
    """Record the number of state store commits per partition for each micro-batch that `catch_up` processes."""
    commits = []

    def catch_up(job):
        query = job.start(availableNow=True)
        query.awaitTermination()
        operators = [
            operator
            for progress in query.recentProgress
            for operator in progress.stateOperators
        ]
        commits.extend(
            operator.numStateStoreInstances / operator.numShufflePartitions
            for operator in operators
        )

    monkeypatch.setattr(StreamJob, "catch_up", catch_up)
    return commits


def test_dataflow_stream_loads_each_file_exactly_once(shop):
    job = create_dataflow_stream(shop.dataflow(), shop.lake.root / "_checkpoint")
    for day in (2, 1):
        # The malformed line is synthetic test data.
        shop.deliver(day, f"{day},1", "oops")
        catch_up_with_a_crash(job)
    assert shop.stored() == to_multiset([(1, 1), (2, 1)])
    assert shop.stored("landing.orders_exceptions", "_corrupt_record") == to_multiset(
        [("oops",)] * 2
    )


def test_target_stream_loads_each_batch_exactly_once(lake):
    target = Target(NAME, TableDefinition(), "type4_append", change_log=CHANGE_LOG)
    play(
        lake,
        lambda changes, checkpoint: create_target_stream(
            changes, lake, target, checkpoint
        ),
        in_order=True,
    )
    stored_df = Type4Tables.open(lake, NAME, CHANGE_LOG).combined().drop("table_name")
    assert to_multiset(stored_df) == to_multiset(
        row[:5] for row in reference_versions(CHANGE_ROWS)
    )


def test_upsert_latest_changes_retains_tombstones(lake):
    play(
        lake,
        lambda changes, checkpoint: state.upsert_latest_changes(
            changes, CHANGE_LOG, lake, NAME, checkpoint
        ),
    )
    assert to_multiset(lake.table(NAME).read()) == to_multiset(
        row[:5] for row in reference_versions(CHANGE_ROWS) if row[7] == 1
    )


@pytest.mark.parametrize("filter_limit", [0, 1000])
def test_deduplicate_stream_emits_each_distinct_row_once(
    lake, splitting, monkeypatch, filter_limit
):
    def create_job(changes, checkpoint):
        return state.deduplicate_stream(
            changes.select("id", "value"), "length(value)", lake, NAME, checkpoint
        )

    monkeypatch.setattr(state, "USEFUL_KEYS", filter_limit)
    play(lake, create_job)
    assert to_multiset(lake.table(NAME).read().select("id", "value")) == to_multiset(
        {(row[0], row[4]) for row in CHANGE_ROWS}
    )


def test_running_totals_do_not_double_count(lake):
    def create_job(changes, checkpoint):
        return state.upsert_running_totals(
            changes.groupBy("flag").count(), ["flag"], lake, NAME, checkpoint
        )

    play(lake, create_job)
    assert dict(lake.table(NAME).read().collect()) == {
        flag: [row[2] for row in CHANGE_ROWS].count(flag) for flag in "IUD"
    }


def test_running_totals_commit_state_once_per_batch(lake, state_commits):
    changes_df = create_df(CHANGE_LOG_SCHEMA, CHANGE_ROWS)
    replay = Replay.of_rows(
        changes_df, lake.root / "_files", 2, "arrival", in_order=False
    )
    totals = replay.row_stream(changes_df).groupBy("flag").count()
    replay.play(
        state.upsert_running_totals(
            totals, ["flag"], lake, NAME, lake.root / "_checkpoint"
        )
    )
    assert state_commits == [1, 1]


def test_threshold_monitor_commits_state_once_per_batch(spark, tmp_path, state_commits):
    path = "landing/20220701/customer_preferences_20220701.csv"
    # The malformed lines are synthetic test data.
    lines = [
        (line_id, path, f"{line_id},true" if line_id % 10 else "oops")
        for line_id in range(40)
    ]
    create_df("line_id BIGINT, file_path STRING, raw_line STRING", lines).write.parquet(
        f"{tmp_path}/landing_csv.parquet"
    )
    assert streams.threshold_monitor(spark, str(tmp_path)).collect() == [
        (path, 40, 4, 10.0, "warning")
    ]
    assert state_commits == [1] * streams.NUM_WAVES


def test_stream_reports_original_paths_of_renamed_files_and_skips_headers(shop):
    source = {
        "path": "in/*_%Y%m%d.csv",
        "header": True,
        "lineage": {"filename": "_file"},
    }
    flow = shop.dataflow(source, {"definition": None})
    job = create_dataflow_stream(flow, shop.lake.checkpoint("orders"))
    paths = ["in/a_20220101.csv", "in/a:b_20220102.csv"]
    for path in paths:
        lines = create_df(
            "n INT, file_path STRING, raw_line STRING",
            [(1, path, "0,0"), (2, path, "1,1")],
        )
        LineTable(lines, order=("n",)).restore(flow.landing.root, in_order=True)
        job.catch_up()
    assert shop.stored(columns="id, _file") == to_multiset((1, path) for path in paths)


def test_stream_join_does_not_read_rows_from_other_days(lake, tmp_path):
    def ingest_file(day, feed, line):
        create_landing_folder(tmp_path, {f"landing/{day}/{feed}_{day}.csv": line})
        job.catch_up()

    job = create_dataflow_stream(
        PROJECT.dataflow(
            "landing_stream_to_raw", lake, create_landing_folder(tmp_path, {})
        ),
        lake.checkpoint("pairs"),
    )
    ingest_file(20220701, "customer", "1,Ana,,,,,")
    with unreadable(lake.table("landing.arrived_customers").read()):
        ingest_file(20220702, "customer", "2,Bo,,,,,")
        ingest_file(20220702, "customer_preferences", "2,true")
    ingest_file(20220701, "customer_preferences", "1,false")
    assert to_multiset(
        lake.table("raw.customer").read().select("id", "allow_contact")
    ) == to_multiset([(1, False), (2, True)])


def test_stream_config_does_not_leak_into_shared_session(spark, lake, splitting):
    changes_df = create_df(CHANGE_LOG_SCHEMA, CHANGE_ROWS)
    conf_key = "spark.sql.shuffle.partitions"
    original_conf = spark.conf.getAll
    stream = Replay(lake.root / "_files", []).row_stream(changes_df, {conf_key: "3"})
    assert (
        stream.sparkSession.conf.getAll == {**original_conf, conf_key: "3"}
        and spark.conf.getAll == original_conf
    )
