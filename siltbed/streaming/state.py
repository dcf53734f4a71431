"""Stateful streaming jobs: latest change per key, deduplication, and running totals.

These jobs accept arbitrarily late data, so a watermark cannot bound their state. State that grows with data
volume is therefore stored in tables; only counts, which grow with elapsed time, use Spark's state store.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.functions.expressions import quote_identifiers
from siltbed.operators import merge
from siltbed.operators.key_filter import USEFUL_KEYS, KeyFilter
from siltbed.operators.skew import is_small
from siltbed.operators.versions import ChangeLog, get_latest_changes
from siltbed.plans.runs import Run
from siltbed.runtime import Workspace
from siltbed.storage import Folder
from siltbed.streaming.jobs import StreamJob
from siltbed.tables import Lake, Table, TableDefinition
from siltbed.tables.definition import APPEND_ONLY, AUTO_COMPACT, OPTIMIZE_WRITE

PERIOD = "_period"


def upsert_latest_changes(
    changes: DataFrame, log: ChangeLog, lake: Lake, name: str, checkpoint: Folder
) -> StreamJob:
    """Upsert the latest change for each key into the table `name`, regardless of arrival order.

    Deletes are retained as tombstones so that an older update cannot restore a deleted key. Readers must filter
    them out to get the active rows. Each micro-batch rewrites only the buckets that contain its keys.
    """
    table = _create_state_table(
        lake, name, changes, TableDefinition(bucket_by=log.keys)
    )

    def write_batch(batch_df: DataFrame, run: Run) -> None:
        snapshot = table.snapshot().holding_keys_of(batch_df)
        combined_df = snapshot.read().unionByName(get_latest_changes(batch_df, log))
        num_tasks = snapshot.definition.bucket_tasks(
            [combined_df], snapshot.bucket_count
        )
        latest_df = get_latest_changes(
            combined_df.repartition(num_tasks, *quote_identifiers(log.keys)), log
        )
        table.stage(latest_df, snapshot, mark=run.mark, arranged=True).publish()

    return StreamJob(changes, checkpoint, write_batch)


def deduplicate_stream(
    changes: DataFrame, period_expr: str, lake: Lake, name: str, checkpoint: Folder
) -> StreamJob:
    """Append each distinct row of a stream to the table `name` once, using null-safe comparison.

    `period_expr` is an integer expression over the row, such as its event month, stored as the partition column
    `_period`. Duplicates share a period, so each micro-batch is compared only against the periods it contains.
    """
    with_period_df = changes.selectExpr("*", f"coalesce({period_expr}, 0) AS {PERIOD}")
    properties = {APPEND_ONLY: "true", AUTO_COMPACT: "true", OPTIMIZE_WRITE: "false"}
    table = _create_state_table(
        lake,
        name,
        with_period_df,
        TableDefinition(partitioned_by=(PERIOD,), properties=properties),
    )

    def write_batch(batch_df: DataFrame, run: Run) -> None:
        row_count, periods = batch_df.selectExpr(
            "count(*)", f"collect_set({PERIOD})"
        ).first()
        existing_df = table.snapshot().where_partition(PERIOD, periods).read()
        if row_count <= USEFUL_KEYS and not is_small(existing_df):
            existing_df = KeyFilter.of(batch_df, changes.columns).passing(existing_df)
        new_df = (
            batch_df.selectExpr("*", "false AS _seen")
            .unionByName(existing_df.selectExpr("*", "true AS _seen"))
            .groupBy(*quote_identifiers(batch_df.columns))
            .agg(F.expr("bool_or(_seen) AS _seen"))
            .filter("NOT _seen")
        )
        table.append(new_df.drop("_seen"), mark=run.mark)

    return StreamJob(with_period_df, checkpoint, write_batch)


def upsert_running_totals(
    totals_df: DataFrame,
    group_keys: Sequence[str],
    lake: Lake,
    name: str,
    checkpoint: Folder,
) -> StreamJob:
    """Upsert `totals_df`, a streaming aggregation by the non-null columns `group_keys`, into the table `name`.

    Spark emits the new total for each updated group, so replaying a micro-batch does not double count.
    The number of state partitions equals the shuffle partition count of the session that reads the stream.
    """
    table = _create_state_table(lake, name, totals_df, TableDefinition())

    def write_batch(batch_df: DataFrame, run: Run) -> None:
        # A merge reads its source twice, and each evaluation of the batch recommits Spark's state. Concurrent commits
        # from two executors can leave a state file with a mismatched checksum, which the next batch fails to load.
        with Workspace(lake.spark) as workspace:
            table.merge(
                workspace.keep(batch_df), group_keys, merge.upsert(), unique_source=True
            )

    return StreamJob(totals_df, checkpoint, write_batch, "update")


def _create_state_table(
    lake: Lake, name: str, rows: DataFrame, definition: TableDefinition
) -> Table:
    return lake.create(name, replace(definition, schema=rows.schema.toNullable()))
