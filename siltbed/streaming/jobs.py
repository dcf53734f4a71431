"""Streaming jobs that write to tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from siltbed.errors import LoadTypeRefused
from siltbed.plans.dataflow import Dataflow
from siltbed.plans.intake import FileSource
from siltbed.plans.runs import Run
from siltbed.plans.targets import Target
from siltbed.sources.timeslice import ALL_DATES
from siltbed.storage import Folder
from siltbed.tables import Lake


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler.

    `store` receives each batch with a `Run` identified by the checkpoint's query ID and the batch ID. Table writes
    are idempotent per run, so a batch that Spark replays after a restart is completed without duplicating data.
    """

    stream: DataFrame
    checkpoint: Folder
    store: Callable[[DataFrame, Run], object]
    output_mode: str = "append"

    def start(self, **trigger_options) -> StreamingQuery:
        """Start or resume the stream. Keyword arguments are passed to `DataStreamWriter.trigger`."""
        writer = (
            self.stream.writeStream.foreachBatch(self._store_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint.path)
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is generated with the checkpoint, so a new checkpoint is not mistaken for a replay.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.store(
            batch_df, Run(ALL_DATES, run_id=f"stream-{query_id}", sequence=batch_id)
        )


def create_dataflow_stream(
    flow: Dataflow, checkpoint: Folder, max_files_per_batch: int | None = None
) -> StreamJob:
    """Create a job that runs a dataflow on source files as they arrive in its landing folder."""
    if not all(isinstance(source, FileSource) for source in flow.sources):
        raise ValueError(
            f"{flow.name} has a SQL source, and only files can be streamed"
        )
    if rejection_reason := flow.refusal():
        raise LoadTypeRefused(rejection_reason)
    lines_df = flow.landing.stream(
        [source.feed.pattern for source in flow.sources], max_files_per_batch
    )
    return StreamJob(
        lines_df,
        checkpoint,
        lambda batch_df, run: replace(flow, landing=flow.landing.batch(batch_df)).run(
            run
        ),
    )


def create_target_stream(
    stream_df: DataFrame, lake: Lake, target: Target, checkpoint: Folder
) -> StreamJob:
    """Create a job that loads a stream of typed rows into a target, in any save mode."""
    return StreamJob(stream_df, checkpoint, partial(target.load, lake))
