"""Replay stored data as a stream, delivering batches of files (waves) and resuming from the checkpoint for each."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame

from siltbed.functions.expressions import quote_identifier
from siltbed.functions.literals import create_empty_df
from siltbed.operators.skew import repartition_if_small
from siltbed.plans.runs import Run
from siltbed.runtime import clone_session
from siltbed.sources.landing import LineTable, deliver
from siltbed.sources.timeslice import ALL_DATES
from siltbed.storage import Folder, escape_glob
from siltbed.streaming.jobs import StreamJob


@dataclass(frozen=True)
class Replay:
    """Staged files to deliver under `root` in waves. Each wave maps destination paths to staging folders."""

    root: Folder
    waves: Sequence[dict[str, Folder]]

    @staticmethod
    def of_files(
        archive: LineTable,
        root: Folder,
        num_waves: int,
        order: Callable[[str], object] = str,
    ) -> Replay:
        """Stage archived landing files in waves, using `order` as the sort key for their paths."""
        staged_files = archive.unpack(root)
        path_batches = batched(
            sorted(staged_files, key=order),
            max(1, math.ceil(len(staged_files) / num_waves)),
        )
        return Replay(
            root,
            [{path: staged_files[path] for path in paths} for paths in path_batches],
        )

    @staticmethod
    def of_rows(
        df: DataFrame, root: Folder, num_waves: int, arrival_col: str, in_order: bool
    ) -> Replay:
        """Stage rows as Parquet waves, partitioned on the numeric `arrival_col` by range if `in_order`, else by hash."""
        wave_expr = f"pmod(xxhash64({quote_identifier(arrival_col)}), {num_waves})"
        if in_order:
            percentiles = ", ".join(
                str(wave_id / num_waves) for wave_id in range(1, num_waves)
            )
            boundaries = df.selectExpr(
                f"approx_percentile({quote_identifier(arrival_col)}, array({percentiles}), 100)"
            ).first()[0]
            wave_expr = "0" + "".join(
                f" + CAST({quote_identifier(arrival_col)} > {boundary} AS INT)"
                for boundary in boundaries or ()
            )
        staging = root.new_child("_unpacked_")
        waves_df = repartition_if_small(
            df.selectExpr("*", f"{wave_expr} AS wave"), "wave"
        )
        waves_df.write.partitionBy("wave").parquet(staging.path)
        written_wave_ids = [
            wave_id for wave_id in range(num_waves) if staging.exists(f"wave={wave_id}")
        ]
        return Replay(
            root,
            [
                {f"wave-{wave_id}": staging / f"wave={wave_id}"}
                for wave_id in written_wave_ids
            ],
        )

    def row_stream(
        self, template_df: DataFrame, spark_conf: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Return a stream of the rows staged by `of_rows`, using a cloned session if `spark_conf` is given."""
        spark = (
            clone_session(self.root.spark, spark_conf)
            if spark_conf
            else self.root.spark
        )
        return spark.readStream.schema(template_df.schema).parquet(
            f"{escape_glob(self.root.path)}/wave-*"
        )

    def play(self, job: StreamJob) -> None:
        """Deliver each wave and process it with `job`. If there are none, write an empty batch to create its tables."""
        if not self.waves:
            job.store(
                create_empty_df(self.root.spark, job.stream.schema), Run(ALL_DATES)
            )
        for wave in self.waves:
            deliver(wave, self.root)
            job.catch_up()
