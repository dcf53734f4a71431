"""Session-level helpers: configuration, shared scratch space and concurrent Spark jobs."""

from __future__ import annotations

import sys
import tempfile
import threading
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from siltbed.storage import Folder, ManagedFolder, escape_glob

MAX_CONCURRENT_JOBS = 8

_CHECKPOINT_DIR_LOCK = threading.Lock()
# The size Spark's planner reports when an input's size is unknown.
_UNKNOWN_SIZE = 2**63 - 1


def create_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session. On a cluster, pass the cluster's session to the library instead."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        # Some loads generate more classes than the default cache size of 100 and would recompile them on every run.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("siltbed")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The shared folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if configured_dir is None and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="siltbed-"))
    return Folder.at(spark, sc.getCheckpointDir())


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared checkpoint folder so that it survives executor loss."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a subfolder of the shared checkpoint folder that is removed when the application exits."""
    folder = get_checkpoint_folder(spark).new_child("siltbed_")
    folder.remove_at_exit()
    return folder


def stored(df: DataFrame) -> DataFrame:
    """Materialise `df` as Parquet in the shared checkpoint folder, retained until the application exits.

    Unlike a checkpoint, the result is compressed, supports column pruning and gives the planner an accurate size.
    """
    path = (create_scratch_folder(df.sparkSession) / "rows").path
    writer_without_success_marker(df).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger JVM garbage collection so Spark removes unused shuffle files now rather than at its next GC."""
    spark._jvm.System.gc()


def writer_without_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that skips the _SUCCESS file, for new folders that no consumer polls."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive query execution coalesces them."""
    aqe_initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(*dfs: DataFrame) -> int | None:
    """Estimate the total input size of `dfs` from plan statistics without running a job. Return None if unknown."""
    total_bytes = 0
    for df in dfs:
        scans = df._jdf.queryExecution().analyzed().collectLeaves()
        total_bytes += sum(
            int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
        )
    return total_bytes if total_bytes < _UNKNOWN_SIZE else None


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    actions = list(actions)
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class Workspace:
    """Context manager for scratch tables and background actions; on exit, awaits the actions and removes the tables."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._folder = get_checkpoint_folder(spark).new_child("siltbed_work_")
        # Actions submit and wait on other actions, so a bounded pool could deadlock. Callers limit concurrency.
        self._pool = ThreadPoolExecutor(sys.maxsize)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *error: object) -> None:
        self._pool.shutdown()
        self._folder.remove()

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise `df` for reuse across jobs.

        Writes Parquet files to the shared checkpoint folder. Unlike a cache, these survive executor loss,
        use no executor memory and give the planner an accurate size.
        """
        path = self._folder.new_child("rows_").path
        writer_without_success_marker(df).parquet(path)
        return self.spark.read.schema(df.schema).parquet(escape_glob(path))

    def start[T](self, action: Callable[[], T]) -> Future[T]:
        """Run `action` in the background, in the caller's job group and scheduler pool."""
        return self._pool.submit(inheritable_thread_target(self.spark)(action))


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the configuration of `spark` overridden by `settings`, leaving `spark` unchanged."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            # A builder can leave non-modifiable settings on a running session. They have no effect, so skip them.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    return new_session
