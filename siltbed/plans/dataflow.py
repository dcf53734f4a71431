"""Run a user-defined transformation between declared sources and targets."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from itertools import batched, count, takewhile

from pyspark.sql import DataFrame

from siltbed.errors import LoadRefused, ThresholdBreachError
from siltbed.operators.thresholds import ERROR
from siltbed.plans.intake import FileSource, SourceBatch, Source, file_dates
from siltbed.plans.runs import (
    FAILED,
    REFUSED,
    SUCCEEDED,
    LoadRecord,
    Run,
    TargetCounts,
    get_completed_loads,
    completion_mark,
    stage_audit,
)
from siltbed.plans.save_modes import LOAD_TYPES, load_type
from siltbed.plans.targets import ValidatedLoad, Target
from siltbed.runtime import MAX_CONCURRENT_JOBS, Workspace, run_concurrently
from siltbed.sources.landing import Landing
from siltbed.sources.timeslice import Timeslice
from siltbed.tables import Lake, StagedWrite

logger = logging.getLogger(__name__)

# Actions on an error threshold breach: warn only, reject the load, or reject it and raise.
RECORD, REFUSE, FAIL = "record", "refuse", "fail"


@dataclass(frozen=True)
class Load:
    """The context passed to a transformation.

    `sources` maps each source name to its well-formed rows. `keep` caches a DataFrame for the rest of the
    run; use it on expensive results, because a target reads its input more than once.
    """

    lake: Lake
    run: Run
    sources: Mapping[str, DataFrame]
    keep: Callable[[DataFrame], DataFrame]
    intakes: Sequence[SourceBatch]

    @property
    def days(self) -> list[date]:
        """The dates of the run's input files."""
        return file_dates(self.intakes)


Transform = Callable[[Load], DataFrame | Mapping[str, DataFrame]]


def unchanged(load: Load) -> DataFrame:
    """Return the single source unchanged (the identity transformation)."""
    (df,) = load.sources.values()
    return df


@dataclass(frozen=True)
class _ValidatedRun:
    """A run after read, transform and validation. `refused` holds rejected file dates, or None for the whole run."""

    run: Run
    intakes: Sequence[SourceBatch] = ()
    refused: Collection[date | None] = ()
    exceptions: Sequence[Future[StagedWrite]] = ()
    loads: Sequence[ValidatedLoad] = ()


@dataclass(frozen=True)
class PreparedRun:
    """A run whose Spark jobs have finished and whose writes are staged but not yet published."""

    dataflow: Dataflow
    run: Run
    writes: Sequence[StagedWrite] = ()
    records: Sequence[LoadRecord] = ()

    def publish(self) -> list[LoadRecord]:
        """Publish exceptions, then each target after its quarantine, then the audit record."""
        for write in self.writes:
            write.publish()
        rejected = [
            record
            for record in self.records
            if record.status == REFUSED and record.breaches
        ]
        if rejected and self.dataflow.on_error_threshold == FAIL:
            raise ThresholdBreachError(
                f"{self.dataflow.name} refused {rejected[0].timeslice}: {rejected[0].breaches}"
            )
        return list(self.records)

    def stop_before(self, table_name: str) -> None:
        """Abort the run just before `table_name` is published, simulating a crash to test recovery."""
        for write in takewhile(
            lambda write: write.table.name != table_name, self.writes
        ):
            write.publish()
        self.dataflow.record_failure(
            self.run, f"stopped before {table_name} was published"
        )


@dataclass(frozen=True)
class Dataflow:
    """A pipeline of sources, a transformation and targets, with validation, auditing and retries.

    A run reads its timeslice, stores malformed records, checks thresholds, transforms, validates constraints,
    writes the targets and records an audit entry. The transformation returns DataFrames keyed by target name,
    or one DataFrame for all targets. Failures not caused by the data are retried up to `retries` times.

    Only the listed `load_types` are enabled: full_load covers both overwrite modes, and other save modes use their
    own names. A run of any other type is rejected before any source is read, and writes only its audit record.
    """

    name: str
    lake: Lake
    sources: Sequence[Source]
    targets: Sequence[Target]
    landing: Landing | None = None
    transform: Transform = unchanged
    on_error_threshold: str = RECORD
    retries: int = 0
    retry_wait_seconds: float = 0
    load_types: Sequence[str] = LOAD_TYPES

    def __post_init__(self) -> None:
        if self.on_error_threshold not in (RECORD, REFUSE, FAIL):
            raise ValueError(
                f"on_error_threshold is {RECORD}, {REFUSE} or {FAIL}, not {self.on_error_threshold!r}"
            )
        if unknown := set(self.load_types) - set(LOAD_TYPES):
            raise ValueError(
                f"{self.name} enables the unknown load types {sorted(unknown)}; choose from {LOAD_TYPES}"
            )
        if self.landing is None and any(
            isinstance(source, FileSource) for source in self.sources
        ):
            raise ValueError(f"{self.name} reads files, so it needs a landing folder")

    def create_targets(self) -> None:
        """Create empty target tables up front. Otherwise the first run creates them."""
        for target in self.targets:
            self.lake.create(target.name, target.definition)

    def refusal(self, save_mode: str | None = None) -> str | None:
        """Return the reason a run in `save_mode` (default: each target's mode) would be rejected, or None."""
        for target in self.targets:
            if (
                requested_type := load_type(save_mode or target.mode)
            ) not in self.load_types:
                return f"the load type {requested_type} is not enabled"
            if reason := target.refusal(save_mode):
                return reason
        return None

    def run(self, run: Run | None = None) -> list[LoadRecord]:
        """Execute a run (default: today in UTC). Return one record per load, or none if it was already complete."""
        return self.run_all([run or Run()])

    def run_all(self, runs: Iterable[Run]) -> list[LoadRecord]:
        """Execute `runs` with `run_each` and return all load records as a flat list."""
        return [record for records in self.run_each(runs) for record in records]

    def run_each(self, runs: Iterable[Run]) -> Iterator[list[LoadRecord]]:
        """Execute runs in order, yielding each run's records as soon as it is published.

        Upcoming runs are read and validated while earlier ones are written, which keeps the cluster busy
        during a backfill. Sources and the transformation must therefore not read the targets. Runs are read
        sequentially only if a source saves a schema or defines a view.
        """
        concurrency = (
            1
            if any(source.reads_in_turn for source in self.sources)
            else MAX_CONCURRENT_JOBS
        )
        for group in batched(runs, concurrency):
            with Workspace(self.lake.spark) as workspace:
                futures = [
                    workspace.start(partial(self._check, run, workspace))
                    for run in group
                ]
                for run, future in zip(group, futures):
                    yield self._complete(run, future)

    def prepare(self, run: Run) -> PreparedRun:
        """Validate a run and stage its writes without publishing them."""
        with Workspace(self.lake.spark) as workspace:
            return self._stage(self._check(run, workspace))

    def record_failure(self, run: Run, reason: str) -> None:
        stage_audit(
            self.lake, [LoadRecord.of(self.name, run, FAILED, error=reason)]
        ).publish()

    def _complete(
        self, run: Run, validation_future: Future[_ValidatedRun]
    ) -> list[LoadRecord]:
        """Stage and publish a run. Each failed attempt is audited, and each retry rereads the sources."""
        for retry_count in count():
            try:
                prepared = (
                    self.prepare(run)
                    if retry_count
                    else self._stage(validation_future.result())
                )
                return prepared.publish()
            except ThresholdBreachError:
                raise
            except Exception as error:
                self.record_failure(run, f"{type(error).__name__}: {error}")
                if isinstance(error, LoadRefused) or retry_count == self.retries:
                    raise
                logger.warning(
                    "run %s of %s failed and will be tried again: %s",
                    run.run_id,
                    self.name,
                    error,
                )
            time.sleep(self.retry_wait_seconds)

    def _check(self, run: Run, workspace: Workspace) -> _ValidatedRun:
        """Read, transform and validate a run. These steps do not depend on existing target data."""
        completed = get_completed_loads(self.lake, self.name, run)
        if run.load_name() in completed or self.refusal(run.save_mode):
            return _ValidatedRun(run)
        if run.by_day:
            loaded_days = (
                Timeslice.parse(name).single_day() for name in sorted(completed)
            )
            run = replace(
                run,
                timeslice=replace(
                    run.timeslice, without=tuple(filter(None, loaded_days))
                ),
            )
        spark = self.lake.spark
        reads = [
            partial(source.read, self.lake, self.landing, run, workspace)
            for source in self.sources
        ]
        batches = run_concurrently(spark, reads)
        rejected_days = self._refused(run, batches)
        stage_fns = (
            batch.stage_exceptions for batch in batches if batch.stage_exceptions
        )
        exception_futures = [
            workspace.start(partial(stage_fn, rejected_days)) for stage_fn in stage_fns
        ]
        if None in rejected_days or not self.targets:
            return _ValidatedRun(run, batches, rejected_days, exception_futures)

        source_dfs = {
            batch.name: batch.rows(without_days=rejected_days) for batch in batches
        }
        outputs = self._by_target(
            self.transform(Load(self.lake, run, source_dfs, workspace.keep, batches))
        )
        checks = [
            partial(target.check, self.lake, self._typed(target, df), run, workspace)
            for target, df in outputs
        ]
        return _ValidatedRun(
            run,
            batches,
            rejected_days,
            exception_futures,
            run_concurrently(spark, checks),
        )

    def _stage(self, validated: _ValidatedRun) -> PreparedRun:
        run, batches = validated.run, validated.intakes
        completed = get_completed_loads(self.lake, self.name, run)
        if run.load_name() in completed:
            return PreparedRun(self, run)
        if reason := self.refusal(run.save_mode):
            target_counts = {
                target.name: TargetCounts(run.save_mode or target.mode)
                for target in self.targets
            }
            records = [
                LoadRecord.of(
                    self.name, run, REFUSED, targets=target_counts, error=reason
                )
            ]
            return PreparedRun(self, run, [stage_audit(self.lake, records)], records)

        staged = run_concurrently(
            self.lake.spark, [load.stage for load in validated.loads]
        )
        records = [
            LoadRecord.of(
                self.name,
                run,
                REFUSED if day in validated.refused else SUCCEEDED,
                day,
                sources={batch.name: batch.counts(day) for batch in batches},
                targets=(
                    {}
                    if day in validated.refused
                    else {target.name: target.counts(day) for target in staged}
                ),
                breaches=[
                    breach for batch in batches for breach in batch.breaches(day)
                ],
            )
            for day in _load_days(run, batches)
            if run.load_name(day) not in completed
        ]
        # Rejected loads are not marked complete, so they can be rerun once the files or reader options are fixed.
        succeeded = [
            record.timeslice for record in records if record.status == SUCCEEDED
        ]
        audit = stage_audit(
            self.lake,
            records,
            completion_mark(self.name, run, succeeded) if succeeded else None,
        )
        writes = [future.result() for future in validated.exceptions]
        writes += [write for target in staged for write in target.writes]
        return PreparedRun(self, run, [*writes, audit], records)

    def _typed(self, target: Target, df: DataFrame) -> DataFrame:
        """Cast lineage columns to the target's declared types, since the library generates these columns."""
        for source in self.sources:
            if isinstance(source, FileSource) and target.definition.schema:
                df = source.with_declared_lineage(df, target.definition.schema)
        return df

    def _refused(self, run: Run, batches: Sequence[SourceBatch]) -> list[date | None]:
        if self.on_error_threshold == RECORD:
            return []
        return [
            day
            for day in _load_days(run, batches)
            if any(
                breach.level == ERROR
                for batch in batches
                for breach in batch.breaches(day)
            )
        ]

    def _by_target(
        self, outputs: DataFrame | Mapping[str, DataFrame]
    ) -> list[tuple[Target, DataFrame]]:
        if isinstance(outputs, DataFrame):
            return [(target, outputs) for target in self.targets]
        if undeclared := set(outputs) - {target.name for target in self.targets}:
            raise ValueError(
                f"{self.name} declares no target named {sorted(undeclared)}"
            )
        return [
            (target, outputs[target.name])
            for target in self.targets
            if target.name in outputs
        ]


def _load_days(run: Run, batches: Sequence[SourceBatch]) -> list[date | None]:
    """Return the run's load dates: one per file date, or `[None]` for a single undated load."""
    return file_dates(batches) if run.by_day else [None]
