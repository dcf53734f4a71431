"""Run parameters and audit records."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame

from siltbed.functions.expressions import date_array, literal
from siltbed.functions.literals import create_literal_df
from siltbed.operators.thresholds import Breach
from siltbed.sources.timeslice import Timeslice
from siltbed.tables import Lake, Mark, StagedWrite, Table, TableDefinition
from siltbed.tables.definition import APPEND_ONLY, AUTO_COMPACT, OPTIMIZE_WRITE

SUCCEEDED = "succeeded"
REFUSED = "refused"
FAILED = "failed"

# Lineage column from which `by_day` runs read each row's file date.
DAY_COLUMN = "_timeslice"

AUDIT_TABLE = "audit.loads"
_AUDIT_COLUMNS = """
    dataflow STRING, context_id STRING, timeslice STRING, load_time TIMESTAMP_NTZ, status STRING,
    sources MAP<STRING, STRUCT<paths: ARRAY<STRING>, records: BIGINT, exceptions: BIGINT>>,
    targets MAP<STRING, STRUCT<save_mode: STRING, written: BIGINT, quarantined: BIGINT,
                               metrics: MAP<STRING, BIGINT>>>,
    breaches ARRAY<STRUCT<source: STRING, level: STRING, rule: STRING, limit_value: DOUBLE, actual: DOUBLE>>,
    error STRING
"""
_AUDIT_DEFINITION = TableDefinition(
    properties={APPEND_ONLY: "true", AUTO_COMPACT: "true"}
)

# Exceptions and quarantine tables get few rows per task, so optimize writes to avoid small files.
SIDE_TABLE_DEFINITION = TableDefinition(properties={OPTIMIZE_WRITE: "true"})


@dataclass(frozen=True)
class Run:
    """One run of a job. Retrying a timeslice with the same `run_id` is idempotent: only unfinished work is done.

    `save_mode` overrides the mode of every target. With `by_day`, each file date is a separate load with its
    own context id, thresholds and audit record, although one set of Spark jobs processes all of them; a retry
    then loads only the days that were refused or had not landed. `sequence` is the batch number of a streaming run.
    """

    timeslice: Timeslice = field(default_factory=Timeslice.today)
    save_mode: str | None = None
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    sequence: int = 0
    load_time: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )
    by_day: bool = False
    parameters: Mapping[str, Any] = field(default_factory=dict)

    @property
    def mark(self) -> Mark:
        return Mark(self.run_id, self.sequence, (self.load_name(),))

    def load_name(self, day: date | None = None) -> str:
        """Return the load name for one file date, or for the whole timeslice if `day` is omitted."""
        return str(day or self.timeslice)

    def due(
        self,
        table: Table,
        df: DataFrame,
        counts: Mapping[date | None, int],
        suffix_fn: Callable[[date | None], str] = lambda day: "",
    ) -> PendingWrite:
        """Return the part of `df` not yet committed to `table`, given the row `counts` per load.

        An interrupted attempt may have committed its days to some tables but not others. `suffix_fn`
        distinguishes multiple writes from one load to the same table.
        """
        load_names = {
            day: self.load_name(day) + suffix_fn(day)
            for day in (counts if self.by_day else [None])
        }
        committed_loads = table.snapshot().parts_taken(self.mark)
        pending_loads = {
            day: name for day, name in load_names.items() if name not in committed_loads
        } or load_names
        if committed_days := sorted(load_names.keys() - pending_loads.keys()):
            df = df.filter(
                f"NOT array_contains({date_array(committed_days)}, CAST({DAY_COLUMN} AS DATE))"
            )
        return PendingWrite(
            df,
            sum(counts.get(day, 0) for day in pending_loads),
            replace(self.mark, parts=tuple(pending_loads.values())),
        )

    def context_id(self, day: date | None = None) -> str:
        return f"{self.run_id}/{day}" if day else self.run_id

    def context_sql(self, day: str) -> str:
        """Return SQL that computes `context_id` from the file date expression `day`."""
        return (
            f"{literal(self.run_id + '/')} || CAST({day} AS DATE)"
            if self.by_day
            else literal(self.run_id)
        )


@dataclass(frozen=True)
class PendingWrite:
    """Rows to write with the idempotency marker `mark`. The write is skipped if the table already has that mark."""

    rows: DataFrame
    row_count: int
    mark: Mark


@dataclass(frozen=True)
class SourceCounts:
    paths: Sequence[str]
    records: int
    exceptions: int


@dataclass(frozen=True)
class TargetCounts:
    save_mode: str
    written: int = 0
    quarantined: int = 0
    metrics: Mapping[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class LoadRecord:
    """Audit record of what one load read, rejected and wrote. Returned by runs and stored in the audit table."""

    dataflow: str
    context_id: str
    timeslice: str
    load_time: datetime
    status: str
    sources: Mapping[str, SourceCounts] = field(default_factory=dict)
    targets: Mapping[str, TargetCounts] = field(default_factory=dict)
    breaches: Sequence[Breach] = ()
    error: str | None = None

    @staticmethod
    def of(
        dataflow: str, run: Run, status: str, day: date | None = None, **details: Any
    ) -> LoadRecord:
        return LoadRecord(
            dataflow,
            run.context_id(day),
            run.load_name(day),
            run.load_time,
            status,
            **details,
        )


def stage_audit(
    lake: Lake, records: Sequence[LoadRecord], mark: Mark | None = None
) -> StagedWrite:
    audit_df = create_literal_df(lake.spark, map(asdict, records), _AUDIT_COLUMNS)
    return lake.create(AUDIT_TABLE, _AUDIT_DEFINITION).stage(
        audit_df, mark=mark, row_count=len(records)
    )


def completion_mark(dataflow: str, run: Run, load_names: Collection[str] = ()) -> Mark:
    """Build the audit table mark that records the given loads of a run as successful."""
    return Mark(f"{dataflow}:{run.run_id}", run.sequence, tuple(load_names))


def get_completed_loads(lake: Lake, dataflow: str, run: Run) -> set[str]:
    """Return the loads under this run id that have published their audit record, which is a load's final write."""
    audit_table = lake.table(AUDIT_TABLE)
    return (
        audit_table.snapshot().parts_taken(completion_mark(dataflow, run))
        if audit_table.exists()
        else set()
    )
