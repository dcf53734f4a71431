"""Dataflow sources: read a timeslice, count its records and route malformed ones to an exceptions table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from siltbed.errors import MissingFilesError
from siltbed.functions.expressions import (
    date_array,
    literal,
    start_of_day,
    quote_identifier,
    quote_identifiers,
)
from siltbed.operators.thresholds import Breach, Thresholds
from siltbed.plans.exceptions import to_exception_records, write_bad_records
from siltbed.plans.runs import SIDE_TABLE_DEFINITION, Run, SourceCounts
from siltbed.runtime import Workspace
from siltbed.sources import schemas
from siltbed.sources.feeds import (
    CSV,
    IS_RECORD,
    Feed,
    count_records_per_file,
    filter_well_formed,
)
from siltbed.sources.landing import Landing
from siltbed.sources.sql import SqlTemplate
from siltbed.sources.timeslice import Timeslice
from siltbed.tables import Lake, StagedWrite
from siltbed.tables.lake import split_table_name

SAVED_SCHEMAS = "_schemas"

# Available lineage columns, as SQL expressions over a row's `file_path` and `file_date`.
LINEAGE: Mapping[str, Callable[[Run], str]] = {
    "filename": lambda run: "file_path",
    "timeslice": lambda run: start_of_day("file_date"),
    "context_id": lambda run: run.context_sql("file_date"),
    "load_time": lambda run: literal(run.load_time),
}


class FileCount(NamedTuple):
    path: str
    day: date | None
    records: int
    exceptions: int


@dataclass(frozen=True)
class SourceBatch:
    """One source's input to a run: its well-formed `records` and the `columns` expressions to select from them.

    The counts in `files` are computed asynchronously. `stage_exceptions` takes the dates of the run's rejected loads.
    """

    name: str
    thresholds: Thresholds
    records: DataFrame
    columns: Sequence[str]
    files: Future[list[FileCount]]
    stage_exceptions: Callable[[Collection[date | None]], StagedWrite] | None = None

    def rows(self, without_days: Collection[date] = ()) -> DataFrame:
        """Return the well-formed rows, excluding the given file dates."""
        df = self.records
        if without_days:
            df = df.filter(f"NOT array_contains({date_array(without_days)}, file_date)")
        return df.selectExpr(*self.columns)

    def counts(self, day: date | None = None) -> SourceCounts:
        """Return the totals for one file date, or for the whole run if `day` is None."""
        files = [file for file in self.files.result() if day in (None, file.day)]
        return SourceCounts(
            [file.path for file in files],
            sum(file.records for file in files),
            sum(file.exceptions for file in files),
        )

    def breaches(self, day: date | None = None) -> list[Breach]:
        counts = self.counts(day)
        return self.thresholds.breaches(self.name, counts.records, counts.exceptions)


def file_dates(batches: Sequence[SourceBatch]) -> list[date]:
    """Return the distinct file dates across all sources, oldest first."""
    return sorted(
        {file.day for batch in batches for file in batch.files.result() if file.day}
    )


@dataclass(frozen=True)
class FileSource:
    """A source that reads a feed's files from the landing zone.

    `lineage` maps any of filename, timeslice, context_id and load_time to an output column name.
    With `infer_schema`, the feed's schema supplies at most the CSV header names. The rest is inferred from the
    first file ever loaded and saved in the lake for later runs.
    """

    name: str
    feed: Feed
    thresholds: Thresholds = field(default_factory=Thresholds)
    lineage: Mapping[str, str] = field(default_factory=dict)
    exceptions_table: str | None = None
    bad_records_path: str | None = None
    required: bool = False
    infer_schema: bool = False

    def __post_init__(self) -> None:
        if unknown := set(self.lineage) - set(LINEAGE):
            raise ValueError(
                f"{self.name} asks for the unknown lineage {sorted(unknown)}; choose from {list(LINEAGE)}"
            )

    @property
    def reads_in_turn(self) -> bool:
        """Whether reads have side effects and must therefore run sequentially."""
        return self.infer_schema

    def read(
        self, lake: Lake, landing: Landing, run: Run, workspace: Workspace
    ) -> SourceBatch:
        """Parse the timeslice once, reusing the result for counts, well-formed rows and exceptions."""
        feed = (
            self._with_saved_schema(lake, landing, run)
            if self.infer_schema
            else self.feed
        )
        lines_df = workspace.keep(feed.classify(landing, run.timeslice))
        files = workspace.start(
            lambda: sorted(
                FileCount(*row) for row in count_records_per_file(lines_df).collect()
            )
        )
        if self.required and not files.result():
            raise MissingFilesError(f"{self.name} has no files for {run.timeslice}")
        records_df = lines_df.filter(IS_RECORD)
        stage_exceptions = partial(self._stage_exceptions, lake, records_df, files, run)
        columns = [*quote_identifiers(feed.schema.names), *self.lineage_columns(run)]
        return SourceBatch(
            self.name,
            self.thresholds,
            filter_well_formed(records_df),
            columns,
            files,
            stage_exceptions,
        )

    def lineage_columns(self, run: Run) -> list[str]:
        """Return select expressions for the lineage columns. The input must have `file_path` and `file_date`."""
        return [
            f"{LINEAGE[kind](run)} AS {quote_identifier(column)}"
            for kind, column in self.lineage.items()
        ]

    def with_declared_lineage(
        self, df: DataFrame, target_schema: StructType
    ) -> DataFrame:
        """Cast this source's lineage timestamps to the types declared in `target_schema`.

        When cast to TIMESTAMP, the load time is read as UTC and a timeslice as midnight in the session time zone.
        """
        kinds = {column.lower(): kind for kind, column in self.lineage.items()}
        ntz_cols = {
            column.name.lower()
            for column in df.schema
            if column.dataType == TimestampNTZType()
        }
        for column in target_schema:
            if (
                column.name.lower() in ntz_cols & kinds.keys()
                and column.dataType != TimestampNTZType()
            ):
                is_instant = (
                    kinds[column.name.lower()] == "load_time"
                    and column.dataType == TimestampType()
                )
                expr = (
                    f"CAST({quote_identifier(column.name)} AS STRING) || 'Z'"
                    if is_instant
                    else quote_identifier(column.name)
                )
                df = df.withColumn(column.name, F.expr(expr).cast(column.dataType))
        return df

    def _stage_exceptions(
        self,
        lake: Lake,
        df: DataFrame,
        files: Future[list[FileCount]],
        run: Run,
        rejected_days: Collection[date | None],
    ) -> StagedWrite:
        files_by_day = defaultdict(list)
        for file in files.result():
            files_by_day[file.day if run.by_day else None].append(file)
        exception_counts = {
            day: sum(file.exceptions for file in day_files)
            for day, day_files in files_by_day.items()
        }
        exceptions_df = to_exception_records(df, self.feed.name, run)
        if self.bad_records_path and any(exception_counts.values()):
            write_bad_records(exceptions_df, lake.root / self.bad_records_path, run)

        def build_label(day: date | None) -> str:
            """Build an idempotency label. Rerunning a rejected load adds exceptions only if its counts changed."""
            suffix = f" refused {exception_counts.get(day)}/{sum(file.records for file in files_by_day.get(day, ()))}"
            return f" {self.name}{suffix if day in rejected_days else ''}"

        table = lake.create(
            self.exceptions_table or f"{self.name}_exceptions", SIDE_TABLE_DEFINITION
        )
        pending = run.due(table, exceptions_df, exception_counts, build_label)
        return table.stage(pending.rows, mark=pending.mark, row_count=pending.row_count)

    def _with_saved_schema(self, lake: Lake, landing: Landing, run: Run) -> Feed:
        repository = schemas.SchemaRepository(lake.root / SAVED_SCHEMAS)
        if repository.get(self.name) is None:
            first_day = (
                landing.lines(self.feed.pattern, run.timeslice)
                .selectExpr("min(file_date)")
                .first()[0]
            )
            if first_day is None:
                raise MissingFilesError(
                    f"{self.name} has no schema, and no file for {run.timeslice} to infer one from"
                )
            repository.save(
                self.name, self._inferred_schema(landing, Timeslice.of(first_day))
            )
        return replace(self.feed, schema=repository.get(self.name))

    def _inferred_schema(self, landing: Landing, day: Timeslice) -> StructType:
        if self.feed.format != CSV:
            return schemas.build_json_schema(
                schemas.infer_json_field_types(
                    self.feed.lines(landing, day), ["file_date"]
                )
            )
        field_names = self.feed.schema.names or self.feed.header_names(landing, day)
        if not field_names:
            raise MissingFilesError(
                f"{self.name} has no header on {day} to take its field names from"
            )
        string_feed = replace(
            self.feed, schema=schemas.build_string_schema(field_names)
        )
        field_types_df = schemas.infer_csv_field_types(
            string_feed, landing, day, per=["file_date"]
        )
        return schemas.build_schema(field_types_df.orderBy("field_no").collect())


@dataclass(frozen=True)
class SqlSource:
    """A source that runs a SQL query against the table `name`.

    The query receives the run's parameters plus database, table, load_time, timeslice (a date), year, month and
    day; the last four are null for a wildcard. If `view` is set, the query is also registered as a view:
    `database.view` creates a catalog view, and an unqualified name creates a session-scoped temporary view.
    """

    name: str
    template: SqlTemplate
    thresholds: Thresholds = field(default_factory=Thresholds)
    view: str | None = None

    @property
    def reads_in_turn(self) -> bool:
        return self.view is not None

    def select(self, lake: Lake, run: Run) -> DataFrame:
        database, table = split_table_name(lake.catalog_name(self.name))
        parameters = {
            "database": database,
            "table": table,
            "load_time": run.load_time,
            "timeslice": run.timeslice.single_day(),
            **run.timeslice.parts(),
            **run.parameters,
        }
        if self.view:
            view_name = (
                lake.new_catalog_name(self.view) if "." in self.view else self.view
            )
            self.template.create_view(lake.spark, parameters, view_name)
        return self.template.read(lake.spark, parameters)

    def read(
        self, lake: Lake, landing: Landing | None, run: Run, workspace: Workspace
    ) -> SourceBatch:
        if run.by_day:
            raise ValueError(
                f"{self.name} has no file dates, so it cannot be loaded day by day in one run"
            )
        df = self.select(lake, run)
        counts_future = workspace.start(
            lambda: [FileCount(self.name, run.timeslice.single_day(), df.count(), 0)]
        )
        return SourceBatch(self.name, self.thresholds, df, ["*"], counts_future)


Source = FileSource | SqlSource
