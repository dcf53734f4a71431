"""Dataflow targets, which validate rows against a table's constraints before saving them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from siltbed.errors import ConstraintViolationError, LoadTypeRefused
from siltbed.functions.expressions import (
    OPEN_DATE,
    literal,
    all_not_null,
    null_column,
    quote_identifiers,
)
from siltbed.operators import constraints
from siltbed.operators.constraints import Rule
from siltbed.operators.dedupe import first_per_key
from siltbed.operators.skew import sample_rate
from siltbed.operators.versions import ChangeLog
from siltbed.plans.quarantine import stage_quarantine
from siltbed.plans.runs import DAY_COLUMN, Run, TargetCounts
from siltbed.plans.save_modes import FULL_LOAD, SAVE_MODES, Batch, SaveMode, load_type
from siltbed.plans.summaries import StoredChangeFeed
from siltbed.plans.type4 import history_table_name
from siltbed.runtime import Workspace
from siltbed.tables import Lake, Snapshot, StagedWrite, TableDefinition
from siltbed.tables.definition import APPEND_ONLY, CHANGE_FEED

QUARANTINE, FAIL = "quarantine", "fail"


@dataclass(frozen=True)
class StagedLoad:
    """The staged writes of one load into the target `name`, in publishing order."""

    name: str
    mode: str
    writes: Sequence[StagedWrite]
    tallies: Mapping[date | None, Row]

    def counts(self, day: date | None = None) -> TargetCounts:
        """Return the counts for one file date of a `by_day` run, or otherwise for the whole run."""
        stats = self.tallies.get(day, Row(written=0, quarantined=0))
        metrics = {
            name: value
            for write in self.writes
            for name, value in write.metrics.items()
        }
        return TargetCounts(self.mode, stats.written, stats.quarantined, metrics)

    def publish(self) -> StagedLoad:
        for write in self.writes:
            write.publish()
        return self


@dataclass(frozen=True)
class ValidatedLoad:
    """A load that has been validated against the target's constraints and is ready to be staged."""

    target: Target
    tallies: Mapping[date | None, Row]
    quarantine: Future[StagedWrite]
    save: Callable[[], list[StagedWrite]]

    def stage(self) -> StagedLoad:
        """Stage the writes against the table's current state. Nothing is visible until published."""
        writes = self.save()
        return StagedLoad(
            self.target.name,
            self.target.mode,
            [self.quarantine.result(), *writes],
            self.tallies,
        )


@dataclass(frozen=True)
class Target:
    """A target table and its write settings; see `SAVE_MODES` for the modes and their requirements.

    Rows that violate a constraint go to `<name>_quarantine`, or cause the whole load to be refused if `on_violation`
    is fail. `keep_first` holds sort expressions used to deduplicate to one row per non-null key before validation,
    as required for snapshots with duplicate keys. `merge_schema` allows new columns to be added. In merges,
    `on_insert` and `on_update` set additional columns from SQL over `source` and `target`. With `corrections_win`,
    type4_merge resolves a redelivered change by the change log's preference instead of keeping the stored copy.

    If a table with one row per key has the property enableChangeDataFeed, each load's row-level changes are
    stored in `<name>_changes`.
    """

    name: str
    definition: TableDefinition = field(default_factory=TableDefinition)
    mode: str = "append"
    on_violation: str = QUARANTINE
    merge_schema: bool = False
    keys: tuple[str, ...] = ()
    keep_first: tuple[str, ...] = ()
    change_log: ChangeLog | None = None
    corrections_win: bool = False
    on_insert: Mapping[str, str] = field(default_factory=dict)
    on_update: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.mode not in SAVE_MODES:
            raise ValueError(
                f"{self.name} has the unknown save mode {self.mode!r}; choose from {list(SAVE_MODES)}"
            )
        if (required_setting := SAVE_MODES[self.mode].needs) and not getattr(
            self, required_setting
        ):
            raise ValueError(
                f"{self.name} needs {required_setting} for the save mode {self.mode}"
            )
        if self.keep_first and not self.keys:
            raise ValueError(f"{self.name} needs keys for keep_first")
        if self.on_violation not in (QUARANTINE, FAIL):
            raise ValueError(
                f"on_violation is {QUARANTINE} or {FAIL}, not {self.on_violation!r}"
            )

    def rules(self, definition: TableDefinition) -> list[Rule]:
        """Return the stored table's constraints, plus any change log rules that it does not already declare."""
        declared_names = {rule.name for rule in definition.rules}
        implied_rules = self.change_log.rules if self.change_log else []
        return definition.rules + [
            rule for rule in implied_rules if rule.name not in declared_names
        ]

    def refusal(self, save_mode: str | None) -> str | None:
        """Return the reason `save_mode` cannot override the target's mode, or None if it is allowed."""
        configured_mode = SAVE_MODES[self.mode]
        if (
            save_mode in (None, self.mode)
            or not configured_mode.derives_rows
            or (save_mode == "overwrite" and configured_mode.reload)
        ):
            return None
        return f"{self.name} is kept by {self.mode}, and the save mode {save_mode} would damage it"

    def alter(self, lake: Lake) -> None:
        """Apply the checks and properties of `definition` to the table and its history table, if any."""
        checks = self.definition.checks
        properties = self.definition.properties
        if (
            self.change_log
            and (history_table := lake.table(history_table_name(self.name))).exists()
        ):
            preserved_properties = (
                {APPEND_ONLY: "true"}
                if history_table.snapshot().definition.is_on(APPEND_ONLY)
                else {}
            )
            history_table.alter(checks, {**properties, **preserved_properties})
        lake.create(self.name, self.definition).alter(checks, properties)

    def load(self, lake: Lake, df: DataFrame, run: Run | None = None) -> StagedLoad:
        """Validate, stage and publish `df` as a standalone load, outside a dataflow."""
        with Workspace(lake.spark) as workspace:
            return self.check(lake, df, run or Run(), workspace).stage().publish()

    def check(
        self, lake: Lake, df: DataFrame, run: Run, workspace: Workspace
    ) -> ValidatedLoad:
        """Validate `df` against the table's constraints, creating the table on first use.

        Staging starts immediately for quarantined rows, and also for valid rows if the mode never reads the table.
        """
        if refusal_reason := self.refusal(run.save_mode):
            raise LoadTypeRefused(refusal_reason)
        target = replace(self, mode=run.save_mode or self.mode)
        table = lake.create(self.name, self.definition.sized_for(df))
        mode = self._save_mode(run, table.snapshot())
        definition = table.snapshot().definition
        if mode.replaces_columns:
            definition = replace(definition, schema=None)
        rules, input_df = self.rules(definition), df
        if self.keep_first:
            df = workspace.keep(
                first_per_key(
                    df.filter(all_not_null(self.keys)),
                    quote_identifiers(self.keys),
                    self.keep_first,
                )
            )

        aligned_df = _add_missing_columns(df, definition)
        metric_exprs = _load_metric_exprs(rules, definition, self.change_log)
        if mode.wants_sample and not run.by_day:
            stats_by_day, invalid_df, sample_df = _validate_in_one_pass(
                aligned_df, rules, metric_exprs, workspace
            )
        else:
            stats_by_day, invalid_df, sample_df = (
                _collect_daily_metrics(aligned_df, metric_exprs, run),
                constraints.filter_invalid_rows(aligned_df, rules),
                None,
            )
        quarantined_counts = {
            day: stats.quarantined for day, stats in stats_by_day.items()
        }
        if (
            invalid_count := sum(quarantined_counts.values())
        ) and self.on_violation == FAIL:
            example_violations = invalid_df.select(constraints.VIOLATED_RULES).first()[
                0
            ]
            raise ConstraintViolationError(
                f"{invalid_count} rows for {self.name} break constraints, such as {example_violations}"
            )
        quarantine_future = workspace.start(
            partial(
                stage_quarantine, lake, self.name, invalid_df, run, quarantined_counts
            )
        )

        if mode.takes_snapshots and not stats_by_day and input_df.isEmpty():
            # Empty input means the day's snapshot is missing, which must not truncate the table.
            return ValidatedLoad(
                target, stats_by_day, quarantine_future, save=lambda: []
            )
        pending = run.due(
            table,
            aligned_df,
            {day: stats.written for day, stats in stats_by_day.items()},
        )
        buckets = {
            bucket for stats in stats_by_day.values() for bucket in stats.buckets
        }
        date_bounds = [
            day for stats in stats_by_day.values() for day in stats.days if day
        ]
        date_range = min(date_bounds, default=date.max), max(
            date_bounds, default=date.max
        )
        batch = Batch(
            target,
            lake,
            table,
            run,
            pending.mark,
            pending.rows,
            df.columns,
            rules,
            pending.row_count,
            buckets,
            date_range,
            sample_df,
        )
        stage_fn = (
            partial(mode.stage, batch)
            if mode.needs
            else workspace.start(partial(mode.stage, batch)).result
        )
        return ValidatedLoad(
            target,
            stats_by_day,
            quarantine_future,
            partial(self._save, batch, stage_fn),
        )

    def _save_mode(self, run: Run, snapshot: Snapshot) -> SaveMode:
        configured_mode = SAVE_MODES[self.mode]
        requested_mode = run.save_mode or self.mode
        if (
            run.by_day
            and load_type(requested_mode) == FULL_LOAD
            and snapshot.parts_taken(run.mark)
        ):
            # An earlier attempt already overwrote the table with some of the run's days. Load the rest incrementally.
            return (
                configured_mode
                if configured_mode.derives_rows
                else SAVE_MODES["append"]
            )
        return (
            replace(configured_mode, stage=configured_mode.reload)
            if configured_mode.derives_rows and requested_mode != self.mode
            else SAVE_MODES[requested_mode]
        )

    def _save(
        self, batch: Batch, stage_fn: Callable[[], list[StagedWrite]]
    ) -> list[StagedWrite]:
        """Return the batch's staged writes, with any change feed write first, or none if it is already committed."""
        snapshot = batch.table.snapshot()
        if snapshot.has(batch.mark):
            return []
        writes = stage_fn()
        if writes and self._row_keys and snapshot.definition.is_on(CHANGE_FEED):
            return [
                StoredChangeFeed.of_table(batch.lake, self.name).stage_changes(
                    *writes, self._row_keys
                ),
                *writes,
            ]
        return writes

    @property
    def _row_keys(self) -> tuple[str, ...]:
        """The table's primary key columns. Empty for versioned tables, which serve as their own change feed."""
        if self.mode == "merge_cdc":
            return self.change_log.keys
        return () if SAVE_MODES[self.mode].derives_rows else self.keys


def _add_missing_columns(df: DataFrame, definition: TableDefinition) -> DataFrame:
    """Add declared columns missing from `df` as nulls, as they will be stored, so that constraints apply to them."""
    input_columns = {name.lower() for name in df.columns}
    missing_columns = [
        column
        for column in definition.schema or ()
        if column.name.lower() not in input_columns
    ]
    return (
        df.selectExpr("*", *map(null_column, missing_columns))
        if missing_columns
        else df
    )


def _load_metric_exprs(
    rules: list[Rule], definition: TableDefinition, change_log: ChangeLog | None
) -> list[Column]:
    """Build aggregates for the `written` and `quarantined` counts, and the valid rows' `buckets` and `days` range."""
    is_invalid = constraints.violates_any(rules)
    change_date = (
        f"if({is_invalid}, NULL, least(greatest({change_log.day}, {literal(date.min)}), {OPEN_DATE}))"
        if change_log
        else "NULL"
    )
    metric_exprs = [
        f"count_if(NOT {is_invalid}) AS written",
        f"count_if({is_invalid}) AS quarantined",
        f"collect_set(if({is_invalid}, NULL, {definition.bucket})) AS buckets",
        f"array(min({change_date}), max({change_date})) AS days",
    ]
    return [F.expr(expr) for expr in metric_exprs]


def _collect_daily_metrics(
    df: DataFrame, metric_exprs: list[Column], run: Run
) -> dict[date | None, Row]:
    """Collect metrics per file date for a `by_day` run, or otherwise over all rows."""
    day_expr = F.expr(f"CAST({DAY_COLUMN if run.by_day else 'NULL'} AS DATE) AS day")
    return {
        stats.day: stats for stats in df.groupBy(day_expr).agg(*metric_exprs).collect()
    }


def _validate_in_one_pass(
    df: DataFrame, rules: list[Rule], metric_exprs: list[Column], workspace: Workspace
) -> tuple[dict[date | None, Row], DataFrame, DataFrame]:
    """Return overall metrics, all invalid rows and a sample of valid rows for hot key detection, in a single scan."""
    observation = Observation()
    invalid_or_sampled = f"{constraints.violates_any(rules)} OR rand(0) < {sample_rate(df.sparkSession):e}"
    cached_df = workspace.keep(
        df.observe(observation, *metric_exprs).filter(invalid_or_sampled)
    )
    return (
        {None: Row(**observation.get)},
        constraints.filter_invalid_rows(cached_df, rules),
        constraints.filter_valid_rows(cached_df, rules),
    )
