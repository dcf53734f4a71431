"""SCD Type 4 change data capture: a current table with each key's active row, and a history table with the rest.

Loads are idempotent and order-independent. In *versioned* mode, both tables store validity dates and
version numbers, which a load recomputes for the affected keys. In *append* mode, neither table stores
them, and the history table is append-only.

A load reads only the buckets containing its keys, shuffles the rows for those keys once, and writes both tables
from the same job. History for other keys is never rewritten: versioned mode writes history for the changed keys,
superseding their earlier rows, and append mode reads only as far back as the earliest incoming change.

A load returns two staged writes, history first. Rows only move from current to history, so a failure between the
writes can leave a row in both tables but cannot lose it. Retrying the load restores consistency.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from siltbed.functions.expressions import literal, quote_identifiers
from siltbed.operators.key_filter import USEFUL_KEYS, KeyFilter
from siltbed.operators.skew import HotKeys, semi_join_keys, hot_key_rows, sample_rate
from siltbed.operators.versions import (
    FROM_CURRENT,
    FROM_FEED,
    FROM_HISTORY,
    ORIGIN,
    VALIDITY_COLUMNS,
    ChangeLog,
    build_date_versions,
    find_misplaced_versions,
    build_timestamp_versions,
)
from siltbed.runtime import Workspace, estimate_input_bytes
from siltbed.tables import (
    Lake,
    Mark,
    Replace,
    Snapshot,
    StagedWrite,
    Table,
    TableDefinition,
)
from siltbed.tables.definition import APPEND_ONLY

# Rows for unaffected keys bypass the shuffle when the stored data exceeds this multiple of the batch size.
BYPASS_RATIO = 4
# A key filter for this many keys has a false positive rate of about 3%. Larger loads are split into several jobs.
KEYS_PER_JOB = USEFUL_KEYS // 16
# A key's stored versions count towards its size from this fraction of the hot key threshold. Parquet skips the rest.
LONG_HISTORY_SHARE = 0.1

# Append mode keeps a load counter in each table's metadata. History is ahead only after a failure between the
# two writes; its first-day entry then holds the earliest change date of the incomplete loads.
_LOADS = "type4 loads"
_FIRST_DAY = "type4 first day"
_NEW_ROW_CONDITIONS = {"new_in_current": "active", "new_in_history": "NOT active"}
_KEY_ROWS = "_key_rows"


@dataclass(frozen=True)
class IncomingBatch:
    """A batch of valid rows to load, with its row count, buckets and date bounds.

    `hot_buckets` are the buckets known to receive a hot key. `sample` holds rows sampled at `sample_rate`.
    """

    rows: DataFrame
    row_count: int
    buckets: Collection[int]
    first_day: date = date.min
    last_day: date = date.max
    hot_buckets: Collection[int] = ()
    sample: DataFrame | None = None


@dataclass(frozen=True)
class _TableSlice:
    """The subset of a table that a load reads.

    If the `keys` filter is set, only matching rows have their versions recomputed. False positives are
    harmless: recomputing an unaffected key produces the values it already has.
    """

    snapshot: Snapshot
    keys: KeyFilter | None = None

    @property
    def affected(self) -> DataFrame:
        return self.snapshot.read(of_keys=self.narrowed)

    def narrowed(self, rows: DataFrame) -> DataFrame:
        return self.keys.passing(rows) if self.keys else rows

    def add_untouched(self, changed_df: DataFrame, *extra: str) -> DataFrame:
        if not self.keys:
            return changed_df
        unaffected_df = self.snapshot.read(of_keys=self.keys.stopped)
        return changed_df.unionByName(
            unaffected_df.selectExpr("*", *extra), allowMissingColumns=True
        )


@dataclass(frozen=True)
class Type4Tables:
    """The current table `name` and its history table `<name>_history`."""

    current: Table
    history: Table
    log: ChangeLog

    @staticmethod
    def open(
        lake: Lake,
        name: str,
        log: ChangeLog,
        definition: TableDefinition | None = None,
        insert_only: bool = False,
    ) -> Type4Tables:
        """Open both tables, creating them if needed. `insert_only` configures a new history table for append mode."""
        current = lake.create(name, definition)
        current_def = current.snapshot().definition
        if current_def.bucket_by not in ((), log.keys):
            raise ValueError(
                f"{name} is bucketed by {list(current_def.bucket_by)}, not by its keys {list(log.keys)}"
            )
        history_def = replace(
            current_def,
            location=current_def.location
            and history_table_name(current_def.location.rstrip("/")),
        )
        if insert_only:
            history_def = replace(
                history_def,
                month_of=log.time,
                properties={**current_def.properties, APPEND_ONLY: "true"},
            )
        else:
            history_def = replace(history_def, supersede_by=log.keys)
        return Type4Tables(
            current, lake.create(history_table_name(name), history_def), log
        )

    def combined(self) -> DataFrame:
        """Return the union of both tables, with `table_name` identifying each row's source."""
        return combined_view(
            {table.name: table.read() for table in (self.current, self.history)}
        )

    def with_validity(self) -> DataFrame:
        """Return append-mode rows with exact validity timestamps and version numbers computed on read."""
        return build_timestamp_versions(self.combined().drop("table_name"), self.log)

    def inconsistencies(self) -> DataFrame:
        """Return stored changes that differ from the state derived from both tables; see `find_misplaced_versions`."""
        return find_misplaced_versions(
            self.combined(), self.log, f"table_name = {literal(self.current.name)}"
        )

    def stage_versioned(
        self, batch: IncomingBatch, mark: Mark, corrections_win: bool = False
    ) -> list[StagedWrite]:
        """Stage a load in versioned mode. Nothing is written if the batch has no new changes.

        Redelivered changes are ignored unless `corrections_win` is set, in which case the change log's
        `prefer` ordering chooses between the stored and incoming rows.
        """
        if not any(table.snapshot().folders for table in (self.current, self.history)):
            return self.stage_afresh(batch, mark, versioned=True)
        prefer = (
            (*self.log.prefer, f"{ORIGIN} DESC")
            if corrections_win
            else (ORIGIN, *self.log.prefer)
        )
        with Workspace(batch.rows.sparkSession) as workspace:
            is_hot = f"{_KEY_ROWS} >= {hot_key_rows(workspace.spark)}"
            changed_keys = self._summed_up(
                self._changed_keys(batch, corrections_win), workspace, is_hot
            )
            if not changed_keys.row_count:
                return [
                    StagedWrite(
                        self.current, metrics=dict.fromkeys(_NEW_ROW_CONDITIONS, 0)
                    )
                ]
            writes = [
                self._stage_keys(keys, batch, prefer, workspace)
                for keys in self._by_buckets(changed_keys)
            ]
        history_write, current_write = map(StagedWrite.of_all, zip(*writes))
        return [history_write, replace(current_write, mark=mark)]

    def stage_appended(self, batch: IncomingBatch, mark: Mark) -> list[StagedWrite]:
        """Stage a load in append mode, reading only the key, time and flag columns of recent history.

        Older rows cannot duplicate or supersede an incoming change, so their partitions are pruned before listing.
        """
        log, sample = self.log, batch.sample
        if _load_count(self.history) > _load_count(self.current):
            # An interrupted load may have appended any current row to history, so check them all.
            history = self.history.snapshot()
            pending_from = min(
                batch.first_day, date.fromisoformat(history.notes[_FIRST_DAY])
            )
            current = _TableSlice(self.current.snapshot())
            history_df = history.since(pending_from).read()
            predicate = "true"
        else:
            (current, recent_history), pending_from = (
                self._stored(batch, always_filter=False),
                batch.first_day,
            )
            history_df = recent_history.affected
            predicate = f"{log.day} >= {literal(batch.first_day)}"
        if history_df.columns:
            history_df = history_df.filter(predicate).select(
                *quote_identifiers([*log.keys, log.time, log.flag])
            )
            if sample is not None:
                # The current table has one row per key, so it cannot cause skew and is not sampled.
                history_sample = history_df.sample(
                    sample_rate(history_df.sparkSession), seed=0
                )
                sample = sample.unionByName(history_sample, allowMissingColumns=True)

        prefer = (f"{ORIGIN} = '{FROM_HISTORY}' DESC", ORIGIN, *log.prefer)
        candidates = _union_changes(current.affected, history_df, batch.rows)
        changes = self._versioned(
            candidates, batch, prefer, HotKeys.find(candidates, log.keys, sample=sample)
        )
        changes, counts = _observe_new_rows(
            changes.filter(f"{ORIGIN} <> '{FROM_HISTORY}'")
        )
        rows = current.add_untouched(changes, "true AS active")
        writes = self._stage_both(
            rows, _non_validity_columns(rows), current.snapshot, Replace.NOTHING, batch
        )
        return _mark_last_write(
            self._counted(writes, pending_from),
            mark,
            counts if batch.row_count else None,
        )

    def stage_afresh(
        self, batch: IncomingBatch, mark: Mark, versioned: bool
    ) -> list[StagedWrite]:
        """Stage a full refresh that overwrites both tables, treating `batch` as the initial load."""
        empty_df = self.current.snapshot().with_folders(()).read()
        candidates = _union_changes(empty_df, empty_df, batch.rows)
        hot_keys = HotKeys.find(candidates, self.log.keys, sample=batch.sample)
        rows, counts = _observe_new_rows(
            self._versioned(candidates, batch, self.log.prefer, hot_keys)
        )
        columns = rows.columns if versioned else _non_validity_columns(rows)
        writes = self._stage_both(
            rows, columns, self.current.snapshot(), Replace.DERIVED_ROWS, batch
        )
        return _mark_last_write(
            self._counted(writes, date.min), mark, counts if batch.row_count else None
        )

    def withdraw(self, feed: DataFrame, rollback_condition: str) -> None:
        """Roll back rows matching `rollback_condition` in versioned mode, as if they had never been loaded.

        `feed` holds every valid change loaded so far; duplicates dropped in favour of a removed row are restored.
        A rollback moves rows from history to current, so current is published first. Buckets containing a removed
        row are rewritten so that it does not remain in the table's files.
        """
        rollback_keys = feed.filter(rollback_condition).select(
            *quote_identifiers([*self.log.keys, self.log.time])
        )
        with Workspace(feed.sparkSession) as workspace:
            batch = self._summed_up(rollback_keys, workspace)
            is_retained = f"({rollback_condition}) IS NOT TRUE"
            replacements = workspace.keep(
                semi_join_keys(feed.filter(is_retained), batch.rows.distinct())
            )
            current, history = self._stored(batch)
            candidates = _union_changes(
                current.affected, history.affected, replacements
            ).filter(is_retained)
            changes = self._versioned(
                candidates, batch, (ORIGIN, *self.log.prefer)
            ).drop(ORIGIN)
            rows = history.add_untouched(current.add_untouched(changes))
            for write in reversed(
                self._stage_both(
                    rows, rows.columns, current.snapshot, history.snapshot, batch
                )
            ):
                write.publish()

    @property
    def _layout(self) -> TableDefinition:
        return self.current.snapshot().definition

    def _summed_up(
        self, rows: DataFrame, workspace: Workspace, is_hot: str = "false"
    ) -> IncomingBatch:
        """Materialise `rows`, collecting the row count and buckets in the same pass."""
        observation = Observation()
        bucket_set = self._layout.bucket_set
        metrics = {"row_count": "count(*)", "buckets": bucket_set}
        metrics["hot_buckets"] = (
            f"collect_set(if({is_hot}, {self._layout.bucket}, NULL))"
        )
        batch_df = workspace.keep(
            rows.observe(
                observation,
                *(F.expr(expr).alias(name) for name, expr in metrics.items()),
            )
        )
        return IncomingBatch(batch_df, **observation.get)

    def _stored(
        self, batch: IncomingBatch, always_filter: bool = True
    ) -> list[_TableSlice]:
        """Return the slices of the current and history tables that `batch` can affect.

        Apply a key filter if the keys fit in one and either `always_filter` is set or `BYPASS_RATIO` is exceeded.
        """
        current, history = (
            table.snapshot().in_buckets(batch.buckets)
            for table in (self.current, self.history)
        )
        slices = [_TableSlice(current), _TableSlice(history.since(batch.first_day))]
        if batch.row_count > USEFUL_KEYS or not (
            always_filter or _exceeds_bypass_ratio(slices, batch)
        ):
            return slices
        key_filter = KeyFilter.of(batch.rows, self.log.keys)
        return [replace(table_slice, keys=key_filter) for table_slice in slices]

    def _changed_keys(self, batch: IncomingBatch, corrections_win: bool) -> DataFrame:
        """Return the keys whose versions need recomputing, with an estimated row count for each.

        A key qualifies if it has a new change or one that an interrupted load left in both tables. With
        `corrections_win`, every key in the batch does. Superseded history rows need not be filtered out: they
        represent changes that are still stored, and a key's highest version equals its stored row count.
        """
        current, history = self._stored(batch, always_filter=False)
        history = replace(history, snapshot=replace(history.snapshot, superseding=()))
        incoming_df = batch.rows.selectExpr("*", "1 AS _arrivals", "0 AS _stored_rows")
        rows = _union_changes(
            current.affected,
            history.affected.withColumnRenamed("version", "_stored_rows"),
            incoming_df,
        )
        size_exprs = [
            "sum(_arrivals) AS _arrivals",
            "max(_stored_rows) AS _stored_rows",
        ]
        if corrections_win:
            changes, is_new = rows, "_arrivals > 0"
        else:
            origin_exprs = [
                f"bool_or({ORIGIN} = '{origin}') AS {origin}"
                for origin in (FROM_CURRENT, FROM_HISTORY)
            ]
            changes = rows.groupBy(*map(F.expr, self.log.identity)).agg(
                *map(F.expr, [*origin_exprs, *size_exprs])
            )
            is_new = f"{FROM_CURRENT} = {FROM_HISTORY}"
        keys = quote_identifiers(self.log.keys)
        min_history_rows = math.ceil(
            hot_key_rows(rows.sparkSession) * LONG_HISTORY_SHARE
        )
        return (
            changes.filter(
                f"{is_new} OR _arrivals > 0 OR _stored_rows >= {min_history_rows}"
            )
            .groupBy(*keys)
            .agg(*map(F.expr, [f"bool_or({is_new}) AS _changed", *size_exprs]))
            .filter("_changed")
            .selectExpr(*keys, f"coalesce(_arrivals, 0) + _stored_rows AS {_KEY_ROWS}")
        )

    def _by_buckets(self, changed_keys: IncomingBatch) -> list[IncomingBatch]:
        """Split the changed keys into bucket groups small enough for a key filter to stay selective.

        Splitting a hot key takes several passes, so buckets with hot keys are grouped separately.
        """
        buckets_per_job = max(
            1, len(changed_keys.buckets) * KEYS_PER_JOB // changed_keys.row_count
        )
        key_count = min(
            changed_keys.row_count,
            math.ceil(
                changed_keys.row_count * buckets_per_job / len(changed_keys.buckets)
            ),
        )
        hot_buckets = set(changed_keys.hot_buckets)
        return [
            IncomingBatch(
                self._in_buckets(changed_keys.rows, buckets),
                key_count,
                buckets,
                hot_buckets=hot_buckets.intersection(buckets),
            )
            for bucket_group in (set(changed_keys.buckets) - hot_buckets, hot_buckets)
            for buckets in batched(
                sorted(bucket_group), min(buckets_per_job, len(changed_keys.buckets))
            )
        ]

    def _in_buckets(self, rows: DataFrame, buckets: Collection[int]) -> DataFrame:
        return rows.filter(f"{self._layout.bucket} IN ({', '.join(map(str, buckets))})")

    def _stage_keys(
        self,
        changed_keys: IncomingBatch,
        batch: IncomingBatch,
        prefer: tuple[str, ...],
        workspace: Workspace,
    ) -> list[StagedWrite]:
        """Recompute versions for `changed_keys`. For other keys in the same buckets, copy only the current rows."""
        current, history = self._stored(changed_keys)
        incoming_df = current.narrowed(
            self._in_buckets(batch.rows, changed_keys.buckets)
        )
        candidates = _union_changes(current.affected, history.affected, incoming_df)
        if changed_keys.hot_buckets or (
            current.keys and _exceeds_bypass_ratio([current, history], batch)
        ):
            # Materialise so that task planning uses the filtered rows instead of filtering and joining history again.
            candidates = workspace.keep(candidates)
        keys = self.log.keys
        hot_keys = (
            HotKeys.counted(changed_keys.rows, keys, _KEY_ROWS)
            if changed_keys.hot_buckets
            else HotKeys.none(keys)
        )
        changes, counts = _observe_new_rows(
            self._versioned(candidates, changed_keys, prefer, hot_keys)
        )
        rows = current.add_untouched(changes)
        replace_scope = Replace.WRITTEN_KEYS
        if not (
            history.keys and history.snapshot.definition.supersede_by == self.log.keys
        ):
            rows = history.add_untouched(rows)
            replace_scope = history.snapshot
        return _mark_last_write(
            self._stage_both(
                rows, rows.columns, current.snapshot, replace_scope, changed_keys
            ),
            None,
            counts,
        )

    def _versioned(
        self,
        candidates: DataFrame,
        batch: IncomingBatch,
        prefer: tuple[str, ...],
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Deduplicate changes and recompute versions. Each task handles one bucket or one split of the hot keys."""
        tasks = self._layout.bucket_tasks([candidates], len(batch.buckets))
        return build_date_versions(
            candidates, replace(self.log, prefer=prefer), hot, tasks
        )

    def _stage_both(
        self,
        rows: DataFrame,
        columns: list[str],
        current: Snapshot,
        history: Replace | Snapshot,
        batch: IncomingBatch,
    ) -> list[StagedWrite]:
        """Stage both writes. Older rows moving to history go in the batch's first month to touch fewer partitions."""
        destinations = {
            "history": (self.history, history),
            "current": (self.current, current),
        }
        month_end = f"last_day(greatest({self.log.day}, {literal(batch.first_day)}))"
        partition_end = f"if(active, NULL, least({month_end}, greatest({self.log.day}, {literal(batch.last_day)})))"
        return Table.stage_split(
            rows,
            columns,
            "if(active, 'current', 'history')",
            destinations,
            partition_end,
        )

    def _counted(self, writes: list[StagedWrite], first_day: date) -> list[StagedWrite]:
        metadata = {
            _LOADS: _load_count(self.current) + 1,
            _FIRST_DAY: first_day.isoformat(),
        }
        return [replace(write, notes=metadata) for write in writes]


def history_table_name(name: str) -> str:
    return f"{name}_history"


def combined_view(tables: dict[str, DataFrame]) -> DataFrame:
    """Union the current and history tables, adding `table_name` as the first column."""
    current, history = (
        rows.selectExpr(f"{literal(name)} AS table_name", "*")
        for name, rows in tables.items()
    )
    return current.unionByName(history, allowMissingColumns=True)


def _exceeds_bypass_ratio(slices: Iterable[_TableSlice], batch: IncomingBatch) -> bool:
    return sum(table_slice.snapshot.size for table_slice in slices) > BYPASS_RATIO * (
        estimate_input_bytes(batch.rows) or 0
    )


def _load_count(table: Table) -> int:
    return table.snapshot().notes.get(_LOADS, 0)


def _mark_last_write(
    writes: list[StagedWrite], mark: Mark | None, counts: Observation | None
) -> list[StagedWrite]:
    """Attach `mark` and metrics to the last write only, so the load must be retried unless that write is published."""
    history_write, current_write = writes
    return [
        history_write,
        replace(current_write, mark=mark, metrics=counts.get if counts else {}),
    ]


def _non_validity_columns(rows: DataFrame) -> list[str]:
    return [name for name in rows.columns if name not in VALIDITY_COLUMNS]


def _union_changes(
    current: DataFrame, history: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Union stored and incoming changes, tagging each row with its origin."""
    tagged_df = incoming_df.selectExpr("*", f"'{FROM_FEED}' AS {ORIGIN}")
    for rows, origin in ((current, FROM_CURRENT), (history, FROM_HISTORY)):
        tagged_df = tagged_df.unionByName(
            rows.selectExpr("*", f"'{origin}' AS {ORIGIN}"), allowMissingColumns=True
        )
    return tagged_df.drop(*VALIDITY_COLUMNS)


def _observe_new_rows(changes: DataFrame) -> tuple[DataFrame, Observation]:
    """Return `changes` without the origin column, and an observation that counts new rows during the write."""
    counts = Observation()
    count_exprs = (
        f"count_if({ORIGIN} = '{FROM_FEED}' AND {condition}) AS {name}"
        for name, condition in _NEW_ROW_CONDITIONS.items()
    )
    return changes.observe(counts, *map(F.expr, count_exprs)).drop(ORIGIN), counts
