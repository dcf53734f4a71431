"""Save modes for writing validated rows to a table."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from siltbed.errors import SchemaMismatchError
from siltbed.functions.expressions import all_not_null, quote_identifiers
from siltbed.functions.literals import create_empty_df
from siltbed.operators import merge
from siltbed.operators.constraints import Rule, filter_valid_rows, violates_any
from siltbed.operators.scd2 import HELD
from siltbed.operators.versions import ORIGIN, VALIDITY_COLUMNS, get_latest_changes
from siltbed.plans.dimension import stage_snapshot
from siltbed.plans.quarantine import quarantined_keys
from siltbed.plans.runs import Run
from siltbed.plans.type4 import IncomingBatch, Type4Tables
from siltbed.tables import Lake, Mark, Replace, StagedWrite, Table

if TYPE_CHECKING:
    from siltbed.plans.targets import Target

# Load type of the modes that replace all rows. Every other mode uses its name as its load type.
FULL_LOAD = "full_load"


@dataclass(frozen=True)
class Batch:
    """Input to a save mode: the `checked` rows and the `columns` to write. `row_count` rows satisfy all `rules`.

    `buckets` lists the buckets of the valid rows and, for change records, `days` is their min and max change date.
    `sample` holds a sample of the valid rows for hot key detection, if one was taken during validation.
    """

    target: Target
    lake: Lake
    table: Table
    run: Run
    mark: Mark
    checked: DataFrame
    columns: Sequence[str]
    rules: Sequence[Rule]
    row_count: int
    buckets: Collection[int]
    days: tuple[date, date]
    sample: DataFrame | None = None

    @cached_property
    def rows(self) -> DataFrame:
        """The rows that satisfy all rules."""
        return filter_valid_rows(self.checked, self.rules).selectExpr(
            *quote_identifiers(self.columns)
        )

    @property
    def snapshot(self) -> DataFrame:
        """All rows with non-null keys, with `_held` flagging those that were quarantined."""
        keyed_df = self.checked.filter(all_not_null(self.target.keys))
        return keyed_df.selectExpr(
            *quote_identifiers(self.columns), f"{violates_any(self.rules)} AS {HELD}"
        )


@dataclass(frozen=True)
class SaveMode:
    """A write strategy. `needs` names a required target setting; modes without one never read the table.

    With `takes_snapshots`, keys missing from a load are treated as deleted. With `replaces_columns`, the existing
    schema is not enforced. With `derives_rows`, the stored rows differ from the input, so the table accepts no
    other mode and can only be rebuilt by a full load, provided the mode defines `reload`. With `wants_sample`,
    rows are sampled during validation to detect hot keys without an extra scan.
    """

    stage: Callable[[Batch], list[StagedWrite]]
    needs: str | None = None
    takes_snapshots: bool = False
    replaces_columns: bool = False
    derives_rows: bool = False
    reload: Callable[[Batch], list[StagedWrite]] | None = None
    wants_sample: bool = False


def load_type(mode: str) -> str:
    return FULL_LOAD if mode in ("overwrite", "overwrite_schema") else mode


def _stage_write(replacing: Replace, batch: Batch) -> list[StagedWrite]:
    """Stage an append or overwrite. An empty batch replaces nothing, so a day without files cannot truncate a table."""
    if not batch.row_count:
        if replacing is Replace.ROWS_AND_SCHEMA:
            return []
        replacing = Replace.NOTHING
    write = batch.table.stage(
        batch.rows,
        replacing,
        merge_schema=batch.target.merge_schema,
        mark=batch.mark,
        row_count=batch.row_count,
    )
    return [write]


def _stage_upsert(batch: Batch) -> list[StagedWrite]:
    target = batch.target
    clauses = [
        merge.update_all(also=target.on_update),
        merge.insert_all(also=target.on_insert),
    ]
    return _stage_merge(
        batch, batch.rows, target.keys, clauses, unique=bool(target.keep_first)
    )


def _stage_snapshot_merge(batch: Batch) -> list[StagedWrite]:
    """Stage a full snapshot merge. Quarantined keys still count as present, so their existing rows are unchanged."""
    target, compare_columns = batch.target, batch.columns
    table_schema = batch.table.snapshot().definition.schema
    if table_schema is not None and not target.merge_schema:
        compare_columns = [
            name
            for name in compare_columns
            if name.lower() in map(str.lower, table_schema.names)
        ]
    clauses = [
        merge.ignore(f"source.{HELD}"),
        *merge.snapshot_sync_clauses(
            compare_columns, target.on_insert, target.on_update
        ),
    ]
    return _stage_merge(
        batch, batch.snapshot, target.keys, clauses, unique=bool(target.keep_first)
    )


def _stage_cdc_merge(batch: Batch) -> list[StagedWrite]:
    target = batch.target
    change_log = batch.target.change_log
    clauses = merge.cdc_clauses(change_log, target.on_insert, target.on_update)
    return _stage_merge(
        batch,
        get_latest_changes(batch.rows, change_log),
        change_log.keys,
        clauses,
        unique=True,
    )


def _stage_cdc_reload(batch: Batch) -> list[StagedWrite]:
    """Stage a full reload by merging the changes into an empty DataFrame and overwriting the table."""
    target = batch.target
    change_log = batch.target.change_log
    definition = batch.table.snapshot().definition
    if not batch.row_count:
        return []
    if target.merge_schema or definition.schema is None:
        definition = definition.accepting(batch.rows.schema, add_columns=True)
    empty_df = create_empty_df(batch.lake.spark, definition.schema)
    clauses = merge.cdc_clauses(change_log, target.on_insert)
    inserted_df = merge.filter_by_action(
        merge.merge(
            empty_df,
            get_latest_changes(batch.rows, change_log),
            change_log.keys,
            clauses,
        ),
        merge.INSERTED,
    )
    return [
        batch.table.stage(
            inserted_df, Replace.ALL_ROWS, merge_schema=True, mark=batch.mark
        )
    ]


def _stage_scd2(batch: Batch) -> list[StagedWrite]:
    target = batch.target
    snapshot_date = batch.run.timeslice.single_day()
    if snapshot_date is None:
        raise ValueError(
            f"a snapshot for {target.name} needs a single day, not {batch.run.timeslice}"
        )
    snapshot_df = batch.snapshot
    if not target.keep_first:
        merge.require_unambiguous(snapshot_df, snapshot_df, target.keys)
    get_quarantined_keys = partial(
        quarantined_keys,
        batch.lake,
        target.name,
        snapshot_df.select(*quote_identifiers(target.keys)).schema,
    )
    return [
        stage_snapshot(
            batch.table,
            snapshot_df,
            target.keys,
            snapshot_date,
            batch.mark,
            get_quarantined_keys,
        )
    ]


def _stage_type4_versioned(batch: Batch) -> list[StagedWrite]:
    tables, incoming = _prepare_type4_load(batch, insert_only=False)
    return tables.stage_versioned(incoming, batch.mark, batch.target.corrections_win)


def _stage_type4_appended(batch: Batch) -> list[StagedWrite]:
    tables, incoming = _prepare_type4_load(batch, insert_only=True)
    return tables.stage_appended(incoming, batch.mark)


def _stage_type4_reload(insert_only: bool, batch: Batch) -> list[StagedWrite]:
    """Stage a full reload of the Type 4 tables. As with any overwrite, an empty batch replaces nothing."""
    if not batch.row_count:
        return []
    tables, incoming = _prepare_type4_load(batch, insert_only)
    return tables.stage_afresh(incoming, batch.mark, versioned=not insert_only)


def _stage_merge(
    batch: Batch,
    source_df: DataFrame,
    keys: Sequence[str],
    clauses: list[merge.MergeClause],
    unique: bool,
) -> list[StagedWrite]:
    write = batch.table.stage_merge(
        source_df,
        keys,
        clauses,
        merge_schema=batch.target.merge_schema,
        mark=batch.mark,
        unique_source=unique,
        buckets=batch.buckets,
        unstored=[HELD],
    )
    return [write]


def _prepare_type4_load(
    batch: Batch, insert_only: bool
) -> tuple[Type4Tables, IncomingBatch]:
    target = batch.target
    if conflicting_columns := {name.lower() for name in batch.columns} & {
        *VALIDITY_COLUMNS,
        ORIGIN,
    }:
        raise SchemaMismatchError(
            f"history loads work out {sorted(conflicting_columns)} themselves; rename those columns"
        )
    batch.table.snapshot().definition.accepting(batch.rows.schema, target.merge_schema)
    tables = Type4Tables.open(
        batch.lake, target.name, target.change_log, insert_only=insert_only
    )
    return tables, IncomingBatch(
        batch.rows, batch.row_count, batch.buckets, *batch.days, sample=batch.sample
    )


SAVE_MODES = {
    "append": SaveMode(partial(_stage_write, Replace.NOTHING)),
    "overwrite": SaveMode(partial(_stage_write, Replace.ALL_ROWS)),
    "overwrite_schema": SaveMode(
        partial(_stage_write, Replace.ROWS_AND_SCHEMA), replaces_columns=True
    ),
    "partition_load": SaveMode(partial(_stage_write, Replace.WRITTEN_PARTITIONS)),
    "merge": SaveMode(_stage_upsert, needs="keys"),
    "merge_compare": SaveMode(
        _stage_snapshot_merge, needs="keys", takes_snapshots=True
    ),
    "merge_cdc": SaveMode(
        _stage_cdc_merge,
        needs="change_log",
        derives_rows=True,
        reload=_stage_cdc_reload,
    ),
    "scd2": SaveMode(
        _stage_scd2, needs="keys", takes_snapshots=True, derives_rows=True
    ),
    "type4_merge": SaveMode(
        _stage_type4_versioned,
        "change_log",
        derives_rows=True,
        reload=partial(_stage_type4_reload, False),
        wants_sample=True,
    ),
    "type4_append": SaveMode(
        _stage_type4_appended,
        "change_log",
        derives_rows=True,
        reload=partial(_stage_type4_reload, True),
        wants_sample=True,
    ),
}
LOAD_TYPES = tuple(dict.fromkeys(map(load_type, SAVE_MODES)))
