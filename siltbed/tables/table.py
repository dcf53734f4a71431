"""Append, overwrite and merge operations for a Parquet table.

Plain Parquet cannot safely replace files that a job is still reading, or hide a partially failed write.
Each write is therefore *staged* in a new folder by a regular Spark job, then *published* by creating a
small manifest file that lists the table's active folders.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace
from enum import Enum, auto
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltbed.errors import (
    AppendOnlyViolationError,
    ConcurrentWriteError,
    ConstraintViolationError,
)
from siltbed.operators import merge as merging
from siltbed.operators.constraints import VIOLATED_RULES, filter_invalid_rows
from siltbed.operators.skew import HotKeys
from siltbed.storage import Folder, ManagedFolder
from siltbed.tables import writing
from siltbed.tables.definition import APPEND_ONLY, AUTO_COMPACT, UNTIL, TableDefinition
from siltbed.tables.manifests import Manifests
from siltbed.tables.snapshot import (
    BATCH_COLUMN,
    NULL_PARTITION,
    PINNED,
    Mark,
    Snapshot,
    batch_of,
    partition_of,
)

# Number of versions between small-file checks when autoCompact is enabled.
AUTO_COMPACT_VERSIONS = 32
# Compacting superseding writes rewrites the whole table. Their size is checked from WEIGHED_WRITES writes on, and
# they are compacted only when larger than the rest of the table, or numerous enough to slow down reads.
WEIGHED_WRITES, MAX_SUPERSEDING_WRITES = 8, 256


class Replace(Enum):
    """Which existing rows are replaced by a blind write (one that has not read the table)."""

    NOTHING = auto()
    WRITTEN_PARTITIONS = auto()
    # All rows whose key appears in the write. Requires a table with `supersede_by`.
    WRITTEN_KEYS = auto()
    ALL_ROWS = auto()
    ROWS_AND_SCHEMA = auto()
    # Full refresh by the job that derives the table from its source. The only overwrite allowed on append-only tables.
    DERIVED_ROWS = auto()


_ADDITIVE_MODES = (Replace.NOTHING, Replace.WRITTEN_KEYS)


@dataclass(frozen=True)
class StagedWrite:
    """Rows written to storage but not visible to readers until `publish` is called.

    `metrics` holds row counts per action. `notes` are stored as table metadata; a None value removes the entry.
    """

    table: Table
    schema: StructType | None = None
    folders: tuple[str, ...] = ()
    replacing: Replace | Snapshot = Replace.NOTHING
    mark: Mark | None = None
    metrics: Mapping[str, int] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @staticmethod
    def of_all(writes: Sequence[StagedWrite]) -> StagedWrite:
        """Combine writes of the same mode to different partitions of a table into a single commit."""
        first, metrics = writes[0], Counter()
        for write in writes:
            metrics.update(write.metrics)
        replacing = first.replacing
        if isinstance(replacing, Snapshot):
            replacing = replacing.with_folders(
                folder for write in writes for folder in write.replacing.folders
            )
        folders = tuple(folder for write in writes for folder in write.folders)
        return replace(
            first, folders=folders, replacing=replacing, metrics=dict(metrics)
        )

    def publish(self) -> StagedWrite:
        self.table.publish(self)
        return self

    def applied_to(self, base: Snapshot) -> Snapshot:
        """Return the snapshot after this write, or `base` itself for an already committed write or empty append."""
        if base.has(self.mark):
            return base
        if self.mark and not base.parts_taken(self.mark).isdisjoint(self.mark.parts):
            raise ConcurrentWriteError(
                f"{self.table.name} took part of this write after it was staged"
            )
        definition = base.definition
        if self.replacing is Replace.ROWS_AND_SCHEMA:
            definition = replace(definition, schema=self.schema)
        elif self.schema is not None:
            definition = definition.accepting(self.schema, add_columns=True)
        if (
            self.replacing in _ADDITIVE_MODES
            and not (self.folders or self.notes)
            and definition == base.definition
        ):
            return base
        replaced = self._replaced_folders(base)
        new_superseding = (
            self.folders
            if self.replacing is Replace.WRITTEN_KEYS and base.folders
            else ()
        )
        return replace(
            base.with_mark(self.mark),
            definition=definition,
            folders=(
                *(folder for folder in base.folders if folder not in replaced),
                *self.folders,
            ),
            superseding=(
                *(folder for folder in base.superseding if folder not in replaced),
                *new_superseding,
            ),
            notes={
                name: note
                for name, note in {**base.notes, **self.notes}.items()
                if note is not None
            },
        )

    def _replaced_folders(self, base: Snapshot) -> set[str]:
        if isinstance(self.replacing, Snapshot):
            if self.replacing.version != base.version:
                raise ConcurrentWriteError(
                    f"{self.table.name} changed after version {self.replacing.version} was read"
                )
            return set(self.replacing.folders)
        if self.replacing is Replace.WRITTEN_PARTITIONS:
            written_partitions = set(map(partition_of, self.folders))
            return {
                folder
                for folder in base.folders
                if partition_of(folder) in written_partitions
            }
        return set() if self.replacing in _ADDITIVE_MODES else set(base.folders)


class Table:
    """A named table stored in a folder. Assumes a single writer at a time; readers are isolated from writes.

    Writes with a `Mark` are idempotent: retrying one, for example after a crash, is a no-op.
    """

    def __init__(self, name: str, folder: Folder):
        self.name = name
        self.folder = folder
        self._data = folder / "data"
        self._manifests = Manifests(folder, self._data)
        self._own_batches: list[ManagedFolder] = []

    def exists(self) -> bool:
        return self._manifests.latest().definition is not None

    def create(self, definition: TableDefinition | None = None) -> Table:
        """Create an empty table if it does not exist. An existing table keeps its definition."""
        snapshot = self._manifests.latest()
        definition = definition or TableDefinition()
        if snapshot.definition is None:
            with suppress(ConcurrentWriteError):
                self._manifests.add(
                    replace(snapshot, definition=definition.sized_for())
                )
        return self

    def alter(
        self,
        checks: Mapping[str, str] | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Replace the check constraints, the properties or both. Rejects constraints that existing rows violate."""
        snapshot = self.snapshot()
        updates = {"checks": checks, "properties": properties}
        altered = replace(
            snapshot.definition,
            **{name: value for name, value in updates.items() if value is not None},
        )
        new_rules = [
            rule for rule in altered.rules if rule not in snapshot.definition.rules
        ]
        if (
            new_rules
            and snapshot.folders
            and (invalid_row := filter_invalid_rows(snapshot.read(), new_rules).first())
        ):
            raise ConstraintViolationError(
                f"stored rows of {self.name} break {invalid_row[VIOLATED_RULES]}"
            )
        if altered != snapshot.definition:
            self._manifests.add(replace(snapshot, definition=altered))

    def drop(self) -> None:
        """Drop the table and delete the files written by this instance.

        Files from earlier runs are left in place and reported by `unused_folders`.
        """
        if self.exists():
            self._manifests.add(Snapshot(self._data, self.snapshot().version))
        while self._own_batches:
            self._own_batches.pop().remove()

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot of the table."""
        snapshot = self._manifests.latest()
        if snapshot.definition is None:
            raise LookupError(f"table {self.name} does not exist")
        return snapshot

    def read(self) -> DataFrame:
        return self.snapshot().read()

    def unused_folders(self) -> list[str]:
        """Return the paths of batches the latest snapshot does not reference, for cleanup by retention policies.

        This includes staged writes that are not yet published, so those policies should exclude recent folders.
        """
        active = set(map(batch_of, self._manifests.latest().folders))
        return [
            f"{self._data.path}/{batch}"
            for batch in self._data.glob(f"{BATCH_COLUMN}=*")
            if batch not in active
        ]

    def append(self, rows: DataFrame, **options) -> StagedWrite:
        """Append `rows` by column name. Accepts the options of `stage`, as do `overwrite` and `replace_partitions`."""
        return self.stage(rows, **options).publish()

    def overwrite(
        self, rows: DataFrame, *, with_schema: bool = False, **options
    ) -> StagedWrite:
        return self.stage(
            rows,
            Replace.ROWS_AND_SCHEMA if with_schema else Replace.ALL_ROWS,
            **options,
        ).publish()

    def replace_partitions(self, rows: DataFrame, **options) -> StagedWrite:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        return self.stage(rows, Replace.WRITTEN_PARTITIONS, **options).publish()

    def merge(
        self,
        source: DataFrame,
        on: Sequence[str],
        clauses: Sequence[merging.MergeClause],
        **options,
    ) -> StagedWrite:
        return self.stage_merge(source, on, clauses, **options).publish()

    def delete(self, condition: str) -> StagedWrite:
        """Delete the rows matching `condition`, rewriting only the affected batches where possible."""
        snapshot = self.snapshot()
        self._require_changeable(snapshot)
        batches = (
            snapshot.read(BATCH_COLUMN)
            .filter(condition)
            .selectExpr(f"collect_set({BATCH_COLUMN})")
            .first()[0]
        )
        affected = (
            snapshot
            if batches and snapshot.superseding
            else snapshot.where_partition(BATCH_COLUMN, batches)
        )
        return self.stage(
            affected.read().filter(f"({condition}) IS NOT TRUE"), affected
        ).publish()

    def compact(
        self, target_file_bytes: int = writing.TARGET_FILE_BYTES
    ) -> StagedWrite:
        return self.stage_compaction(target_file_bytes).publish()

    def stage(
        self,
        rows: DataFrame,
        replacing: Replace | Snapshot = Replace.NOTHING,
        *,
        merge_schema: bool = False,
        mark: Mark | None = None,
        row_count: int | None = None,
        arranged: bool = False,
    ) -> StagedWrite:
        """Write `rows` without publishing them.

        `replacing` is either an overwrite mode or the subset of the table that `rows` were computed from.
        `merge_schema` allows new columns. Pass `row_count`, if known, to avoid a count. Set `arranged` to skip
        the shuffle when the rows are already clustered by partition.
        """
        definition = self._definition_after(rows.schema, replacing, merge_schema)
        if self.snapshot().has(mark):
            return StagedWrite(self)
        if row_count == 0:
            return StagedWrite(self, definition.schema, (), replacing, mark)
        batch = self._new_batch()
        writing.write_rows(rows, definition, batch, row_count, arranged)
        return StagedWrite(
            self,
            definition.schema,
            self._folders_in(batch, definition),
            replacing,
            mark,
        )

    def stage_merge(
        self,
        source: DataFrame,
        on: Sequence[str],
        clauses: Sequence[merging.MergeClause],
        *,
        merge_schema: bool = False,
        mark: Mark | None = None,
        unique_source: bool = False,
        buckets: Collection[int] | None = None,
        unstored: Sequence[str] = (),
    ) -> StagedWrite:
        """Merge `source` without publishing the result. Only the buckets it can affect are rewritten.

        Raises `AmbiguousMergeError` if multiple source rows match the same target row. Set `unique_source` to skip
        that check when this is guaranteed not to happen. Pass the source's `buckets` to avoid computing them.
        `unstored` lists source columns that are only used by the clauses and that `merge_schema` should not add.
        """
        snapshot = self.snapshot()
        insert_only = merging.is_insert_only(clauses)
        if not insert_only:
            self._require_changeable(snapshot)
        if snapshot.has(mark):
            return StagedWrite(self)
        if set(snapshot.definition.bucket_by) <= set(
            on
        ) and not merging.changes_unmatched_targets(clauses):
            snapshot = (
                snapshot.holding_keys_of(source)
                if buckets is None
                else snapshot.in_buckets(buckets)
            )
        if merge_schema or snapshot.definition.schema is None:
            evolved_definition = snapshot.definition.accepting(
                source.drop(*unstored).schema, add_columns=True
            )
            snapshot = replace(snapshot, definition=evolved_definition)

        target = snapshot.read()
        bucketed_by_key = snapshot.definition.bucket_by == tuple(on)
        unmatched_condition = "false"
        if not unique_source:
            merging.require_unambiguous(target, source, on)
            # After this check, duplicate source keys are known to have no match in the target.
            unmatched_condition = HotKeys.find(source, on).is_hot
        tasks = (
            snapshot.definition.bucket_tasks([target, source], snapshot.bucket_count)
            if bucketed_by_key
            else None
        )

        observation = Observation()
        merged_df = merging.merge(
            target, source, on, clauses, tasks, unmatched_condition
        )
        merged_df = merged_df.observe(observation, *map(F.expr, merging.ACTION_COUNTS))
        if insert_only:
            rows = merging.filter_by_action(merged_df, merging.INSERTED)
            replacing = snapshot.with_folders(())
        else:
            rows = merging.filter_by_action(
                merged_df, merging.INSERTED, merging.UPDATED, merging.KEPT
            )
            replacing = snapshot
        staged = self.stage(
            rows,
            replacing,
            merge_schema=merge_schema,
            mark=mark,
            arranged=bucketed_by_key,
        )
        return replace(staged, metrics=observation.get)

    def stage_compaction(
        self, target_file_bytes: int = writing.TARGET_FILE_BYTES
    ) -> StagedWrite:
        """Stage a rewrite of the partitions whose file sizes are far from `target_file_bytes`.

        Compaction does not change the data, so it is allowed on append-only tables. Z-ordered tables are
        reclustered. Tables with superseded rows are fully rewritten to remove those rows.
        """
        snapshot = self.snapshot()
        if PINNED in snapshot.notes or not snapshot.folders:
            return StagedWrite(self)
        if snapshot.superseding:
            return self.stage(snapshot.read(), snapshot)
        if not (file_counts := writing.plan_compaction(snapshot, target_file_bytes)):
            return StagedWrite(self)
        to_compact = snapshot.with_folders(
            folder for folder in snapshot.folders if partition_of(folder) in file_counts
        )
        batch = self._new_batch()
        writing.write_compacted(to_compact, file_counts, batch)
        return StagedWrite(
            self, None, self._folders_in(batch, snapshot.definition), to_compact
        )

    def publish(self, write: StagedWrite) -> None:
        """Commit a staged write as the next table version."""
        base = self.snapshot()
        updated = write.applied_to(base)
        if updated is not base and self._is_due_for_compaction(
            self._manifests.add(updated)
        ):
            # The write is already committed, so a conflict with another writer during compaction must not fail it.
            with suppress(ConcurrentWriteError):
                self.compact()

    @staticmethod
    def stage_split(
        rows: DataFrame,
        columns: Sequence[str],
        part: str,
        destinations: Mapping[str, tuple[Table, Replace | Snapshot]],
        until: str | None = None,
    ) -> list[StagedWrite]:
        """Stage `columns` of `rows` for multiple tables with the same layout, evaluating the rows only once.

        The `part` expression routes each row to a key of `destinations`, which maps to a table and what to replace
        in it. Missing columns are added to each table. Rows for bucketed tables must be clustered by bucket. If the
        first table has `month_of`, the `until` date expression sets that partition; it is null for tables without one.
        """
        schema = StructType([rows.schema[name] for name in columns])
        tables = [table for table, _ in destinations.values()]
        layouts = [
            table._definition_after(schema, replacing, True)
            for table, replacing in destinations.values()
        ]
        if len({(*layout.partitioned_by, layout.bucket) for layout in layouts}) > 1:
            raise ValueError(
                f"the layouts of {[table.name for table in tables]} differ"
            )
        shared_layout = layouts[0]
        staging = tables[0]._new_batch()
        writing.write_rows(
            rows,
            shared_layout,
            staging,
            arranged=not shared_layout.partitioned_by,
            part=part,
            until=until,
        )
        writes = []
        for (part_value, (table, replacing)), layout in zip(
            destinations.items(), layouts
        ):
            part_folder = staging / f"{writing.PART_COLUMN}={part_value}"
            batch = table._new_batch()
            if shared_layout.month_of and not layout.month_of:
                part_folder /= f"{UNTIL}={NULL_PARTITION}"
            if part_folder.exists():
                part_folder.move_to(batch)
            writes.append(
                StagedWrite(table, schema, table._folders_in(batch, layout), replacing)
            )
        staging.remove()
        return writes

    def _is_due_for_compaction(self, snapshot: Snapshot) -> bool:
        if not snapshot.definition.is_on(
            AUTO_COMPACT, default=bool(snapshot.superseding)
        ):
            return False
        if not (superseding_batches := set(map(batch_of, snapshot.superseding))):
            return snapshot.version % AUTO_COMPACT_VERSIONS == 0
        if len(superseding_batches) < WEIGHED_WRITES:
            return False
        superseding_bytes = snapshot.with_folders(snapshot.superseding).size
        return (
            2 * superseding_bytes > snapshot.size
            or len(superseding_batches) >= MAX_SUPERSEDING_WRITES
        )

    def _require_changeable(self, snapshot: Snapshot) -> None:
        if snapshot.definition.is_on(APPEND_ONLY):
            raise AppendOnlyViolationError(f"{self.name} is append-only")

    def _definition_after(
        self, schema: StructType, replacing: Replace | Snapshot, merge_schema: bool
    ) -> TableDefinition:
        """Return the table definition that would result from a write. Raises if the write is not allowed."""
        snapshot = self.snapshot()
        is_append = replacing is Replace.NOTHING or (
            isinstance(replacing, Snapshot) and not replacing.folders
        )
        if not is_append and replacing is not Replace.DERIVED_ROWS:
            self._require_changeable(snapshot)
        if replacing is Replace.WRITTEN_KEYS and not snapshot.definition.supersede_by:
            raise ValueError(
                f"{self.name} has no keys by which rows could be superseded"
            )
        if snapshot.superseding and replacing in (
            Replace.NOTHING,
            Replace.WRITTEN_PARTITIONS,
        ):
            raise ValueError(
                f"{self.name} has superseded rows, so it takes only whole keys until it is compacted"
            )
        base_schema = (
            None if replacing is Replace.ROWS_AND_SCHEMA else snapshot.definition.schema
        )
        return replace(snapshot.definition, schema=base_schema).accepting(
            schema, add_columns=merge_schema
        )

    def _folders_in(self, batch: Folder, layout: TableDefinition) -> tuple[str, ...]:
        return tuple(self._data.glob(batch.name + "/*=*" * len(layout.folder_columns)))

    def _new_batch(self) -> ManagedFolder:
        batch = self._data.new_child(f"{BATCH_COLUMN}=")
        self._own_batches.append(batch)
        return batch
