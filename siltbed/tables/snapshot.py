"""The committed state of a table: its definition and data folders."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltbed.functions.expressions import literal, quote_identifiers
from siltbed.functions.literals import create_empty_df
from siltbed.runtime import estimate_input_bytes
from siltbed.storage import Folder, escape_glob
from siltbed.tables.definition import BUCKET, UNTIL, TableDefinition

BATCH_COLUMN = "_batch"
# Spark's placeholder for a null partition value in folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Number of most recent idempotency marks retained per table.
MAX_MARKS = 10_000
# Key in `notes` that disables compaction while an interrupted job still depends on the table's folders.
PINNED = "pinned"

_FILE_LISTING_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


@dataclass(frozen=True)
class Mark:
    """An idempotency key for a write: a run ID and the timeslices or other `parts` that it loads.

    Each part is tracked separately. Streams put the micro-batch ID in `sequence`; only the latest is retained.
    """

    writer: str
    sequence: int = 0
    parts: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [f"{self.writer}@{part}" for part in self.parts] or [self.writer]


def batch_of(folder: str) -> str:
    """Return a folder's batch segment, e.g. `_batch=1f` for `_batch=1f/day=3/flag=true`."""
    return folder.partition("/")[0]


def partition_of(folder: str) -> str:
    """Return a folder's partition path, e.g. `day=3/flag=true` for `_batch=1f/day=3/flag=true`."""
    return folder.partition("/")[2]


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of a table or a subset of its partitions, isolated from later writes.

    `folders` are relative to `data`, in the form `_batch=<write>/<partition>=<value>/...`. `superseding` lists, oldest
    first, the folders of writes that replaced all rows for some keys; only the latest such write is visible per key.
    `marks` maps each mark name to its committed sequence number, and `notes` holds job metadata about the table.
    `definition` is None if the table does not exist.
    """

    data: Folder
    version: int = 0
    definition: TableDefinition | None = None
    folders: tuple[str, ...] = ()
    superseding: tuple[str, ...] = ()
    marks: Mapping[str, int] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @staticmethod
    def from_json(data_folder: Folder, version: int, text: str) -> Snapshot:
        state = {
            key: tuple(value) if isinstance(value, list) else value
            for key, value in json.loads(text).items()
        }
        definition = state.pop("definition")
        return Snapshot(
            data_folder,
            version,
            definition and TableDefinition.from_dict(definition),
            **state,
        )

    def to_json(self) -> str:
        state = {
            name: getattr(self, name)
            for name in ("folders", "superseding", "marks", "notes")
        }
        return json.dumps(
            {"definition": self.definition and self.definition.to_dict(), **state},
            indent=1,
        )

    def has(self, mark: Mark | None) -> bool:
        return mark is not None and all(
            self.marks.get(name, -1) >= mark.sequence for name in mark.names
        )

    def parts_taken(self, mark: Mark) -> set[str]:
        """Return all parts committed by `mark.writer` at or after `mark.sequence`."""
        split_names = (
            name.rpartition("@")
            for name, sequence in self.marks.items()
            if sequence >= mark.sequence
        )
        return {part for writer, _, part in split_names if writer == mark.writer}

    def with_mark(self, mark: Mark | None) -> Snapshot:
        new_marks = dict.fromkeys(mark.names, mark.sequence) if mark else {}
        old_marks = [
            (name, sequence)
            for name, sequence in self.marks.items()
            if name not in new_marks
        ]
        return replace(
            self,
            marks=dict(old_marks[max(0, len(old_marks) + len(new_marks) - MAX_MARKS) :])
            | new_marks,
        )

    @property
    def partitions(self) -> dict[str, list[str]]:
        """The data folders, grouped by partition."""
        folders_by_partition = defaultdict(list)
        for folder in self.folders:
            folders_by_partition[partition_of(folder)].append(folder)
        return folders_by_partition

    @property
    def bucket_count(self) -> int:
        """The number of non-empty buckets in a bucketed table."""
        return len({folder.rpartition("/")[2] for folder in self.folders})

    @property
    def size(self) -> int:
        """The total size of the data folders in bytes, according to Spark's file listing."""
        return (
            estimate_input_bytes(self._load("parquet", self.definition.schema))
            if self.folders
            else 0
        )

    def with_folders(self, folders: Iterable[str]) -> Snapshot:
        return replace(self, folders=tuple(folders))

    def where_partition(self, column: str, values: Collection[int | bool]) -> Snapshot:
        """Prune to the partitions where `column` is in `values`, avoiding file listing in other folders."""
        segments = {f"{column}={str(value).lower()}" for value in values}
        return self.with_folders(
            folder
            for folder in self.folders
            if not segments.isdisjoint(folder.split("/"))
        )

    def since(self, day: date) -> Snapshot:
        """Exclude partitions that end before `day`, if the table defines `month_of`."""
        if not self.definition.month_of:
            return self
        end_dates = {
            folder: folder.split("/")[1].removeprefix(f"{UNTIL}=")
            for folder in self.folders
        }
        cutoff = int(day.isoformat().replace("-", ""))
        return self.with_folders(
            folder
            for folder, end in end_dates.items()
            if not end.isdigit() or int(end) >= cutoff
        )

    def in_buckets(self, buckets: Collection[int]) -> Snapshot:
        """Prune to the given buckets."""
        if not self.definition.bucket_by:
            return self if buckets else self.with_folders(())
        pruned = self.where_partition(BUCKET, buckets)
        return replace(
            pruned,
            superseding=tuple(
                filter(set(pruned.folders).__contains__, self.superseding)
            ),
        )

    def holding_keys_of(self, rows: DataFrame) -> Snapshot:
        """Prune to the buckets that the keys in `rows` hash to."""
        if not (self.definition.bucket_by and self.folders):
            return self
        typed_keys_df = rows.to(
            StructType(
                [self.definition.schema[name] for name in self.definition.bucket_by]
            ).toNullable()
        )
        return self.in_buckets(
            typed_keys_df.selectExpr(self.definition.bucket_set).first()[0]
        )

    def read(
        self, *extra: str, of_keys: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """The rows. `extra` adds expressions over the files, such as `_metadata.file_path`.

        `of_keys` filters by key before superseded rows are sorted out, which may take a shuffle.
        """
        schema = self.definition.schema or StructType()
        if not self.folders and not extra:
            return create_empty_df(self.data.spark, schema)
        rows = of_keys(self._load("parquet", schema))
        if self.superseding:
            superseding_df = of_keys(
                self.with_folders(self.superseding)._load("parquet", schema)
            )
            keys = quote_identifiers(self.definition.supersede_by)
            latest_df = superseding_df.groupBy(*keys).agg(
                F.expr(f"max({self.write_number}) AS _write")
            )
            rows = rows.alias("stored").join(
                latest_df.alias("latest"), F.expr(self.is_superseded), "left_anti"
            )
        return rows.selectExpr(*quote_identifiers(schema.names), *extra)

    @property
    def write_number(self) -> str:
        """SQL expression for the 1-based position of a row's write among the superseding writes, or 0 if absent."""
        batch_ids = dict.fromkeys(
            batch_of(folder).removeprefix(f"{BATCH_COLUMN}=")
            for folder in self.superseding
        )
        return f"array_position(array({', '.join(map(literal, batch_ids))}), {BATCH_COLUMN})"

    @property
    def is_superseded(self) -> str:
        """SQL join condition matching `stored` rows that are older than their key's `_write` in `latest`."""
        key_conditions = [
            f"stored.{key} = latest.{key}"
            for key in quote_identifiers(self.definition.supersede_by)
        ]
        return " AND ".join([*key_conditions, f"{self.write_number} < latest._write"])

    def files(self) -> DataFrame:
        """Return one row per data file with its partition columns, `path` and `length`, without opening any files."""
        partitioned_by = self.definition.partitioned_by
        schema = StructType(
            [
                *StructType.fromDDL(_FILE_LISTING_SCHEMA),
                *(self.definition.schema[c] for c in partitioned_by),
            ]
        )
        return self._load("binaryFile", schema).select(
            *quote_identifiers(partitioned_by), "path", "length"
        )

    def _load(self, file_format: str, schema: StructType) -> DataFrame:
        reader = self.data.spark.read.format(file_format).schema(
            StructType(list(schema)).add(BATCH_COLUMN, "string")
        )
        if self.folders:
            reader = reader.option("basePath", self.data.path)
        return reader.load(
            [escape_glob(f"{self.data.path}/{folder}") for folder in self.folders]
        )
