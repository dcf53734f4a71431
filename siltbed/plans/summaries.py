"""A persisted change feed, and summary tables updated incrementally from it one version at a time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from siltbed.operators.change_feed import VERSION, update_totals_incrementally, diff
from siltbed.tables import Lake, Mark, StagedWrite, Table, TableDefinition
from siltbed.tables.definition import APPEND_ONLY, OPTIMIZE_WRITE

_LAST_VERSION_KEY = "last version"


@dataclass(frozen=True)
class StoredChangeFeed:
    """Row-level changes partitioned by version, so that readers can start at any version."""

    table: Table

    @staticmethod
    def open(lake: Lake, name: str) -> StoredChangeFeed:
        # Each write contains few versions, so there is no need to repartition before writing.
        properties = {APPEND_ONLY: "true", OPTIMIZE_WRITE: "false"}
        return StoredChangeFeed(
            lake.create(
                name, TableDefinition(partitioned_by=(VERSION,), properties=properties)
            )
        )

    @staticmethod
    def of_table(lake: Lake, table_name: str) -> StoredChangeFeed:
        """Open the change feed of `table_name`, which has one version per load."""
        return StoredChangeFeed.open(lake, f"{table_name}_changes")

    def stage_changes(self, write: StagedWrite, keys: Sequence[str]) -> StagedWrite:
        """Stage the changes `write` makes to a table with one row per key, diffing only added and replaced folders."""
        before = write.table.snapshot()
        after = write.applied_to(before)
        version = self.table.snapshot().notes.get(_LAST_VERSION_KEY, 0) + 1
        replaced = before.with_folders(sorted(set(before.folders) - set(after.folders)))
        changes_df = diff(
            replaced.read(), after.with_folders(write.folders).read(), keys, version
        )
        return replace(
            self.table.stage(changes_df, merge_schema=True, mark=write.mark),
            notes={_LAST_VERSION_KEY: version},
        )

    def since(self, first_version: int) -> DataFrame:
        return self.table.read().filter(f"{VERSION} >= {first_version}")

    def of_version(self, version: int) -> DataFrame:
        return self.table.snapshot().where_partition(VERSION, [version]).read()


@dataclass(frozen=True)
class SummaryTable:
    """A table of per-group totals maintained from a change feed; see `update_totals_incrementally`."""

    lake: Lake
    name: str
    feed: StoredChangeFeed
    groups: Sequence[str]
    count: str
    sums: Mapping[str, str]

    def catch_up(self, last_version: int) -> dict[int, DataFrame]:
        """Apply pending versions through `last_version` and return the summary as of each one.

        Each version number is committed atomically with the totals, so no version is applied twice.
        """
        feed_schema = self.feed.table.snapshot().definition.schema
        group_fields = [feed_schema[name] for name in self.groups]
        total_fields = [
            StructField(name, LongType()) for name in (self.count, *self.sums)
        ]
        table = self.lake.create(
            self.name, TableDefinition(StructType(group_fields + total_fields))
        )
        summaries_by_version = {}
        for version in range(
            table.snapshot().marks.get(self.feed.table.name, 0) + 1, last_version + 1
        ):
            snapshot = table.snapshot()
            updated_df = update_totals_incrementally(
                snapshot.read(),
                self.feed.of_version(version),
                self.groups,
                self.count,
                self.sums,
            )
            table.stage(
                updated_df, snapshot, mark=Mark(self.feed.table.name, version)
            ).publish()
            summaries_by_version[version] = table.read()
        return summaries_by_version
