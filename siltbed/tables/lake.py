"""A data lake: a root folder of tables addressed as `database.table`."""

from __future__ import annotations

import re
import threading

from pyspark.sql import DataFrame, SparkSession

from siltbed.functions.expressions import literal, quote_identifiers
from siltbed.runtime import create_scratch_folder
from siltbed.storage import Folder
from siltbed.tables import catalog
from siltbed.tables.definition import TableDefinition
from siltbed.tables.manifests import VERSIONS_DIR
from siltbed.tables.table import Table

# Pointer file in a table's default folder that holds its custom storage location.
_LOCATION_POINTER = "_location"
# Streaming checkpoints are stored in the highest-numbered subfolder; each reset creates a new one.
_CHECKPOINTS = "_checkpoints"


def split_table_name(name: str) -> tuple[str, str]:
    """Split a name into database and table, allowing only characters that are safe in paths and SQL."""
    if not re.fullmatch(r"\w+\.\w+", name, re.ASCII):
        raise ValueError(
            f"{name!r} is not of the form database.table, in letters, digits and underscores"
        )
    database, table = name.split(".")
    return database, table


class Lake:
    """Manages the tables under `root`, each stored in the folder `<database>/<table>`.

    Database names are prefixed with `catalog_prefix` in the Spark catalog, so that several lakes can share a session.
    """

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str = ""):
        self.spark = spark
        self.root = Folder.at(spark, root)
        self.catalog_prefix = catalog_prefix
        self._tables: dict[str, Table] = {}
        self._registered: dict[str, int] = {}
        self._lock = threading.RLock()

    @staticmethod
    def scratch(spark: SparkSession) -> Lake:
        """Create an empty temporary lake in the shared checkpoint folder, deleted when the application ends."""
        folder = create_scratch_folder(spark)
        return Lake(spark, folder.path, catalog_prefix=f"{folder.name}_")

    def reopened(self) -> Lake:
        """Return a new instance of this lake with no cached state, as a new process would see it."""
        return Lake(self.spark, self.root.path, self.catalog_prefix)

    def path_of(self, name: str) -> str:
        return self._home(name).path

    def table(self, name: str) -> Table:
        with self._lock:
            if name not in self._tables:
                default_folder = self._home(name)
                folder = (
                    Folder.at(self.spark, default_folder.read_text(_LOCATION_POINTER))
                    if default_folder.exists(_LOCATION_POINTER)
                    else default_folder
                )
                self._tables[name] = Table(name, folder)
            return self._tables[name]

    def create(self, name: str, definition: TableDefinition | None = None) -> Table:
        """Return the table `name`, creating it from `definition` if it does not exist."""
        with self._lock:
            location = definition and definition.location
            if (
                location
                and location != self.path_of(name)
                and not self.table(name).exists()
            ):
                self._home(name).create_text(_LOCATION_POINTER, location)
                del self._tables[name]
            return self.table(name).create(definition)

    def tables(self) -> list[Table]:
        return [table for table in self._tables_ever() if table.exists()]

    def checkpoint(self, stream_name: str) -> Folder:
        """Return the checkpoint folder for a stream that writes to this lake. After a reset it is a new, empty one."""
        return self.root / f"{_CHECKPOINTS}/{self._resets():06d}/{stream_name}"

    def unused_folders(self) -> list[str]:
        """List folders orphaned by overwrites, merges and resets, for cleanup by storage retention policies."""
        stale_checkpoints = [
            (self.root / folder).path
            for folder in self.root.glob(f"{_CHECKPOINTS}/[0-9]*")[:-1]
        ]
        return [
            folder for table in self._tables_ever() for folder in table.unused_folders()
        ] + stale_checkpoints

    def catalog_name(self, name: str) -> str:
        """Return the Spark SQL name of a table or attached folder, registering the table's latest version if needed."""
        table = self.table(name)
        with self._lock:
            if table.exists() and (
                snapshot := table.snapshot()
            ).version != self._registered.get(name):
                catalog.register(snapshot, self.new_catalog_name(name))
                self._registered[name] = snapshot.version
        return self.catalog_prefix + name

    def register_all(self) -> None:
        """Sync every table that has a schema to the Spark catalog."""
        for table in self.tables():
            if table.snapshot().definition.schema:
                self.catalog_name(table.name)

    def new_catalog_name(self, name: str) -> str:
        """Return the name for a new Spark catalog entry, creating its database if needed."""
        database, _ = split_table_name(name)
        location = literal((self.root / database).path)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.catalog_prefix}{database} LOCATION {location}"
        )
        return self.catalog_prefix + name

    def read(self, name: str) -> DataFrame:
        """Read a table through the Spark catalog, which prunes partitions before listing files."""
        return self.spark.table(self.catalog_name(name)).select(
            *quote_identifiers(self.table(name).snapshot().definition.schema.names)
        )

    def attach(self, name: str, path: str) -> None:
        """Register external Parquet data in this lake's catalog so that SQL sources can query it."""
        location = literal(Folder.at(self.spark, path).path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.new_catalog_name(name)} USING parquet LOCATION {location}"
        )

    def reset(self) -> list[str]:
        """Drop all tables and return their names. Subsequent runs and streams perform a full reload.

        Landing files and attached data are unaffected. Table files written through this instance are deleted;
        files written by earlier processes are never deleted by the library and are listed by `unused_folders`.
        """
        dropped_tables = self.tables()
        for table in dropped_tables:
            table.drop()
            catalog.unregister(self.spark, self.catalog_prefix + table.name)
        (self.root / f"{_CHECKPOINTS}/{self._resets() + 1:06d}").create()
        return [table.name for table in dropped_tables]

    def _tables_ever(self) -> list[Table]:
        names = {
            ".".join(path.split("/")[:2])
            for path in self.root.glob(f"*/*/{{{VERSIONS_DIR},{_LOCATION_POINTER}}}")
        }
        return [self.table(name) for name in sorted(names)]

    def _resets(self) -> int:
        return max(
            (
                int(folder.partition("/")[2])
                for folder in self.root.glob(f"{_CHECKPOINTS}/[0-9]*")
            ),
            default=0,
        )

    def _home(self, name: str) -> Folder:
        return self.root / "/".join(split_table_name(name))
