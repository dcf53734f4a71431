"""Parquet tables whose writes are staged in a new folder and then committed atomically."""

from siltbed.tables.definition import TableDefinition
from siltbed.tables.lake import Lake
from siltbed.tables.snapshot import Mark, Snapshot
from siltbed.tables.table import Replace, StagedWrite, Table

__all__ = [
    "Lake",
    "Mark",
    "Replace",
    "Snapshot",
    "StagedWrite",
    "Table",
    "TableDefinition",
]
