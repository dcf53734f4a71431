"""Ingestion, change data capture (CDC) and history pipelines built on plain PySpark and Parquet."""

from siltbed.operators.versions import ChangeLog
from siltbed.plans.dataflow import Dataflow, Load
from siltbed.plans.project import Project
from siltbed.plans.runs import Run
from siltbed.plans.targets import Target
from siltbed.sources.landing import LandingFolder
from siltbed.sources.timeslice import Timeslice
from siltbed.storage import Folder
from siltbed.tables import Lake, TableDefinition

__all__ = [
    "ChangeLog",
    "Dataflow",
    "Folder",
    "Lake",
    "LandingFolder",
    "Load",
    "Project",
    "Run",
    "TableDefinition",
    "Target",
    "Timeslice",
]
