"""Fixtures for a small, self-contained test project with an orders feed."""

from dataclasses import dataclass
from pathlib import Path

import pytest
import yaml

from siltbed import Dataflow, Lake, Project
from tests.support import to_multiset, create_landing_folder

PROJECT_FILES = {
    "schemas/landing/orders.yaml": "columns: [id BIGINT, size BIGINT]",
    "tables/orders.sql": """
        CREATE TABLE ${database}.${table} (id BIGINT NOT NULL, size BIGINT, _timeslice TIMESTAMP_NTZ)
        USING parquet LOCATION '${path}' PARTITIONED BY (_timeslice);""",
    "tables/orders.yaml": "checks: {small: size < 100}",
    "sources.yaml": """
        landing.orders:
          path: in/orders_%Y%m%d.csv
          lineage: {timeslice: _timeslice}
          thresholds: {warning: {exception_count: 0}, error: {exception_count: 1}}""",
}


@dataclass
class Shop:
    root: Path
    lake: Lake

    def deliver(self, day: int, *lines: str) -> None:
        create_landing_folder(
            self.root,
            {f"in/orders_202201{day:02d}.csv": "\n".join(["id,size", *lines])},
        )

    def dataflow(
        self, source=None, target=None, transform=None, **settings
    ) -> Dataflow:
        """Write and load the `orders` dataflow config, with optional dataflow, source and target overrides."""
        config = {
            "sources": {"landing.orders": source},
            "targets": {"raw.orders": {"definition": "orders", **(target or {})}},
            **settings,
        }
        landing = create_landing_folder(
            self.root, {"dataflows/orders.yaml": yaml.safe_dump(config)}
        )
        return Project(self.root).dataflow(
            "orders", self.lake.reopened(), landing, transform
        )

    def stored(self, table_name: str = "raw.orders", columns: str = "id, size"):
        return to_multiset(
            self.lake.reopened()
            .table(table_name)
            .read()
            .selectExpr(*columns.split(", "))
        )


@pytest.fixture
def shop(lake, tmp_path):
    create_landing_folder(tmp_path, PROJECT_FILES)
    return Shop(tmp_path, lake)
