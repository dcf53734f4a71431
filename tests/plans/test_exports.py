"""Tests for loading exports into one table per entity. All records, including truncated ones, are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltbed import Run, Timeslice
from siltbed.plans.exports import EXCEPTIONS_TABLE, ExportLoader
from siltbed.sources.exports import build_file_inventory
from siltbed.sources.landing import LineTable
from tests.support import to_multiset, create_df, create_landing_folder


def export_path(entity, year):
    export_id = "00000000-0000-0000-0000-000000000000"
    return f"landing/exports/{year}-12-31/erp_{entity}_{export_id}_{year}0101_{year}1231.jsonl"


@pytest.fixture
def loader(lake, tmp_path):
    files = {
        export_path(
            "item", 2021
        ): '\ufeff{"Item No": 1, "Rev": 2}\r\n{"Item No": 2, "Rev": 1}\r\n{"Rev": 1}\r\n{"Item\r\n',
        export_path(
            "item", 2022
        ): '{"Item No": 1, "Rev": 1}\n{"Item No": 2, "Rev": 3}\n{"Item No": 2, "Rev": null}\n',
        export_path("item_part", 2022): '{"Item No": 9}\n',
        export_path("log", 2022): "\ufeff",
    }
    schema = StructType.fromDDL("`Item No` BIGINT NOT NULL, Rev BIGINT")
    return ExportLoader(
        lake, create_landing_folder(tmp_path, files), {"item": schema, "log": schema}
    )


def test_append_loads_each_declared_entity_once_per_run(loader):
    run = Run(Timeslice())
    loader.append(run)
    loader.append(run)
    assert to_multiset(loader.totals(modified="At")) == to_multiset(
        [("item", 2, 5, 2, None), ("log", 1, 0, 0, None)]
    )
    assert (
        1,
        2,
        export_path("item", 2021),
        date(2021, 1, 1),
        date(2021, 12, 31),
    ) in to_multiset(loader.table("item").read())
    rejected_df = loader.lake.table(EXCEPTIONS_TABLE).read().select("_corrupt_record")
    assert to_multiset(rejected_df) == to_multiset([('{"Rev": 1}',), ('{"Item',)])


@pytest.mark.parametrize("years", [(2021, 2022), (2022, 2021, 2022)], ids=str)
def test_upsert_keeps_highest_revision_regardless_of_load_order(loader, years):
    for year in years:
        loader.upsert(Run(Timeslice(year)), "item", ["Item No"], ["Rev"])
    assert to_multiset(
        loader.table("item").read().select("Item No", "Rev")
    ) == to_multiset([(1, 2), (2, 3)])


def test_loads_all_exports_with_long_or_special_character_paths(lake):
    entities = ["item", "long" * 75, "dbo:item", "a\\b\tc 100%", "größe"]
    lines = [
        (export_path(entity, 2022), f'{{"No": {number}}}')
        for entity in entities
        for number in range(3)
    ]
    archive = LineTable(
        create_df(
            "file_path STRING, raw_line STRING",
            [*lines, (export_path("dbo:item", 2021), "")],
        )
    )
    schemas = dict.fromkeys(entities, StructType.fromDDL("No INT"))
    loader = ExportLoader(lake, archive.restore(lake.root / "_files"), schemas)
    loader.append(Run(Timeslice()))
    expected_df = (
        build_file_inventory(archive)
        .groupBy("entity")
        .agg(F.count("*"), F.sum("record_count"))
    )
    assert to_multiset(
        loader.totals(modified="At").select("entity", "file_count", "loaded_rows")
    ) == to_multiset(expected_df)
    for entity in entities:
        assert to_multiset(
            loader.table(entity).read().select("_filename")
        ) == to_multiset([(export_path(entity, 2022),)] * 3)
