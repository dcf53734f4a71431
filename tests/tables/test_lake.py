"""Tests for `Lake`, Spark catalog integration and shared scratch storage."""

from pathlib import Path

import pytest

from siltbed import Lake, TableDefinition
from siltbed.runtime import Workspace, truncate_lineage, stored
from tests.support import to_multiset, create_df, create_landing_folder

SCHEMA = "id INT, kind STRING"
ROWS = [(1, "a b"), (2, None)]


@pytest.mark.parametrize("name", ["items", "a.b.c", "../shop.items", "shop.items; --"])
def test_invalid_or_unsafe_table_names_are_rejected(lake, name):
    with pytest.raises(ValueError):
        lake.table(name)


def test_creating_existing_table_is_noop(lake):
    before = lake.create(
        "shop.items", TableDefinition(partitioned_by=("kind",))
    ).snapshot()
    after = (
        lake.reopened()
        .create("shop.items", TableDefinition(partitioned_by=("id",)))
        .snapshot()
    )
    assert (after.version, after.definition) == (before.version, before.definition)


def test_catalog_exposes_latest_version_with_partitions_and_properties(spark, lake):
    definition = TableDefinition(
        partitioned_by=("kind",),
        checks={"small": "id < 10"},
        properties={"team": "crm"},
    )
    table = lake.create("shop.items", definition)
    table.append(create_df(SCHEMA, ROWS))
    assert to_multiset(lake.read(table.name)) == to_multiset(ROWS)
    table.replace_partitions(create_df(SCHEMA, [(3, "a b")]))
    name = lake.catalog_name(table.name)
    assert to_multiset(spark.sql(f"SELECT id, kind FROM {name}")) == to_multiset(
        [(3, "a b"), (2, None)]
    )
    assert {("team", "crm"), ("constraint.small", "id < 10")} <= set(
        to_multiset(spark.sql(f"SHOW TBLPROPERTIES {name}"))
    )


def test_catalog_sync_updates_only_changed_partitions(spark, lake, monkeypatch):
    table = lake.create("shop.items", TableDefinition(partitioned_by=("kind",)))
    table.append(create_df(SCHEMA, [*ROWS, (3, "x:y/ 5%"), (4, "old")]))
    lake.catalog_name(table.name)
    table.replace_partitions(create_df(SCHEMA, [(5, "old")]))
    statements, run_sql = [], spark.sql
    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", lambda sql: statements.append(sql) or run_sql(sql))
        lake.reopened().catalog_name(table.name)
    ddl_statements = [
        sql for sql in statements if sql.startswith(("ALTER", "CREATE TABLE", "DROP"))
    ]
    assert [(sql.split()[3], sql.count("PARTITION (")) for sql in ddl_statements] == [
        ("DROP", 1),
        ("ADD", 1),
    ]
    table.replace_partitions(create_df(SCHEMA, [(6, None), (7, "x:y/ 5%")]))
    assert to_multiset(lake.read(table.name).select("id")) == to_multiset(
        [(1,), (5,), (6,), (7,)]
    )


def test_supports_nested_columns_and_special_characters_in_paths(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "a lake [1] 5% it's"), catalog_prefix="awkward_")
    table = lake.create("shop.items", TableDefinition(partitioned_by=("the kind",)))
    source_df = spark.sql(
        "SELECT 1 AS id, array(named_struct('a b', 2)) AS parts, 'x:y/ 5%' AS `the kind`"
    )
    table.append(source_df)
    table.append(source_df.drop("parts"))
    for df in (table.read(), lake.read(table.name)):
        assert to_multiset(
            df.selectExpr("parts[0].`a b`", "`the kind`")
        ) == to_multiset([(2, "x:y/ 5%"), (None, "x:y/ 5%")])


def test_catalog_table_not_owned_by_lake_is_not_replaced(spark, lake):
    spark.range(1).write.saveAsTable(lake.new_catalog_name("shop.others"))
    lake.create("shop.others").append(create_df(SCHEMA, ROWS))
    with pytest.raises(ValueError, match="does not belong"):
        lake.read("shop.others")


def test_table_supports_external_location(lake, tmp_path):
    lake.create("shop.items", TableDefinition(location=str(tmp_path))).append(
        create_df(SCHEMA, ROWS)
    )
    assert list(tmp_path.rglob("*.parquet"))
    assert to_multiset(lake.reopened().table("shop.items").read()) == to_multiset(ROWS)


def test_reset_drops_tables_and_own_data_files_but_preserves_landing_files(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path), catalog_prefix="reset_")
    create_landing_folder(tmp_path, {"landing/2022/feed.csv": "1\n"})
    lake.create("shop.items").append(create_df(SCHEMA, ROWS))
    name = lake.catalog_name("shop.items")
    assert lake.reset() == ["shop.items"] and lake.reset() == []
    assert not spark.catalog.tableExists(name) and not list(tmp_path.rglob("*.parquet"))
    assert (tmp_path / "landing/2022/feed.csv").read_text() == "1\n"
    lake.create("shop.items").append(spark.range(1))
    assert to_multiset(lake.read("shop.items")) == to_multiset([(0,)])


def test_reset_leaves_files_from_earlier_processes_listed_as_unused(lake):
    lake.create("shop.items").append(create_df(SCHEMA, ROWS))
    reopened_lake = lake.reopened()
    reopened_lake.reset()
    assert not reopened_lake.table("shop.items").exists()
    assert len(reopened_lake.table("shop.items").unused_folders()) == 1


def test_scratch_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with Workspace(spark) as workspace:
        files = [
            Path(file.removeprefix("file://"))
            for file in workspace.keep(spark.range(3)).inputFiles()
        ]
        assert files and all(
            file.is_relative_to(checkpoint_dir) and file.exists() for file in files
        )
    assert not any(file.exists() for file in files)
    (file,) = stored(spark.range(0, 3, 1, 1)).inputFiles()
    assert Path(file.removeprefix("file://")).is_relative_to(checkpoint_dir)
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert truncate_lineage(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
