"""Tests for table writes: results, validation errors and read isolation."""

from datetime import date
from pathlib import Path

import pytest

from siltbed import TableDefinition
from siltbed.errors import (
    AmbiguousMergeError,
    AppendOnlyViolationError,
    ConcurrentWriteError,
    ConstraintViolationError,
    SchemaMismatchError,
)
from siltbed.operators import merge
from siltbed.tables import Mark, Replace
from siltbed.tables import snapshot as snapshot_module
from siltbed.tables import table as table_module
from tests.support import to_multiset, create_df

SCHEMA = "id INT, kind STRING"
ROWS = [(1, "a"), (2, "b"), (3, None)]


def create_populated_table(lake, **declared):
    table = lake.create("shop.items", TableDefinition.from_dict(declared))
    table.append(create_df(SCHEMA, ROWS))
    return table


def list_data_files(table):
    return set(Path(table.folder.path.removeprefix("file:")).rglob("*.parquet"))


def test_staged_write_is_invisible_until_published(lake):
    table = create_populated_table(lake)
    staged = table.stage(create_df(SCHEMA, [(4, "d")]))
    assert to_multiset(lake.reopened().table(table.name).read()) == to_multiset(ROWS)
    staged.publish()
    assert to_multiset(lake.reopened().table(table.name).read()) == to_multiset(
        [*ROWS, (4, "d")]
    )


def test_writes_with_same_mark_are_idempotent(lake):
    table = create_populated_table(lake)
    df = create_df(SCHEMA, [(4, "d")])
    for staged in [table.stage(df, mark=Mark("run")) for _ in range(2)]:
        staged.publish()
    lake.reopened().table(table.name).append(df, mark=Mark("run"))
    assert to_multiset(table.read()) == to_multiset([*ROWS, (4, "d")])


def test_append_resolves_by_name_and_requires_merge_schema_for_new_columns(lake):
    table = create_populated_table(lake)
    extra_column_df = create_df("since DATE, ID INT", [(date(2022, 1, 1), 4)])
    with pytest.raises(SchemaMismatchError, match="since"):
        table.append(extra_column_df)
    table.append(extra_column_df, merge_schema=True)
    assert table.read().columns == ["id", "kind", "since"]
    assert to_multiset(table.read()) == to_multiset(
        [*((*row, None) for row in ROWS), (4, None, date(2022, 1, 1))]
    )


def test_append_and_merge_reject_column_type_changes(lake):
    table = create_populated_table(lake)
    bigint_df = create_df("id BIGINT", [(4,)])
    with pytest.raises(SchemaMismatchError, match="id"):
        table.append(bigint_df, merge_schema=True)
    with pytest.raises(SchemaMismatchError, match="id"):
        table.merge(bigint_df, ["id"], merge.upsert())


def test_overwrite_can_read_from_target_table(lake):
    table = create_populated_table(lake)
    original_df = table.read()
    table.overwrite(
        original_df.selectExpr("CAST(id AS STRING) AS id"), with_schema=True
    )
    assert to_multiset(table.read()) == to_multiset([("1",), ("2",), ("3",)])
    assert to_multiset(original_df) == to_multiset(ROWS)


def test_failed_overwrite_preserves_table_and_leaves_no_orphan_files(spark, lake):
    table = create_populated_table(lake)
    files_before = list_data_files(table)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(
            spark.range(0, 100, 1, 1).selectExpr("1 / (99 - id) AS share"),
            with_schema=True,
        )
    assert (
        to_multiset(table.read()) == to_multiset(ROWS)
        and list_data_files(table) == files_before
    )


def test_replace_partitions_preserves_files_in_other_partitions(lake):
    table = create_populated_table(lake, partitioned_by=["kind"])
    untouched_files = {file for file in table.read().inputFiles() if "kind=b" in file}
    table.replace_partitions(
        create_df(SCHEMA, [(7, "a"), (8, None), (9, "x/y=[z] 100%")])
    )
    assert to_multiset(table.read()) == to_multiset(
        [(7, "a"), (2, "b"), (8, None), (9, "x/y=[z] 100%")]
    )
    assert untouched_files and untouched_files < set(table.read().inputFiles())


def test_constraint_violation_rejects_entire_write_and_reports_constraint_name(lake):
    table = create_populated_table(
        lake, columns=["id INT NOT NULL", "kind STRING"], checks={"small": "id < 10"}
    )
    with pytest.raises(ConstraintViolationError, match="id_not_null"):
        table.append(create_df(SCHEMA, [(4, "d"), (None, "e")]))
    with pytest.raises(ConstraintViolationError, match="small"):
        table.merge(create_df(SCHEMA, [(1, "a")]), ["id"], [merge.update({"id": "10"})])
    assert to_multiset(table.read()) == to_multiset(ROWS)


def test_varchar_column_enforces_max_length(lake):
    table = create_populated_table(lake, columns=["id INT", "kind VARCHAR(2)"])
    with pytest.raises(ConstraintViolationError, match="kind_length"):
        lake.reopened().table(table.name).append(create_df(SCHEMA, [(4, "long")]))


def test_adding_check_constraint_validates_existing_rows(lake):
    table = create_populated_table(lake)
    with pytest.raises(ConstraintViolationError, match="small"):
        table.alter(checks={"small": "id < 3"})
    table.alter(checks={"small": "id < 4"})
    with pytest.raises(ConstraintViolationError, match="small"):
        lake.reopened().table(table.name).append(create_df(SCHEMA, [(4, "d")]))


@pytest.mark.parametrize("name", ["appendOnly", "format.appendOnly"])
def test_append_only_table_rejects_non_append_writes_before_changing_files(lake, name):
    table = lake.reopened().table(
        create_populated_table(lake, properties={name: True}).name
    )
    files_before = list_data_files(table)
    source_df = create_df(SCHEMA, [(1, "x"), (4, "d")])
    for write in (
        lambda: table.overwrite(source_df),
        lambda: table.replace_partitions(source_df),
        lambda: table.merge(source_df, ["id"], merge.upsert()),
        lambda: table.delete("false"),
    ):
        with pytest.raises(AppendOnlyViolationError):
            write()
    assert list_data_files(table) == files_before
    table.merge(source_df, ["id"], [merge.insert_all()])
    assert to_multiset(table.read()) == to_multiset([*ROWS, (4, "d")])


def test_merge_reports_metrics_and_rewrites_only_affected_buckets(spark, lake):
    table = lake.create("shop.items", TableDefinition(bucket_by=("id",), buckets=8))
    table.append(spark.range(200).selectExpr("CAST(id AS INT) AS id", "'old' AS kind"))
    files_before = set(table.read().inputFiles())
    clauses = [merge.delete("source.kind IS NULL"), *merge.upsert()]
    result = table.merge(
        create_df(SCHEMA, [(1, "new"), (2, None), (500, "new")]), ["id"], clauses
    )
    assert result.metrics == {"inserted": 1, "updated": 1, "deleted": 1}
    assert len(files_before & set(table.read().inputFiles())) >= 5
    assert to_multiset(table.read()) == to_multiset(
        [(0, "old"), (1, "new"), *((key, "old") for key in range(3, 200)), (500, "new")]
    )


def test_ambiguous_merge_leaves_table_unchanged(lake):
    table = create_populated_table(lake)
    with pytest.raises(AmbiguousMergeError):
        table.merge(create_df(SCHEMA, [(1, "x"), (1, "y")]), ["id"], merge.upsert())
    assert to_multiset(table.read()) == to_multiset(ROWS)


def test_delete_keeps_rows_where_predicate_is_null(lake):
    table = create_populated_table(lake)
    table.delete("kind <> 'a'")
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (3, None)])


def test_merge_on_stale_snapshot_raises_concurrent_write_error(lake):
    table = create_populated_table(lake)
    staged = table.stage_merge(create_df(SCHEMA, [(4, "x")]), ["id"], merge.upsert())
    lake.reopened().table(table.name).append(create_df(SCHEMA, [(4, "d")]))
    with pytest.raises(ConcurrentWriteError):
        staged.publish()
    assert to_multiset(table.read()) == to_multiset([*ROWS, (4, "d")])


@pytest.mark.parametrize(
    "layout", [{}, {"partitioned_by": ["kind"]}, {"zorder_by": ["id", "kind"]}], ids=str
)
def test_compaction_preserves_all_rows_even_if_interrupted(lake, layout):
    table = create_populated_table(lake, **layout)
    table.append(create_df(SCHEMA, ROWS))
    table.stage_compaction()
    assert to_multiset(table.read()) == to_multiset(ROWS * 2)
    table.compact()
    assert to_multiset(table.read()) == to_multiset(ROWS * 2)
    assert len(table.read().inputFiles()) == len(table.snapshot().partitions)
    assert len(table.unused_folders()) == 3
    assert not table.compact().folders


def test_append_triggers_auto_compaction(lake, monkeypatch):
    monkeypatch.setattr(table_module, "AUTO_COMPACT_VERSIONS", 3)
    table = create_populated_table(
        lake, properties={"autoCompact": True, "appendOnly": True}
    )
    table.append(create_df(SCHEMA, ROWS))
    assert len(table.read().inputFiles()) == 1 and to_multiset(
        table.read()
    ) == to_multiset(ROWS * 2)


def test_compaction_handles_special_characters_in_partition_values(lake):
    table = create_populated_table(lake, partitioned_by=["kind"])
    rows = [(4, "x/y=[z] 100%+"), (5, "_batch=1")]
    for _ in range(2):
        table.append(create_df(SCHEMA, rows))
    table.compact()
    assert (
        to_multiset(table.read()) == to_multiset(ROWS + rows * 2)
        and len(table.read().inputFiles()) == 5
    )


def test_latest_write_per_key_supersedes_earlier_rows_for_all_readers(lake):
    table = create_populated_table(lake, supersede_by=["id"])
    files_before = set(table.read().inputFiles())
    for rows in ([(1, "x"), (2, "x")], [(2, "y"), (2, "z"), (4, "z")]):
        table.stage(create_df(SCHEMA, rows), Replace.WRITTEN_KEYS).publish()
    expected = [(1, "x"), (2, "y"), (2, "z"), (3, None), (4, "z")]
    assert files_before < set(table.read().inputFiles())
    assert (
        to_multiset(lake.reopened().table(table.name).read())
        == to_multiset(lake.read(table.name))
        == to_multiset(expected)
    )
    with pytest.raises(ValueError, match="whole keys"):
        table.append(create_df(SCHEMA, ROWS))

    table.delete("id = 1")
    table.stage(create_df(SCHEMA, [(4, "z")]), Replace.WRITTEN_KEYS).publish()
    table.compact()
    assert not table.snapshot().superseding
    assert (
        to_multiset(table.read())
        == to_multiset(lake.read(table.name))
        == to_multiset(expected[1:])
    )


def test_superseding_writes_are_compacted_only_when_larger_than_base_data(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(table_module, "WEIGHED_WRITES", 1)
    table = lake.create(
        "shop.items",
        TableDefinition(supersede_by=("id",), properties={"autoCompact": "true"}),
    )
    for row_count, expected_pending in ((5000, 0), (10, 1), (10, 2), (6000, 0)):
        table.stage(spark.range(0, row_count, 1, 1), Replace.WRITTEN_KEYS).publish()
        assert len(table.snapshot().superseding) == expected_pending
    assert table.read().count() == 6000


def test_snapshot_retains_only_most_recent_marks(lake, monkeypatch):
    monkeypatch.setattr(snapshot_module, "MAX_MARKS", 3)
    snapshot = lake.create("shop.items").snapshot()
    for mark in (
        Mark("stream", 0),
        Mark("old"),
        Mark("stream", 1),
        Mark("new", parts=("a", "b")),
    ):
        snapshot = snapshot.with_mark(mark)
    assert snapshot.marks == {"stream": 1, "new@a": 0, "new@b": 0}


@pytest.mark.parametrize("layout", [{}, {"bucket_by": ["id"]}], ids=str)
def test_merge_distributes_null_and_duplicate_new_keys_across_tasks(
    spark, lake, splitting, layout
):
    table = create_populated_table(lake, **layout)
    skewed_df = spark.range(0, 400, 1, 4).selectExpr(
        "if(id % 2 = 0, NULL, 7) AS id", "'new' AS kind"
    )
    result = table.merge(
        skewed_df.union(create_df(SCHEMA, [(1, "x")])), ["id"], merge.upsert()
    )
    assert result.metrics == {"inserted": 400, "updated": 1, "deleted": 0}
    rows_per_file = to_multiset(
        table.snapshot().read("_metadata.file_path").filter("kind = 'new'")
    )
    assert rows_per_file.total() == 400 and max(rows_per_file.values()) == 50
