"""Tests for the merge operator."""

from datetime import datetime

import pytest

from siltbed.errors import AmbiguousMergeError
from siltbed.operators import merge
from tests.support import CHANGE_LOG, to_multiset, create_df

SCHEMA = "id INT, name STRING, size INT"


def run_merge(target_rows, source_rows, clauses, source_columns=SCHEMA):
    return to_multiset(
        merge.merge(
            create_df(SCHEMA, target_rows),
            create_df(source_columns, source_rows),
            ["id"],
            clauses,
        )
    )


def test_upsert_updates_all_columns_and_never_matches_null_keys(spark):
    target_rows = [(1, "a", 1), (2, "b", 2), (None, "c", 3)]
    source_rows = [(1, None, 9), (3, "d", 4), (None, "e", 5)]
    assert set(run_merge(target_rows, source_rows, merge.upsert())) == {
        (1, None, 9, "updated"),
        (2, "b", 2, "kept"),
        (None, "c", 3, "kept"),
        (3, "d", 4, "inserted"),
        (None, "e", 5, "inserted"),
    }


def test_applies_first_matching_clause_and_treats_null_condition_as_false(spark):
    clauses = [
        merge.delete("source.size = 0"),
        merge.update({"size": "target.size + source.size"}, when="source.size >= 0"),
        merge.insert_all("source.size > 0"),
    ]
    target_rows = [(1, "a", 1), (2, "b", 2), (3, "c", 3)]
    source_rows = [
        (1, "x", 0),
        (2, "x", 5),
        (3, "x", None),
        (4, "x", 0),
        (5, "x", None),
    ]
    assert run_merge(target_rows, source_rows, clauses) == to_multiset(
        [(1, "a", 1, "deleted"), (2, "b", 7, "updated"), (3, "c", 3, "kept")]
    )


def test_resolves_columns_by_name_and_preserves_target_only_columns(spark):
    result = run_merge(
        [(1, "a", 1)],
        [(5, 1), (6, 2)],
        merge.upsert(),
        source_columns="SIZE INT, ID INT",
    )
    assert result == to_multiset([(1, "a", 5, "updated"), (2, None, 6, "inserted")])


def test_snapshot_sync_uses_null_safe_equality(spark):
    target_rows = [(1, None, 1), (2, None, 2), (3, "c", 3)]
    source_rows = [(1, None, 1), (2, "", 2)]
    result = run_merge(
        target_rows, source_rows, merge.snapshot_sync_clauses(["name", "size"])
    )
    assert result == to_multiset(
        [(1, None, 1, "kept"), (2, "", 2, "updated"), (3, "c", 3, "deleted")]
    )


def test_ignored_source_rows_leave_target_unchanged(spark):
    clauses = [merge.ignore("source.size < 0"), *merge.snapshot_sync_clauses(["size"])]
    assert run_merge(
        [(1, "a", 1)], [(1, "x", -1), (2, "x", -1)], clauses
    ) == to_multiset([(1, "a", 1, "kept")])


def test_cdc_applies_only_newer_updates_but_all_deletes(spark):
    older_ts, target_ts, newer_ts = (datetime(2022, 1, day) for day in (1, 2, 3))
    target_df = create_df(
        "id INT, at TIMESTAMP_NTZ", [(key, target_ts) for key in (1, 2, 3)]
    )
    changes = [
        (1, newer_ts, "U"),
        (2, target_ts, "U"),
        (3, older_ts, "D"),
        (4, older_ts, "U"),
        (5, newer_ts, "D"),
    ]
    source_df = create_df("id INT, at TIMESTAMP_NTZ, flag STRING", changes)
    result_df = merge.merge(
        target_df, source_df, ["id"], merge.cdc_clauses(CHANGE_LOG)
    ).select("id", merge.ACTION)
    assert dict(result_df.collect()) == {
        1: "updated",
        2: "kept",
        3: "deleted",
        4: "inserted",
    }


def test_duplicate_source_keys_are_ambiguous_only_when_matched_in_target(spark):
    target_df = create_df("id INT", [(1,), (2,), (None,)])
    source_df = create_df("id INT", [(1,), (1,), (2,), (3,), (3,), (None,), (None,)])
    assert to_multiset(
        merge.find_ambiguous_keys(target_df, source_df, ["id"])
    ) == to_multiset([(1, 2)])
    merge.require_unambiguous(
        target_df, source_df.filter("id IS DISTINCT FROM 1"), ["id"]
    )
    with pytest.raises(AmbiguousMergeError):
        merge.require_unambiguous(target_df, source_df, ["id"])
