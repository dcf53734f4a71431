"""Tests for tables loaded from full snapshots, compared with a pure-Python reference implementation."""

from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.types import StructType

from siltbed import Run, TableDefinition, Target, Timeslice
from siltbed.errors import AmbiguousMergeError
from siltbed.operators.change_feed import build_change_feed
from siltbed.plans.summaries import StoredChangeFeed, SummaryTable
from tests.support import OPEN_END_TIMESTAMP, to_multiset, create_df, unreadable

SCHEMA = "id INT, size INT"
VALIDITY_COLUMNS = "from_date TIMESTAMP_NTZ, to_date TIMESTAMP_NTZ, current BOOLEAN, deleted_date TIMESTAMP_NTZ"
ABSENT, INVALID = "absent", -1
# One key for every possible sequence of states across four snapshots.
KEY_HISTORIES = list(product([ABSENT, INVALID, None, 1, 2], repeat=4))


def snapshot(day, key_histories=KEY_HISTORIES):
    return create_df(
        SCHEMA,
        [
            (key, history[day - 1])
            for key, history in enumerate(key_histories)
            if history[day - 1] != ABSENT
        ],
    )


def reference_scd2_versions(key_histories=KEY_HISTORIES):
    for key, history in enumerate(key_histories):
        state, valid_from = ABSENT, None
        for day, value in enumerate(history, start=1):
            if value not in (INVALID, state):
                snapshot_time = datetime(2022, 1, day)
                if state != ABSENT:
                    yield key, state, valid_from, snapshot_time, False, (
                        snapshot_time if value == ABSENT else None
                    )
                state, valid_from = value, snapshot_time
        if state != ABSENT:
            yield key, state, valid_from, OPEN_END_TIMESTAMP, True, None


def create_scd2_target(**layout):
    schema = StructType.fromDDL(f"{SCHEMA}, {VALIDITY_COLUMNS}")
    checks = {"sized": "size > 0"}
    return Target(
        "dw.items",
        TableDefinition(schema, checks=checks, **layout),
        "scd2",
        keys=("id",),
    )


@pytest.mark.parametrize(
    ("order", "layout"),
    [
        ((1, 2, 2, 3, 4), {"partitioned_by": ("current",)}),
        ((1, 3, 4, 2), {"partitioned_by": ("current",)}),
        ((1, 3, 4, 2), {"month_of": "to_date"}),
        ((4, 3, 2, 1), {}),
        ((2, 4, 1, 3), {}),
    ],
    ids=str,
)
def test_scd2_versions_are_independent_of_snapshot_order(lake, order, layout):
    for day in order:
        create_scd2_target(**layout).load(
            lake, snapshot(day), Run(Timeslice(2022, 1, day))
        )
    assert to_multiset(lake.table("dw.items").read()) == to_multiset(
        reference_scd2_versions()
    )


@pytest.mark.parametrize(
    "days",
    [(1, 2, 3, 4, 2), (1, 2, 3, 4, 4), (1, 2, 3, 4, 1), (1, 3, 4, 3, 2)],
    ids=str,
)
def test_corrected_snapshot_replaces_original(lake, days):
    deliveries = list(product([ABSENT, INVALID, 1, 2], repeat=len(days)))
    target = create_scd2_target(month_of="to_date")
    for load_number, day in enumerate(days, start=1):
        counts = target.load(
            lake, snapshot(load_number, deliveries), Run(Timeslice(2022, 1, day))
        ).counts()
        assert counts.metrics == (
            {"correction_applied": 1} if day in days[: load_number - 1] else {}
        )
    key_histories = [
        [value for _, value in sorted(dict(zip(days, delivered)).items())]
        for delivered in deliveries
    ]
    assert to_multiset(lake.table("dw.items").read()) == to_multiset(
        reference_scd2_versions(key_histories)
    )


def test_late_snapshot_prunes_versions_closed_in_earlier_months(lake):
    target = create_scd2_target(month_of="to_date")
    for month in (1, 2, 4):
        target.load(
            lake, create_df(SCHEMA, [(1, month)]), Run(Timeslice(2022, month, 1))
        )
    with unreadable(
        lake.table("dw.items").snapshot().where_partition("_until", [20220228]).read()
    ):
        target.load(lake, create_df(SCHEMA, [(1, 3)]), Run(Timeslice(2022, 3, 1)))
    assert dict(
        lake.read("dw.items").selectExpr("size", "month(to_date)").collect()
    ) == {1: 2, 2: 3, 3: 4, 4: 12}


def test_loads_write_change_feed_once_to_separate_table(lake):
    definition = TableDefinition(
        bucket_by=("id",), properties={"enableChangeDataFeed": "true"}
    )
    target = Target("raw.items", definition, "merge", keys=("id",))
    repeated_run = Run()
    target.load(lake, create_df(SCHEMA, [(1, 1), (2, 2)]))
    lake.table("raw.items").compact()
    for _ in range(2):
        target.load(lake, create_df(SCHEMA, [(1, 5), (2, 2)]), repeated_run)
    target.load(lake, create_df(SCHEMA, [(1, 5)]), Run(save_mode="overwrite"))
    changes = StoredChangeFeed.of_table(lake, "raw.items").since(2)
    assert to_multiset(changes) == to_multiset(
        [
            (2, "update_preimage", 1, 1),
            (2, "update_postimage", 1, 5),
            (3, "delete", 2, 2),
        ]
    )
    assert all("/items_changes/" in file for file in changes.inputFiles())


def test_scd2_snapshot_requires_single_day_and_unique_keys(lake):
    with pytest.raises(ValueError, match="single day"):
        create_scd2_target().load(
            lake, create_df(SCHEMA, [(1, 1)]), Run(Timeslice(2022, 1))
        )
    with pytest.raises(AmbiguousMergeError):
        create_scd2_target().load(
            lake, create_df(SCHEMA, [(1, 1), (1, 2)]), Run(Timeslice(2022, 1, 1))
        )


def test_merge_compare_deletes_absent_keys_unless_quarantined_or_source_is_empty(lake):
    target = Target(
        "raw.items",
        TableDefinition(checks={"sized": "size > 0"}),
        "merge_compare",
        keys=("id",),
    )
    target.load(lake, create_df(SCHEMA, [(1, 1), (2, 2), (3, 3), (4, 4)]))
    counts = target.load(
        lake, create_df(SCHEMA, [(1, 1), (2, 5), (3, INVALID), (5, 5), (6, INVALID)])
    ).counts()
    assert (counts.quarantined, counts.metrics) == (
        2,
        {"inserted": 1, "updated": 1, "deleted": 1},
    )
    target.load(lake, create_df(SCHEMA, []))
    assert to_multiset(lake.table("raw.items").read()) == to_multiset(
        [(1, 1), (2, 5), (3, 3), (5, 5)]
    )


def test_summary_table_applies_each_version_once(lake):
    versions = create_df(
        f"_commit_version BIGINT, {SCHEMA}",
        [(1, 1, 5), (1, 2, 5), (2, 1, 6), (3, 1, 6), (3, 2, 6)],
    )
    feed = StoredChangeFeed.open(lake, "raw.feed")
    feed.table.append(build_change_feed(versions, ["id"], 3))
    summary = SummaryTable(lake, "dw.sizes", feed, ["size"], "items", {"ids": "id"})
    assert {
        version: to_multiset(state) for version, state in summary.catch_up(2).items()
    } == {
        1: to_multiset([(5, 2, 3)]),
        2: to_multiset([(6, 1, 1)]),
    }
    assert list(summary.catch_up(3)) == [3] and not summary.catch_up(3)
    assert to_multiset(lake.table("dw.sizes").read()) == to_multiset([(6, 2, 3)])
    assert to_multiset(feed.since(3)) == to_multiset([(3, "insert", 2, 6)])
