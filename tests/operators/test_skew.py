"""Tests that skew handling distributes hot keys across partitions without changing results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from siltbed.operators import key_filter, skew
from siltbed.operators.key_filter import KeyFilter
from siltbed.operators.skew import HotKeys
from siltbed.operators.versions import build_date_versions
from tests.support import (
    CHANGE_LOG,
    to_multiset,
    create_df,
    explain_plan,
    session_setting,
)

ROW_COUNT = 240_000


@pytest.fixture
def fixed_tasks(spark):
    """Disable partition coalescing and automatic broadcast joins to simulate large inputs."""
    with (
        session_setting(spark, "spark.sql.adaptive.enabled", "false"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(spark, "spark.sql.shuffle.partitions", "32"),
        session_setting(spark, skew.SMALL_INPUT_BYTES, "0"),
    ):
        yield


def largest_task_share(df):
    partition_sizes = [
        size
        for _, size in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("tasks", [None, 16])
def test_versioning_distributes_hot_key_across_partitions(spark, fixed_tasks, tasks):
    changes_df = spark.range(ROW_COUNT).selectExpr(
        "if(id % 2 = 0, 0, id) AS id",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2022-01-01') AS at",
        "'U' AS flag",
        "id AS arrival",
    )
    versions_df = build_date_versions(changes_df, CHANGE_LOG, tasks=tasks)
    correctly_ranked_df = versions_df.filter(
        f"version = if(id = 0, ({ROW_COUNT} - arrival) / 2, 1)"
    )
    assert correctly_ranked_df.count() == ROW_COUNT
    assert largest_task_share(correctly_ranked_df) < 0.2


def test_salted_join_distributes_hot_key_across_partitions(spark, fixed_tasks):
    skewed_df = spark.range(ROW_COUNT).selectExpr(
        "if(id % 2 = 0, 0, id) AS id", "id AS number"
    )
    unique_df = spark.range(ROW_COUNT)
    for left_df, right_df in ((skewed_df, unique_df), (unique_df, skewed_df)):
        assert largest_task_share(skew.salted_join(left_df, right_df, ["id"])) < 0.2


def test_salted_join_distributes_duplicates_from_one_partition_with_few_matches(
    spark, splitting
):
    duplicates_df = spark.range(0, 4000, 1, 1).selectExpr("0 AS key")
    matches_df = spark.range(5).selectExpr("0 AS key", "id")
    with session_setting(spark, "spark.sql.shuffle.partitions", "32"):
        assert (
            largest_task_share(skew.salted_join(duplicates_df, matches_df, ["key"]))
            < 0.2
        )


def test_salting_is_independent_of_row_order_within_partition(spark):
    rows = [(i % 7,) for i in range(50)]
    forward_df, reversed_df = (
        skew.with_salt(create_df("id INT", ordered_rows).coalesce(1))
        for ordered_rows in (rows, rows[::-1])
    )
    assert to_multiset(forward_df) == to_multiset(reversed_df) and len(
        to_multiset(forward_df)
    ) == len(rows)


def test_repartition_by_day_isolates_days_and_splits_large_day(spark):
    df = spark.range(1000).selectExpr(
        "id", "date_add(DATE '2022-01-01', if(id < 900, 0, int(id % 4))) AS day"
    )
    partition_counts = (
        skew.repartition_by_day(df, "day", task_rows=300)
        .groupBy(F.spark_partition_id(), "day")
        .count()
        .collect()
    )
    assert sorted(partition_id for partition_id, _, _ in partition_counts) == list(
        range(7)
    )
    assert (
        sum(size for *_, size in partition_counts) == 1000
        and max(size for *_, size in partition_counts) <= 300
    )


def test_salted_join_matches_unsalted_join(spark, splitting):
    left_rows = [
        (key, i % 7)
        for key, row_count in {1: 60, 2: 3, 3: 40, 4: 1, None: 30}.items()
        for i in range(row_count)
    ]
    right_rows = [
        (key, i)
        for key, row_count in {1: 2, 2: 50, 3: 40, 5: 1, None: 30}.items()
        for i in range(row_count)
    ]
    joined_df = skew.salted_join(
        create_df("id INT, a INT", left_rows),
        create_df("id INT, b INT", right_rows),
        ["id"],
    )
    assert to_multiset(joined_df) == to_multiset(
        (key, a, b)
        for key, a in left_rows
        for right_key, b in right_rows
        if key and key == right_key
    )


def test_group_aggregate_covers_all_rows_of_hot_and_null_keys(spark, splitting):
    group_sizes = {1: 70, 2: 3, None: 40}
    df = create_df(
        "id INT, n INT",
        [(key, i) for key, size in group_sizes.items() for i in range(size)],
    )
    hot_keys = HotKeys.find(df, ["id"])
    assert sorted(hot_keys.sizes.values()) == [40, 70]
    counts_df = skew.with_group_aggregate(df, hot_keys, "count(*)", "size").select(
        "id", "size"
    )
    assert to_multiset(counts_df) == Counter(
        {(key, size): size for key, size in group_sizes.items()}
    )


def test_key_filter_has_no_false_negatives_and_respects_size_limit(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "WORDS", 64)
    df = spark.range(5000).selectExpr("nullif(id, 0) AS id")
    key_predicate = "id IS NULL OR id % 10 = 0"
    id_filter = KeyFilter.of(df.filter(key_predicate), ["id"])
    passed_rows = to_multiset(id_filter.passing(df))
    rejected_rows = to_multiset(id_filter.stopped(df))
    assert passed_rows + rejected_rows == to_multiset(df) and passed_rows > to_multiset(
        df.filter(key_predicate)
    )
    assert passed_rows.total() < 1500 and id_filter.words.count() <= 64


@pytest.mark.parametrize(("limit", "broadcast"), [(2, True), (1, False)])
def test_semi_join_broadcasts_keys_only_within_limit(
    spark, fixed_tasks, splitting, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", limit)
    rows = [(i, key) for key, size in {1: 70, 2: 3, 3: 30}.items() for i in range(size)]
    matched_df = skew.semi_join_keys(
        create_df("n INT, id INT", rows), create_df("id INT", [(1,), (2,)])
    )
    assert ("BroadcastHashJoin" in explain_plan(matched_df)) == broadcast
    assert to_multiset(matched_df) == to_multiset(row for row in rows if row[1] != 3)


@pytest.mark.parametrize("most_keys", [1, 4, 10_000])
def test_join_totals_is_independent_of_broadcast_key_count(
    spark, monkeypatch, most_keys
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", most_keys)
    df = spark.range(90).selectExpr("id", "if(id < 30, 0, id div 3) AS key")
    totals_df = df.groupBy("key").count().filter("key < 20")
    for how in ("inner", "left"):
        assert to_multiset(
            skew.join_totals(df, totals_df, ["key"], "count", how)
        ) == to_multiset(df.join(totals_df, "key", how))
