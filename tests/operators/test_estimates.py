"""Tests for quantiles, Z-ordering and sketches on inputs large enough to trigger sampling."""

from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from siltbed.operators.quantiles import range_bounds, with_range_number
from siltbed.operators.sketches import (
    estimate_distinct_keys_per_load,
    find_frequent_keys,
)
from siltbed.operators.zorder import repartition_by_zorder
from tests.support import create_df


@pytest.mark.parametrize("cuts", [[], ["b"], ["a", "b", "b", "it's", "\U0001f600"]])
def test_range_number_counts_bounds_at_or_below_value(spark, cuts):
    values = ["", "a", "b", "c", "it's", "\uffee", "\U0001f600"]
    result_df = with_range_number(
        create_df("text STRING", [(None,), *zip(values)]), "text", cuts, "number"
    )
    assert dict(result_df.collect()) == {
        None: 0,
        **{value: bisect_right(cuts, value) for value in values},
    }


def test_sampled_bounds_are_within_one_percent_and_null_for_all_null_column(spark):
    df = spark.range(1_000_000).selectExpr("id", "CAST(NULL AS STRING) AS nothing")
    bounds = sorted(range_bounds(df, ["id", "nothing"], 4).collect())
    assert [row.id_bound for row in bounds] == pytest.approx(
        [250_000, 500_000, 750_000], abs=10_000
    )
    assert {row.nothing_bound for row in bounds} == {None}


def test_zorder_clusters_both_columns_and_splits_duplicate_rows(spark):
    df = spark.range(0, 90_000, 1, 1).selectExpr(
        "if(id % 3 = 0, 0, pmod(hash(id), 1000)) AS x",
        "if(id % 3 = 0, 0, pmod(xxhash64(id), 1000)) AS y",
    )
    agg_exprs = [
        F.count("*").alias("size"),
        *((F.max(name) - F.min(name)).alias(name) for name in "xy"),
    ]
    stats_df = (
        repartition_by_zorder(df, ["x", "y"], 24, 90_000)
        .groupBy(F.spark_partition_id())
        .agg(*agg_exprs)
    )
    max_rows, total_rows, x_span, y_span = stats_df.selectExpr(
        "max(size)", "sum(size)", "avg(x)", "avg(y)"
    ).first()
    assert total_rows == 90_000 and max_rows < 2 * total_rows / 24
    assert x_span < 400 and y_span < 400


def test_estimates_per_load_and_cumulative_distinct_keys(spark):
    df = spark.range(400_000).selectExpr(
        "id DIV 200000 AS load", "id % 100000 + 50000 * load AS key"
    )
    first_load, second_load = sorted(
        estimate_distinct_keys_per_load(df, "key", "load").collect()
    )
    assert (first_load.row_count, second_load.row_count) == (200_000, 200_000)
    assert (second_load.ids_in_load, second_load.ids_to_date) == pytest.approx(
        (100_000, 150_000), rel=0.03
    )


def test_finds_frequent_keys_when_cardinality_far_exceeds_sketch_size(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 WHEN id % 4 = 3 THEN -3 ELSE id END AS key"
    df = spark.range(500_000).selectExpr(key_expr)
    exact_counts = dict(df.groupBy("key").count().filter("count >= 5000").collect())
    estimated_counts = {
        row.key: row.estimated_rows
        for row in find_frequent_keys(df, "key", share=0.01).collect()
    }
    assert set(exact_counts) == {-1, -3} and estimated_counts == pytest.approx(
        exact_counts, abs=625
    )
