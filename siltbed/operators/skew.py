"""Skew handling: hot key detection, salted joins and skew-aware aggregations.

The choice of hot keys only affects how rows are distributed across tasks. It never changes the results.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltbed.functions.expressions import (
    column_list,
    literal,
    all_not_null,
    quote_identifier,
    quote_identifiers,
)
from siltbed.runtime import (
    truncate_lineage,
    estimate_input_bytes,
    get_shuffle_partitions,
)

HOT_KEY_ROWS = "spark.siltbed.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
# Joins can fan out, so their hot key threshold is divided by this factor.
JOIN_WEIGHT = 20

SMALL_INPUT_BYTES = "spark.siltbed.smallInputBytes"
# Spark's minimum file split size: a smaller input would be read in a single task anyway.
DEFAULT_SMALL_INPUT_BYTES = 4 * 1024 * 1024

# Only the largest keys are split. Each remaining key accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000
# The split budget across all hot keys is a few splits per shuffle partition, up to a fixed cap.
SPLITS_PER_TASK = 4
MAX_SPLITS = 32_768
# Expected sample count for a key at the hot key threshold, enough to estimate its size within about 15%.
SAMPLES_PER_HOT_KEY = 200

# Maximum number of keys to broadcast (tens of megabytes); above this, both sides are shuffled.
MAX_BROADCAST_KEYS = 1_000_000

SALT, SPREAD = "_salt", "_spread"


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot, set by `spark.siltbed.hotKeyRows`."""
    return int(spark.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))


def sample_rate(spark: SparkSession, weight: int = 1) -> float:
    """Return the sampling fraction for hot key detection, counting each row `weight` times."""
    return min(1.0, SAMPLES_PER_HOT_KEY / max(2, hot_key_rows(spark) // weight))


def small_input_bytes(spark: SparkSession) -> int:
    """Return the input size below which planning jobs are skipped, set by `spark.siltbed.smallInputBytes`."""
    return int(spark.conf.get(SMALL_INPUT_BYTES, str(DEFAULT_SMALL_INPUT_BYTES)))


def is_small(rows: DataFrame) -> bool:
    size_bytes = estimate_input_bytes(rows)
    return size_bytes is not None and size_bytes < small_input_bytes(rows.sparkSession)


def with_salt(rows: DataFrame, split_copies: bool = True) -> DataFrame:
    """Add the salt column `_spread`, which unlike a random salt is deterministic across task retries.

    With `split_copies`, duplicate rows get different salts based on their position in the sorted partition.
    """
    hashable_columns = [
        field.name
        for field in rows.schema
        if "map<" not in field.dataType.simpleString()
    ]
    row_hash = f"xxhash64({column_list(hashable_columns)})"
    if not split_copies:
        return rows.selectExpr(
            "*", f"xxhash64(spark_partition_id(), {row_hash}) AS {SPREAD}"
        )
    sorted_df = rows.sortWithinPartitions(F.expr(row_hash))
    return sorted_df.selectExpr(
        "*", f"xxhash64(monotonically_increasing_id()) AS {SPREAD}"
    )


@dataclass(frozen=True)
class HotKeys:
    """Hot values of the key columns, stored as a mapping from key hash to estimated row count.

    Each hot key is divided into splits of about `piece_rows` rows.
    """

    keys: tuple[str, ...]
    sizes: Mapping[int, int]
    piece_rows: float

    @staticmethod
    def find(
        rows: DataFrame,
        keys: Sequence[str],
        largest_key: float = math.inf,
        weight: int = 1,
        sample: DataFrame | None = None,
    ) -> HotKeys:
        """Detect hot keys by sampling. Skip the job if the input is small or the `largest_key` bound is low.

        Pass a `sample` already drawn at `sample_rate` to avoid scanning `rows`.
        """
        threshold = max(2, hot_key_rows(rows.sparkSession) // weight)
        if largest_key < threshold or is_small(rows):
            return HotKeys(tuple(keys), {}, threshold)
        fraction = sample_rate(rows.sparkSession, weight)
        if sample is None:
            sample = rows.select(*quote_identifiers(keys)).sample(fraction, seed=0)
        top_key_counts = (
            sample.groupBy(F.expr(f"xxhash64({column_list(keys)})"))
            .count()
            .filter(f"count >= {threshold * fraction}")
            .orderBy("count", ascending=False)
            .take(MAX_HOT_KEYS)
        )
        sizes = {key: int(count / fraction) for key, count in top_key_counts}
        return HotKeys(
            tuple(keys), sizes, _rows_per_split(rows.sparkSession, sizes, threshold)
        )

    @staticmethod
    def counted(totals_df: DataFrame, keys: Sequence[str], size: str) -> HotKeys:
        """Detect hot keys from `totals_df`, which has one row per key with its row count in the `size` column."""
        threshold = hot_key_rows(totals_df.sparkSession)
        hot_keys_df = totals_df.filter(f"{size} >= {threshold}").orderBy(
            size, ascending=False
        )
        sizes = dict(
            hot_keys_df.selectExpr(f"xxhash64({column_list(keys)})", size).take(
                MAX_HOT_KEYS
            )
        )
        return HotKeys(
            tuple(keys),
            sizes,
            _rows_per_split(totals_df.sparkSession, sizes, threshold),
        )

    @staticmethod
    def none(keys: Sequence[str]) -> HotKeys:
        return HotKeys(tuple(keys), {}, math.inf)

    def __bool__(self) -> bool:
        return bool(self.sizes)

    @property
    def key_hash(self) -> str:
        return f"xxhash64({column_list(self.keys)})"

    @property
    def is_hot(self) -> str:
        return (
            f"{self.key_hash} IN ({', '.join(f'{key}L' for key in self.sizes)})"
            if self
            else "false"
        )

    @property
    def row_count(self) -> int:
        return sum(self.sizes.values())

    @property
    def piece_count(self) -> str:
        """SQL expression for the number of splits of a row's key; 1 unless the key is hot."""
        if not self:
            return "1"
        split_counts = ", ".join(
            f"{key}L, {math.ceil(size / self.piece_rows)}"
            for key, size in self.sizes.items()
        )
        return f"if({self.is_hot}, map({split_counts})[{self.key_hash}], 1)"

    def larger_than(self, other: HotKeys, or_equal: bool = False) -> HotKeys:
        """Return the hot keys with a higher row count than in `other`, including ties if `or_equal`."""
        sizes = {
            key: size
            for key, size in self.sizes.items()
            if size + or_equal > other.sizes.get(key, 0)
        }
        return replace(self, sizes=sizes)

    def scatter(self, rows: DataFrame, salt_column: str = SALT) -> DataFrame:
        """Add a salt column that assigns each row to one of its key's splits."""
        if not self:
            return rows.selectExpr("*", f"0 AS {salt_column}")
        salt_expr = f"CAST(pmod({SPREAD}, {self.piece_count}) AS INT) AS {salt_column}"
        return with_salt(rows).selectExpr(*quote_identifiers(rows.columns), salt_expr)

    def replicate(self, rows: DataFrame, salt_column: str = SALT) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        salt_expr = f"explode(sequence(0, {self.piece_count} - 1))" if self else "0"
        return rows.selectExpr("*", f"{salt_expr} AS {salt_column}")


def _rows_per_split(
    spark: SparkSession, sizes: Mapping[int, int], threshold: int
) -> float:
    max_splits = min(MAX_SPLITS, SPLITS_PER_TASK * get_shuffle_partitions(spark))
    return max(threshold / 2, sum(sizes.values()) / max_splits)


def repartition_unless_skewed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` so that later steps grouping by them, or by a superset, share one shuffle.

    If any key is hot, return `rows` unchanged so that each step partially aggregates before its own shuffle.
    """
    return (
        rows if HotKeys.find(rows, keys) else rows.repartition(*quote_identifiers(keys))
    )


def repartition_if_small(rows: DataFrame, column: str) -> DataFrame:
    """Repartition a small input by `column` so a partitioned write does not run serially in a single task."""
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_partitions, quote_identifier(column))
        if is_small(rows)
        else rows
    )


def repartition_by_day(
    rows: DataFrame, day: str, task_rows: int = 2_000_000
) -> DataFrame:
    """Repartition so each partition holds one value of the non-null date column `day`, splitting large days."""
    daily_counts = sorted(rows.groupBy(quote_identifier(day)).count().collect())
    if not daily_counts:
        return rows
    num_partitions, map_entries = 0, []
    for day_value, count in daily_counts:
        num_splits = math.ceil(count / task_rows)
        map_entries.append(
            f"{literal(day_value)}, struct({num_partitions} AS first, {num_splits} AS pieces)"
        )
        num_partitions += num_splits
    partition_range_expr = (
        f"map({', '.join(map_entries)})[{quote_identifier(day)}] AS _tasks"
    )
    salted_df = with_salt(rows, split_copies=False).selectExpr(
        "*", partition_range_expr
    )
    partition_id = F.expr(f"CAST(_tasks.first + pmod({SPREAD}, _tasks.pieces) AS INT)")
    return salted_df.repartitionById(num_partitions, partition_id).drop(
        "_tasks", SPREAD
    )


def salted_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Perform an inner join, salting the larger side of each hot key and replicating the smaller side."""
    left, right = (df.filter(all_not_null(join_keys)) for df in (left, right))
    hot_left, hot_right = (
        HotKeys.find(df, join_keys, weight=JOIN_WEIGHT) for df in (left, right)
    )
    salt_columns = []
    if keys_to_salt := hot_left.larger_than(hot_right, or_equal=True):
        left, right = keys_to_salt.scatter(left, "_left_piece"), keys_to_salt.replicate(
            right, "_left_piece"
        )
        salt_columns.append("_left_piece")
    if keys_to_salt := hot_right.larger_than(hot_left):
        left, right = keys_to_salt.replicate(
            left, "_right_piece"
        ), keys_to_salt.scatter(right, "_right_piece")
        salt_columns.append("_right_piece")
    if salt_columns:
        # Based on input sizes, Spark might skip the shuffle or use few partitions, but hot keys fan out.
        num_partitions = get_shuffle_partitions(left.sparkSession)
        left, right = (
            df.repartition(
                num_partitions, *quote_identifiers([*join_keys, *salt_columns])
            )
            for df in (left, right)
        )
    return left.join(right, [*join_keys, *salt_columns]).drop(*salt_columns)


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join `rows` to the distinct `keys`, broadcasting a small key set and salting the join otherwise."""
    keys = truncate_lineage(keys)
    if keys.count() <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(keys), keys.columns, "left_semi").select(
            *quote_identifiers(rows.columns)
        )
    hot = HotKeys.find(rows, keys.columns)
    matched_df = hot.scatter(rows).join(
        hot.replicate(keys), [*keys.columns, SALT], "left_semi"
    )
    return matched_df.select(*quote_identifiers(rows.columns))


def broadcast_join_summary(
    rows: DataFrame, summary_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join `rows` to a summary with one row per hot key or split, using null-safe equality.

    MAX_HOT_KEYS and MAX_SPLITS bound the summary's size, so it is broadcast to avoid shuffling `rows`.
    """
    key_aliases = {name: f"_on_{index}" for index, name in enumerate(join_keys)}
    join_condition = " AND ".join(
        f"{quote_identifier(name)} <=> {alias}" for name, alias in key_aliases.items()
    )
    broadcast_df = F.broadcast(summary_df.withColumnsRenamed(key_aliases))
    return rows.join(broadcast_df, F.expr(join_condition), "left").drop(
        *key_aliases.values()
    )


def with_group_aggregate(
    rows: DataFrame, hot: HotKeys, agg_expr: str, name: str
) -> DataFrame:
    """Add `agg_expr OVER (PARTITION BY keys)` as `name` without shuffling a hot key into a single partition."""
    keys = column_list(hot.keys)
    if not hot:
        return rows.selectExpr("*", f"{agg_expr} OVER (PARTITION BY {keys}) AS {name}")
    salted_df = hot.scatter(rows).selectExpr(
        "*", f"{agg_expr} OVER (PARTITION BY {keys}, {SALT}) AS _local"
    )
    hot_agg_df = (
        rows.filter(hot.is_hot)
        .groupBy(*quote_identifiers(hot.keys))
        .agg(F.expr(f"{agg_expr} AS _whole"))
    )
    return broadcast_join_summary(salted_df, hot_agg_df, hot.keys).selectExpr(
        *quote_identifiers(rows.columns), f"if({hot.is_hot}, _whole, _local) AS {name}"
    )


def join_totals(
    rows: DataFrame,
    totals_df: DataFrame,
    keys: Sequence[str],
    size: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to `totals_df`, which has one row per key with its row count in the `size` column.

    Keys with more than 1 / MAX_HOT_KEYS of the total count (at most MAX_HOT_KEYS keys) use a broadcast join.
    Only rows of the remaining keys are shuffled, so no key overloads a task. Both inputs are read more than
    once and should be materialized. `how` must be `inner` or `left`.
    """
    keys = list(keys)
    (total_rows,) = totals_df.agg(F.sum(size)).first()
    hot_totals_df = totals_df.filter(F.col(size) > (total_rows or 0) // MAX_HOT_KEYS)
    non_hot_df = rows.join(F.broadcast(hot_totals_df.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(hot_totals_df), keys).unionByName(
        non_hot_df.join(totals_df, keys, how)
    )
