"""Mix sources to target weights with proportionate-fair (Pfair) scheduling, using only Spark SQL.

The mix is a sequence of slots, each filled by one block of documents from a single source. `pfair` assigns blocks to
slots, and each document's rank within its source determines its block. Both steps avoid shuffling full rows by using
fingerprints: pairs of hashes that identify a row and all its duplicates.

The number of low-weight sources is unbounded, so they are scheduled in pools. A pool groups sources whose weights are
within a factor of two, and assigns its slots to their blocks in earliest-deadline-first order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltbed.functions.expressions import quote_identifier
from siltbed.llm.frames import pack_row, unpack_row
from siltbed.llm.pfair import pfair_order
from siltbed.operators.dedupe import first_per_key
from siltbed.operators.skew import SALT, HotKeys
from siltbed.runtime import get_shuffle_partitions, stored

# MIN_WEIGHT bounds the number of sources considered per slot. A task holds 1 / (smallest weight) slots, so pools
# below MIN_POOL_WEIGHT are scheduled only if the mix is long enough to allocate them at least one block.
MIN_WEIGHT, MIN_POOL_WEIGHT = 1e-4, 1e-6
# Minimum bucket count and maximum rows per bucket when ranking the documents of a source.
MIN_BUCKETS, BUCKET_ROWS = 256, 50_000

# Weights are scaled to integers whose sum has this many digits, which keeps equal and decimal weights exact.
_DIGITS = 14
_SHUFFLE_ORDER_COLUMNS = ["draw", "content"]
_PLACEMENT_COLUMNS = ("epoch", "block", "release", "deadline", "slot", "position")


def compute_temperature_weights(
    docs: DataFrame, source: str = "source", exponent: float = 0.5
) -> DataFrame:
    """Return each `source` with `weight` = document count ** `exponent` (1 is proportional, 0 is uniform)."""
    return docs.groupBy(F.col(quote_identifier(source)).alias("source")).agg(
        F.pow(F.count("*"), exponent).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    source: str = "source",
    total_rows: int | None = None,
    block_rows: int = 1,
    min_weight: float = MIN_WEIGHT,
    seed: int = 0,
) -> DataFrame:
    """Sample `total_rows` documents (default: the input row count) so that every prefix matches the target weights.

    `weights` has the columns `source` and `weight`. Weights are summed per source and normalized over the sources
    that have documents. In the full mix and in every prefix, each source deviates from its target by less than one
    block, with one exception: a source below `min_weight` still meets all its deadlines, but can be scheduled before
    a block's release time, so partway through the mix it may lead by up to two blocks plus its weight.

    Each source is read in an order determined by `seed`, in blocks of `block_rows`, and starts a new epoch when
    exhausted. Every source is considered for every block, so use larger blocks with thousands of sources.

    The result has the columns of `docs` plus the following, which replace any of the same name: the normalized
    `weight`; a zero-based `epoch`; `block`, with its `release`, `deadline` and `slot`; and a zero-based, contiguous
    `position` in the mix. A document has one row for each time it is sampled. An unsampled document has a single row
    in which all of these columns except `weight` are null.

    Null is treated as a regular source. Sources without a positive, finite weight are not sampled. Deadline ties are
    broken by ascending source. A row's rank within its source depends on all its values, so duplicate and null ids
    are shuffled like any others. Duplicate rows count as separate documents and get consecutive ranks.

    Full rows are shuffled only once. To handle skew, large sources, heavily duplicated rows and heavily oversampled
    documents are each distributed across many tasks.
    """
    if block_rows < 1 or not MIN_WEIGHT <= min_weight <= 1:
        raise ValueError(
            f"block_rows must be at least 1, and min_weight between {MIN_WEIGHT} and 1"
        )
    row_count = docs.count()
    total_rows = row_count if total_rows is None else total_rows
    rows = pack_row(docs, origin=_source_key(source), content=_content_hash(docs))
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), "row.doc_id", "content"))
    bucket = F.shiftright(
        "draw", 64 - max(MIN_BUCKETS - 1, row_count // BUCKET_ROWS).bit_length()
    )
    fingerprints = stored(
        rows.groupBy("origin", bucket.alias("bucket"), *_SHUFFLE_ORDER_COLUMNS).count()
    )

    buckets = stored(
        fingerprints.groupBy("origin", "bucket").agg(F.sum("count").alias("count"))
    )
    sources = stored(
        _compute_source_shares(
            buckets.groupBy("origin").agg(F.sum("count").alias("size")),
            weights,
            min_weight,
        )
    )
    # Safe to collect and broadcast: there are at most 1 / min_weight queues, plus one pool per power of two.
    num_slots = math.ceil(total_rows / block_rows)
    queues = stored(_build_queues(sources, num_slots))
    queue_rows = sorted(queues.select("number", "share", "queue.pool").collect())
    shares = [queue.share for queue in queue_rows]
    sources = sources.join(
        F.broadcast(queues.select("queue", "number")), "queue", "left"
    )
    order = pfair_order(docs.sparkSession, shares, num_slots)
    if any(queue.pool for queue in queue_rows):
        order = stored(order)
        blocks = _assign_dedicated_blocks(order, sources).unionByName(
            _assign_pooled_blocks(order, sources, sum(shares), num_slots)
        )
    else:
        blocks = _assign_dedicated_blocks(order, sources)
    samples = stored(_assign_sample_positions(blocks, total_rows, block_rows))

    scheduled_shares = sources.selectExpr(
        "origin", "if(number IS NOT NULL, share, NULL) AS share"
    )
    ranked = _ranked(fingerprints, buckets.join(scheduled_shares, "origin"))
    placements = stored(
        _salted_join_uses(ranked, samples, ["origin", "rank"], "left").select(
            *_SHUFFLE_ORDER_COLUMNS, "share", *_PLACEMENT_COLUMNS
        )
    )
    return unpack_row(
        _salted_join_uses(
            first_per_key(rows.drop("origin"), _SHUFFLE_ORDER_COLUMNS, ["draw"]),
            placements,
            _SHUFFLE_ORDER_COLUMNS,
            "inner",
        ),
        weight=F.zeroifnull("share") / (sum(shares) or 1),
        **{name: F.col(name) for name in _PLACEMENT_COLUMNS},
    )


def _source_key(source: str) -> Column:
    """Wrap the source column in a struct to get a non-null join key."""
    return F.struct(F.col(quote_identifier(source)).cast("string").alias("name"))


def _content_hash(docs: DataFrame) -> Column:
    """Hash the full row. Spark can't hash maps and skips nulls, so each value is hashed as a string and a null flag."""
    columns = [F.col(quote_identifier(name)) for name in docs.columns]
    return F.xxhash64(
        *(
            part
            for column in columns
            for part in (column.isNull(), column.cast("string"))
        )
    )


def _compute_source_shares(
    sizes: DataFrame, weights: DataFrame, min_weight: float
) -> DataFrame:
    """Return each source's `size`, integer `share` (null without a valid weight) and dedicated or pooled `queue`."""
    valid_weights = (
        weights.select(
            _source_key("source").alias("origin"), F.col("weight").cast("double")
        )
        .filter("weight > 0 AND weight < double('inf')")
        .groupBy("origin")
        .agg(F.sum("weight").alias("weight"))
    )
    weighted_sources = stored(sizes.join(valid_weights, "origin", "left"))
    total_weight = weighted_sources.agg(F.sum("weight")).first()[0] or 1.0
    share = F.round(
        F.col("weight") / 10.0 ** math.ceil(math.log10(total_weight)) * 10**_DIGITS
    ).cast("long")
    is_pooled = F.coalesce(F.col("weight") < total_weight * min_weight, F.lit(False))
    pool = F.when(is_pooled, F.length(F.bin(share))).otherwise(0)
    queue = F.struct(
        pool.alias("pool"), F.when(~is_pooled, F.col("origin.name")).alias("name")
    )
    return weighted_sources.select(
        "origin", "size", share.alias("share"), queue.alias("queue")
    )


def _build_queues(sources: DataFrame, num_slots: int) -> DataFrame:
    """Return the queues to schedule, each with its zero-based `number` and total `share`."""
    return (
        sources.filter("share > 0")
        .groupBy("queue")
        .agg(F.sum("share").alias("share"))
        .selectExpr(
            "*", "sum(share) OVER (ORDER BY share) / sum(share) OVER () AS with_lighter"
        )
        .filter(
            (F.col("with_lighter") >= MIN_POOL_WEIGHT)
            | (F.col("with_lighter") * num_slots >= 1)
        )
        .selectExpr(
            "queue", "share", "row_number() OVER (ORDER BY queue) - 1L AS number"
        )
    )


def _assign_dedicated_blocks(order: DataFrame, sources: DataFrame) -> DataFrame:
    """Join the slots of dedicated (single-source) queues to their source's `origin` and `size`."""
    dedicated_sources = sources.filter("queue.pool = 0 AND number IS NOT NULL")
    return order.join(
        F.broadcast(dedicated_sources.select("number", "origin", "size")), "number"
    )


def _assign_pooled_blocks(
    order: DataFrame, sources: DataFrame, total_share: int, num_slots: int
) -> DataFrame:
    """Assign a block to each pooled slot, adding its `origin`, `size`, `block`, `release` and `deadline`.

    Only blocks released before the mix ends are queued, so no source finishes a full block ahead. A pool always
    receives a slot for each of them by its deadline, so no source is ever a full block behind.
    """
    num_partitions = get_shuffle_partitions(order.sparkSession)
    sort_columns = ["number", "deadline", "origin"]
    blocks = stored(
        sources.filter("queue.pool > 0 AND number IS NOT NULL")
        .repartition(num_partitions, "origin")
        .selectExpr("number", "origin", "size", "CAST(share AS DECIMAL(17)) AS share")
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(0L, greatest(share * {num_slots} - 1, 0) div {total_share}))"
            ),
        )
        .withColumn("release", F.expr(f"block * {total_share}BD div share"))
        .withColumn(
            "deadline", F.expr(f"((block + 1) * {total_share}BD - 1) div share + 1")
        )
        .drop("share")
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .withColumns(
            {"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    partition_stats = blocks.groupBy("number", "part").agg(
        F.count("*").alias("count"), F.min("place").alias("first")
    )
    offset_expr = (
        "sum(count) OVER (PARTITION BY number ORDER BY part) - count - first AS shift"
    )
    return (
        blocks.join(
            F.broadcast(partition_stats.selectExpr("number", "part", offset_expr)),
            ["number", "part"],
        )
        .withColumn("turn", F.expr("place + shift"))
        .join(order.selectExpr("number", "block AS turn", "slot"), ["number", "turn"])
        .drop("part", "place", "shift", "turn")
    )


def _assign_sample_positions(
    blocks: DataFrame, total_rows: int, block_rows: int
) -> DataFrame:
    """Explode blocks into one row per `position`, with the sampled document's `origin`, `rank` and `epoch`."""
    return (
        blocks.withColumn("offset", F.expr(f"explode(sequence(0, {block_rows} - 1))"))
        .selectExpr(
            "*",
            f"slot * {block_rows} + offset AS position",
            f"block * {block_rows} + offset AS nth",
        )
        .filter(F.col("position") < total_rows)
        .selectExpr("*", "nth % size AS rank", "nth div size AS epoch")
        .select("origin", "rank", *_PLACEMENT_COLUMNS)
    )


def _ranked(fingerprints: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return a row per fingerprint occurrence, with `origin`, `share` and a zero-based per-source `rank` by `draw`."""

    def count_preceding_rows(partition_columns: list[str], *order: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_columns).orderBy(*order)
        ) - F.col("count")

    bucket_offsets = buckets.withColumn(
        "start", count_preceding_rows(["origin"], "bucket")
    )
    return (
        fingerprints.withColumn(
            "in_bucket",
            count_preceding_rows(["origin", "bucket"], *_SHUFFLE_ORDER_COLUMNS),
        )
        .join(bucket_offsets.drop("count"), ["origin", "bucket"])
        .selectExpr(
            *_SHUFFLE_ORDER_COLUMNS,
            "origin",
            "share",
            "count",
            "start + in_bucket AS first",
        )
        .withColumn("last", F.expr("first + count - 1"))
        # Split each fingerprint's rank range into chunks and repartition before exploding them, to avoid skew.
        .withColumn("piece", F.expr(f"explode(sequence(first, last, {BUCKET_ROWS}))"))
        .repartition("draw", "piece")
        .withColumn(
            "rank",
            F.expr(f"explode(sequence(piece, least(piece + {BUCKET_ROWS} - 1, last)))"),
        )
        .select(*_SHUFFLE_ORDER_COLUMNS, "origin", "share", "rank")
    )


def _salted_join_uses(
    rows: DataFrame, samples: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join `rows`, which must be unique on `keys`, to the materialized `samples`, replicating rows with hot keys.

    Only hot keys are salted, so the remaining rows keep any existing partitioning by `keys`.
    """
    hot_keys = HotKeys.find(samples, keys)
    if not hot_keys:
        return rows.join(samples, keys, how)
    is_hot = F.expr(hot_keys.is_hot)
    salted_keys = [*keys, SALT]
    salted_samples = hot_keys.scatter(samples.filter(is_hot)).repartition(
        get_shuffle_partitions(samples.sparkSession), *salted_keys
    )
    hot_matches = (
        hot_keys.replicate(rows.filter(is_hot))
        .join(salted_samples, salted_keys)
        .drop(SALT)
    )
    return (
        rows.filter(~is_hot)
        .join(samples.filter(~is_hot), keys, how)
        .unionByName(hot_matches)
    )
