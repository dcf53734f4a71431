"""Proportionate-fair (Pfair) scheduling of blocks from multiple sources, computed in parallel with Spark SQL.

As in Baruah et al., "Proportionate Progress" (1996), block j (zero-based) of a source with weight w is released at
slot floor(j / w) and is due before slot ceil((j + 1) / w). Each slot is assigned to the released block with the
earliest deadline. This meets all deadlines, so each source always deviates from its share by less than one block.

Although the algorithm looks sequential, its state depends only on recent history. Blocks due after a given slot only
get the slots left free by blocks due by then, and those depend on how many such blocks are pending, not which ones.
A run started from an estimated state therefore converges to the exact state after a warm-up as long as the maximum
wait of the lowest-weight source's blocks. Each segment of the schedule is computed independently after this warm-up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from siltbed.functions.literals import array_literal

SEGMENT_SLOTS = 4096

# Appending to an array copies it, so a segment's slot assignments are accumulated in chunks of this size.
_CHUNK_SLOTS = 128
_SCHEDULE_TYPE = "ARRAY<STRUCT<number: BIGINT, lag: BIGINT>>"


def pfair_order(
    spark: SparkSession,
    shares: Sequence[int],
    num_slots: int,
    segment: int = SEGMENT_SLOTS,
) -> DataFrame:
    """Return each zero-based `slot` with its source's index in `shares` (`number`), `block`, `release` and `deadline`.

    Shares must be positive, and a source's weight is its share divided by the total. Deadline ties go to the lower
    index. Empty `shares` produce no rows. Each task holds `segment` slots at a time, or the warm-up length if that is
    larger; the segment size does not affect the result.
    """
    shares, num_slots = (shares, num_slots) if shares else ([1], 0)
    total_shares = sum(shares)
    warmup_slots = total_shares // min(shares) + 2
    segment = max(segment, warmup_slots)
    return (
        spark.range(0, num_slots, segment)
        .selectExpr(
            f"{array_literal(shares, LongType())} AS shares",
            f"{total_shares}L AS whole",
            f"greatest(id - {warmup_slots}, 0) AS start",
            "id AS first",
            f"least(id + {segment}, {num_slots}) AS stop",
        )
        .selectExpr(
            "*",
            f"posexplode({_schedule_slots(_ESTIMATED_LAGS_SQL, 'stop - start')}) AS (offset, turn)",
        )
        .filter("start + offset >= first AND start + offset < stop")
        .selectExpr(
            "start + offset AS slot",
            "turn.*",
            "CAST(shares[turn.number] AS DECIMAL(17)) AS share",
            "whole",
        )
        .selectExpr("*", "(share * slot - lag) div whole AS block")
        .selectExpr(
            "slot",
            "number",
            "block",
            f"block * {total_shares}BD div share AS release",
            f"((block + 1) * {total_shares}BD - 1) div share + 1 AS deadline",
        )
    )


# A source's lag is the number of blocks it is behind its target, scaled by the sum of shares (`whole`). Lags at `start`
# are estimated by the largest remainder method: round allocations down, then give spare slots to the largest remainders.
_ESTIMATED_LAGS_SQL = """
    transform(
        array(transform(shares, (share, i) -> named_struct(
            'remainder', CAST(CAST(share AS DECIMAL(17)) * start % whole AS BIGINT), 'number', i
        ))),
        claims -> transform(
            array(sort_array(claims, false)[aggregate(claims.remainder, 0L, (sum, one) -> sum + one) div whole]),
            unmet -> transform(claims, claim -> claim.remainder - if(claim > unmet, whole, 0))
        )[0]
    )[0]
"""

# Select the source with the earliest deadline among those whose next block has been released.
_EARLIEST_DEADLINE_SQL = """
    array_min(transform(now.lags, (lag, i) -> if(
        lag + shares[i] > 0, (whole - lag - 1) div shares[i] * size(shares) + i, NULL
    ))) % size(shares)
"""


def _schedule_slots(lags_sql: str, num_slots_sql: str) -> str:
    """Build SQL that schedules at least `num_slots_sql` slots from state `lags_sql`, giving each slot's source and lag."""
    slot_step_sql = f"""
        transform(array({_EARLIEST_DEADLINE_SQL}), winner -> named_struct(
            'lags', transform(now.lags, (lag, i) -> lag + shares[i] - if(i = winner, whole, 0)),
            'turns', concat(now.turns, array(named_struct('number', winner, 'lag', now.lags[winner])))
        ))[0]"""
    chunk_step_sql = f"""
        aggregate(
            sequence(1, {_CHUNK_SLOTS}),
            named_struct('lags', before.lags, 'turns', CAST(array() AS {_SCHEDULE_TYPE})),
            (now, nth_slot) -> {slot_step_sql},
            done -> named_struct('lags', done.lags, 'chunks', concat(before.chunks, array(done.turns)))
        )"""
    return f"""
        flatten(aggregate(
            sequence(1, {num_slots_sql}, {_CHUNK_SLOTS}),
            named_struct('lags', {lags_sql}, 'chunks', CAST(array() AS ARRAY<{_SCHEDULE_TYPE}>)),
            (before, nth_chunk) -> {chunk_step_sql}
        ).chunks)"""
