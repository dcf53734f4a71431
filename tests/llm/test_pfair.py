"""Tests that Pfair scheduling in parallel segments matches a sequential earliest-deadline-first schedule."""

import random

import pytest

from siltbed.llm.pfair import pfair_order


def reference_schedule(shares, num_slots):
    total_shares = sum(shares)
    block_counts = [0] * len(shares)
    for slot in range(num_slots):
        deadline, source_id, release = min(
            (
                -(-(block_counts[source_id] + 1) * total_shares // share),
                source_id,
                release,
            )
            for source_id, share in enumerate(shares)
            if (release := block_counts[source_id] * total_shares // share) <= slot
        )
        yield slot, source_id, block_counts[source_id], release, deadline
        block_counts[source_id] += 1


def generate_skewed_shares(seed, count):
    rng = random.Random(seed)
    return [int(10 ** rng.uniform(11, 13)) for _ in range(count)]


@pytest.mark.parametrize(
    "shares",
    [
        [1],
        [1] * 7,
        [8, *[1] * 8],
        [500, 499, 1],
        generate_skewed_shares(1, 5),
        generate_skewed_shares(2, 12),
        generate_skewed_shares(3, 40),
    ],
    ids=[
        "one",
        "equal",
        "one heavy",
        "one light",
        "5 uneven",
        "12 uneven",
        "40 uneven",
    ],
)
def test_minimum_segment_size_matches_sequential_order_and_meets_deadlines(
    spark, shares
):
    schedule = sorted(pfair_order(spark, shares, 6001, segment=1).collect())
    assert schedule == list(reference_schedule(shares, 6001))
    assert all(row.release <= row.slot < row.deadline for row in schedule)


def test_empty_shares_or_zero_slots_return_no_rows(spark):
    assert (
        pfair_order(spark, [], 5).collect()
        == pfair_order(spark, [1, 2], 0).collect()
        == []
    )
