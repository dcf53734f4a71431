"""Tests for source mixing, checked against a sequential earliest-deadline-first schedule."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from siltbed.llm import mixing
from siltbed.llm.mixing import mix_sources, compute_temperature_weights
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, with_conflicting_columns
from tests.support import to_multiset, create_df, session_setting

WEIGHT_SCHEMA = "source STRING, weight DOUBLE"


def make_corpus(**sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return create_df("doc_id BIGINT, source STRING", enumerate(sources))


def collect_by_position(mixed_df):
    return sorted(
        (row for row in mixed_df.collect() if row.position is not None),
        key=lambda row: row.position,
    )


def reference_schedule(shares, num_slots):
    block_counts = dict.fromkeys(shares, 0)
    for slot in range(num_slots):
        released = [
            source
            for source in shares
            if math.floor(block_counts[source] / shares[source]) <= slot
        ]
        next_source = min(
            released,
            key=lambda source: (
                math.ceil((block_counts[source] + 1) / shares[source]),
                source,
            ),
        )
        block_counts[next_source] += 1
        yield next_source


@pytest.mark.parametrize(
    ("weights", "block_rows"),
    [
        ({"a": 5, "b": 3, "c": 2}, 1),
        # Ordering by deadline without release times would put the high-weight source several blocks ahead.
        ({"a": 8, **dict.fromkeys("bcdefghi", 1)}, 1),
        ({"a": 31, "b": 17, "c": 7, "d": 3, "e": 1}, 3),
    ],
    ids=["tenths", "one heavy source", "blocks"],
)
def test_every_prefix_is_within_one_block_of_target_weights(spark, weights, block_rows):
    docs = make_corpus(**dict.fromkeys(weights, 60))
    total_rows = 400
    mixed_rows = collect_by_position(
        mix_sources(
            docs,
            create_df(WEIGHT_SCHEMA, weights.items()),
            "source",
            total_rows,
            block_rows,
        )
    )
    assert [row.position for row in mixed_rows] == list(range(total_rows))
    assert all(row.release <= row.slot < row.deadline for row in mixed_rows)

    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    block_sources = [row.source for row in mixed_rows[::block_rows]]
    assert block_sources == list(reference_schedule(shares, len(block_sources)))
    assert all(row.source == block_sources[row.slot] for row in mixed_rows)
    for prefix_len in range(len(block_sources)):
        block_counts = Counter(block_sources[:prefix_len])
        assert all(
            abs(block_counts[source] - share * prefix_len) < 1
            for source, share in shares.items()
        )


def test_irrational_weights_do_not_drift_in_a_long_mix(spark):
    weights = {"a": math.sqrt(2), "b": math.pi, "c": 1.0, "d": math.e / 1000}
    mixed_df = mix_sources(
        make_corpus(**dict.fromkeys(weights, 50)),
        create_df(WEIGHT_SCHEMA, weights.items()),
        total_rows=60_000,
    )
    row_counts = Counter()
    total_weight = sum(weights.values())
    for prefix_len, row in enumerate(
        collect_by_position(mixed_df.select("source", "position")), start=1
    ):
        row_counts[row.source] += 1
        assert all(
            abs(row_counts[source] - weight / total_weight * prefix_len) < 1
            for source, weight in weights.items()
        )
    assert row_counts.total() == 60_000


def test_source_repeats_only_when_exhausted_and_all_documents_are_returned(spark):
    weights_df = create_df(
        WEIGHT_SCHEMA,
        [
            ("big", 1),
            ("small", 0.5),
            ("small", 0.5),
            ("absent", 9),
            ("off", 0),
            ("odd", None),
        ],
    )
    mixed_df = mix_sources(
        make_corpus(big=170, small=20, off=5, unlisted=5), weights_df
    )
    assert to_multiset(
        mixed_df.groupBy("source", "epoch", "weight").agg({"doc_id": "count"})
    ) == to_multiset(
        [
            ("big", 0, 0.5, 100),
            ("big", None, 0.5, 70),
            ("off", None, 0, 5),
            ("unlisted", None, 0, 5),
        ]
        + [("small", epoch, 0.5, 20) for epoch in range(5)]
    )
    assert mixed_df.select("doc_id").distinct().count() == 200


def test_order_depends_on_seed_but_not_on_partitioning(spark):
    docs = make_corpus(a=100, b=30, c=5)
    baseline = collect_by_position(mix_sources(docs, compute_temperature_weights(docs)))
    with session_setting(spark, "spark.sql.shuffle.partitions", "3"):
        assert (
            collect_by_position(
                mix_sources(docs.repartition(5), compute_temperature_weights(docs))
            )
            == baseline
        )
    assert (
        collect_by_position(
            mix_sources(docs, compute_temperature_weights(docs), seed=1)
        )
        != baseline
    )


def test_low_weight_sources_share_slots_by_combined_weight(spark):
    docs = make_corpus(big=300, **{f"tiny{i}": 2 for i in range(300)})
    mixed_rows = collect_by_position(
        mix_sources(
            docs, compute_temperature_weights(docs, exponent=1), min_weight=0.01
        )
    )
    assert [row.source == "big" for row in mixed_rows] == [False, True, False] * 300
    assert sorted(row.doc_id for row in mixed_rows) == list(range(900))


@pytest.mark.parametrize("block_rows", [1, 3])
def test_low_weight_sources_are_sampled_by_individual_weights_and_deadlines(
    spark, block_rows
):
    weights = {
        "heavy": 400,
        **{f"mid{n}": 9 + n for n in range(20)},
        **{f"tail{n}": 1 for n in range(200)},
    }
    docs = make_corpus(
        **{source: 7 if source.startswith("tail") else 3 for source in weights}
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        mixed_rows = collect_by_position(
            mix_sources(
                docs,
                create_df(WEIGHT_SCHEMA, weights.items()),
                "source",
                4500,
                block_rows,
                0.05,
            )
        )
    assert [row.position for row in mixed_rows] == list(range(4500))
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)

    total_weight = sum(weights.values())
    block_counts = Counter()
    for prefix_len, row in enumerate(mixed_rows[::block_rows], start=1):
        share = Fraction(weights[row.source], total_weight)
        assert (row.weight, row.block) == (
            pytest.approx(float(share)),
            block_counts[row.source],
        )
        assert (row.release, row.deadline) == (
            math.floor(row.block / share),
            math.ceil((row.block + 1) / share),
        )
        block_counts[row.source] += 1
        deviations = {
            source: block_counts[source] - weight * prefix_len / total_weight
            for source, weight in weights.items()
        }
        assert (
            row.slot < row.deadline
            and deviations["heavy"] < 1
            and all(-1 < deviation < 2 for deviation in deviations.values())
        )
    assert all(abs(deviation) < 1 for deviation in deviations.values())


def test_sources_with_negligible_or_non_finite_weights_are_not_sampled(spark):
    weights_df = create_df(
        WEIGHT_SCHEMA,
        [("a", 1), ("tiny", 1e-9), ("endless", math.inf), ("unknown", math.nan)],
    )
    mixed_df = mix_sources(make_corpus(a=3, tiny=3, endless=3, unknown=3), weights_df)
    assert [row.source for row in collect_by_position(mixed_df)] == ["a"] * 12


def test_edge_case_rows_are_each_sampled_once_with_proportional_weights(spark):
    docs = with_conflicting_columns(make_documents_df(EDGE_CASE_ROWS))
    mixed_df = mix_sources(docs, compute_temperature_weights(docs, exponent=1))
    assert len(set(mixed_df.columns)) == len(mixed_df.columns)
    assert to_multiset(row[:5] for row in collect_by_position(mixed_df)) == to_multiset(
        EDGE_CASE_ROWS
    )


def test_distinct_rows_with_same_string_representation_are_not_duplicates(spark):
    rows = [
        (1, "a", *texts)
        for texts in [
            (None, "x"),
            ("null", "x"),
            ("x", None),
            ("x, y", "z"),
            ("x", "y, z"),
        ]
    ]
    docs = create_df("doc_id BIGINT, source STRING, title STRING, text STRING", rows)
    assert to_multiset(
        row[:4]
        for row in collect_by_position(
            mix_sources(docs, compute_temperature_weights(docs))
        )
    ) == to_multiset(rows)


def test_duplicates_shared_ids_and_oversampled_documents_are_spread_across_partitions(
    spark, request, monkeypatch
):
    rows = [
        (1, "lone", "drawn often"),
        *[(2, "big", "repeated")] * 200,
        *((None, "big", str(n)) for n in range(200)),
    ]
    docs = create_df(
        "doc_id BIGINT, source STRING, text STRING",
        [*rows, (3, "unlisted", "never drawn")],
    )
    weights_df = create_df(WEIGHT_SCHEMA, [("lone", 1), ("big", 2)])
    unsplit_rows = to_multiset(mix_sources(docs, weights_df, total_rows=600))

    request.getfixturevalue("splitting")
    original_ranked = mixing._ranked
    captured_inputs = []
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 16)
    monkeypatch.setattr(
        mixing,
        "_ranked",
        lambda df, buckets: captured_inputs.append(df) or original_ranked(df, buckets),
    )
    split_rows = (
        mix_sources(docs, weights_df, total_rows=600)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )

    assert to_multiset(row[:-1] for row in split_rows) == unsplit_rows
    assert to_multiset(
        row[:3] for row in split_rows if row.position is not None
    ) == to_multiset(rows + rows[:1] * 199)
    assert max(Counter((row.text, row.task) for row in split_rows).values()) < 100
    assert (
        max(to_multiset(captured_inputs[0].select("origin", "bucket")).values()) <= 16
    )


def test_empty_input_returns_no_rows_and_empty_weights_sample_nothing(spark):
    assert (
        mix_sources(
            make_documents_df([]), create_df(WEIGHT_SCHEMA, [("a", 1)])
        ).collect()
        == []
    )
    assert to_multiset(
        mix_sources(make_corpus(a=2), create_df(WEIGHT_SCHEMA, [])).select("position")
    ) == to_multiset([(None,)] * 2)
