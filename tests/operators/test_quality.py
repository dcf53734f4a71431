"""Tests for constraints, thresholds, delivery gaps and change feeds."""

from datetime import date, timedelta

import pytest

from siltbed.functions.expressions import to_cents
from siltbed.operators import change_feed, constraints
from siltbed.operators.constraints import Rule
from siltbed.operators.coverage import find_delivery_gaps
from siltbed.operators.thresholds import Thresholds, predict_row_count_limits
from tests.support import to_multiset, create_df

RULES = [Rule.not_null("id"), Rule("positive", "size > 0")]


def test_constraints_split_valid_and_invalid_rows_and_pass_null_conditions(spark):
    df = create_df("id INT, size INT", [(1, 1), (2, None), (3, 0), (None, -1)])
    assert to_multiset(constraints.filter_valid_rows(df, RULES)) == to_multiset(
        [(1, 1), (2, None)]
    )
    assert to_multiset(constraints.filter_invalid_rows(df, RULES)) == to_multiset(
        [(3, 0, "positive"), (None, -1, "id_not_null,positive")]
    )


def test_value_equal_to_threshold_is_not_a_breach_in_runs_or_reports(spark):
    thresholds = Thresholds(
        warning={"min_rows": 2, "max_rows": 10},
        error={"exception_count": 4, "exception_percent": 50},
    )
    expected = {
        (2, 1): set(),
        (10, 4): set(),
        (0, 0): {"min_rows"},
        (11, 5): {"max_rows", "exception_count"},
        (3, 2): {"exception_percent"},
    }
    assert {
        counts: {breach.rule for breach in thresholds.breaches("feed", *counts)}
        for counts in expected
    } == expected
    counts_df = create_df(
        "load INT, records BIGINT, exceptions BIGINT",
        [(load_id, *pair) for load_id, pair in enumerate(expected)],
    )
    breaches_df = thresholds.report(counts_df).filter("breached").select("load", "rule")
    assert to_multiset(breaches_df) == to_multiset(
        (load_id, rule)
        for load_id, rules in enumerate(expected.values())
        for rule in rules
    )


def test_unknown_threshold_rule_raises():
    with pytest.raises(ValueError, match="max_row"):
        Thresholds(warning={"max_row": 1})


def test_predicted_limits_follow_weekly_seasonality_and_ignore_outliers_and_future_data(
    spark,
):
    days = [date(2022, 1, 3) + timedelta(days=offset) for offset in range(42)]
    row_counts = {day: 20 if day.weekday() > 4 else 100 for day in days} | {
        days[0]: 5000,
        days[36]: 20,
        days[40]: 100,
    }
    df = create_df("day DATE, size INT", row_counts.items()).selectExpr(
        "day", "explode(sequence(1, size))"
    )
    predictions = predict_row_count_limits(df, "day", days[35]).collect()
    assert {row.day: row.expected_rows for row in predictions} == dict(
        zip(days[35:], [100] * 5 + [20] * 2)
    )
    assert {row.day for row in predictions if row.breached} == {days[36], days[40]}
    assert {
        row[2:] for row in predict_row_count_limits(df, "day", days[0]).collect()
    } == {(None,) * 4}


def test_delivery_gaps_include_start_and_end_of_date_range(spark):
    days = [date(2022, 1, 1) + timedelta(days=offset) for offset in range(6)]
    files = [
        ("a", days[0], False),
        ("a", days[1], True),
        ("a", days[4], True),
        ("b", days[5], True),
    ]
    gaps_df = find_delivery_gaps(
        create_df("feed STRING, file_date DATE, usable BOOLEAN", files), ["a", "b", "c"]
    )
    assert set(to_multiset(gaps_df)) == {
        ("a", days[0], days[0], 1),
        ("a", days[2], days[3], 2),
        ("a", days[5], days[5], 1),
        ("b", days[0], days[4], 5),
        ("c", days[0], days[5], 6),
    }


def test_incremental_totals_apply_diff_and_drop_empty_groups(spark):
    schema = "id INT, kind STRING, size INT"
    before_df = create_df(schema, [(1, "a", 1), (2, None, 2), (3, "b", 3)])
    after_df = create_df(schema, [(1, None, 5), (2, None, 2), (4, "c", None)])
    changes_df = change_feed.diff(before_df, after_df, ["id"], version=7)
    assert set(to_multiset(changes_df)) == {
        (7, "update_preimage", 1, "a", 1),
        (7, "update_postimage", 1, None, 5),
        (7, "delete", 3, "b", 3),
        (7, "insert", 4, "c", None),
    }
    totals_df = create_df(
        "kind STRING, n BIGINT, total BIGINT", [("a", 1, 1), (None, 1, 2), ("b", 1, 3)]
    )
    updated_df = change_feed.update_totals_incrementally(
        totals_df, changes_df, ["kind"], "n", {"total": "size"}
    )
    assert to_multiset(updated_df) == to_multiset([(None, 2, 7), ("c", 1, 0)])


def test_to_cents_rounds_half_away_from_zero_using_decimal_representation(spark):
    expected = {
        1.005: 101,
        1.115: 112,
        -1.005: -101,
        0.125: 13,
        1.0049: 100,
        1e-9: 0,
        None: None,
    }
    assert (
        dict(
            create_df("amount DOUBLE", zip(expected))
            .selectExpr("amount", to_cents("amount"))
            .collect()
        )
        == expected
    )
