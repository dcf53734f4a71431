"""Tests for versioning and point-in-time queries against a row-by-row Python reference implementation."""

from datetime import date, datetime, timedelta

import pytest

from siltbed import ChangeLog
from siltbed.operators import point_in_time, versions
from tests.support import (
    CHANGE_LOG_SCHEMA,
    CHANGE_LOG,
    OPEN_END_TIMESTAMP,
    to_multiset,
    create_df,
    explain_plan,
    generate_changes,
    reference_versions,
)

DAYS = [date(2022, 3, 9) + timedelta(days=offset) for offset in range(10)]


def reference_latest_changes(changes, day):
    """Return the latest change for each key as of the end of `day`."""
    changes_to_date = [change for change in changes if change[1].date() <= day]
    return {
        row[0]: row[:5] for row in reference_versions(changes_to_date) if row[7] == 1
    }


@pytest.mark.parametrize("seed", [1, 2])
def test_date_versions_match_reference(spark, either_way, seed):
    changes = generate_changes(seed)
    assert to_multiset(
        versions.build_date_versions(create_df(CHANGE_LOG_SCHEMA, changes), CHANGE_LOG)
    ) == to_multiset(reference_versions(changes))


def test_date_versions_match_reference_when_most_rows_are_duplicates(spark, splitting):
    changes = generate_changes(3, 100) + [
        (0, datetime(2022, 3, 12), "U", arrival, "x") for arrival in range(100, 400)
    ]
    result_df = versions.build_date_versions(
        create_df(CHANGE_LOG_SCHEMA, changes), CHANGE_LOG
    )
    assert "WindowGroupLimit" in explain_plan(result_df)
    assert to_multiset(result_df) == to_multiset(reference_versions(changes))


def test_supports_composite_keys_and_special_column_names(spark, either_way):
    changes = generate_changes(4)
    select_exprs = [
        "id % 2 AS `key one`",
        "id DIV 2 AS `key.two`",
        "at AS `from`",
        "flag",
        "arrival",
    ]
    change_log = ChangeLog(("key one", "key.two"), "from", "flag", ("arrival",))
    result_df = versions.build_date_versions(
        create_df(CHANGE_LOG_SCHEMA, changes).selectExpr(*select_exprs), change_log
    ).select("arrival", "version")
    assert to_multiset(result_df) == to_multiset(
        (row[3], row[7]) for row in reference_versions(changes)
    )


def test_timestamp_versions_have_no_gaps_or_overlaps(spark, either_way):
    rows = versions.build_timestamp_versions(
        create_df(CHANGE_LOG_SCHEMA, generate_changes(5)), CHANGE_LOG
    ).collect()
    start_times = {(row.id, row.version): row.at for row in rows}
    assert len(start_times) == len(rows)
    assert all(
        row.valid_to
        == (
            start_times[row.id, row.version - 1]
            if row.version > 1
            else OPEN_END_TIMESTAMP
        )
        for row in rows
    )


@pytest.mark.parametrize("count", [5, 100, 1000])
def test_first_versions_are_prefix_of_sorted_versions(spark, count):
    changes = generate_changes(6)
    expected = sorted(reference_versions(changes), key=lambda row: (row[0], row[7]))[
        :count
    ]
    result_df = versions.get_first_versions(
        create_df(CHANGE_LOG_SCHEMA, changes), CHANGE_LOG, count
    )
    assert to_multiset(result_df) == to_multiset(
        (row_number, *row) for row_number, row in enumerate(expected, start=1)
    )


def test_latest_changes_apply_partial_limit_before_shuffle(spark):
    assert ", 1, Partial" in explain_plan(
        versions.get_latest_changes(
            create_df(CHANGE_LOG_SCHEMA, generate_changes(7)), CHANGE_LOG
        )
    )


def test_rows_as_of(spark):
    changes, days = generate_changes(8), DAYS[::3]
    expected = [
        (day, *row)
        for day in days
        for row in reference_latest_changes(changes, day).values()
        if row[2] != "D"
    ]
    assert to_multiset(
        point_in_time.rows_as_of(
            create_df(CHANGE_LOG_SCHEMA, changes), CHANGE_LOG, days
        )
    ) == to_multiset(expected)


def test_daily_totals_include_changes_before_start_date(spark):
    changes, days = generate_changes(9), DAYS[3:]
    active_arrivals = {
        day: [
            row[3]
            for row in reference_latest_changes(changes, day).values()
            if row[2] != "D"
        ]
        for day in days
    }
    result_df = point_in_time.compute_daily_totals(
        create_df(CHANGE_LOG_SCHEMA, changes),
        CHANGE_LOG,
        days[0],
        days[-1],
        {"n": "1", "total": "arrival"},
    )
    assert to_multiset(result_df) == to_multiset(
        (day, len(arrivals), sum(arrivals)) for day, arrivals in active_arrivals.items()
    )


def test_join_as_of_returns_one_row_per_probe(spark, either_way):
    changes = generate_changes(10)
    probes = [
        (key, day) for key in (0, 0, 0, None, None, None, 1, 2, 99) for day in DAYS
    ]
    joined_df = point_in_time.join_as_of(
        create_df("id BIGINT, day DATE", probes),
        "day",
        create_df(CHANGE_LOG_SCHEMA, changes),
        CHANGE_LOG,
        ["arrival"],
    )
    arrivals = {
        (key, day): row[3]
        for day in DAYS
        for key, row in reference_latest_changes(changes, day).items()
    }
    assert to_multiset(joined_df.select("id", "day", "change.arrival")) == to_multiset(
        (*probe, arrivals.get(probe)) for probe in probes
    )
