"""Tests that SCD Type 4 current and history tables reach the same state regardless of load order or batching."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from siltbed import Run, TableDefinition, Target
from siltbed.errors import (
    AppendOnlyViolationError,
    LoadTypeRefused,
    SchemaMismatchError,
)
from siltbed.operators.skew import SMALL_INPUT_BYTES
from siltbed.plans import type4
from siltbed.plans.type4 import Type4Tables
from siltbed.runtime import Workspace
from siltbed.tables import Snapshot
from tests.support import (
    CHANGE_LOG_SCHEMA,
    CHANGE_LOG,
    ReadCounter,
    to_multiset,
    create_df,
    generate_changes,
    session_setting,
    unreadable,
    reference_versions,
)

NAME = "raw.items"
BUCKETED_DEFINITION = TableDefinition(bucket_by=("id",), buckets=4)
VERSIONED, APPENDED = (
    Target(NAME, BUCKETED_DEFINITION, mode, change_log=CHANGE_LOG)
    for mode in ("type4_merge", "type4_append")
)
CORRECTIONS_TARGET = replace(
    VERSIONED,
    change_log=replace(CHANGE_LOG, prefer=("arrival DESC",)),
    corrections_win=True,
)
BATCHES = [generate_changes(1)[start : start + 100] for start in (0, 100, 200)]

parametrize_modes = pytest.mark.parametrize(
    "target", [VERSIONED, APPENDED], ids=lambda target: target.mode
)


@pytest.fixture
def bypassing(splitting, monkeypatch):
    """Force the bypass path by treating every load as small relative to the target tables."""
    monkeypatch.setattr(type4, "BYPASS_RATIO", 0)


def load_batches(lake, target, batches):
    for changes in batches:
        target.load(lake, create_df(CHANGE_LOG_SCHEMA, changes))
    return Type4Tables.open(lake, NAME, CHANGE_LOG)


def assert_tables_match_batches(tables, batches):
    """Assert that both tables match the reference versions of `batches`, comparing only the columns each stores."""
    expected = reference_versions(change for changes in batches for change in changes)
    for table, active in ((tables.current, True), (tables.history, False)):
        stored_df = table.read()
        assert to_multiset(stored_df) == to_multiset(
            row[: len(stored_df.columns)] for row in expected if row[-1] == active
        )


def generate_updates(key, hours):
    return [
        (key, datetime(2022, 1, 1) + timedelta(hours=hour), "U", hour, "x")
        for hour in hours
    ]


def count_history_rows_read(lake, target, changes):
    """Load `changes` and return the number of rows read from the history table."""
    counter = ReadCounter()
    original_load = Snapshot._load

    def instrumented_load(snapshot, *args):
        df = original_load(snapshot, *args)
        return counter.watch(df) if "_history" in snapshot.data.path else df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Snapshot, "_load", instrumented_load)
        target.load(lake, create_df(CHANGE_LOG_SCHEMA, changes))
    return counter.rows


def get_history_files(tables, key):
    history_df = (
        tables.history.snapshot().read("_metadata.file_path").filter(f"id = {key}")
    )
    return {row.file_path for row in history_df.collect()}


def stop_between_writes(lake, target, changes, run):
    with Workspace(lake.spark) as workspace:
        for write in (
            target.check(lake, create_df(CHANGE_LOG_SCHEMA, changes), run, workspace)
            .stage()
            .writes[:-1]
        ):
            write.publish()


@parametrize_modes
@pytest.mark.parametrize("order", [(0, 0, 1, 2), (2, 1, 0)], ids=str)
def test_loads_are_idempotent_and_order_independent(lake, either_way, target, order):
    batches = [BATCHES[index] for index in order]
    assert_tables_match_batches(load_batches(lake, target, batches), batches)


@parametrize_modes
def test_supports_unbucketed_tables_and_empty_loads(lake, target):
    batches = [[], BATCHES[0], [], BATCHES[1]]
    assert_tables_match_batches(
        load_batches(lake, replace(target, definition=TableDefinition()), batches),
        batches,
    )


@parametrize_modes
def test_late_update_does_not_restore_deleted_key(lake, target):
    deleted_at = datetime(2022, 1, 2)
    batches = [
        [(1, deleted_at, "D", 1, "x")],
        [(1, datetime(2022, 1, 1), "U", 2, "x"), (1, deleted_at, "U", 3, "x")],
    ]
    tables = load_batches(lake, target, batches)
    assert tables.current.read().isEmpty() and tables.history.read().count() == 3


@parametrize_modes
def test_small_load_rewrites_one_bucket_and_preserves_other_keys(
    lake, bypassing, target
):
    tables = load_batches(lake, target, [BATCHES[0]])
    small_batch = [(0, datetime(2023, 1, 1), "U", 999, "new")]
    folders_before = [
        set(table.snapshot().folders) for table in (tables.current, tables.history)
    ]
    counts = target.load(lake, create_df(CHANGE_LOG_SCHEMA, small_batch)).counts()
    assert counts.metrics == {"new_in_current": 1, "new_in_history": 0}
    for folders, table in zip(folders_before, (tables.current, tables.history)):
        assert len(folders - set(table.snapshot().folders)) <= 1
    assert_tables_match_batches(tables, [BATCHES[0], small_batch])


@parametrize_modes
def test_interrupted_load_fails_consistency_check_until_rerun(lake, target):
    tables = load_batches(lake, target, [BATCHES[0]])
    interrupted_run = Run()
    stop_between_writes(lake, target, BATCHES[1], interrupted_run)
    assert "stored_twice" in {row.issue for row in tables.inconsistencies().collect()}
    target.load(
        lake.reopened(), create_df(CHANGE_LOG_SCHEMA, BATCHES[1]), interrupted_run
    )
    assert tables.inconsistencies().isEmpty()
    assert_tables_match_batches(tables, BATCHES[:2])


@parametrize_modes
def test_rerun_recovers_after_intervening_load(lake, bypassing, target):
    distinct_changes = [row[:5] for row in reference_versions(generate_changes(2))]
    first = distinct_changes[2::3]
    second = distinct_changes[0::3]
    third = distinct_changes[1::3]
    load_batches(lake, target, [first])
    stop_between_writes(lake, target, second, Run())
    assert_tables_match_batches(
        load_batches(lake, target, [third, second]), [distinct_changes]
    )


def test_append_mode_never_rewrites_history(lake):
    tables = load_batches(lake, APPENDED, [BATCHES[0]])
    files = set(tables.history.read().inputFiles())
    assert (
        set(load_batches(lake, APPENDED, [BATCHES[0]]).history.read().inputFiles())
        == files
    )
    assert (
        set(load_batches(lake, APPENDED, [BATCHES[1]]).history.read().inputFiles())
        > files
    )
    APPENDED.alter(lake)
    with pytest.raises(AppendOnlyViolationError):
        tables.history.delete("true")


def test_old_row_appended_by_interrupted_load_is_not_duplicated(lake, bypassing):
    keys_and_years = [(1, 2001), (1, 2022), (2, 2023)]
    old, interrupted, other = (
        [(key, datetime(year, 1, 1), "U", 0, "x")] for key, year in keys_and_years
    )
    load_batches(lake, APPENDED, [old])
    stop_between_writes(lake, APPENDED, interrupted, Run())
    assert_tables_match_batches(
        load_batches(lake, APPENDED, [other, interrupted]), [old, interrupted, other]
    )


def test_invalid_changes_are_quarantined_without_declared_constraints(lake):
    event_time = datetime(2022, 1, 1)
    tables = load_batches(
        lake,
        VERSIONED,
        [
            [
                (None, event_time, "U", 1, ""),
                (1, None, "U", 2, ""),
                (1, event_time, "u", 3, ""),
            ]
        ],
    )
    assert tables.combined().isEmpty()
    quarantined_df = (
        lake.table(f"{NAME}_quarantine").read().select("arrival", "broken_rules")
    )
    assert dict(quarantined_df.collect()) == {
        1: "id_not_null",
        2: "at_not_null",
        3: "flag_known",
    }


def test_source_is_scanned_once_to_validate_and_once_to_write(spark, lake):
    valid = generate_updates(1, [0, 0, 1])
    invalid = [*generate_updates(None, [0, 0]), (2, None, "U", 0, None)]
    counter = ReadCounter()
    with session_setting(spark, SMALL_INPUT_BYTES, "0"):
        counts = APPENDED.load(
            lake, counter.watch(create_df(CHANGE_LOG_SCHEMA, [*valid, *invalid]))
        ).counts()
    assert (counts.written, counts.quarantined) == (3, 3)
    assert to_multiset(
        row[:5] for row in lake.table(f"{NAME}_quarantine").read().collect()
    ) == to_multiset(invalid)
    assert_tables_match_batches(Type4Tables.open(lake, NAME, CHANGE_LOG), [valid])
    assert counter.rows == 2 * len([*valid, *invalid])


def test_empty_and_valid_loads_quarantine_nothing_even_with_null_type_column(lake):
    for changes in ([], generate_updates(1, [0, 1])):
        counts = APPENDED.load(lake, create_df(CHANGE_LOG_SCHEMA, changes)).counts()
        assert (counts.written, counts.quarantined) == (len(changes), 0)
    APPENDED.load(
        lake,
        create_df(CHANGE_LOG_SCHEMA, generate_updates(1, [2])).selectExpr(
            "* EXCEPT (value)", "NULL AS value"
        ),
    )
    assert to_multiset(
        lake.table(NAME).read().select("arrival", "value")
    ) == to_multiset([(2, None)])
    assert not lake.table(f"{NAME}_quarantine").snapshot().folders


def test_append_mode_counts_recent_history_when_splitting_hot_keys(lake, splitting):
    batches = [generate_updates(0, range(15)), generate_updates(0, range(15, 30))]
    tables = load_batches(lake, APPENDED, batches)
    assert len(get_history_files(tables, 0)) > len(batches)
    assert_tables_match_batches(tables, batches)


@parametrize_modes
def test_rejects_reserved_versioning_column_name(lake, target):
    with pytest.raises(SchemaMismatchError, match="version"):
        target.load(
            lake,
            create_df(CHANGE_LOG_SCHEMA, BATCHES[0]).withColumnRenamed(
                "value", "Version"
            ),
        )


def test_corrections_take_precedence_regardless_of_load_order(lake):
    target = replace(
        VERSIONED,
        change_log=replace(CHANGE_LOG, prefer=("arrival DESC",)),
        corrections_win=True,
    )
    tables = load_batches(lake, target, [BATCHES[1], BATCHES[2], BATCHES[0]])
    assert_tables_match_batches(tables, [changes[::-1] for changes in BATCHES[::-1]])


@pytest.mark.parametrize(
    "target", [VERSIONED, CORRECTIONS_TARGET], ids=["resends lose", "corrections win"]
)
def test_newly_hot_key_is_split_without_extra_history_scans(
    lake, splitting, monkeypatch, target
):
    monkeypatch.setattr(type4, "BYPASS_RATIO", 10**6)
    other_changes = [
        change for key in range(1, 9) for change in generate_updates(key, range(3))
    ]
    first = [*generate_updates(0, range(15)), *other_changes[::2]]
    second = [*generate_updates(0, range(15, 30)), *other_changes[1::2]]
    tables = load_batches(lake, target, [first])
    history_count = tables.history.read().count()
    assert count_history_rows_read(lake, target, second) <= 2 * history_count
    assert len(get_history_files(tables, 0)) > 1
    assert_tables_match_batches(tables, [first, second])


def test_rerun_with_duplicates_and_null_keys_scans_history_at_most_twice(
    lake, splitting, monkeypatch
):
    monkeypatch.setattr(type4, "BYPASS_RATIO", 10**6)
    first = [*generate_updates(1, [0]), *generate_updates(2, [0])]
    second = [*generate_updates(1, [1, 1, 2]), *generate_updates(2, [0])]
    tables = load_batches(lake, VERSIONED, [first])
    source_rows = [*second, *generate_updates(None, [0])]
    stop_between_writes(lake, VERSIONED, source_rows, Run())
    history_count = tables.history.read().count()
    assert count_history_rows_read(lake, VERSIONED, source_rows) <= 2 * history_count
    assert_tables_match_batches(
        load_batches(lake, VERSIONED, [[], source_rows]), [first, second]
    )


def test_corrections_handle_duplicates_empty_loads_and_null_keys(lake, either_way):
    first = generate_updates(0, range(25))
    corrections = [
        (0, event_time, flag, 100 + arrival, None)
        for _, event_time, flag, arrival, _ in first[-2:]
    ]
    tables = load_batches(
        lake,
        CORRECTIONS_TARGET,
        [first, [], [*corrections, *corrections, *generate_updates(None, range(25))]],
    )
    assert_tables_match_batches(tables, [corrections, first])
    assert lake.table(f"{NAME}_quarantine").read().count() == 25


@pytest.mark.parametrize("filter_limit", [0, 1000])
def test_withdraw_replaces_removed_rows_with_their_resends(
    lake, bypassing, monkeypatch, filter_limit
):
    monkeypatch.setattr(type4, "USEFUL_KEYS", filter_limit)
    all_changes = [change for changes in BATCHES for change in changes]
    tables = load_batches(lake, VERSIONED, [all_changes[:200], all_changes[200:]])
    tables.withdraw(create_df(CHANGE_LOG_SCHEMA, all_changes), "arrival < 100")
    assert_tables_match_batches(tables, BATCHES[1:])


def test_withdraw_is_noop_when_no_rows_match(lake):
    tables = load_batches(lake, VERSIONED, [BATCHES[0]])
    tables.withdraw(create_df(CHANGE_LOG_SCHEMA, BATCHES[0]), "arrival < 0")
    assert_tables_match_batches(tables, [BATCHES[0]])


def test_repeated_load_writes_no_files_and_small_load_writes_history_for_changed_keys_only(
    spark, lake
):
    tables = load_batches(lake, VERSIONED, [BATCHES[0]])
    before = [table.snapshot() for table in (tables.current, tables.history)]
    load_batches(lake, VERSIONED, [BATCHES[0]])
    assert [table.snapshot() for table in (tables.current, tables.history)] == before
    assert not tables.current.unused_folders() and not tables.history.unused_folders()

    overlapping_batch = [*BATCHES[0], (3, datetime(2023, 1, 1), "D", 999, "new")]
    after = load_batches(lake, VERSIONED, [overlapping_batch]).history.snapshot()
    assert set(before[1].folders) < set(after.folders)
    added_files = set(after.read().inputFiles()) - set(before[1].read().inputFiles())
    assert {row.id for row in spark.read.parquet(*added_files).collect()} == {3}
    assert to_multiset(lake.read(tables.history.name)) == to_multiset(after.read())
    tables.history.compact()
    assert_tables_match_batches(tables, [overlapping_batch])


@pytest.mark.parametrize("filter_limit", [0, 1000])
def test_high_cardinality_load_runs_multiple_jobs_in_one_commit(
    lake, monkeypatch, filter_limit
):
    monkeypatch.setattr(type4, "KEYS_PER_JOB", 15)
    monkeypatch.setattr(type4, "USEFUL_KEYS", filter_limit)
    tables = load_batches(lake, VERSIONED, [BATCHES[0]])
    version = tables.current.snapshot().version
    counts = VERSIONED.load(lake, create_df(CHANGE_LOG_SCHEMA, BATCHES[1])).counts()
    after = tables.current.snapshot()
    assert (
        after.version == version + 1
        and len({folder.split("/")[0] for folder in after.folders}) == 2
    )
    assert sum(counts.metrics.values()) == tables.combined().count() - len(
        reference_versions(BATCHES[0])
    )
    assert_tables_match_batches(tables, BATCHES[:2])


def test_small_load_task_count_scales_with_keys_not_history_size(lake, monkeypatch):
    bulk_df = create_df(
        CHANGE_LOG_SCHEMA,
        [change for key in range(2000) for change in generate_updates(key, range(10))],
    )
    CORRECTIONS_TARGET.load(
        lake, bulk_df.selectExpr("* EXCEPT (value)", "sha2(id || at, 256) AS value")
    )
    before = lake.table(f"{NAME}_history").snapshot()
    monkeypatch.setattr("siltbed.tables.definition.TASK_BYTES", before.size // 16)
    tables = load_batches(
        lake,
        CORRECTIONS_TARGET,
        [[change for key in range(40) for change in generate_updates(key, [10])]],
    )
    assert (
        len(set(tables.history.read().inputFiles()) - set(before.read().inputFiles()))
        == BUCKETED_DEFINITION.buckets
    )


def test_append_mode_does_not_read_older_history_for_new_day(lake):
    tables = load_batches(lake, APPENDED, [BATCHES[0]])
    next_day = max(row[1] for row in BATCHES[0]) + timedelta(days=1)
    later_batches = [
        [(key, next_day + timedelta(days), "UD"[key % 2], 0, "x") for key in range(30)]
        for days in (1, 1, 0)
    ]
    with unreadable(tables.history.read()):
        load_batches(lake, APPENDED, later_batches)
    tables.history.compact()
    assert_tables_match_batches(
        load_batches(lake, APPENDED, [BATCHES[0], BATCHES[1]]),
        [BATCHES[0], *later_batches, BATCHES[1]],
    )


@parametrize_modes
def test_overwrite_resets_both_tables_and_other_save_modes_are_rejected(lake, target):
    tables = load_batches(lake, target, BATCHES[:2])
    overwrite_run = Run(save_mode="overwrite")
    for mode in ("append", "partition_load", "overwrite_schema", "merge_cdc"):
        with pytest.raises(LoadTypeRefused, match=mode):
            target.load(
                lake, create_df(CHANGE_LOG_SCHEMA, BATCHES[2]), Run(save_mode=mode)
            )
    target.load(lake, create_df(CHANGE_LOG_SCHEMA, []), Run(save_mode="overwrite"))
    assert_tables_match_batches(tables, BATCHES[:2])

    stop_between_writes(lake, target, BATCHES[2], overwrite_run)
    target.load(lake, create_df(CHANGE_LOG_SCHEMA, BATCHES[2]), overwrite_run)
    assert_tables_match_batches(tables, [BATCHES[2]])
    load_batches(lake, target, [BATCHES[0]])
    target.load(lake, create_df(CHANGE_LOG_SCHEMA, BATCHES[2]), overwrite_run)
    assert_tables_match_batches(tables, [BATCHES[2], BATCHES[0]])


def test_merge_cdc_overwrite_keeps_only_active_row_per_key(lake):
    target = replace(VERSIONED, mode="merge_cdc")
    target.load(lake, create_df(CHANGE_LOG_SCHEMA, BATCHES[0]))
    target.load(
        lake, create_df(CHANGE_LOG_SCHEMA, BATCHES[1]), Run(save_mode="overwrite")
    )
    assert to_multiset(lake.table(NAME).read()) == to_multiset(
        row[:5] for row in reference_versions(BATCHES[1]) if row[-1]
    )


# IDs inserted, updated and deleted on each of four days.
DAILY_CHANGES = {
    1: {"I": range(1, 11)},
    2: {"I": [11, 12, 13, 14], "U": [1, 2], "D": [3]},
    3: {"I": [3, 15, 16, 17], "U": [1, 8, 10, 11, 12], "D": [9, 13]},
    4: {"I": [17, 18, 19, 20], "U": [1, 8, 11], "D": [7, 14]},
}


@parametrize_modes
@pytest.mark.parametrize("order", ["1 1 2 2 3 4", "4 3 2 1", "1 4 2 3", "1234 1234 2"])
def test_daily_changes_produce_expected_current_and_history_rows(lake, target, order):
    def build_changes(day):
        return [
            (key, datetime(2008, 1, day), flag, 0, "x")
            for flag, keys in DAILY_CHANGES[day].items()
            for key in keys
        ]

    tables = load_batches(
        lake,
        target,
        [
            [row for day in days for row in build_changes(int(day))]
            for days in order.split()
        ],
    )
    current = tables.current.read().collect()
    history = tables.history.read().collect()
    expected_current = {
        1: [4, 5, 6],
        2: [2],
        3: [3, 10, 12, 15, 16],
        4: [1, 8, 11, 17, 18, 19, 20],
    }
    expected_history = {
        1: [1, 2, 3, 7, 8, 9, 10],
        2: [1, 3, 11, 12, 13, 14],
        3: [1, 8, 9, 11, 13, 17],
        4: [7, 14],
    }
    for rows, expected in ((current, expected_current), (history, expected_history)):
        assert sorted((row.at.day, row.id) for row in rows) == [
            (day, key) for day in expected for key in expected[day]
        ]
    if target is VERSIONED:
        end_dates = {(row.id, row.version): row.to_date for row in history}
        assert (end_dates[1, 4], end_dates[7, 2], end_dates[7, 1]) == (
            date(2008, 1, 1),
            date(2008, 1, 3),
            date.max,
        )
