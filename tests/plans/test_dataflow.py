"""Tests for configured dataflows that load files into tables. The malformed lines are synthetic test data."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pytest

from siltbed import Run, Timeslice
from siltbed.errors import (
    ConstraintViolationError,
    MissingFilesError,
    ThresholdBreachError,
)
from siltbed.plans.dataflow import unchanged
from siltbed.plans.runs import AUDIT_TABLE
from tests.support import to_multiset, create_landing_folder

JANUARY = Timeslice(2022, 1)


def day(day_of_month, save_mode=None):
    return Run(Timeslice(2022, 1, day_of_month), save_mode)


def test_routes_every_record_to_target_quarantine_or_exceptions(shop):
    shop.deliver(1, "1,10", "1,10", "2,100", ",5", "oops")
    (record,) = shop.dataflow(source={"bad_records_path": "bad"}).run(day(1))

    assert shop.stored() == to_multiset([(1, 10), (1, 10)])
    assert shop.stored("raw.orders_quarantine", "size, broken_rules") == to_multiset(
        [(100, "small"), (5, "id_not_null")]
    )
    assert shop.stored(
        "landing.orders_exceptions", "_filename, _corrupt_record"
    ) == to_multiset([("in/orders_20220101.csv", "oops")])
    (bad_records_file,) = Path(shop.lake.root.path.removeprefix("file:")).glob(
        "bad/20220101/*/part-*"
    )
    assert json.loads(bad_records_file.read_text())["_corrupt_record"] == "oops"

    source_metrics = record.sources["landing.orders"]
    target_metrics = record.targets["raw.orders"]
    assert (
        source_metrics.records,
        source_metrics.exceptions,
        target_metrics.quarantined,
        target_metrics.written,
    ) == (5, 1, 2, 2)
    assert shop.stored(AUDIT_TABLE, "status, breaches[0].level") == to_multiset(
        [("succeeded", "warning")]
    )


def test_save_modes_apply_in_order_and_empty_overwrite_preserves_data(shop):
    for day_of_month in (1, 2, 3):
        shop.deliver(day_of_month, f"{day_of_month},1")
    runs = [
        day(1),
        day(2, "overwrite"),
        day(2),
        day(3),
        day(3),
        day(2, "partition_load"),
        day(9, "overwrite"),
    ]
    assert len(shop.dataflow().run_all(runs)) == len(runs)
    assert shop.stored() == to_multiset([(2, 1), (3, 1), (3, 1)])


def test_empty_overwrite_prepared_before_first_load_preserves_data(shop):
    shop.deliver(1, "1,1")
    empty_overwrite = shop.dataflow().prepare(day(9, "overwrite"))
    shop.dataflow().run(day(1))
    empty_overwrite.publish()
    assert shop.stored() == to_multiset([(1, 1)])


def test_overwrite_schema_can_drop_required_column_and_change_type(shop):
    def change_schema(load):
        return unchanged(load).selectExpr("size / 2 AS size", "_timeslice")

    shop.deliver(1, "1,1", "2,300")
    shop.dataflow().run(day(1))
    shop.dataflow(transform=change_schema).run_all(
        [day(9, "overwrite_schema"), day(1, "overwrite_schema")]
    )
    assert shop.stored(columns="* EXCEPT (_timeslice)") == to_multiset([(0.5,)])
    assert shop.stored("raw.orders_quarantine", "size, size_double") == to_multiset(
        [(300, None), (None, 150.0)]
    )


def test_error_threshold_refuses_only_breaching_day(shop):
    shop.deliver(1, "1,1", "oops", "oops")
    shop.deliver(2, "2,1", "oops")
    records = shop.dataflow(on_error_threshold="refuse").run(Run(JANUARY, by_day=True))
    assert [(record.timeslice, record.status) for record in records] == [
        ("2022-01-01", "refused"),
        ("2022-01-02", "succeeded"),
    ]
    assert shop.stored() == to_multiset([(2, 1)])
    assert shop.stored("landing.orders_exceptions", "_corrupt_record") == to_multiset(
        [("oops",)] * 3
    )


def test_rerun_after_threshold_failure_succeeds_once_file_is_fixed(shop):
    shop.deliver(1, "1,1", "oops", "oops")
    dataflow = shop.dataflow(on_error_threshold="fail", retries=2)
    run = day(1)
    for _ in range(2):
        with pytest.raises(ThresholdBreachError):
            dataflow.run(run)
    shop.deliver(1, "1,1")
    dataflow.run(run)
    assert shop.stored() == to_multiset([(1, 1)])
    assert shop.stored(AUDIT_TABLE, "status") == to_multiset(
        [("refused",), ("refused",), ("succeeded",)]
    )


def test_constraint_violation_can_fail_entire_load_without_retry(shop):
    shop.deliver(1, "1,1", "2,100")
    with pytest.raises(ConstraintViolationError, match="small"):
        shop.dataflow(target={"on_violation": "fail"}, retries=2).run(day(1))
    assert not shop.stored() and shop.stored(AUDIT_TABLE, "status") == to_multiset(
        [("failed",)]
    )


def test_runs_after_failure_are_not_published(shop):
    shop.deliver(1, "1,1")
    shop.deliver(3, "3,1")
    with pytest.raises(MissingFilesError):
        shop.dataflow(source={"required": True}).run_all([day(1), day(2), day(3)])
    assert shop.stored() == to_multiset([(1, 1)])


def test_transient_failures_are_audited_and_retried(shop):
    failures = [OSError("storage hiccup")]

    def flaky_transform(load):
        if failures:
            raise failures.pop()
        return unchanged(load)

    shop.deliver(1, "1,1", "oops")
    shop.dataflow(transform=flaky_transform, retries=1).run(day(1))
    assert shop.stored() == to_multiset([(1, 1)])
    assert shop.stored("landing.orders_exceptions", "_corrupt_record") == to_multiset(
        [("oops",)]
    )
    expected_attempts = [("failed", "OSError: storage hiccup"), ("succeeded", None)]
    assert shop.stored(AUDIT_TABLE, "status, error") == to_multiset(expected_attempts)


@pytest.mark.parametrize(
    "table",
    ["landing.orders_exceptions", "raw.orders_quarantine", "raw.orders", AUDIT_TABLE],
)
def test_run_interrupted_at_any_write_completes_exactly_once(shop, table):
    shop.deliver(1, "1,1", "2,100", "oops")
    run = day(1)
    shop.dataflow().prepare(run).stop_before(table)
    assert bool(shop.stored()) == (table == AUDIT_TABLE)
    assert len(shop.dataflow().run(run)) == 1
    assert shop.dataflow().run(run) == []
    assert shop.stored() == to_multiset([(1, 1)]) and shop.stored(
        "raw.orders_quarantine"
    ) == to_multiset([(2, 100)])
    assert shop.stored("landing.orders_exceptions", "_corrupt_record") == to_multiset(
        [("oops",)]
    )
    assert shop.stored(AUDIT_TABLE, "status") == to_multiset(
        [("failed",), ("succeeded",)]
    )


def test_schema_inferred_from_first_file_is_enforced_on_later_files(shop):
    shop.deliver(1, "1,1.5")
    shop.deliver(2, "2,3", "3,large")
    source_options = {"infer_schema": True, "header": ["id", "size"]}
    shop.dataflow(source=source_options, target={"definition": None}).run_all(
        [day(1), day(2)]
    )
    assert shop.stored() == to_multiset([(1, 1.5), (2, 3.0)])
    assert shop.stored("landing.orders_exceptions", "_corrupt_record") == to_multiset(
        [("3,large",)]
    )


def test_transform_returning_undeclared_target_raises(shop):
    with pytest.raises(ValueError, match="raw.other"):
        shop.dataflow(transform=lambda load: {"raw.other": unchanged(load)}).run(day(1))


@pytest.mark.parametrize("stop", [None, "raw.orders", AUDIT_TABLE])
@pytest.mark.parametrize("save_mode", ["append", "overwrite"])
def test_backfill_rerun_loads_only_corrected_days(shop, save_mode, stop):
    shop.deliver(1, "1,1", "oops", "oops")
    shop.deliver(2, "2,1", "2,100", "cut")
    dataflow = shop.dataflow(on_error_threshold="refuse")
    run = Run(JANUARY, save_mode, by_day=True)
    if stop:
        dataflow.prepare(run).stop_before(stop)
    else:
        dataflow.run(run)
        assert [(record.timeslice, record.status) for record in dataflow.run(run)] == [
            ("2022-01-01", "refused")
        ]
    shop.deliver(1, "1,1", "1,100", "still bad")
    assert ("2022-01-01", "succeeded") in [
        (record.timeslice, record.status) for record in dataflow.run(run)
    ]
    assert dataflow.run(run) == []
    assert shop.stored() == to_multiset([(1, 1), (2, 1)]) and shop.stored(
        "raw.orders_quarantine"
    ) == to_multiset([(1, 100), (2, 100)])
    assert shop.stored("landing.orders_exceptions", "_corrupt_record") == to_multiset(
        zip(["oops", "oops", "cut", "still bad"])
    )


def test_disabled_load_type_writes_only_audit_record(shop):
    shop.deliver(1, "1,1", "oops")
    dataflow = shop.dataflow(load_types=["append"])
    dataflow.run(day(1, "overwrite"))
    assert [table.name for table in dataflow.lake.tables()] == [AUDIT_TABLE]
    assert shop.stored(AUDIT_TABLE, "status, error") == to_multiset(
        [("refused", "the load type full_load is not enabled")]
    )
    assert [
        record.status for record in dataflow.run_all([day(1, "partition_load"), day(1)])
    ] == ["refused", "succeeded"]
    assert shop.stored() == to_multiset([(1, 1)])


def test_line_with_huge_field_count_is_routed_to_exceptions(shop):
    shop.deliver(1, "1,1", "," * 100_000)
    shop.dataflow().run(day(1))
    assert shop.stored() == to_multiset([(1, 1)])
    assert shop.stored(
        "landing.orders_exceptions", "length(_corrupt_record)"
    ) == to_multiset([(100_000,)])


def test_infers_column_names_from_arbitrary_header(shop):
    create_landing_folder(
        shop.root, {"in/orders_20220101.csv": '\n"Order, No";"size"\n1;2.5\n'}
    )
    source_options = {"header": True, "separator": ";", "infer_schema": True}
    (record,) = shop.dataflow(source=source_options, target={"definition": None}).run(
        day(1)
    )
    assert (
        record.sources["landing.orders"].records,
        record.sources["landing.orders"].exceptions,
    ) == (1, 0)
    assert shop.lake.table("raw.orders").read().dtypes[:2] == [
        ("Order, No", "bigint"),
        ("size", "double"),
    ]


def test_lineage_columns_are_cast_to_target_types(shop):
    shop.deliver(1, "1,1")
    source_options = {"lineage": {"timeslice": "_day", "load_time": "_loaded"}}
    target_options = {
        "definition": None,
        "columns": ["id BIGINT", "size BIGINT", "_DAY TIMESTAMP", "_loaded TIMESTAMP"],
    }
    run = Run(Timeslice(2022, 1, 1), load_time=datetime(2022, 3, 13, 2, 30))
    shop.dataflow(source_options, target_options).run(run)
    epoch_seconds = run.load_time.replace(tzinfo=UTC).timestamp()
    assert shop.stored(columns="string(_day), unix_seconds(_loaded)") == to_multiset(
        [("2022-01-01 00:00:00", epoch_seconds)]
    )
