"""Tests for reprocessing exception records and releasing quarantined rows. The malformed lines are synthetic."""

from dataclasses import replace

import pytest

from siltbed import Run, Timeslice
from siltbed.plans import recovery
from tests.support import to_multiset

EXCEPTIONS_TABLE = "landing.orders_exceptions"


def stop_before_second_write(monkeypatch, move_rows):
    with monkeypatch.context() as patch:
        patch.setattr(recovery._ExactlyOnceMove, "finish", lambda *_: None)
        move_rows()


@pytest.mark.parametrize("stops", [False, True])
def test_exception_records_are_recovered_exactly_once(shop, monkeypatch, stops):
    def reprocess():
        corrected_feed = replace(dataflow.sources[0].feed, separator=";")
        recovery.reprocess(
            shop.lake.table(EXCEPTIONS_TABLE),
            corrected_feed,
            shop.lake.create("raw.recovered"),
        )

    dataflow = shop.dataflow()
    shop.deliver(1, "1;1", "1;1", "oops")
    dataflow.run(Run(Timeslice(2022, 1, 1)))
    if stops:
        stop_before_second_write(monkeypatch, reprocess)
    shop.deliver(2, "2;2")
    dataflow.run(Run(Timeslice(2022, 1, 2)))
    reprocess()
    reprocess()
    assert shop.stored("raw.recovered") == to_multiset([(1, 1), (1, 1), (2, 2)])
    assert shop.stored(EXCEPTIONS_TABLE, "_corrupt_record") == to_multiset([("oops",)])


@pytest.mark.parametrize("stops", [False, True])
def test_quarantined_rows_are_released_exactly_once(shop, monkeypatch, stops):
    dataflow = shop.dataflow()
    shop.deliver(1, "1,1", "2,150", "3,250", ",150")
    dataflow.run(Run(Timeslice(2022, 1, 1)))
    shop.lake.table("raw.orders").alter(checks={"medium": "size < 200"})
    if stops:
        stop_before_second_write(
            monkeypatch, lambda: recovery.release(shop.lake, dataflow.targets[0])
        )
    recovery.release(shop.lake, dataflow.targets[0])
    assert shop.stored() == to_multiset([(1, 1), (2, 150)])
    assert shop.stored("raw.orders_quarantine", "id, broken_rules") == to_multiset(
        [(3, "medium"), (None, "id_not_null")]
    )


def test_release_into_overwrite_target_raises(shop):
    with pytest.raises(ValueError, match="overwrite"):
        recovery.release(
            shop.lake, shop.dataflow(target={"mode": "overwrite"}).targets[0]
        )
