"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from siltbed.queries import changes, exports, quality, scans, upkeep
from siltbed.tables.definition import PartitioningOverridden
from tests.support import explain_plan

# Maximum number of shuffles allowed per report when there are no hot keys.
SHUFFLE_COUNTS = {
    changes.ranked_keys: 1,
    changes.history_appends: 1,
    changes.attribute_changes: 1,
    changes.sequence_anomalies: 1,
    changes.customers_at_month_ends: 2,
    changes.preferences_with_customer: 2,
    changes.hot_ids: 1,
    quality.violation_report: 1,
    quality.join_losses: 1,
    exports.file_inventory: 1,
    scans.scan_csv: 0,
    scans.scan_json_lines: 0,
}


@pytest.mark.parametrize("query", SHUFFLE_COUNTS, ids=lambda query: query.__name__)
def test_reports_stay_within_shuffle_limit_without_joins_or_python_udfs(
    spark, data_dir, query
):
    plan = explain_plan(query(spark, data_dir))
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        <= SHUFFLE_COUNTS[query]
    )
    assert not re.search("Join|Cartesian|Python", plan)


def test_report_uses_column_pruning_and_predicate_pushdown(spark, data_dir):
    plan = explain_plan(changes.ranked_keys(spark, data_dir))
    assert (
        "ReadSchema: struct<extract_date:timestamp_ntz,load_flag:string,id:bigint>"
        in plan
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(id\)", plan)


def test_lines_are_parsed_once_and_feed_filter_is_pushed_down(spark, data_dir):
    plan = explain_plan(quality.join_losses(spark, data_dir))
    assert plan.count("from_csv(") == 2
    assert "StringContains(file_path,/customer_preferences_)" in plan


def test_reading_one_month_uses_partition_pruning(spark, data_dir):
    with pytest.warns(PartitioningOverridden):
        plan = explain_plan(upkeep.read_one_month(spark, data_dir))
    assert re.search(
        r"PartitionFilters: .*_partition_key#\d+ >= 20220701.*allow_contact", plan
    )
    assert "Filter (" not in plan
