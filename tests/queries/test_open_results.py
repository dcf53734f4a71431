"""Check queries that return estimates, run IDs or file counts against exact counts and bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from statistics import mean, median

import pytest

from siltbed.queries import changes, landing, landing_sql, quality, upkeep, upkeep_sql
from tests.queries.columns import run_and_check_schema
from tests.support import assert_matches_sql, query_duckdb


@pytest.fixture(params=["data_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_each_daily_run_tags_rows_with_unique_context_id(spark, tables):
    result_df = run_and_check_schema(landing.append_two_days, spark, tables)
    assert_matches_sql(
        result_df.drop("_context_id"), tables, landing_sql.TWO_DAY_JOINED_ROWS
    )
    runs = result_df.select("_partition_key", "_context_id").distinct().collect()
    assert len(runs) == len({run_id for _, run_id in runs if run_id}) == 2


def test_audit_log_records_load_counts_with_unique_context_ids(spark, tables):
    audit_df = run_and_check_schema(landing.audit_log, spark, tables)
    assert_matches_sql(audit_df.drop("context_id"), tables, landing_sql.LOAD_COUNTS)
    context_ids = [row.context_id for row in audit_df.collect()]
    assert all(context_ids) and len(set(context_ids)) == len(context_ids)


def test_compaction_preserves_rows_and_writes_one_file_per_month(spark, tables):
    monthly_df = run_and_check_schema(upkeep.compact_daily_files, spark, tables)
    assert_matches_sql(
        monthly_df.drop("files_before", "files_after", "bytes_after"),
        tables,
        upkeep_sql.MONTHLY_CONTENTS,
    )
    for month in monthly_df.collect():
        assert month.files_before >= month.timeslices
        assert month.files_after == 1 and month.bytes_after > 0


def test_zorder_preserves_rows(spark, tables):
    result_df = run_and_check_schema(upkeep.zorder_by_email_and_id, spark, tables)
    assert_matches_sql(
        result_df.drop("file_no"), tables, "SELECT * FROM customer_snapshots"
    )


def test_zorder_writes_balanced_files_with_narrow_ranges_in_both_columns(
    spark, data_dir
):
    rows = run_and_check_schema(
        upkeep.zorder_by_email_and_id, spark, data_dir
    ).collect()
    rows_by_file = defaultdict(list)
    for row in rows:
        rows_by_file[row.file_no].append(row)
    assert len(rows_by_file) >= 16
    assert max(map(len, rows_by_file.values())) <= 2 * len(rows) / len(rows_by_file)
    for column in ("email", "id"):
        all_values = sorted({row[column] for row in rows} - {None})
        file_values = [
            {row[column] for row in file_rows} - {None}
            for file_rows in rows_by_file.values()
        ]
        spans = [
            bisect_right(all_values, max(values)) - bisect_left(all_values, min(values))
            for values in file_values
            if values
        ]
        assert mean(spans) <= 0.5 * len(all_values)


def test_distinct_id_estimates_are_within_five_percent(spark, tables):
    keys_by_day, seen_keys = defaultdict(list), set()
    for day, key in query_duckdb(tables, "SELECT timeslice, id FROM cdc_feed"):
        keys_by_day[day].append(key)
    estimates = sorted(
        run_and_check_schema(changes.ids_per_load, spark, tables).collect()
    )
    assert [estimate.timeslice for estimate in estimates] == sorted(keys_by_day)
    for day, row_count, load_estimate, cumulative_estimate in estimates:
        keys = set(keys_by_day[day]) - {None}
        seen_keys |= keys
        assert row_count == len(keys_by_day[day])
        assert (load_estimate, cumulative_estimate) == pytest.approx(
            (len(keys), len(seen_keys)), rel=0.05
        )


def test_hot_ids_include_all_frequent_ids_and_exclude_rare_ids(spark, tables):
    counts = Counter(
        key
        for (key,) in query_duckdb(
            tables, "SELECT id FROM cdc_feed WHERE id IS NOT NULL"
        )
    )
    total = counts.total()
    hot_id_rows = run_and_check_schema(changes.hot_ids, spark, tables).collect()
    assert {row.id for row in hot_id_rows} >= {
        key for key, count in counts.items() if count >= 0.01 * total
    }
    for key, estimated_rows, total_rows in hot_id_rows:
        assert total_rows == total and counts[key] >= 0.005 * total
        assert estimated_rows == pytest.approx(counts[key], abs=0.005 * total)


def test_clustering_bounds_are_existing_values_near_target_quantiles(spark, tables):
    bounds = sorted(
        run_and_check_schema(upkeep.clustering_bounds, spark, tables).collect()
    )
    assert [bound.cut_no for bound in bounds] == list(range(1, 16))
    for column in ("id", "email"):
        rows = query_duckdb(
            tables,
            f"SELECT {column} FROM customer_snapshots WHERE {column} IS NOT NULL",
        )
        values = sorted(value for (value,) in rows)
        for bound in bounds:
            low_rank = bisect_left(values, bound[f"{column}_bound"])
            high_rank = bisect_right(values, bound[f"{column}_bound"])
            assert low_rank < high_rank
            assert (
                low_rank / len(values) - 0.01
                <= bound.cut_no / 16
                <= high_rank / len(values) + 0.01
            )


def test_learned_thresholds_outperform_median_baseline_on_holdout_days(spark, data_dir):
    daily_counts = dict(
        query_duckdb(
            data_dir, "SELECT timeslice, count(*) FROM cdc_feed GROUP BY timeslice"
        )
    )
    baseline = median(
        count for day, count in daily_counts.items() if day < date(2022, 8, 1)
    )
    predictions = run_and_check_schema(
        quality.learned_thresholds, spark, data_dir
    ).collect()
    assert {row.timeslice: row.actual_rows for row in predictions} == {
        day: count for day, count in daily_counts.items() if day >= date(2022, 8, 1)
    }
    errors = [abs(row.actual_rows - row.expected_rows) for row in predictions]
    assert mean(errors) < mean(abs(row.actual_rows - baseline) for row in predictions)
    for row in predictions:
        assert 0 <= row.min_rows <= row.expected_rows <= row.max_rows
        assert row.breached == (not row.min_rows <= row.actual_rows <= row.max_rows)
