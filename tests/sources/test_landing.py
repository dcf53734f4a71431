"""Tests for timeslices, path patterns and reading the matching landing files."""

from dataclasses import replace
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.types import StructType

from siltbed import Folder, Run, Timeslice
from siltbed.sources.feeds import Feed
from siltbed.sources.landing import LineTable
from siltbed.sources.timeslice import PathPattern
from tests.support import to_multiset, create_df, create_landing_folder, session_setting

PATTERN = PathPattern("in/%Y%m/feed_%Y%m%d.csv")
FILES = {
    "in/202112/feed_20211211.csv": "\ufeffid\r\n1\r\n",
    "in/202207/feed_20220711.csv": "id\n2\n\n  \nid\nx\n",
    "in/202207/feed_20220712.csv/part-0": "3\n",
    "in/202207/feed_20220712.csv/part-1": "4",
    "in/202207/feed_20220713.csv": "",
    "in/202207/feed_20220711.csv.tmp": "9\n",
    "in/202207/feed_extra_20220711.csv": "9\n",
    "in/202208/feed_20220711.csv": "9\n",
    "in/202202/feed_20220230.csv": "9\n",
}


@pytest.fixture
def feed(spark):
    return Feed("feed", PATTERN, StructType.fromDDL("id BIGINT"))


@pytest.fixture(params=["folder", "table"])
def landing(request, spark, tmp_path):
    if request.param == "folder":
        return create_landing_folder(tmp_path / "a folder [with] 100% odd+name", FILES)
    lines = [
        (path.split("/part-")[0], line)
        for path, text in FILES.items()
        for line in text.split("\n")
    ]
    numbered_lines = [(line_no, *line) for line_no, line in enumerate(lines)]
    return LineTable(
        create_df("n INT, file_path STRING, raw_line STRING", numbered_lines[::-1]),
        order=("n",),
    )


def test_timeslice_parts_are_numbers_or_wildcards():
    assert (
        Timeslice("2022", "07", "*")
        == Timeslice(2022, 7)
        == Timeslice.parse("2022-7-*")
    )
    assert str(Timeslice(2022, 7)) == "2022-07-*"
    assert Timeslice(2022, 7, 11).single_day() == date(2022, 7, 11)
    assert Timeslice(2022, 2, 30).single_day() is None


@pytest.mark.parametrize("text", ["2022-07", "2022-July-01", "2022-0?-01", "2022--01"])
def test_invalid_timeslices_are_rejected(text):
    with pytest.raises(ValueError):
        Timeslice.parse(text)


def test_run_defaults_to_current_utc_date():
    start_date = datetime.now(UTC).date()
    assert start_date <= Run().timeslice.single_day() <= datetime.now(UTC).date()


@pytest.mark.parametrize(
    ("timeslice", "ids"),
    [
        ("2022-07-12", {3, 4}),
        ("2022-*-*", {2, 3, 4}),
        ("*-*-11", {1, 2}),
        ("*-*-*", {1, 2, 3, 4}),
        ("1999-*-*", set()),
    ],
)
def test_scan_reads_only_files_matching_timeslice(feed, landing, timeslice, ids):
    assert {
        row.id for row in feed.scan(landing, Timeslice.parse(timeslice)).collect()
    } - {None} == ids


def test_file_counts_exclude_headers_and_blank_lines_and_include_empty_files(
    feed, landing
):
    assert sorted(map(tuple, feed.file_counts(landing).collect())) == [
        ("in/202112/feed_20211211.csv", date(2021, 12, 11), 1, 0),
        ("in/202207/feed_20220711.csv", date(2022, 7, 11), 2, 1),
        ("in/202207/feed_20220712.csv", date(2022, 7, 12), 2, 0),
        ("in/202207/feed_20220713.csv", date(2022, 7, 13), 0, 0),
    ]


def test_scan_prunes_files_outside_timeslice(feed, tmp_path):
    (input_file,) = feed.scan(
        create_landing_folder(tmp_path, FILES), Timeslice(2022, 7, 11)
    ).inputFiles()
    assert input_file.endswith("202207/feed_20220711.csv")


def test_restore_preserves_line_order_and_prevents_path_traversal(spark, tmp_path):
    # The path traversal attempts are synthetic test data.
    lines = [
        (2, "in/a.csv", "second"),
        (1, "in/a.csv", "first"),
        (3, "../outside", "x"),
        (4, f"{tmp_path}/b", "x"),
    ]
    archive = LineTable(
        create_df("n INT, file_path STRING, raw_line STRING", lines), order=("n",)
    )
    archive.restore(Folder.at(spark, str(tmp_path / "root")))
    assert [
        part_file.read_text()
        for part_file in (tmp_path / "root/in/a.csv").glob("part-*")
    ] == ["first\nsecond\n"]
    assert [path.name for path in tmp_path.iterdir()] == ["root"]


@pytest.mark.parametrize(
    ("header", "records"),
    [(True, "1 2 id x 4"), (False, "id 1 id 2 id x 3 4"), ("x", "id 1 id 2 id 3 4")],
)
def test_header_can_be_first_line_explicit_text_or_absent(
    feed, landing, header, records
):
    result_df = (
        replace(feed, header=header)
        .scan(landing)
        .selectExpr("coalesce(CAST(id AS STRING), _corrupt_record)")
    )
    assert to_multiset(result_df) == to_multiset(zip(records.split()))


def test_header_is_skipped_once_across_part_files_and_splits(spark, feed, tmp_path):
    line_expr = "if(id < 3, ' ', CAST(id AS STRING)) AS raw_line"
    lines_df = (
        spark.range(2000)
        .repartition(5)
        .selectExpr("id", "'in/202207/feed_20220711.csv' AS file_path", line_expr)
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        landing = LineTable(lines_df, order=("id",)).restore(
            Folder.at(spark, str(tmp_path)), in_order=True
        )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        result_df = replace(feed, header=True).scan(landing)
        assert len(result_df.inputFiles()) > 1 and to_multiset(
            result_df.select("id")
        ) == to_multiset(zip(range(4, 2000)))
