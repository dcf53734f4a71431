"""Load requests from a control table of `request_no`, `slice_year`, `slice_month`, `slice_day` and `save_mode`."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from siltbed.functions.expressions import literal
from siltbed.functions.literals import create_literal_df
from siltbed.plans.runs import Run
from siltbed.sources.feeds import Feed
from siltbed.sources.landing import Landing
from siltbed.sources.timeslice import NO_DATE, Timeslice

logger = logging.getLogger(__name__)

_REPLACING_MODES = ("overwrite", "partition_load")


def build_requested_runs(requests_df: DataFrame) -> dict[int, Run]:
    """Build runs keyed and ordered by request number. Save modes other than overwrite and partition_load append.

    Each run's id is `request:<request_no>`, so reprocessing the control table skips completed requests.
    """
    return {
        request.request_no: Run(
            _timeslice(request),
            request.save_mode if request.save_mode in _REPLACING_MODES else "append",
            run_id=f"request:{request.request_no}",
        )
        for request in sorted(
            requests_df.collect(), key=lambda request: request.request_no
        )
    }


def summarise_matching_files(
    requests_df: DataFrame, feeds: Mapping[Feed, Landing]
) -> DataFrame:
    """Return the file count, record count and date range of the files matching each request and feed."""
    timeslices = {
        request.request_no: _timeslice(request) for request in requests_df.collect()
    }
    match_sql = ", ".join(
        f"if({timeslice.condition('file_date')}, {request_no}L, NULL)"
        for request_no, timeslice in timeslices.items()
    )
    file_stats_dfs = (
        feed.lines(landing)
        .groupBy("file_path", "file_date")
        .agg(F.expr(f"count_if({feed.is_record}) AS records"))
        .selectExpr(
            f"explode(CAST(array({match_sql}) AS ARRAY<BIGINT>)) AS request_no",
            f"{literal(feed.name)} AS feed",
            "file_date",
            "records",
        )
        for feed, landing in feeds.items()
    )
    request_feed_pairs = (
        {"request_no": request_no, "feed": feed.name}
        for request_no in timeslices
        for feed in feeds
    )
    schema = "request_no BIGINT, feed STRING, file_date DATE, records BIGINT"
    placeholder_df = create_literal_df(
        requests_df.sparkSession, request_feed_pairs, schema
    )
    agg_exprs = [
        "count(file_date) AS file_count",
        "coalesce(sum(records), 0) AS record_count",
        "min(file_date) AS first_date",
        "max(file_date) AS last_date",
    ]
    matched_df = reduce(DataFrame.unionByName, file_stats_dfs, placeholder_df).filter(
        "request_no IS NOT NULL"
    )
    return matched_df.groupBy("request_no", "feed").agg(*map(F.expr, agg_exprs))


def _timeslice(request: Row) -> Timeslice:
    try:
        return Timeslice(request.slice_year, request.slice_month, request.slice_day)
    except ValueError as error:
        logger.warning("request %s matches no date: %s", request.request_no, error)
        return NO_DATE
