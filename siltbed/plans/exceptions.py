"""Store malformed records in an exceptions table and in date-partitioned folders."""

from __future__ import annotations

from urllib.parse import quote as url_quote

from pyspark.sql import DataFrame

from siltbed.functions.expressions import date_key, literal, start_of_day
from siltbed.functions.parsing import CORRUPT
from siltbed.plans.runs import Run
from siltbed.sources.feeds import filter_malformed
from siltbed.storage import Folder


def to_exception_records(records_df: DataFrame, feed_name: str, run: Run) -> DataFrame:
    """Return a feed's malformed records in the schema shared by all exceptions tables."""
    return filter_malformed(records_df).selectExpr(
        f"{literal(feed_name)} AS feed",
        "file_path AS _filename",
        f"{start_of_day('file_date')} AS _timeslice",
        CORRUPT,
        f"{run.context_sql('file_date')} AS _context_id",
    )


def write_bad_records(exceptions_df: DataFrame, folder: Folder, run: Run) -> None:
    """Write exception records as JSON Lines to `<folder>/<yyyyMMdd>/<run>` for the data provider to review."""
    staging_dir = folder.new_child("_staging_")
    dated_df = exceptions_df.selectExpr("*", f"{date_key('_timeslice')} AS day")
    dated_df.hint("rebalance", "day").write.partitionBy("day").json(staging_dir.path)
    for partition in staging_dir.glob("day=*"):
        destination = (
            folder
            / partition.removeprefix("day=")
            / url_quote(f"run-{run.run_id}-{run.sequence}", safe="")
        )
        if not destination.exists():
            (staging_dir / partition).move_to(destination)
    staging_dir.remove()
