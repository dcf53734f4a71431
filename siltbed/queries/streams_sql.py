"""Expected final states of the streams, as DuckDB SQL."""

from siltbed.queries.history_sql import versioned_files
from siltbed.queries.inputs_sql import (
    CHANGE_COLUMNS,
    CSV_FILE_COUNTS,
    DEDUPED_CHANGES,
    LATEST_CHANGES,
    versioned_changes,
)

VERSIONED_FILES = versioned_files("file_date")
APPENDED_FEED = f"SELECT table_name, row_id, {CHANGE_COLUMNS} FROM {versioned_changes(DEDUPED_CHANGES, 'raw.cdc_append_customer')}"
CURRENT_CUSTOMERS = (
    f"SELECT row_id, {CHANGE_COLUMNS} FROM {LATEST_CHANGES} WHERE active"
)
DISTINCT_CHANGES = f"SELECT DISTINCT {CHANGE_COLUMNS} FROM cdc_feed"

HOURLY_COUNTS = """
SELECT date_trunc('hour', extract_date) AS hour_start, count(*) FILTER (load_flag = 'I') AS inserts,
       count(*) FILTER (load_flag = 'U') AS updates, count(*) FILTER (load_flag = 'D') AS deletes,
       count(*) - inserts - updates - deletes AS other_rows,
       count(*) FILTER (timeslice > extract_date::DATE) AS late_rows
FROM cdc_feed WHERE extract_date IS NOT NULL GROUP BY hour_start"""

FILE_STATUS = f"""
SELECT file_path, records, exceptions, exception_percent,
       CASE WHEN records > 100000000 OR exceptions > 50 OR exception_percent > 80 THEN 'error'
            WHEN records > 1000 OR exceptions > 0 OR feed = 'customer' AND records = 0 THEN 'warning'
            ELSE 'ok' END AS status
FROM {CSV_FILE_COUNTS}"""
