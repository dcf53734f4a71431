"""Expected results of the landing loads, as DuckDB SQL."""

from siltbed.queries.inputs_sql import (
    CHANGE_COLUMNS,
    LINE_CONTENT,
    CSV_CHANGES,
    CSV_CUSTOMERS,
    CSV_FILE_COUNTS,
    CSV_PREFERENCES,
    CUSTOMER_COLUMNS,
    CUSTOMER_FIELDS,
    IS_VALID_CUSTOMER,
    IS_VALID_CHANGE,
    JSON_CUSTOMERS,
    JSON_PREFERENCES,
    NEWEST_FIRST,
    REQUEST_MATCHES,
    csv_records,
    feed_lines,
)

_RAW_COLUMNS = f"""{CUSTOMER_COLUMNS}, allow_contact, file_date::TIMESTAMP AS _timeslice,
    strftime(file_date, '%Y%m%d')::INTEGER AS _partition_key"""
_JOINED_ROWS = f"(SELECT c.*, allow_contact FROM {CSV_CUSTOMERS} c JOIN {CSV_PREFERENCES} USING (id, file_date))"
_VALID_JOINED_ROWS = f"(SELECT * FROM {_JOINED_ROWS} WHERE {IS_VALID_CUSTOMER})"

ALL_JOINED_ROWS = f"SELECT {_RAW_COLUMNS} FROM {_VALID_JOINED_ROWS}"
TWO_DAY_JOINED_ROWS = (
    f"{ALL_JOINED_ROWS} WHERE file_date IN (DATE '2022-07-11', DATE '2022-07-12')"
)
JULY_JOINED_ROWS = (
    f"{ALL_JOINED_ROWS} WHERE file_date BETWEEN DATE '2022-07-01' AND DATE '2022-07-31'"
)
JUNE_AND_JULY_JOINED_ROWS = (
    f"{ALL_JOINED_ROWS} WHERE file_date BETWEEN DATE '2022-06-01' AND DATE '2022-07-31'"
)

JOINED_ROWS_WITHIN_THRESHOLDS = f"""
{ALL_JOINED_ROWS} WHERE file_date NOT IN (
    SELECT file_date FROM {CSV_FILE_COUNTS}
    WHERE records > 100000000 OR exceptions > 50 OR exception_percent > 80)"""

YEAR_JOINED_ROWS = f"""
SELECT {_RAW_COLUMNS}
FROM {CSV_CUSTOMERS} JOIN (SELECT id, allow_contact FROM {CSV_PREFERENCES} WHERE year(file_date) = 2022) USING (id)
WHERE year(file_date) = 2022 AND {IS_VALID_CUSTOMER}"""

CUSTOMERS_ONLY = f"""
SELECT {CUSTOMER_COLUMNS}, NULL::BOOLEAN AS allow_contact, file_date::TIMESTAMP AS _timeslice
FROM {CSV_CUSTOMERS} WHERE year(file_date) = 2022 AND id IS NOT NULL AND {IS_VALID_CUSTOMER}"""

JSON_JOINED_ROWS = f"SELECT {_RAW_COLUMNS} FROM {JSON_CUSTOMERS} JOIN {JSON_PREFERENCES} USING (id, file_date)"

REQUESTED_JOINED_ROWS = f"""
WITH batches AS MATERIALIZED (
    SELECT f.*, request_no, save_mode FROM load_requests r JOIN {_VALID_JOINED_ROWS} f ON {REQUEST_MATCHES}),
written AS (SELECT DISTINCT request_no, save_mode, file_date, allow_contact FROM batches)
SELECT {_RAW_COLUMNS}, request_no FROM batches b
WHERE NOT EXISTS (
    SELECT 1 FROM written later
    WHERE later.request_no > b.request_no
      AND (later.save_mode = 'overwrite'
           OR later.save_mode = 'partition_load' AND later.file_date = b.file_date
              AND later.allow_contact IS NOT DISTINCT FROM b.allow_contact))"""

ENABLED_REQUESTS = f"""
WITH batches AS MATERIALIZED (
    SELECT request_no, save_mode, file_date, allow_contact, count(*) AS pairs
    FROM load_requests r JOIN {_VALID_JOINED_ROWS} f ON {REQUEST_MATCHES}
    WHERE save_mode IS DISTINCT FROM 'overwrite' GROUP BY ALL),
lives AS (
    SELECT *, min(request_no) FILTER (save_mode = 'partition_load') OVER (
        PARTITION BY file_date, allow_contact ORDER BY request_no
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS replaced_by
    FROM batches)
SELECT r.request_no,
       CASE r.save_mode WHEN 'overwrite' THEN 'full_load' WHEN 'partition_load' THEN r.save_mode
                        ELSE 'append' END AS load_type,
       r.save_mode IS DISTINCT FROM 'overwrite' AS accepted,
       coalesce(sum(pairs) FILTER (b.request_no = r.request_no), 0)::BIGINT AS written_rows,
       coalesce(sum(pairs) FILTER ((replaced_by <= r.request_no) IS NOT TRUE), 0)::BIGINT AS rows_after
FROM load_requests r LEFT JOIN lives b ON b.request_no <= r.request_no GROUP BY r.request_no, r.save_mode"""

_WITHOUT_FIRST_LINES = f"""(
    SELECT file_path, if(line_id = min(line_id) FILTER (trim({LINE_CONTENT}, ' ') <> '') OVER (PARTITION BY file_path),
                         '', raw_line) AS raw_line
    FROM landing_csv)"""
_BELOW_HEADERS = f"""(
    SELECT * REPLACE (trim(line, ' ') <> '' AS is_record)
    FROM {feed_lines(_WITHOUT_FIRST_LINES, "customer", CUSTOMER_FIELDS)})"""


def _backfill_attempts(pass_no: int, separator: str) -> str:
    return f"""
        SELECT file_date, {pass_no} AS pass_no, count(malformed) AS read, count(*) FILTER (malformed) AS bad,
               100 * bad > 80 * read AS refused, count(id) FILTER ({IS_VALID_CUSTOMER}) AS fit
        FROM (SELECT DISTINCT file_date FROM {_BELOW_HEADERS})
        LEFT JOIN {csv_records(_BELOW_HEADERS, CUSTOMER_FIELDS, separator)} USING (file_date) GROUP BY file_date"""


BACKFILL_PASSES = f"""
SELECT file_date AS timeslice, pass_no, if(skipped, 'skipped', if(refused, 'refused', 'loaded')) AS outcome,
       if(skipped, 0, read) AS records, if(skipped, 0, bad) AS malformed_records,
       sum(if(skipped OR refused, 0, fit)) OVER (PARTITION BY file_date ORDER BY pass_no)::BIGINT AS stored_rows
FROM (SELECT *, NOT lag(refused, 1, true) OVER (PARTITION BY file_date ORDER BY pass_no) AS skipped
      FROM ({_backfill_attempts(1, ",")} UNION ALL {_backfill_attempts(2, ";")}))"""

LOAD_COUNTS = f"""
WITH files AS (
    SELECT file_date,
           sum(if(feed = 'customer', records, 0))::BIGINT AS customer_records,
           sum(if(feed = 'customer', exceptions, 0))::BIGINT AS customer_exceptions,
           sum(if(feed = 'customer', 0, records))::BIGINT AS preference_records,
           sum(if(feed = 'customer', 0, exceptions))::BIGINT AS preference_exceptions
    FROM {CSV_FILE_COUNTS} GROUP BY file_date),
pairs AS (
    SELECT file_date, count(*) AS joined, count(*) FILTER ({IS_VALID_CUSTOMER}) AS written
    FROM {_JOINED_ROWS} GROUP BY file_date)
SELECT file_date AS timeslice, files.* EXCLUDE (file_date), coalesce(joined, 0) AS joined_rows,
       coalesce(joined - written, 0) AS quarantined_rows, coalesce(written, 0) AS written_rows
FROM files LEFT JOIN pairs USING (file_date)"""

CUSTOMER_DIRECTORY = f"""
WITH changes AS (
    SELECT file_date, {CHANGE_COLUMNS}, 'cdc' AS channel FROM {CSV_CHANGES}
    UNION ALL SELECT file_date, file_date::TIMESTAMP, 'U', {CUSTOMER_COLUMNS}, 'csv' FROM {CSV_CUSTOMERS}
    UNION ALL SELECT file_date, file_date::TIMESTAMP, 'U', {CUSTOMER_COLUMNS}, 'jsonl' FROM {JSON_CUSTOMERS}),
yearly AS (
    SELECT * FROM changes WHERE {IS_VALID_CHANGE} AND year(file_date) IN (2021, 2022)
    QUALIFY row_number() OVER (
        PARTITION BY id, year(file_date)
        ORDER BY {NEWEST_FIRST}, channel, {" NULLS FIRST,".join(CHANGE_COLUMNS.split(","))} NULLS FIRST) = 1)
SELECT {CHANGE_COLUMNS}, channel FROM yearly
WHERE load_flag <> 'D' OR year(file_date) = 2022
QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_flag = 'D' DESC, extract_date DESC, file_date) = 1
    AND load_flag <> 'D'"""
