"""Expected results of the scans, as DuckDB SQL."""

from siltbed.queries.inputs_sql import (
    CHANGE_COLUMNS,
    CHANGE_LINES,
    CSV_CHANGES,
    CSV_CUSTOMERS,
    CUSTOMER_COLUMNS,
    CUSTOMER_FIELDS,
    CUSTOMER_LINES,
    JSON_CUSTOMERS,
    NUMBER_REGEX,
    PREFERENCE_FIELDS,
    PREFERENCE_LINES,
    REQUEST_MATCHES,
    INTEGER_REGEX,
    split_csv_fields,
)

_SCAN_COLUMNS = f"{CUSTOMER_COLUMNS}, if(malformed, line, NULL) AS _corrupt_record, file_date::TIMESTAMP AS _timeslice"

CSV_RECORDS = f"SELECT {_SCAN_COLUMNS} FROM {CSV_CUSTOMERS}"
JSON_RECORDS = f"SELECT {_SCAN_COLUMNS} FROM {JSON_CUSTOMERS}"

CHANGES_WITH_LINEAGE = f"""
SELECT {CHANGE_COLUMNS}, file_path AS _filename, file_date::TIMESTAMP AS _timeslice,
       'run-0001' AS _correlation_id, TIMESTAMP '2022-09-02 06:00:00' AS _load_timestamp
FROM {CSV_CHANGES} WHERE NOT malformed"""

FILES_PER_REQUEST = f"""
WITH files AS (
    SELECT feed, file_path, file_date, count(*) FILTER (is_record) AS records
    FROM (FROM {CUSTOMER_LINES} UNION ALL FROM {PREFERENCE_LINES} UNION ALL FROM {CHANGE_LINES}) GROUP BY ALL),
asked AS (SELECT *, unnest(['customer', 'customer_preferences', 'cdc_customer']) AS feed FROM load_requests)
SELECT request_no, r.feed, count(file_path) AS file_count, coalesce(sum(records), 0)::BIGINT AS record_count,
       min(file_date) AS first_date, max(file_date) AS last_date
FROM asked r LEFT JOIN files f ON r.feed = f.feed AND {REQUEST_MATCHES}
GROUP BY request_no, r.feed"""

CSV_FIELD_TYPES = f"""
WITH lines AS (
    SELECT *, {list(CUSTOMER_FIELDS)} AS names, {split_csv_fields()} AS cells FROM {CUSTOMER_LINES}
    UNION ALL SELECT *, {list(PREFERENCE_FIELDS)}, {split_csv_fields()} FROM {PREFERENCE_LINES}),
fields AS (
    SELECT file_path, feed, file_date, field_no::INTEGER AS field_no, names[field_no] AS field_name,
           if(is_record AND len(cells) = len(names), cells[field_no], NULL) AS cell
    FROM (SELECT *, generate_subscripts(names, 1) AS field_no FROM lines)),
types AS (
    SELECT file_path, feed, file_date, field_no, field_name,
           CASE WHEN count(cell) = 0 THEN 'string'
                WHEN bool_and(regexp_full_match(cell, '{INTEGER_REGEX}'))
                     AND count(try_cast(cell AS BIGINT)) = count(cell) THEN 'bigint'
                WHEN bool_and(regexp_full_match(cell, '{NUMBER_REGEX}')) THEN 'double'
                WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
                ELSE 'string' END AS inferred_type
    FROM fields GROUP BY ALL)
SELECT file_path, field_no, field_name, inferred_type,
       arg_min(inferred_type, file_date) OVER (PARTITION BY feed, field_no) AS saved_type,
       inferred_type <> saved_type AS differs
FROM types"""
