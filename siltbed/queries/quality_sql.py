"""Expected results of the data quality jobs, as DuckDB SQL."""

from siltbed.queries.inputs_sql import (
    CHANGE_COLUMNS,
    CSV_CHANGES,
    CSV_CUSTOMERS,
    CSV_FILE_COUNTS,
    CSV_PREFERENCES,
    CUSTOMER_COLUMNS,
    CUSTOMER_FIELDS,
    JSON_CUSTOMERS,
    JSON_PREFERENCES,
    csv_records,
)

ALL_EXCEPTIONS = " UNION ALL ".join(
    f"""SELECT feed, file_path AS _filename, file_date::TIMESTAMP AS _timeslice, line AS _corrupt_record
        FROM {records} WHERE malformed"""
    for records in (
        CSV_CUSTOMERS,
        CSV_PREFERENCES,
        JSON_CUSTOMERS,
        JSON_PREFERENCES,
        CSV_CHANGES,
    )
)

_EXCEPTION_LINES = f"(SELECT feed, file_path, file_date, line, malformed AS is_record FROM {CSV_CUSTOMERS})"

REPROCESSED_EXCEPTIONS = f"""
SELECT {CUSTOMER_COLUMNS}, NOT malformed AS recovered, line AS _corrupt_record, file_date::TIMESTAMP AS _timeslice
FROM {csv_records(_EXCEPTION_LINES, CUSTOMER_FIELDS, ";")}"""

THRESHOLD_CHECKS = f"""
SELECT *, if(rule = 'min_rows', actual < limit_value, actual > limit_value) AS breached
FROM (SELECT file_path, level,
             unnest(['min_rows', 'max_rows', 'exception_count', 'exception_percent']) AS rule,
             unnest(if(level = 'warning', [if(feed = 'customer', 1, 0), 1000, 0, 0],
                       [0, 100000000, 50, 80]))::DOUBLE AS limit_value,
             unnest([records, records, exceptions, exception_percent])::DOUBLE AS actual
      FROM (SELECT *, unnest(['warning', 'error']) AS level FROM {CSV_FILE_COUNTS}))"""

VIOLATION_COUNTS = """
SELECT timeslice, rule, count(*) AS checked_rows, count(*) FILTER (NOT holds) AS violations,
       count(*) FILTER (holds IS NULL) AS unknown_rows
FROM (SELECT timeslice,
             unnest(['id_not_null', 'first_name_not_null', 'amount_lower_bound', 'amount_upper_bound']) AS rule,
             unnest([id IS NOT NULL, first_name IS NOT NULL, amount > -1000, amount < 10000]) AS holds
      FROM customer_snapshots)
GROUP BY timeslice, rule"""

QUARANTINED_CHANGES = f"""
SELECT row_id, timeslice, {CHANGE_COLUMNS},
       concat_ws(',', if(extract_date IS NULL, 'extract_date_not_null', NULL),
                 if(load_flag IS NULL, 'load_flag_not_null', NULL),
                 if(id IS NULL, 'id_not_null', NULL),
                 if(first_name IS NULL, 'first_name_not_null', NULL),
                 if(load_flag NOT IN ('I', 'U', 'D'), 'load_flag_known', NULL),
                 if(amount <= -1000, 'amount_lower_bound', NULL),
                 if(amount >= 1000000, 'amount_upper_bound', NULL)) AS broken_rules
FROM cdc_feed WHERE broken_rules <> ''"""

ROWS_AFTER_RELEASE = """
SELECT *, CASE WHEN amount <= -1000 THEN 'amount_lower_bound'
               WHEN amount >= 1000000 THEN 'amount_upper_bound' END AS broken_rules
FROM customer_snapshots"""

LOAD_OUTCOMES = """
SELECT *, sum(if(accepted, batch_rows, 0)) OVER (ORDER BY timeslice)::BIGINT AS table_rows
FROM (SELECT timeslice, count(*) AS batch_rows,
             count(*) FILTER (extract_date IS NULL OR load_flag IS NULL OR id IS NULL OR first_name IS NULL
                              OR amount <= -1000 OR amount >= 1000000) AS violating_rows,
             violating_rows = 0 AS accepted
      FROM cdc_feed GROUP BY timeslice)"""

JOIN_LOSSES = f"""
SELECT file_date AS timeslice, id, coalesce(c.n, 0) AS customer_rows, coalesce(p.n, 0) AS preference_rows,
       customer_rows * preference_rows AS joined_rows,
       CASE WHEN p.n IS NULL THEN 'no_preference' WHEN c.n IS NULL THEN 'no_customer'
            ELSE 'multiplied' END AS issue
FROM (SELECT file_date, id, count(*) AS n FROM {CSV_CUSTOMERS} GROUP BY ALL) c
FULL JOIN (SELECT file_date, id, count(*) AS n FROM {CSV_PREFERENCES} GROUP BY ALL) p USING (file_date, id)
WHERE id IS NOT NULL AND joined_rows <> 1"""

MISSING_DAYS = f"""
WITH files AS MATERIALIZED {CSV_FILE_COUNTS},
days AS (SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date FROM files),
missing AS (
    SELECT unnest(['customer', 'customer_preferences']) AS feed, file_date FROM days
    EXCEPT SELECT feed, file_date FROM files WHERE records > exceptions)
SELECT feed, min(file_date) AS gap_start, max(file_date) AS gap_end, count(*)::INTEGER AS gap_days
FROM (SELECT *, file_date - row_number() OVER (PARTITION BY feed ORDER BY file_date)::INTEGER AS gap FROM missing)
GROUP BY feed, gap"""
