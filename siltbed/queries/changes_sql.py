"""Expected results of the CDC feed queries, as DuckDB SQL."""

from siltbed.queries.inputs_sql import (
    ATTRIBUTES,
    AMOUNT_CENTS,
    CHANGE_COLUMNS,
    DEDUPED_CHANGES,
    NEWEST_FIRST,
    SNAPSHOT_DAYS,
    SNAPSHOT_ROWS,
    VALID_CHANGES,
    kept,
    versioned_changes,
)

_ATTRIBUTES = ATTRIBUTES.split(", ")
_DEDUPED_BY_LOAD = kept("cdc_feed", "timeslice, row_id")
_OLDEST_FIRST = "PARTITION BY id ORDER BY extract_date, load_flag = 'D'"
_VERSIONS = versioned_changes(DEDUPED_CHANGES)


def _active_rows_as_of(dates_sql: str) -> str:
    """Build SQL for the rows active at the end of each `as_of` date in the subquery `dates_sql`."""
    return f"(SELECT * FROM {dates_sql} JOIN {_VERSIONS} ON as_of BETWEEN from_date AND to_date WHERE load_flag <> 'D')"


LATEST_CHANGE_SET = f"""
WITH latest AS (SELECT max(timeslice) FROM cdc_feed),
stored AS (SELECT * FROM {_DEDUPED_BY_LOAD} WHERE timeslice < (FROM latest))
SELECT CASE WHEN timeslice = (FROM latest) THEN 'src'
            WHEN row_id IN (SELECT row_id FROM {versioned_changes("stored")} WHERE active) THEN 'dst_current'
            ELSE 'dst_history' END AS data_name,
       row_id, {CHANGE_COLUMNS}, from_date, to_date, version, active
FROM {versioned_changes(_DEDUPED_BY_LOAD)}
WHERE id IN (SELECT id FROM {VALID_CHANGES} WHERE timeslice = (FROM latest))"""

RANKED_KEYS = """
SELECT *, rank() OVER (PARTITION BY id ORDER BY extract_date DESC)::INTEGER AS version,
       version <> 1 OR load_flag = 'D' AS to_history, count(*) OVER (PARTITION BY id, extract_date) > 1 AS tied
FROM (SELECT DISTINCT id, extract_date, load_flag FROM cdc_feed
      WHERE id IS NOT NULL AND extract_date IS NOT NULL AND load_flag IS NOT NULL)"""

FIRST_VERSIONS = f"""
SELECT row_number() OVER (ORDER BY id, version)::INTEGER AS row_no, table_name, row_id, {CHANGE_COLUMNS},
       from_date, to_date, version, active
FROM {_VERSIONS} QUALIFY row_no <= 20"""

ACTION_COUNTS = f"""
WITH states AS (
    SELECT timeslice, max(newest) OVER so_far AS after,
           max(newest) OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM (SELECT id, timeslice, max({{'time': extract_date, 'deleted': load_flag = 'D'}}) AS newest
          FROM {VALID_CHANGES} GROUP BY ALL)
    WINDOW so_far AS (PARTITION BY id ORDER BY timeslice)),
counts AS (
    SELECT timeslice,
           count(*) FILTER (NOT after.deleted AND coalesce(before.deleted, true)) AS inserted,
           count(*) FILTER (NOT after.deleted AND NOT before.deleted AND after.time <> before.time) AS updated,
           count(*) FILTER (after.deleted AND NOT before.deleted) AS deleted,
           count(after) AS ids
    FROM (SELECT DISTINCT timeslice FROM cdc_feed) LEFT JOIN states USING (timeslice) GROUP BY timeslice)
SELECT timeslice, inserted, updated, deleted, ids - inserted - updated - deleted AS unchanged,
       sum(inserted - deleted) OVER (ORDER BY timeslice)::BIGINT AS live_ids
FROM counts"""

HISTORY_APPENDS = f"""
WITH superseded AS (
    SELECT *, min(timeslice) OVER (PARTITION BY id ORDER BY {NEWEST_FIRST}
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS first_newer,
           load_flag = 'D' OR first_newer <= timeslice AS at_once
    FROM {_DEDUPED_BY_LOAD})
SELECT row_id, id, extract_date, load_flag, if(at_once, timeslice, first_newer) AS appended_on,
       if(at_once, 'incoming', 'current') AS origin
FROM superseded WHERE appended_on IS NOT NULL"""

ATTRIBUTE_CHANGES = f"""
WITH pairs AS MATERIALIZED (
    FROM (SELECT *, lag(change) OVER ({_OLDEST_FIRST}) AS earlier FROM {DEDUPED_CHANGES} change)
    WHERE load_flag <> 'D' AND earlier.load_flag <> 'D')
""" + " UNION ALL BY NAME ".join(
    f"""SELECT row_id, '{name}' AS attribute, id, extract_date, earlier.{name} AS old_{suffix}, {name} AS new_{suffix}
        FROM pairs WHERE earlier.{name} IS DISTINCT FROM {name}"""
    for name, suffix in (
        (name, "amount" if name == "amount" else "text") for name in _ATTRIBUTES
    )
)

SEQUENCE_ANOMALIES = f"""
SELECT row_id, id, extract_date, load_flag, lag(load_flag) OVER ({_OLDEST_FIRST}) AS previous_flag,
       CASE WHEN load_flag = 'I' AND previous_flag IN ('I', 'U') THEN 'repeated_insert'
            WHEN load_flag = 'I' AND previous_flag = 'D' THEN 'reinsert'
            WHEN load_flag = 'U' AND coalesce(previous_flag, 'D') = 'D' THEN 'update_without_row'
            WHEN load_flag = 'D' AND coalesce(previous_flag, 'D') = 'D' THEN 'delete_without_row'
       END AS anomaly
FROM {DEDUPED_CHANGES} QUALIFY anomaly IS NOT NULL"""

_CONFLICTING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in _ATTRIBUTES
)

CONFLICTING_RESENDS = f"""
SELECT id, extract_date, load_flag = 'D' AS is_delete, count(*) AS copies,
       count(DISTINCT ({ATTRIBUTES})) AS variants, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       concat_ws(',', {_CONFLICTING_COLUMNS}) AS differing_columns
FROM {VALID_CHANGES} GROUP BY id, extract_date, is_delete HAVING variants > 1"""

LATE_ARRIVALS = """
WITH usable AS (
    SELECT timeslice, id, timeslice - extract_date::DATE AS delay,
           extract_date < max(extract_date) OVER (
               PARTITION BY id ORDER BY timeslice
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS behind
    FROM cdc_feed WHERE id IS NOT NULL AND extract_date IS NOT NULL)
SELECT timeslice, total_rows, count(*) FILTER (delay > 0) AS late_rows, count(*) FILTER (delay < 0) AS early_rows,
       greatest(max(delay), 0)::INTEGER AS max_days_late, count(*) FILTER (behind) AS out_of_order_rows,
       count(DISTINCT id) FILTER (behind) AS out_of_order_ids
FROM (SELECT timeslice, count(*) AS total_rows FROM cdc_feed GROUP BY ALL) LEFT JOIN usable USING (timeslice)
GROUP BY timeslice, total_rows"""

_MONTH_ENDS = (
    "(SELECT unnest(['2022-06-30', '2022-07-31', '2022-08-31'])::DATE AS as_of)"
)
_SUMMER_DATES = "(SELECT unnest(generate_series(DATE '2022-06-01', DATE '2022-08-31', INTERVAL 1 DAY))::DATE AS as_of)"

MONTH_END_CUSTOMERS = (
    f"SELECT as_of, row_id, {CHANGE_COLUMNS} FROM {_active_rows_as_of(_MONTH_ENDS)}"
)

DAILY_LIVE_CUSTOMERS = f"""
SELECT as_of, count(id) AS live_ids, coalesce(sum({AMOUNT_CENTS}), 0)::BIGINT AS total_cents
FROM {_SUMMER_DATES} LEFT JOIN {_active_rows_as_of(_SUMMER_DATES)} USING (as_of) GROUP BY as_of"""

PREFERENCES_WITH_CUSTOMER = f"""
SELECT p.id, p.timeslice, allow_contact,
       CASE WHEN v.id IS NULL THEN 'unknown' WHEN load_flag = 'D' THEN 'deleted' ELSE 'live' END AS status,
       row_id AS change_row_id, if(status = 'live', v.email, NULL) AS email,
       if(status = 'live', v.amount, NULL) AS amount
FROM preference_feed p
LEFT JOIN (FROM {_VERSIONS} WHERE from_date <= to_date) v
    ON p.id = v.id AND p.timeslice BETWEEN from_date AND to_date"""

_MISMATCHED_COLUMNS = ", ".join(
    f"if(s.{name} IS DISTINCT FROM f.{name}, '{name}', NULL)" for name in _ATTRIBUTES
)

SNAPSHOT_MISMATCHES = f"""
SELECT coalesce(s.timeslice, as_of) AS timeslice, coalesce(s.id, f.id) AS id,
       CASE WHEN f.id IS NULL THEN 'only_in_snapshot' WHEN s.id IS NULL THEN 'only_in_feed'
            ELSE 'differs' END AS issue,
       if(issue = 'differs', concat_ws(',', {_MISMATCHED_COLUMNS}), NULL) AS differing_columns
FROM {SNAPSHOT_ROWS} s
FULL JOIN {_active_rows_as_of(f"(SELECT timeslice AS as_of FROM {SNAPSHOT_DAYS})")} f
    ON s.timeslice = as_of AND s.id = f.id
WHERE differing_columns IS DISTINCT FROM ''"""

LINKED_IDS = """
WITH RECURSIVE addresses AS (
    SELECT DISTINCT id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM cdc_feed WHERE id IS NOT NULL),
spokes AS (SELECT id, min(id) OVER (PARTITION BY address) AS hub FROM addresses WHERE address <> ''),
links AS (SELECT id AS one, hub AS other FROM spokes UNION SELECT hub, id FROM spokes),
reached(id, origin) AS (
    SELECT id, id FROM addresses
    UNION SELECT other, origin FROM reached JOIN links ON id = one WHERE origin < other)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY id"""
