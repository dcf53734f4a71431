"""Expected results of the snapshot jobs, as DuckDB SQL."""

from siltbed.queries.inputs_sql import (
    ATTRIBUTES,
    AMOUNT_CENTS,
    CUSTOMER_COLUMNS,
    IS_VALID_CUSTOMER,
    OPEN_END_TIMESTAMP,
    SNAPSHOT_ROWS,
    deduped_snapshot_rows,
    latest_rows,
)
from siltbed.queries.landing_sql import ALL_JOINED_ROWS


def _state_transitions(
    condition: str = "true", snapshots: str = "customer_snapshots"
) -> str:
    """Build SQL for each ID's state changes across snapshot rows matching `condition`. A null state means absent."""
    return f"""(
        SELECT id, timeslice, version, if(row_id IS NULL, NULL, struct_pack({ATTRIBUTES}, allow_contact)) AS state,
               lag(state) OVER (PARTITION BY id ORDER BY timeslice) AS earlier
        FROM (SELECT id, unnest(days) AS timeslice, generate_subscripts(days, 1) AS version
              FROM (SELECT DISTINCT id, (SELECT list(DISTINCT timeslice ORDER BY timeslice) FROM {snapshots}) AS days
                    FROM {snapshots}))
        LEFT JOIN {deduped_snapshot_rows(snapshots)} USING (id, timeslice)
        WHERE {condition} QUALIFY state IS DISTINCT FROM earlier)"""


def _scd2_sql(snapshots: str) -> str:
    return f"""
        SELECT id, state.*, timeslice::TIMESTAMP AS from_date, coalesce(ends, {OPEN_END_TIMESTAMP}) AS to_date,
               ends IS NULL AS current, if(following IS NULL, ends, NULL) AS deleted_date
        FROM (SELECT *, lead(timeslice::TIMESTAMP) OVER by_id AS ends, lead(state) OVER by_id AS following
              FROM {_state_transitions(f"row_id IS NULL OR {IS_VALID_CUSTOMER}", snapshots)}
              WINDOW by_id AS (PARTITION BY id ORDER BY timeslice))
        WHERE state IS NOT NULL"""


SNAPSHOT_WITH_VALIDITY = f"""
SELECT {CUSTOMER_COLUMNS}, allow_contact, TIMESTAMP '2022-07-13 02:00:00' AS from_datetime, {OPEN_END_TIMESTAMP} AS to_datetime,
       true AS current, NULL::TIMESTAMP AS deleted_datetime
FROM customer_snapshots WHERE timeslice = DATE '2022-07-12'"""

UPSERTED_DIMENSION = f"""
SELECT {CUSTOMER_COLUMNS}, allow_contact, timeslice::TIMESTAMP AS from_date, {OPEN_END_TIMESTAMP} AS to_date,
       true AS current, NULL::TIMESTAMP AS deleted_date
FROM {latest_rows(f"(SELECT * FROM {SNAPSHOT_ROWS} WHERE {IS_VALID_CUSTOMER})")}"""

SYNCHRONISED_TABLE = f"""
SELECT id, state.*, inserted_on, if(earlier IS NULL, NULL, timeslice) AS updated_on
FROM (SELECT *, max(timeslice) FILTER (earlier IS NULL) OVER (PARTITION BY id) AS inserted_on
      FROM {_state_transitions()} QUALIFY timeslice = max(timeslice) OVER (PARTITION BY id))
WHERE state IS NOT NULL"""

DIMENSION_FROM_LANDING = f"""
SELECT {CUSTOMER_COLUMNS}, allow_contact, _timeslice AS from_date, {OPEN_END_TIMESTAMP} AS to_date,
       true AS current, NULL::TIMESTAMP AS deleted_date
FROM ({ALL_JOINED_ROWS})
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY _timeslice DESC, {ATTRIBUTES.replace(",", " DESC,")} DESC, allow_contact DESC) = 1"""

TYPE2_DIMENSION = _scd2_sql("customer_snapshots")

CORRECTED_TYPE2_DIMENSION = _scd2_sql("""(
    SELECT * FROM customer_snapshots WHERE timeslice NOT IN (SELECT timeslice FROM corrected_snapshot)
    UNION ALL BY NAME SELECT * FROM corrected_snapshot)""")

CHANGE_FEED = f"""
WITH steps AS MATERIALIZED {_state_transitions()}
SELECT version::BIGINT AS _commit_version, if(earlier IS NULL, 'insert', 'update_postimage') AS _change_type,
       id, state.*
FROM steps WHERE state IS NOT NULL
UNION ALL
SELECT version, if(state IS NULL, 'delete', 'update_preimage'), id, earlier.*
FROM steps WHERE earlier IS NOT NULL"""

TOTALS_BY_JOB_TITLE = f"""
SELECT timeslice, job_title, count(*) AS customers, count(*) FILTER (allow_contact) AS contactable,
       sum(if(amount > -1000 AND amount < 10000, {AMOUNT_CENTS}, 0))::BIGINT AS total_cents
FROM {SNAPSHOT_ROWS} GROUP BY timeslice, job_title"""
