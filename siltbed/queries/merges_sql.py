"""Expected results of the merges, as DuckDB SQL."""

from siltbed.queries.inputs_sql import CUSTOMER_COLUMNS, LATEST_CHANGES, latest_rows

_TARGET = latest_rows("customer_snapshots")

APPLIED_CHANGES = f"""
WITH target AS {_TARGET},
applied AS (
    SELECT s.*, if(t.id IS NULL, 'inserted', 'updated') AS action
    FROM {LATEST_CHANGES} s LEFT JOIN target t ON s.id = t.id
    WHERE t.id IS NULL OR load_flag = 'D' OR extract_date > t.timeslice)
SELECT {CUSTOMER_COLUMNS}, extract_date, action FROM applied WHERE load_flag <> 'D'
UNION ALL
SELECT {CUSTOMER_COLUMNS}, timeslice::TIMESTAMP, 'kept' FROM target ANTI JOIN applied USING (id)"""

UPDATED_CONSENT = f"""
WITH answers AS (
    SELECT id, arg_max(answer, timeslice) AS answer
    FROM (SELECT id, timeslice, bool_and(allow_contact) AS answer FROM preference_feed
          WHERE allow_contact IS NOT NULL GROUP BY ALL)
    GROUP BY id)
SELECT {CUSTOMER_COLUMNS}, coalesce(answer, t.allow_contact) AS allow_contact,
       answer IS NOT NULL AND answer IS DISTINCT FROM t.allow_contact AS updated
FROM {_TARGET} t LEFT JOIN answers USING (id)"""

UPSERTED_REDELIVERY = f"""
WITH target AS {_TARGET}, source AS {latest_rows("customer_redelivery")}
SELECT {CUSTOMER_COLUMNS}, allow_contact, timeslice, loyalty_tier, signup_date
FROM (SELECT source.*, gender FROM source LEFT JOIN target USING (id)
      UNION ALL BY NAME SELECT * FROM target ANTI JOIN source USING (id))"""

DUPLICATE_MERGE_KEYS = """
SELECT timeslice, id, count(*) AS source_rows, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM cdc_feed WHERE id IN (SELECT id FROM customer_snapshots)
GROUP BY timeslice, id HAVING source_rows > 1"""
