"""Expected results of the table maintenance jobs, as DuckDB SQL."""

from siltbed.queries.inputs_sql import CUSTOMER_COLUMNS

_COLUMNS_WITH_PARTITION_KEY = f"row_id, timeslice, {CUSTOMER_COLUMNS}, allow_contact, strftime(timeslice, '%Y%m%d')::INTEGER AS _partition_key"

TABLE_DESCRIPTION = """
SELECT 'column' AS section, column_name AS name, replace(lower(column_type), 'varchar', 'string') AS value
FROM (DESCRIBE customer_snapshots)
UNION ALL VALUES
    ('partition', 'timeslice', '1'), ('partition', 'allow_contact', '2'),
    ('constraint', 'amount_lower_bound', 'amount > -1000'), ('constraint', 'amount_upper_bound', 'amount < 10000'),
    ('property', 'appendOnly', 'false'), ('property', 'enableChangeDataFeed', 'true'),
    ('property', 'autoCompact', 'true')
UNION ALL
SELECT 'statistic', 'row_count', count(*)::VARCHAR
FROM customer_snapshots WHERE coalesce(amount > -1000 AND amount < 10000, true)"""

REDELIVERY = "SELECT * FROM customer_redelivery"
BOTH_DELIVERIES = f"SELECT * FROM customer_snapshots UNION ALL BY NAME {REDELIVERY}"

RELOADED_PARTITIONS = f"""
SELECT {_COLUMNS_WITH_PARTITION_KEY}
FROM (SELECT * FROM customer_snapshots s
      ANTI JOIN (SELECT DISTINCT timeslice, allow_contact FROM customer_redelivery) r
          ON s.timeslice = r.timeslice AND s.allow_contact IS NOT DISTINCT FROM r.allow_contact
      UNION ALL BY NAME {REDELIVERY})"""

CONTACTABLE_IN_JULY = f"""
SELECT {_COLUMNS_WITH_PARTITION_KEY} FROM customer_snapshots WHERE _partition_key BETWEEN 20220701 AND 20220731 AND allow_contact"""

MONTHLY_CONTENTS = """
SELECT strftime(timeslice, '%Y%m')::INTEGER AS load_month, count(*) AS row_count,
       count(DISTINCT id) AS distinct_ids, count(DISTINCT timeslice) AS timeslices,
       min(row_id) AS min_row_id, max(row_id) AS max_row_id
FROM cdc_feed GROUP BY load_month"""

GUARDED_WRITES = " UNION ALL ".join(
    f"""SELECT {step} AS step_no, '{operation}' AS operation, {operation == "append"} AS accepted,
               count(*) AS rows_after, count(*) FILTER (amount <> 0) AS nonzero_amounts
        FROM cdc_feed WHERE timeslice < DATE '2022-08-01' OR {step} = 5"""
    for step, operation in enumerate(
        ("append", "overwrite", "merge", "delete", "append"), start=1
    )
)
