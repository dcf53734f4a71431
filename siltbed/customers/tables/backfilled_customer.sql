-- Customers as they stood in each day's file.
CREATE TABLE ${database}.${table} (
    id BIGINT NOT NULL,
    first_name STRING NOT NULL,
    last_name STRING,
    email STRING,
    gender STRING,
    job_title STRING,
    amount DOUBLE,
    _timeslice TIMESTAMP,
    _context_id STRING,
    CONSTRAINT amount_lower_bound CHECK (amount > -1000),
    CONSTRAINT amount_upper_bound CHECK (amount < 10000)
)
USING parquet
LOCATION '${path}'
