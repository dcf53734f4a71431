-- Full snapshots of all customers, one per timeslice.
CREATE TABLE ${database}.${table} (
    row_id BIGINT,
    timeslice DATE,
    id BIGINT,
    first_name STRING,
    last_name STRING,
    email STRING,
    gender STRING,
    job_title STRING,
    amount DOUBLE,
    allow_contact BOOLEAN,
    CONSTRAINT amount_lower_bound CHECK (amount > -1000),
    CONSTRAINT amount_upper_bound CHECK (amount < 10000)
)
USING parquet
PARTITIONED BY (timeslice, allow_contact)
LOCATION '${path}'
TBLPROPERTIES (appendOnly = false, enableChangeDataFeed = true, autoCompact = true)
