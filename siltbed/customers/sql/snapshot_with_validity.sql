-- One day's customer snapshot, each row valid from the load time on.
SELECT
    * EXCEPT (timeslice),
    :load_time AS from_datetime,
    TIMESTAMP_NTZ '9999-12-31 23:59:59.999' AS to_datetime,
    true AS current,
    CAST(NULL AS TIMESTAMP_NTZ) AS deleted_datetime
FROM IDENTIFIER(:database || '.' || :table)
WHERE timeslice = :timeslice
