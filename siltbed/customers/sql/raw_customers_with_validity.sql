-- The raw customers of a timeslice, each row valid from its file's date on. Other partitions are not listed.
SELECT
    * EXCEPT (_timeslice, _partition_key, _context_id, _batch),
    _timeslice AS from_date,
    TIMESTAMP_NTZ '9999-12-31 23:59:59.999' AS to_date,
    true AS current,
    CAST(NULL AS TIMESTAMP_NTZ) AS deleted_date
FROM IDENTIFIER(:database || '.' || :table)
WHERE (:year IS NULL OR _partition_key DIV 10000 = :year)
  AND (:month IS NULL OR _partition_key DIV 100 % 100 = :month)
  AND (:day IS NULL OR _partition_key % 100 = :day)
