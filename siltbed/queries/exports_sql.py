"""Expected results of the export jobs, as DuckDB SQL."""

from siltbed.queries.inputs_sql import TIME_REGEX, LINE_CONTENT

_PATH_REGEX = "^landing/exports/[0-9]{4}-[0-9]{2}-[0-9]{2}/erp_([^/]+)_([0-9a-fA-F-]{36})_([0-9]{8})_([0-9]{8})[.]jsonl$"

_LINES = f"""(
    SELECT line_id, file_path, name.entity, name.export_id,
           try_strptime(name.first, '%Y%m%d')::DATE AS range_from,
           try_strptime(name.last, '%Y%m%d')::DATE AS range_to,
           {LINE_CONTENT} AS line, trim(line, ' ') <> '' AS is_record
    FROM (SELECT *, regexp_extract(file_path, '{_PATH_REGEX}', ['entity', 'export_id', 'first', 'last']) AS name
          FROM landing_exports)
    WHERE range_from IS NOT NULL AND range_to IS NOT NULL)"""

_JSON_OBJECTS = f"(SELECT *, try_cast(line AS JSON) AS document FROM {_LINES} WHERE json_type(document) = 'OBJECT')"

_JSON_ENTRIES = f"""(
    SELECT line_id, file_path, entity, field_name, json_type(document, '/' || field_name) AS kind,
           document ->> ('/' || field_name) AS text
    FROM (SELECT *, unnest(json_keys(document)) AS field_name FROM {_JSON_OBJECTS}))"""

_ISSUES = f"""(
    SELECT line_id, file_path, entity, field_name,
           CASE WHEN field_type IS NULL THEN 'undeclared'
                WHEN kind IS NULL THEN 'absent'
                WHEN kind = 'NULL' THEN if(is_required, 'null_required', NULL)
                WHEN NOT CASE field_type
                    WHEN 'bigint' THEN kind IN ('BIGINT', 'UBIGINT') AND try_cast(text AS BIGINT) IS NOT NULL
                    WHEN 'decimal' THEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    WHEN 'boolean' THEN kind = 'BOOLEAN'
                    WHEN 'timestamp' THEN try_cast(text AS TIMESTAMP) IS NOT NULL
                        AND regexp_full_match(text, '[0-9-]{{10}}T{TIME_REGEX}([.][0-9]+)?')
                    ELSE true END THEN 'wrong_type' END AS issue
    FROM (SELECT line_id, file_path, export_schemas.* FROM {_JSON_OBJECTS} JOIN export_schemas USING (entity))
    FULL JOIN {_JSON_ENTRIES} USING (line_id, file_path, entity, field_name)
    WHERE entity IN (SELECT entity FROM export_schemas))"""

_LOADED_RECORDS = f"""(
    SELECT * FROM {_JSON_OBJECTS} WHERE line_id NOT IN (
        SELECT line_id FROM {_ISSUES} JOIN export_schemas USING (entity, field_name)
        WHERE issue = 'wrong_type' OR is_required AND issue IS NOT NULL))"""


def _extract_decimal(key: str) -> str:
    """Build SQL to extract a decimal from the line's text, because DuckDB reads JSON numbers as doubles."""
    return f"""try_cast(regexp_extract(line, '"{key}": *([-+0-9.eE]+)', 1) AS DECIMAL(19, 4))"""


FILE_INVENTORY = f"""
SELECT file_path, entity, export_id, range_from, range_to, count(*) FILTER (is_record) AS record_count
FROM {_LINES} GROUP BY ALL"""

INFERRED_FIELDS = f"""
SELECT entity, field_name,
       CASE WHEN bool_and(nullif(kind, 'NULL') = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(nullif(kind, 'NULL') IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(nullif(kind, 'NULL') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(nullif(kind, 'NULL')) < any_value(records) AS nullable
FROM {_JSON_ENTRIES} JOIN (SELECT entity, count(*) AS records FROM {_JSON_OBJECTS} GROUP BY entity) USING (entity)
GROUP BY entity, field_name"""

SCHEMA_DRIFT = f"""
SELECT file_path, entity, field_name, issue, count(*) AS record_count
FROM {_ISSUES} WHERE issue IS NOT NULL GROUP BY ALL"""

ENTITY_COUNTS = f"""
SELECT entity, count(DISTINCT file_path) AS file_count, count(document) AS loaded_rows,
       count(*) FILTER (is_record) - loaded_rows AS rejected_rows,
       max(try_cast(document ->> 'ModifiedDate' AS TIMESTAMP)) AS last_modified
FROM (SELECT DISTINCT entity FROM export_schemas)
LEFT JOIN {_LINES} USING (entity) LEFT JOIN (SELECT line_id, document FROM {_LOADED_RECORDS}) USING (line_id)
GROUP BY entity"""

LATEST_SALESPEOPLE = f"""
SELECT DISTINCT ON (business_entity_id) *
FROM (SELECT try_cast(document ->> 'BusinessEntityID' AS BIGINT) AS business_entity_id,
             try_cast(document ->> 'TerritoryID' AS BIGINT) AS territory_id,
             {_extract_decimal("SalesQuota")} AS sales_quota, {_extract_decimal("Bonus")} AS bonus,
             {_extract_decimal("CommissionPct")} AS commission_pct, {_extract_decimal("SalesYTD")} AS sales_ytd,
             {_extract_decimal("SalesLastYear")} AS sales_last_year, document ->> 'rowguid' AS rowguid,
             try_cast(document ->> 'ModifiedDate' AS TIMESTAMP) AS modified_date
      FROM {_LOADED_RECORDS} WHERE entity = 'salesperson')
ORDER BY business_entity_id, modified_date DESC NULLS LAST, COLUMNS(*) DESC NULLS LAST"""

PRODUCT_REVIEWS = f"""
SELECT try_cast(document ->> 'ProductReviewID' AS BIGINT) AS product_review_id,
       try_cast(document ->> 'ProductID' AS BIGINT) AS product_id,
       document ->> 'ReviewerName' AS reviewer_name,
       try_cast(document ->> 'ReviewDate' AS TIMESTAMP) AS review_date,
       document ->> 'EmailAddress' AS email_address, try_cast(document ->> 'Rating' AS BIGINT) AS rating,
       document ->> 'Comments' AS comments, try_cast(document ->> 'ModifiedDate' AS TIMESTAMP) AS modified_date,
       range_from, range_to
FROM {_LOADED_RECORDS} WHERE entity = 'productreview'"""
