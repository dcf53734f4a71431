"""Shared DuckDB subqueries for expected results: parsed landing lines, valid changes and versions."""

ATTRIBUTES = "first_name, last_name, email, gender, job_title, amount"
CUSTOMER_COLUMNS = f"id, {ATTRIBUTES}"
CHANGE_COLUMNS = f"extract_date, load_flag, {CUSTOMER_COLUMNS}"

OPEN_END_TIMESTAMP = "TIMESTAMP '9999-12-31 23:59:59.999'"
AMOUNT_CENTS = "(amount::VARCHAR::DECIMAL(18, 2) * 100)::BIGINT"
NEWEST_FIRST = "extract_date DESC, load_flag = 'D' DESC"

IS_VALID_CUSTOMER = (
    "first_name IS NOT NULL AND coalesce(amount > -1000 AND amount < 10000, true)"
)
IS_VALID_CHANGE = """id IS NOT NULL AND extract_date IS NOT NULL AND first_name IS NOT NULL
    AND load_flag IN ('I', 'U', 'D') AND coalesce(amount > -1000 AND amount < 1000000, true)"""

LINE_CONTENT = r"regexp_replace(regexp_replace(raw_line, '^\x{FEFF}', ''), '\r$', '')"
INTEGER_REGEX = "[+-]?[0-9]+"
NUMBER_REGEX = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
TIME_REGEX = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

CUSTOMER_FIELDS = {
    "id": "BIGINT",
    "first_name": "VARCHAR",
    "last_name": "VARCHAR",
    "email": "VARCHAR",
    "gender": "VARCHAR",
    "job_title": "VARCHAR",
    "amount": "DOUBLE",
}
PREFERENCE_FIELDS = {"id": "BIGINT", "allow_contact": "BOOLEAN"}
CHANGE_FIELDS = {"extract_date": "TIMESTAMP", "load_flag": "VARCHAR", **CUSTOMER_FIELDS}

_CSV_TYPE_REGEXES = {
    "BIGINT": INTEGER_REGEX,
    "DOUBLE": NUMBER_REGEX,
    "BOOLEAN": "(?i)true|false",
    "TIMESTAMP": f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} {TIME_REGEX}",
    "VARCHAR": "(?s).*",
}
_JSON_TYPES = {
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "BOOLEAN": "'BOOLEAN'",
    "VARCHAR": "'VARCHAR'",
}


def feed_lines(table: str, feed: str, fields: dict[str, str]) -> str:
    """Build SQL to select a feed's lines, with columns feed, file_path, file_date, line and is_record."""
    extension = "jsonl" if table == "landing_jsonl" else "csv"
    folder_format = "%Y%m" if table == "landing_cdc" else "%Y%m%d"
    header = ",".join(fields) if extension == "csv" else ""
    return f"""(
        SELECT '{feed}' AS feed, file_path, file_date, line,
               trim(line, ' ') <> '' AND line <> '{header}' AS is_record
        FROM (SELECT file_path, {LINE_CONTENT} AS line,
                     try_strptime(regexp_extract(file_path, '_([0-9]{{8}})[.]', 1), '%Y%m%d')::DATE AS file_date
              FROM {table})
        WHERE file_path = strftime(file_date, 'landing/{folder_format}/{feed}_%Y%m%d.{extension}'))"""


def split_csv_fields(separator: str = ",") -> str:
    """Build SQL to split `line` into a list of unquoted strings, with nulls for empty fields."""
    cells = f"""regexp_extract_all('{separator}' || line, '{separator}("(?:[^"]|"")*"?|[^{separator}]*)', 1)"""
    unquoted = """replace(regexp_extract(cell, '^"((?:[^"]|"")*)', 1), '""', '"')"""
    return f"""[nullif(if(starts_with(cell, '"'), {unquoted}, cell), '') FOR cell IN {cells}]"""


def csv_records(lines: str, fields: dict[str, str], separator: str = ",") -> str:
    """Build SQL to parse CSV lines into feed, file_path, file_date, line, malformed and the typed fields."""
    values = {}
    malformed_checks = [f"len(cells) <> {len(fields)}"]
    for position, (name, dtype) in enumerate(fields.items(), start=1):
        cell = f"cells[{position}]"
        values[name] = (
            f"if(regexp_full_match({cell}, '{_CSV_TYPE_REGEXES[dtype]}'), try_cast({cell} AS {dtype}), NULL)"
        )
        malformed_checks.append(f"({cell} IS NOT NULL AND {values[name]} IS NULL)")
    return _records(
        f"(SELECT *, {split_csv_fields(separator)} AS cells FROM {lines} WHERE is_record)",
        values,
        malformed_checks,
    )


def json_records(lines: str, fields: dict[str, str]) -> str:
    """Build SQL to parse JSON lines into the same columns as `csv_records`."""
    values = {}
    malformed_checks = ["json_type(document) IS DISTINCT FROM 'OBJECT'"]
    for name, dtype in fields.items():
        json_type = f"json_type(document, '$.{name}')"
        values[name] = (
            f"if({json_type} IN ({_JSON_TYPES[dtype]}), try_cast(document ->> '$.{name}' AS {dtype}), NULL)"
        )
        malformed_checks.append(
            f"(coalesce({json_type}, 'NULL') <> 'NULL' AND {values[name]} IS NULL)"
        )
    return _records(
        f"(SELECT *, try_cast(line AS JSON) AS document FROM {lines} WHERE is_record)",
        values,
        malformed_checks,
    )


def kept(changes: str, order_by: str) -> str:
    """Build SQL to deduplicate valid changes, keeping the first row of each by `order_by`."""
    return f"""(
        SELECT * FROM {changes} WHERE {IS_VALID_CHANGE}
        QUALIFY row_number() OVER (PARTITION BY id, extract_date, load_flag = 'D' ORDER BY {order_by}) = 1)"""


def versioned_changes(changes: str, table: str = "raw.cdc_customer") -> str:
    """Build SQL to add from_date, to_date, valid_to, version, active and target table_name to deduplicated changes."""
    return f"""(
        SELECT *, extract_date::DATE AS from_date,
               coalesce(newer::DATE - 1, DATE '9999-12-31') AS to_date,
               coalesce(newer, {OPEN_END_TIMESTAMP}) AS valid_to,
               version = 1 AND load_flag <> 'D' AS active,
               if(active, '{table}', '{table}_history') AS table_name
        FROM (SELECT *, (row_number() OVER by_id)::INTEGER AS version, lag(extract_date) OVER by_id AS newer
              FROM {changes} WINDOW by_id AS (PARTITION BY id ORDER BY {NEWEST_FIRST})))"""


def deduped_snapshot_rows(snapshots: str) -> str:
    """Build SQL to keep the last row per id and timeslice."""
    return f"""(
        SELECT * FROM {snapshots} WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY timeslice, id ORDER BY row_id DESC) = 1)"""


def latest_rows(table: str) -> str:
    """Build SQL to select the latest row per id, ordered by timeslice and then row_id."""
    return f"""(
        SELECT * FROM {table} WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY timeslice DESC, row_id DESC) = 1)"""


def _records(lines: str, values: dict[str, str], malformed_checks: list[str]) -> str:
    fields = ", ".join(
        f"if(malformed, NULL, {value}) AS {name}" for name, value in values.items()
    )
    return f"""(
        SELECT feed, file_path, file_date, line, malformed, {fields}
        FROM (SELECT *, {" OR ".join(malformed_checks)} AS malformed FROM {lines}))"""


CUSTOMER_LINES = feed_lines("landing_csv", "customer", CUSTOMER_FIELDS)
PREFERENCE_LINES = feed_lines("landing_csv", "customer_preferences", PREFERENCE_FIELDS)
CHANGE_LINES = feed_lines("landing_cdc", "cdc_customer", CHANGE_FIELDS)

CSV_CUSTOMERS = csv_records(CUSTOMER_LINES, CUSTOMER_FIELDS)
CSV_PREFERENCES = csv_records(PREFERENCE_LINES, PREFERENCE_FIELDS)
CSV_CHANGES = csv_records(CHANGE_LINES, CHANGE_FIELDS)
JSON_CUSTOMERS = json_records(
    feed_lines("landing_jsonl", "customer", CUSTOMER_FIELDS), CUSTOMER_FIELDS
)
JSON_PREFERENCES = json_records(
    feed_lines("landing_jsonl", "customer_preferences", PREFERENCE_FIELDS),
    PREFERENCE_FIELDS,
)

CSV_FILE_COUNTS = f"""(
    SELECT feed, file_path, file_date, count(malformed) AS records, count(*) FILTER (malformed) AS exceptions,
           if(records = 0, 0, 100::DOUBLE * exceptions / records) AS exception_percent
    FROM (SELECT feed, file_path, file_date, malformed FROM {CSV_CUSTOMERS}
          UNION ALL SELECT feed, file_path, file_date, malformed FROM {CSV_PREFERENCES}
          UNION ALL SELECT feed, file_path, file_date, NULL FROM {CUSTOMER_LINES}
          UNION ALL SELECT feed, file_path, file_date, NULL FROM {PREFERENCE_LINES})
    GROUP BY feed, file_path, file_date)"""

VALID_CHANGES = f"(SELECT * FROM cdc_feed WHERE {IS_VALID_CHANGE})"
DEDUPED_CHANGES = kept("cdc_feed", "row_id")
LATEST_CHANGES = (
    f"(SELECT * FROM {versioned_changes(DEDUPED_CHANGES)} WHERE version = 1)"
)

SNAPSHOT_DAYS = "(SELECT DISTINCT timeslice FROM customer_snapshots)"
SNAPSHOT_ROWS = deduped_snapshot_rows("customer_snapshots")

# Join condition: the timeslice of load request r matches f.file_date.
REQUEST_MATCHES = " AND ".join(
    f"(r.slice_{part} = '*' OR regexp_full_match(r.slice_{part}, '[0-9]+') "
    f"AND try_cast(r.slice_{part} AS BIGINT) = {part}(f.file_date))"
    for part in ("year", "month", "day")
)
