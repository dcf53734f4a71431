"""Expected results of the history loads, as DuckDB SQL. Each query computes the final state of a load sequence."""

from siltbed.queries.inputs_sql import (
    CHANGE_COLUMNS,
    CSV_CHANGES,
    DEDUPED_CHANGES,
    kept,
    versioned_changes,
)

_VALIDITY_COLUMNS = "from_date, to_date, version, active"
_AUGUST_LOAD_ORDER = "if(strftime(file_date, '%Y%m') = '202208', file_date, NULL)"


def _load_order(*days: int) -> str:
    """Build SQL for a file's position in the given sequence of August days, or null for other files."""
    return f"list_position({[f'2022-08-{day:02d}' for day in days]}::DATE[], file_date)"


def _loaded(load_order: str) -> str:
    tiebreakers = ", ".join(
        f"{name} NULLS FIRST" for name in CHANGE_COLUMNS.split(", ")
    )
    return kept(
        f"(SELECT * FROM {CSV_CHANGES} WHERE {load_order} IS NOT NULL)",
        f"{load_order}, {tiebreakers}",
    )


def versioned_files(load_order: str) -> str:
    return f"SELECT table_name, {CHANGE_COLUMNS}, {_VALIDITY_COLUMNS}, file_path AS _filename FROM {versioned_changes(_loaded(load_order))}"


def appended_files(load_order: str) -> str:
    combined_sql = versioned_changes(_loaded(load_order), "raw.cdc_append_customer")
    return f"SELECT table_name, {CHANGE_COLUMNS}, file_path AS _filename FROM {combined_sql}"


VERSIONED_AUGUST = versioned_files(_AUGUST_LOAD_ORDER)
VERSIONED_FORWARD = versioned_files(_load_order(1, 2, 3, 4))
VERSIONED_BACKWARD = versioned_files(_load_order(4, 3, 2, 1))
VERSIONED_OUT_OF_ORDER = versioned_files(_load_order(1, 4, 2, 3))
VERSIONED_THIRD_DAY_LAST = versioned_files(_load_order(1, 2, 4, 3))
VERSIONED_WITH_INCREMENT = versioned_files(
    f"if(file_date = DATE '2022-09-01', file_date, {_AUGUST_LOAD_ORDER})"
)
RELOADED_AUGUST = (
    f"SELECT *, 'reload-0001' AS _correlation_id FROM ({VERSIONED_AUGUST})"
)

PARTIAL_LOAD_INCONSISTENCIES = f"""
WITH stored AS MATERIALIZED (
    SELECT * FROM ({versioned_files(_load_order(1, 2))}) WHERE active
    UNION ALL SELECT * FROM ({versioned_files(_load_order(1, 2, 4))}) WHERE NOT active),
implied AS {versioned_changes("(SELECT id, extract_date, load_flag, count(*) AS copies FROM stored GROUP BY ALL)")}
SELECT DISTINCT id, extract_date, load_flag = 'D' AS is_delete,
       CASE WHEN copies > 1 THEN 'stored_twice' WHEN s.active <> i.active THEN 'wrong_table'
            WHEN s.version <> i.version OR s.to_date <> i.to_date THEN 'wrong_validity' END AS issue
FROM stored s JOIN implied i USING (id, extract_date, load_flag) WHERE issue IS NOT NULL"""

APPENDED_AUGUST = appended_files(_AUGUST_LOAD_ORDER)
APPENDED_FORWARD = appended_files(_load_order(1, 2, 3, 4))
APPENDED_BACKWARD = appended_files(_load_order(4, 3, 2, 1))
APPENDED_OUT_OF_ORDER = appended_files(_load_order(1, 4, 2, 3))
APPENDED_THIRD_DAY_LAST = appended_files(_load_order(1, 2, 4, 3))

CORRECTED_VERSIONS = f"""
SELECT table_name, row_id, {CHANGE_COLUMNS}, {_VALIDITY_COLUMNS} FROM {versioned_changes(kept("cdc_feed", "row_id DESC"))}"""

_OTHER_DAYS = "(SELECT * FROM cdc_feed WHERE timeslice <> DATE '2022-07-19')"

VERSIONS_WITHOUT_BAD_DAY = f"""
SELECT table_name, row_id, {CHANGE_COLUMNS}, {_VALIDITY_COLUMNS} FROM {versioned_changes(kept(_OTHER_DAYS, "row_id"))}"""

TIMED_VERSIONS = f"SELECT row_id, {CHANGE_COLUMNS}, valid_to, version, active FROM {versioned_changes(DEDUPED_CHANGES)}"
