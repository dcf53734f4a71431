"""Spark SQL expression builders shared by the operators.

Expressions are SQL strings, like the constraints and merge conditions that users write in configuration.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

# Sentinel end-of-validity values for current rows, at date and timestamp grain.
OPEN_DATE = "DATE '9999-12-31'"
OPEN_TIME = "TIMESTAMP_NTZ '9999-12-31 23:59:59.999'"


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so it can contain spaces, dots or reserved words."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def column_list(names: Iterable[str]) -> str:
    return ", ".join(quote_identifiers(names))


def literal(value: str | int | date | datetime) -> str:
    """Render a value as a SQL literal. Datetimes use TIMESTAMP_NTZ, so the session time zone never shifts them."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return f"'{escape_sql_string(value)}'"
    return str(value)


def escape_sql_string(text: str) -> str:
    """Escape `text` for a single-quoted SQL string, also preventing Spark's `${...}` variable substitution."""
    return text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007b")


def type_sql(data_type: DataType) -> str:
    """Render a data type as SQL DDL. Unlike `simpleString`, this quotes nested field names."""
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'{quote_identifier(field.name)}: {type_sql(field.dataType)}' for field in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{type_sql(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<{type_sql(data_type.keyType)}, {type_sql(data_type.valueType)}>"
    return data_type.simpleString()


def null_column(column: StructField) -> str:
    return (
        f"CAST(NULL AS {type_sql(column.dataType)}) AS {quote_identifier(column.name)}"
    )


def date_array(dates: Iterable[date]) -> str:
    return f"CAST(array({', '.join(map(literal, dates))}) AS ARRAY<DATE>)"


def date_key(date_expr: str) -> str:
    """Convert a date or timestamp expression to a yyyyMMdd integer key."""
    return f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"


def month_key(date_expr: str) -> str:
    """Convert a date or timestamp expression to a yyyyMM integer key."""
    return f"(year({date_expr}) * 100 + month({date_expr}))"


def start_of_day(date_expr: str) -> str:
    return f"CAST({date_expr} AS TIMESTAMP_NTZ)"


def to_cents(amount: str) -> str:
    """Convert an amount to integer cents with decimal HALF_UP rounding, so sums are exact and order-independent."""
    return f"CAST(CAST({amount} AS DECIMAL(18, 2)) * 100 AS BIGINT)"


def column_diff_conditions(
    left: str, right: str, columns: Iterable[str]
) -> dict[str, str]:
    """Map each column to a null-safe inequality predicate between two rows (table aliases or structs)."""
    return {
        name: f"{left}.{quote_identifier(name)} IS DISTINCT FROM {right}.{quote_identifier(name)}"
        for name in columns
    }


def any_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that all columns are non-null. Unlike `dropna`, it is pushed down to the Parquet scan."""
    return " AND ".join(
        f"{column} IS NOT NULL" for column in quote_identifiers(columns)
    )


def any_column_differs(left: str, right: str, columns: Iterable[str]) -> str:
    return any_of(column_diff_conditions(left, right, columns).values())


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Build an expression listing the names whose condition is true, comma-separated in order, or null if none is."""
    name_exprs = "".join(
        f", if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"if({any_of(conditions.values())}, concat_ws(','{name_exprs}), NULL)"


def with_pushdown_barrier(expression: str, alias: str) -> str:
    """Alias an expensive expression so that downstream filters do not re-evaluate it.

    Catalyst inlines a projected expression into every filter it pushes down. Wrapping it in a generator prevents that.
    """
    return f"explode(array({expression})) AS {quote_identifier(alias)}"
