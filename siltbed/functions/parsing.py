"""Strict parsing of CSV and JSON lines with Spark's built-in parsers.

A line that does not fully match its schema is malformed: every field is null and `_corrupt_record`
holds the raw line. Parsing lines instead of reading files with `spark.read.csv` keeps the raw line available
to catch invalid input that Spark's readers accept, such as `12d` as a number or text after a JSON object.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    VariantType,
)

from siltbed.functions.expressions import (
    any_of,
    with_pushdown_barrier,
    literal,
    quote_identifier,
    quote_identifiers,
)

LINE = "raw_line"
CORRUPT = "_corrupt_record"
NOT_BLANK = f"trim({LINE}) <> ''"

CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss"
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]"

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
)

# from_csv treats U+FFFF as a line terminator and would read the remainder as the next row's input. Mask it with
# a sequence of Unicode noncharacters during parsing.
_CSV_LINE_END = "\uffff"
_MASK = "\ufdd0\ufffe\ufdd1"
# from_csv fails the whole job if a line exceeds maxColumns. Allow this many extra fields, and use a second mask for
# quoted separators when truncating lines that have at least this many separators.
_SPARE_FIELDS = 20_000
_SEPARATOR_MASK = "\ufdd0\ufffe\ufdd2"

# Spark's JSON parsers ignore trailing content after a complete value. To detect it, wrap each line in an array followed
# by a sentinel object with this random key. The sentinel is the second element only if the line is exactly one value.
_SENTINEL = f"end_{uuid.uuid4().hex[:12]}"
_LINE_AS_JSON_ARRAY = f"""'[' || {LINE} || ',{{"{_SENTINEL}":true}}]'"""


def strip_bom_and_cr(line: str) -> str:
    """Build an expression that strips a line's leading byte-order mark and trailing carriage return."""
    pattern = literal(r"^\x{FEFF}|\r\z")
    return (
        f"if(startswith({line}, '\\uFEFF') OR endswith({line}, '\\r'), "
        f"regexp_replace({line}, {pattern}, ''), {line})"
    )


def parse_number(text: str, data_type: NumericType) -> str:
    """Build a strict numeric cast that returns null unless `text` is a plain number that fits `data_type`."""
    pattern = (
        _INTEGER_PATTERN if isinstance(data_type, IntegralType) else _NUMBER_PATTERN
    )
    return f"if({text} RLIKE {literal(pattern)}, try_cast({text} AS {data_type.simpleString()}), NULL)"


def parse_csv(
    lines: DataFrame,
    schema: StructType,
    separator: str = ",",
    timestamp_format: str | None = None,
) -> DataFrame:
    """Parse `raw_line` as CSV, replacing it with the fields of `schema` and `_corrupt_record`.

    Quotes inside a quoted field are escaped by doubling, backslashes are literal, whitespace is preserved, and
    empty fields are null. A wrong field count or a type mismatch makes the line malformed.
    """
    line_end, mask, sep, sep_mask = map(
        literal, (_CSV_LINE_END, _MASK, separator, _SEPARATOR_MASK)
    )
    read_schema = StructType()
    values = []
    error_conditions = [f"_parsed.{CORRUPT} IS NOT NULL"]
    for position, field in enumerate(schema):
        raw = f"_parsed.c{position}"
        data_type = field.dataType
        if isinstance(data_type, NumericType):
            values.append(parse_number(raw, data_type))
            error_conditions.append(f"{raw} IS NOT NULL AND _v{position} IS NULL")
            data_type = StringType()
        elif isinstance(data_type, StringType):
            values.append(
                f"if(_masked, replace(replace({raw}, {sep_mask}, {sep}), {mask}, {line_end}), {raw})"
            )
        else:
            values.append(raw)
        read_schema.add(f"c{position}", data_type)
    # Treat a lone, unclosed quote in the last field as an empty field.
    has_unclosed_quote = f"""endswith({LINE}, {literal(separator + '"')}) AND regexp_count({LINE}, '"') % 2 = 1"""
    sanitized_line = _truncate_csv_fields(
        f"replace({LINE}, {line_end}, {mask})", separator, len(schema) + 1
    )
    csv_input = f"""if(_masked, {sanitized_line}, {LINE}) || if({has_unclosed_quote}, '"', '')"""
    options = {
        "sep": separator,
        "maxColumns": str(len(schema) + _SPARE_FIELDS),
        "escape": '"',
        # The default is NUL, which would strip NUL characters from quoted fields.
        "charToEscapeQuoteEscaping": _CSV_LINE_END,
        **_strict_options(timestamp_format or CSV_TIMESTAMP),
    }
    separator_bytes = f"octet_length({LINE}) - octet_length(replace({LINE}, {sep}))"
    is_wide = f"octet_length({LINE}) >= {_SPARE_FIELDS} AND {separator_bytes} >= {_SPARE_FIELDS}"
    parsed = lines.selectExpr(
        "*", f"contains({LINE}, {line_end}) OR {is_wide} AS _masked"
    ).withColumn(
        "_parsed",
        F.from_csv(
            F.expr(csv_input),
            read_schema.add(CORRUPT, "string").simpleString(),
            options,
        ),
    )
    return _nullify_malformed_rows(
        parsed, lines.columns, schema, values, error_conditions
    )


def parse_json(
    lines: DataFrame, schema: StructType, timestamp_format: str | None = None
) -> DataFrame:
    """Parse `raw_line` as JSON, replacing it with the fields of `schema` and `_corrupt_record`.

    Keys are case-sensitive, missing keys are null and undeclared keys are ignored. A line is malformed if it is
    not exactly one JSON object or has a type mismatch. Decimals keep their full precision.
    """
    read_schema = StructType()
    values = []
    record = f"get(_parsed.{_SENTINEL}, 0)"
    not_single_object = (
        f"{record} IS NULL OR get(_parsed.{_SENTINEL}, 1).{_SENTINEL} IS NULL"
    )
    error_conditions = [f"_parsed.{CORRUPT} IS NOT NULL", not_single_object]
    for position, field in enumerate(schema):
        raw = f"{record}.{quote_identifier(field.name)}"
        if isinstance(field.dataType, DecimalType):
            read_schema.add(field.name, VariantType())
            matches_type = json_matches_type(raw, json_type(raw), field.dataType)
            values.append(
                f"if({matches_type}, try_cast({raw} AS {field.dataType.simpleString()}), NULL)"
            )
            error_conditions.append(
                f"_v{position} IS NULL AND {raw} IS NOT NULL AND NOT is_variant_null({raw})"
            )
        else:
            read_schema.add(field.name, field.dataType)
            values.append(raw)
    wrapped = F.expr(f"""'{{"{_SENTINEL}":' || {_LINE_AS_JSON_ARRAY} || '}}'""")
    wrapper = (
        StructType()
        .add(_SENTINEL, ArrayType(read_schema.add(_SENTINEL, BooleanType())))
        .add(CORRUPT, StringType())
    )
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        **_strict_options(timestamp_format or JSON_TIMESTAMP),
    }
    parsed = lines.withColumn("_parsed", F.from_json(wrapped, wrapper, options))
    return _nullify_malformed_rows(
        parsed, lines.columns, schema, values, error_conditions
    )


def parse_json_objects(lines: DataFrame) -> DataFrame:
    """Keep lines that are exactly one JSON object, replacing `raw_line` with `entries`, a map of variants."""
    objects = f"try_cast(try_parse_json({_LINE_AS_JSON_ARRAY}) AS ARRAY<MAP<STRING, VARIANT>>)"
    passthrough_columns = quote_identifiers(
        name for name in lines.columns if name != LINE
    )
    return (
        lines.selectExpr(
            *passthrough_columns, with_pushdown_barrier(objects, "_objects")
        )
        .filter(
            f"get(_objects, 0) IS NOT NULL AND map_contains_key(get(_objects, 1), '{_SENTINEL}')"
        )
        .selectExpr(*passthrough_columns, "get(_objects, 0) AS entries")
    )


def json_type(value: str) -> str:
    """Return SQL for a variant's type: VOID, BOOLEAN, BIGINT, DECIMAL(p,s), DOUBLE, STRING, ARRAY<..> or OBJECT<..>."""
    return f"coalesce(schema_of_variant({value}), 'VOID')"


def json_matches_type(value: str, value_type: str, data_type: DataType) -> str:
    """Build a predicate that a non-null variant matches `data_type`, given its `value_type` from `json_type`."""
    if isinstance(data_type, IntegralType):
        return f"{value_type} = 'BIGINT'"
    if isinstance(data_type, FractionalType):
        return (
            f"substring_index({value_type}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
        )
    if isinstance(data_type, BooleanType):
        return f"{value_type} = 'BOOLEAN'"
    if isinstance(data_type, TimestampNTZType):
        text = f"CAST({value} AS STRING)"
        is_valid_timestamp = f"try_cast({text} AS TIMESTAMP_NTZ) IS NOT NULL"
        return f"({value_type} = 'STRING' AND {text} RLIKE {literal(_ISO_TIMESTAMP_PATTERN)} AND {is_valid_timestamp})"
    return "true"


def _truncate_csv_fields(line: str, separator: str, max_fields: int) -> str:
    """Build an expression that truncates a CSV line to `max_fields` and masks separators inside quoted fields."""
    sep_pattern = "".join(rf"\x{{{ord(character):x}}}" for character in separator)
    field_pattern = (
        rf'(?s){sep_pattern}((?:"(?:[^"]++|"")*+"?)?+(?:(?!{sep_pattern}).)*+)'
    )
    temp_sep, sep, sep_mask = map(literal, (_CSV_LINE_END, separator, _SEPARATOR_MASK))
    fields = f"slice(regexp_extract_all({sep} || {line}, {literal(field_pattern)}), 1, {max_fields})"
    return f"replace(replace(array_join({fields}, {temp_sep}), {sep}, {sep_mask}), {temp_sep}, {sep})"


def _strict_options(timestamp_format: str) -> dict[str, str]:
    return {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT,
        "timestampFormat": timestamp_format,
        "timestampNTZFormat": timestamp_format,
        "enableDateTimeParsingFallback": "false",
    }


def _nullify_malformed_rows(
    parsed: DataFrame,
    input_columns: list[str],
    schema: StructType,
    values: list[str],
    error_conditions: list[str],
) -> DataFrame:
    """Project `values` as `schema` fields, all null if any error condition holds (`_v0`... refer to the values)."""
    passthrough_columns = quote_identifiers(
        name for name in input_columns if name != LINE
    )
    fields = [
        f"if(_malformed, NULL, _v{i}) AS {quote_identifier(field.name)}"
        for i, field in enumerate(schema)
    ]
    record = f"struct({', '.join(fields)}, if(_malformed, {LINE}, NULL) AS {CORRUPT})"
    return (
        parsed.selectExpr("*", *(f"{value} AS _v{i}" for i, value in enumerate(values)))
        .selectExpr("*", f"{any_of(error_conditions)} AS _malformed")
        .selectExpr(*passthrough_columns, f"inline(array({record}))")
    )
