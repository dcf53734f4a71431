"""JSON Lines exports from a business system, with one file per entity, export run and date range."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from siltbed.functions.expressions import literal, quote_identifiers
from siltbed.functions.literals import nested_literal
from siltbed.functions.parsing import NOT_BLANK, json_matches_type
from siltbed.sources.landing import Landing
from siltbed.sources.schemas import (
    count_json_keys,
    infer_types_from_key_counts,
    count_json_literal_types,
)
from siltbed.sources.timeslice import ALL_DATES, PathPattern, Timeslice

# File names are erp_<entity>_<export id>_<from yyyyMMdd>_<to yyyyMMdd>.jsonl; the export id is a GUID.
EXPORT_FILES = PathPattern("landing/exports/%Y-%m-%d/erp_*.jsonl")
_FILE_NAME_REGEX = r"(?s)^erp_(.+)_(\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12})_([0-9]{8})_([0-9]{8})\.jsonl\z"

# Field types that an export can declare. Any other type is read as a string.
FIELD_TYPES = {
    "bigint": LongType(),
    "boolean": BooleanType(),
    "timestamp": TimestampNTZType(),
    "decimal": DecimalType(19, 4),
}


def parse_export_file_names(df: DataFrame) -> DataFrame:
    """Add `entity`, `export_id`, `range_from` and `range_to` from `file_path`, dropping rows that don't parse."""
    parts_expr = f"split(regexp_replace(substring_index(file_path, '/', -1), {literal(_FILE_NAME_REGEX)}, '$1/$2/$3/$4'), '/')"
    struct_expr = """struct(get(_parts, 0) AS entity, get(_parts, 1) AS export_id,
                      try_to_date(get(_parts, 2), 'yyyyMMdd') AS range_from,
                      try_to_date(get(_parts, 3), 'yyyyMMdd') AS range_to)"""
    return (
        df.selectExpr("*", f"{parts_expr} AS _parts")
        .selectExpr(*quote_identifiers(df.columns), f"inline(array({struct_expr}))")
        .filter("range_from IS NOT NULL AND range_to IS NOT NULL")
    )


def read_entity_lines(
    landing: Landing, entity: str, timeslice: Timeslice = ALL_DATES
) -> DataFrame:
    """Read one entity's lines along with the parsed file name columns. Other files are not opened."""
    entity_pattern = PathPattern(
        EXPORT_FILES.template.replace("*", f"{re.sub('[^A-Za-z0-9]+', '*', entity)}_*")
    )
    return parse_export_file_names(landing.lines(entity_pattern, timeslice)).filter(
        f"entity = {literal(entity)}"
    )


def build_file_inventory(landing: Landing) -> DataFrame:
    """Return one row per export file, with its parsed file name columns and `record_count`."""
    counts_df = (
        landing.lines(EXPORT_FILES)
        .groupBy("file_path")
        .agg(F.expr(f"count_if({NOT_BLANK}) AS record_count"))
    )
    return parse_export_file_names(counts_df).selectExpr(
        "* EXCEPT (record_count)", "record_count"
    )


def build_declared_schemas(fields_df: DataFrame) -> dict[str, StructType]:
    """Build each entity's schema from a control table with one row per `entity` and `field_name`."""
    schemas: dict[str, StructType] = defaultdict(StructType)
    field_rows = fields_df.select(
        "entity", "field_no", "field_name", "field_type", "is_required"
    ).collect()
    for entity, _, name, type_name, required in sorted(set(field_rows)):
        schemas[entity].add(
            name, FIELD_TYPES.get(type_name, StringType()), nullable=not required
        )
    return dict(schemas)


def infer_fields(landing: Landing) -> DataFrame:
    """Return `inferred_type` and `nullable` for every key found in each entity's records."""
    counts_df = parse_export_file_names(
        count_json_literal_types(landing.lines(EXPORT_FILES), ["file_path"])
    )
    return infer_types_from_key_counts(counts_df, ["entity"])


def detect_schema_drift(
    landing: Landing, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Count records per file, key and `issue`: undeclared, absent, null_required or wrong_type.

    Records are pre-aggregated by key and value type, so only the aggregates are compared with the schemas.
    """
    type_checks = ", ".join(
        f"if({json_matches_type('value', 'kind', data_type)}, {literal(data_type.simpleString())}, NULL)"
        for data_type in FIELD_TYPES.values()
    )
    counts_df = count_json_keys(
        landing.lines(EXPORT_FILES),
        ["file_path"],
        f"concat_ws(';', 'string', {type_checks}) AS fits",
    )
    issue_expr = """CASE WHEN field_name IS NULL THEN NULL
                    WHEN field IS NULL THEN 'undeclared'
                    WHEN kind = 'VOID' THEN if(field.required, 'null_required', NULL)
                    WHEN NOT array_contains(split(fits, ';'), field.type) THEN 'wrong_type' END"""
    # Count every declared key as absent from every record, then subtract the key's actual occurrences.
    findings_expr = f"""array(struct(field_name, {issue_expr} AS issue, seen AS record_count),
                         struct(field_name, 'absent' AS issue, -seen AS record_count))
        || transform(map_keys(fields), key -> struct(key AS field_name, 'absent' AS issue, records AS record_count))"""
    return (
        parse_export_file_names(counts_df)
        .selectExpr(
            "*", f"try_element_at({_declared_fields_map(schemas)}, entity) AS fields"
        )
        .selectExpr("*", "try_element_at(fields, field_name) AS field")
        .selectExpr("file_path", "entity", f"inline({findings_expr})")
        .filter("issue IS NOT NULL")
        .groupBy("file_path", "entity", "field_name", "issue")
        .agg(F.expr("sum(record_count) AS record_count"))
        .filter("record_count > 0")
    )


def _declared_fields_map(schemas: Mapping[str, StructType]) -> str:
    """Build a SQL map literal from entity and field name to the field's `type` and `required` flag."""
    fields_by_entity = {
        entity: {
            field.name: {
                "type": field.dataType.simpleString(),
                "required": not field.nullable,
            }
            for field in schema
        }
        for entity, schema in schemas.items()
    }
    return nested_literal(
        fields_by_entity,
        DataType.fromDDL(
            "MAP<STRING, MAP<STRING, STRUCT<type: STRING, required: BOOLEAN>>>"
        ),
    )
