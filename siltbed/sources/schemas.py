"""The schema repository, and schema inference to bootstrap it."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from importlib.resources.abc import Traversable
from urllib.parse import quote as url_quote

import yaml
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from siltbed.errors import SchemaMismatchError
from siltbed.functions.expressions import (
    literal,
    quote_identifier,
    quote_identifiers,
    type_sql,
)
from siltbed.functions.parsing import (
    CORRUPT,
    LINE,
    parse_number,
    json_type,
    parse_json_objects,
)
from siltbed.runtime import stored, writer_without_success_marker
from siltbed.sources.feeds import IS_RECORD, Feed
from siltbed.sources.landing import Landing
from siltbed.sources.timeslice import ALL_DATES, Timeslice
from siltbed.storage import Folder, escape_glob

MAX_FIELDS = 10_000

_INFERRED_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}

# One bit flag per value type, so `bit_or` yields a bitmask of the types that occur in a field.
_NOTHING = 0
_WHOLE = 1
_FRACTION = 2
_BOOLEAN = 4
_TEXT = 8

_INFERRED_SCHEMA_STORE = "_inferred"
_FIELD_ROW_SCHEMA = (
    "dataset STRING, field_name STRING, inferred_type STRING, nullable BOOLEAN"
)
# Matches a JSON string, or an integer that may overflow 64 bits (capturing only its sign and first digit).
_STRING_OR_LONG_NUMBER = (
    r'("(?:[^"\\]++|\\.)*+")|(?<![0-9.eE+-])(-?[1-9])[0-9]{18,}+(?![.eE])'
)


@dataclass(frozen=True)
class SchemaRepository:
    """Schemas keyed by dataset name, each stored as `<database>/<table>.yaml`.

    A file either lists its `columns` as DDL or uses the `StructType.jsonValue` format. Schemas `declared`
    by a project take precedence. Inferred schemas are `saved` next to the data, to be reviewed and moved into
    the project. A stored schema ends with a `_corrupt_record` column for malformed lines. Schemas saved in
    bulk are stored under `_inferred`, with one JSON line per field.
    """

    saved: Folder | None = None
    declared: Traversable | None = None

    def get(self, name: str) -> StructType | None:
        """Return a dataset's schema without `_corrupt_record`, or None if it has no schema yet."""
        schema_path = _schema_file_path(name)
        if self.declared is not None and self.declared.joinpath(schema_path).is_file():
            definition = yaml.safe_load(
                self.declared.joinpath(schema_path).read_text(encoding="utf-8")
            )
        elif self.saved is not None and self.saved.exists(schema_path):
            definition = yaml.safe_load(self.saved.read_text(schema_path))
        else:
            return self._saved_together(name)
        schema = (
            StructType.fromJson(definition)
            if "fields" in definition
            else StructType.fromDDL(", ".join(definition["columns"]))
        )
        return StructType([field for field in schema if field.name != CORRUPT])

    def save(self, name: str, schema: StructType) -> bool:
        """Save a schema and return whether it was written. An existing schema is never overwritten."""
        columns = [
            f"{quote_identifier(field.name)} {type_sql(field.dataType)}{'' if field.nullable else ' NOT NULL'}"
            for field in [*schema, StructField(CORRUPT, StringType())]
        ]
        text = yaml.safe_dump({"columns": columns}, allow_unicode=True)
        return self.get(name) is None and self.saved.create_text(
            _schema_file_path(name), text
        )

    def save_all(self, fields: DataFrame) -> None:
        """Bulk version of `save` for `infer_json_field_types` output grouped by `dataset`, with no limit on keys."""
        staging = self.saved.new_child("_staging_")
        existing_batches = self.saved.glob(f"{_INFERRED_SCHEMA_STORE}/*")
        writer_without_success_marker(
            fields.to(StructType.fromDDL(_FIELD_ROW_SCHEMA))
        ).json(staging.path)
        staging.move_to(
            self.saved / f"{_INFERRED_SCHEMA_STORE}/{len(existing_batches):06d}"
        )

    def _saved_together(self, name: str) -> StructType | None:
        for folder in (
            self.saved.glob(f"{_INFERRED_SCHEMA_STORE}/*") if self.saved else ()
        ):
            fields_df = self.saved.spark.read.schema(_FIELD_ROW_SCHEMA).json(
                escape_glob((self.saved / folder).path)
            )
            if schema := build_json_schema(fields_df.filter(F.col("dataset") == name)):
                return schema
        return None


def infer_csv_field_types(
    feed: Feed,
    landing: Landing,
    timeslice: Timeslice = ALL_DATES,
    per: Sequence[str] = ("file_path", "file_date"),
) -> DataFrame:
    """Return the narrowest `inferred_type` that fits all values of each CSV field, per file by default.

    Only the field names of the feed's schema are used. Records with a different field count are ignored.
    """
    field_names = feed.schema.names
    string_feed = replace(feed, schema=build_string_schema(field_names))
    type_masks = [
        F.expr(f"bit_or({_classify_text_type(quote_identifier(name))}) AS _forms_{i}")
        for i, name in enumerate(field_names)
    ]
    field_structs = ", ".join(
        f"struct({i + 1} AS field_no, {literal(name)} AS field_name, _forms_{i} AS forms)"
        for i, name in enumerate(field_names)
    )
    return (
        string_feed.classify(landing, timeslice)
        .groupBy(*per)
        .agg(*type_masks)
        .selectExpr(*per, f"inline(array({field_structs}))")
        .selectExpr(
            *per,
            "field_no",
            "field_name",
            f"{_narrowest_type('forms')} AS inferred_type",
        )
    )


def count_json_keys(
    lines_df: DataFrame, per: Sequence[str], *extra_group_exprs: str
) -> DataFrame:
    """Count occurrences (`seen`) of each top-level JSON key (`field_name`) and value type (`kind`) per group.

    `extra_group_exprs` are select expressions over `value` and `kind` that add grouping columns. Each record
    contributes to `records` in exactly one row, so that column sums to the group's record count.
    """
    group_cols = quote_identifiers(per)
    kind_expr = f"substring_index({json_type('value')}, '<', 1) AS kind"
    entries_df = (
        parse_json_objects(lines_df)
        .selectExpr(
            *group_cols, "posexplode_outer(entries) AS (position, field_name, value)"
        )
        .selectExpr(
            *group_cols, "position", "field_name", kind_expr, *extra_group_exprs
        )
    )
    # An empty object produces one row with a null key and a null position.
    count_exprs = ["count(*) AS seen", "count_if(coalesce(position, 0) = 0) AS records"]
    return entries_df.groupBy(
        *quote_identifiers(name for name in entries_df.columns if name != "position")
    ).agg(*map(F.expr, count_exprs))


def infer_json_field_types(lines_df: DataFrame, per: Sequence[str]) -> DataFrame:
    """Return `inferred_type` and `nullable` for each top-level key in each group of JSON lines."""
    return infer_types_from_key_counts(count_json_literal_types(lines_df, per), per)


def count_json_literal_types(lines_df: DataFrame, per: Sequence[str]) -> DataFrame:
    """Like `count_json_keys`, but a number is BIGINT exactly when its literal has no fraction or exponent.

    Parsing discards the original notation, so integers large enough to parse as decimals are truncated first.
    """
    truncated_expr = (
        f"regexp_replace({LINE}, {literal(_STRING_OR_LONG_NUMBER)}, '$1$2')"
    )
    return count_json_keys(
        lines_df.withColumn(
            LINE, F.expr(f"if({LINE} RLIKE '[0-9]{{19}}', {truncated_expr}, {LINE})")
        ),
        per,
    )


def infer_types_from_key_counts(counts: DataFrame, per: Sequence[str]) -> DataFrame:
    """Infer types and nullability from `count_json_literal_types` output, which may have a finer grain than `per`."""
    group_cols = quote_identifiers(per)
    type_flag_expr = f"""CASE WHEN kind = 'VOID' THEN {_NOTHING}
                    WHEN kind = 'BIGINT' THEN {_WHOLE}
                    WHEN kind RLIKE '^(DECIMAL|DOUBLE)' THEN {_FRACTION}
                    WHEN kind = 'BOOLEAN' THEN {_BOOLEAN}
                    ELSE {_TEXT} END"""
    agg_exprs = [
        f"bit_or({type_flag_expr}) AS forms",
        "sum(if(kind = 'VOID', 0, seen)) AS filled",
        "sum(records) AS records",
    ]
    key_stats_df = stored(
        counts.groupBy(*group_cols, "field_name").agg(*map(F.expr, agg_exprs))
    )
    group_sizes_df = key_stats_df.groupBy(*group_cols).agg(
        F.expr("sum(records) AS size")
    )
    return (
        key_stats_df.filter("field_name IS NOT NULL")
        .join(stored(group_sizes_df), list(per))
        .selectExpr(
            *group_cols,
            "field_name",
            f"{_narrowest_type('forms')} AS inferred_type",
            "filled < size AS nullable",
        )
    )


def build_json_schema(fields: DataFrame) -> StructType:
    """Build a schema from one group of `infer_json_field_types` output.

    Keys come from the data and can be too numerous for a table, so exceeding `MAX_FIELDS` raises an error.
    """
    field_rows = fields.orderBy("field_name").take(MAX_FIELDS + 1)
    if len(field_rows) > MAX_FIELDS:
        raise SchemaMismatchError(
            f"the records have more than {MAX_FIELDS} different keys; declare a schema for them"
        )
    return build_schema(field_rows)


def build_schema(fields: Iterable[Row]) -> StructType:
    """Build a schema from `infer_csv_field_types` or `infer_json_field_types` rows."""
    return StructType(
        [
            StructField(
                row.field_name,
                _INFERRED_TYPES[row.inferred_type],
                row.asDict().get("nullable", True),
            )
            for row in fields
        ]
    )


def build_string_schema(field_names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in field_names])


def _classify_text_type(text: str) -> str:
    return f"""CASE WHEN {text} IS NULL OR NOT {IS_RECORD} THEN {_NOTHING}
                    WHEN {parse_number(text, DoubleType())} IS NOT NULL
                        THEN if({parse_number(text, LongType())} IS NULL, {_FRACTION}, {_WHOLE})
                    WHEN octet_length({text}) <= 5 AND {text} RLIKE '^(?i)(true|false)$' THEN {_BOOLEAN}
                    ELSE {_TEXT} END"""


def _narrowest_type(type_mask: str) -> str:
    return f"""CASE WHEN {type_mask} = {_WHOLE} THEN 'bigint'
                    WHEN {type_mask} IN ({_FRACTION}, {_FRACTION | _WHOLE}) THEN 'double'
                    WHEN {type_mask} = {_BOOLEAN} THEN 'boolean'
                    ELSE 'string' END"""


def _schema_file_path(name: str) -> str:
    """Return a dataset's schema path, URL-encoded to prevent path traversal as `name` may come from a file name."""
    database, _, table = name.partition(".")
    return f"{url_quote(database, safe='')}/{url_quote(table, safe='')}.yaml"
