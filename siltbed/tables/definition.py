"""Table definitions: schema, storage layout, constraints and properties."""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import NullType, StringType, StructField, StructType, VarcharType

from siltbed.errors import SchemaMismatchError
from siltbed.functions.expressions import column_list, null_column, quote_identifier
from siltbed.operators.constraints import Rule
from siltbed.runtime import estimate_input_bytes, get_shuffle_partitions

BUCKET, UNTIL = "_bucket", "_until"
# By default, a table gets one bucket per BUCKET_BYTES of its initial load, clamped to the limits below.
BUCKET_BYTES = 256 * 1024 * 1024
MIN_BUCKETS, MAX_BUCKETS = 8, 32_768
# Target input size per task when rewriting a bucket. Tasks get more only when meeting the target
# would require more tasks than a shuffle can track.
TASK_BYTES = 64 * 1024 * 1024
MAX_TASKS = 100_000

# Properties that control table behavior. Any other property is stored as metadata only.
APPEND_ONLY = "appendOnly"
AUTO_COMPACT = "autoCompact"
CHANGE_FEED = "enableChangeDataFeed"
OPTIMIZE_WRITE = "optimizeWrite"
ZORDER_MIN_FILES = "zorderMinFiles"
ZORDER_FILE_ROWS = "zorderFileRows"


class PartitioningOverridden(UserWarning):
    """The partition columns in a job's settings were overridden by the table definition."""


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema and configuration. If `schema` is omitted, it is inferred from the first write.

    `bucket_by` adds a hidden partition on a hash of those columns, so that a merge rewrites only the affected
    buckets. Unless specified, the number of `buckets` is derived from the size of the initial load.
    `month_of` names a date or timestamp column and adds a hidden partition that lets loads prune older data. The
    partition value is an inclusive upper bound on that column, as yyyyMMdd, and defaults to the end of the month.
    With `supersede_by`, a write can replace all rows for some keys without rewriting the files of other keys.
    `location` stores the files outside the table's default folder in the lake.
    """

    schema: StructType | None = None
    partitioned_by: tuple[str, ...] = ()
    zorder_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    buckets: int | None = None
    checks: Mapping[str, str] = field(default_factory=dict)
    properties: Mapping[str, str] = field(default_factory=dict)
    location: str | None = None
    month_of: str | None = None
    supersede_by: tuple[str, ...] = ()

    @staticmethod
    def from_dict(config: Mapping[str, Any]) -> TableDefinition:
        """Build a definition from a dict with a list of DDL strings (`columns`) or a Spark JSON schema (`schema`)."""
        values = {
            key: tuple(value) if isinstance(value, list) else value
            for key, value in config.items()
        }
        if "columns" in values:
            values["schema"] = StructType.fromDDL(", ".join(values.pop("columns")))
        elif values.get("schema"):
            values["schema"] = StructType.fromJson(values["schema"])
        values["properties"] = {
            key: str(value).lower() if isinstance(value, bool) else str(value)
            for key, value in values.get("properties", {}).items()
        }
        return TableDefinition(**values)._with_length_checks()

    def to_dict(self) -> dict[str, Any]:
        values = {attr.name: getattr(self, attr.name) for attr in fields(self)}
        return {**values, "schema": self.schema and self.schema.jsonValue()}

    @property
    def rules(self) -> list[Rule]:
        """The NOT NULL constraints in column order, followed by the CHECK constraints."""
        not_null_rules = [
            Rule.not_null(column.name)
            for column in self.schema or ()
            if not column.nullable
        ]
        return not_null_rules + [
            Rule(name, condition) for name, condition in self.checks.items()
        ]

    @property
    def folder_columns(self) -> list[str]:
        """The physical partition columns, in order: month, declared partition columns, bucket."""
        return [
            *([UNTIL] if self.month_of else []),
            *self.partitioned_by,
            *([BUCKET] if self.bucket_by else []),
        ]

    def sized_for(self, *initial_dfs: DataFrame) -> TableDefinition:
        """Return the definition with a bucket count derived from the initial load, if it needs one."""
        if self.buckets or not self.bucket_by:
            return self
        num_buckets = math.ceil(
            (estimate_input_bytes(*initial_dfs) or 0) / BUCKET_BYTES
        )
        return replace(self, buckets=min(max(num_buckets, MIN_BUCKETS), MAX_BUCKETS))

    @property
    def bucket(self) -> str:
        """SQL expression for a row's bucket ID, using the same hash as `repartition`; 0 for an unbucketed table."""
        return (
            f"pmod(hash({column_list(self.bucket_by)}), {self.buckets})"
            if self.bucket_by
            else "0"
        )

    @property
    def bucket_set(self) -> str:
        """SQL aggregate expression that collects the distinct bucket IDs."""
        return f"collect_set({self.bucket})"

    def bucket_tasks(
        self, input_dfs: Sequence[DataFrame], buckets_used: int | None = None
    ) -> int | None:
        """Return the task count for repartitioning `input_dfs` by the bucket columns, or None if unbucketed.

        It is a multiple of the bucket count, so each task holds rows of one bucket and writes without another shuffle.
        """
        if not self.bucket_by:
            return None
        input_bytes = estimate_input_bytes(*input_dfs)
        if input_bytes is None:
            tasks_per_bucket = (
                get_shuffle_partitions(input_dfs[0].sparkSession) / self.buckets
            )
        else:
            tasks_per_bucket = input_bytes / TASK_BYTES / (buckets_used or self.buckets)
        return self.buckets * max(
            1, min(math.ceil(tasks_per_bucket), MAX_TASKS // self.buckets)
        )

    def setting(self, name: str, default: object) -> str:
        """Return a table property's value. Its key may have a dotted prefix, as used by other table formats."""
        prefixed_values = (
            value for key, value in self.properties.items() if key.endswith(f".{name}")
        )
        return self.properties.get(name, next(prefixed_values, str(default)))

    def is_on(self, name: str, default: bool = False) -> bool:
        return self.setting(name, default).lower() == "true"

    def completed_by(self, settings: TableDefinition) -> TableDefinition:
        """Return this definition merged with `settings`. The definition takes precedence on conflicts."""
        declared = list(self.partitioned_by)
        requested = list(settings.partitioned_by)
        if declared and requested and declared != requested:
            message = f"partitioning by {requested} is overridden by the definition's {declared}"
            warnings.warn(message, PartitioningOverridden, stacklevel=2)
        values = {
            attr.name: getattr(self, attr.name) or getattr(settings, attr.name)
            for attr in fields(self)
        }
        values.update(
            checks={**settings.checks, **self.checks},
            properties={**settings.properties, **self.properties},
        )
        return TableDefinition(**values)

    def accepting(
        self, incoming_schema: StructType, add_columns: bool
    ) -> TableDefinition:
        """Validate `incoming_schema` and return the evolved definition. Columns match by name, case-insensitively."""
        columns = list(self.schema or ())
        types_by_name = {column.name.lower(): column.dataType for column in columns}
        for column in incoming_schema.toNullable():
            existing_type = types_by_name.get(column.name.lower())
            if existing_type is None and (add_columns or self.schema is None):
                columns.append(StructField(column.name, column.dataType))
            elif existing_type is None:
                raise SchemaMismatchError(
                    f"the table has no column {column.name}, and adding columns is not allowed"
                )
            elif (
                existing_type.simpleString() != column.dataType.simpleString()
                and column.dataType != NullType()
            ):
                raise SchemaMismatchError(
                    f"column {column.name} is {existing_type.simpleString()}, not {column.dataType.simpleString()}"
                )
        return replace(self, schema=StructType(columns))

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select the table's columns from `df` in schema order, filling missing ones with null, plus `extra_exprs`."""
        input_columns = {
            column.name.lower() for column in df.schema if column.dataType != NullType()
        }
        select_exprs = (
            (
                f"{quote_identifier(column.name)} AS {quote_identifier(column.name)}"
                if column.name.lower() in input_columns
                else null_column(column)
            )
            for column in self.schema
        )
        return df.selectExpr(*select_exprs, *extra_exprs)

    def _with_length_checks(self) -> TableDefinition:
        """Convert VARCHAR columns to strings with a length constraint, since DataFrames do not support VARCHAR."""
        varchar_columns = [
            column
            for column in self.schema or ()
            if isinstance(column.dataType, VarcharType)
        ]
        if not varchar_columns:
            return self
        checks = {
            f"{column.name}_length": f"length({quote_identifier(column.name)}) <= {column.dataType.length}"
            for column in varchar_columns
        }
        columns = [
            (
                StructField(column.name, StringType(), column.nullable)
                if column in varchar_columns
                else column
            )
            for column in self.schema
        ]
        return replace(
            self, schema=StructType(columns), checks={**checks, **self.checks}
        )
