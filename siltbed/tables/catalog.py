"""Register tables in the Spark catalog and describe their metadata."""

from __future__ import annotations

import hashlib
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from siltbed.functions.expressions import (
    column_list,
    literal,
    quote_identifier,
    type_sql,
)
from siltbed.functions.literals import create_literal_df
from siltbed.tables.snapshot import BATCH_COLUMN, NULL_PARTITION, Snapshot

PARTITIONS_PER_STATEMENT = 1000

# Identifies catalog entries owned by a lake, and is used to detect changes to a table's definition.
_DEFINITION_PROPERTY = "siltbed.definition"
_FILES_SUFFIX = "__files"


def register(snapshot: Snapshot, identifier: str) -> None:
    """Register the snapshot's folders as the external table `identifier`, for SELECT, DESCRIBE and SHOW.

    Only added or removed partitions are updated, unless the definition has changed. A table that can contain
    superseded rows is registered as a view that filters them out of an underlying external table.
    """
    keys = column_list(snapshot.definition.supersede_by)
    if not keys:
        _register_files(snapshot, identifier)
        return
    files_table = identifier + _FILES_SUFFIX
    write_number = snapshot.write_number
    _register_files(snapshot, files_table)
    query = f"SELECT stored.* FROM {files_table} AS stored"
    if snapshot.superseding:
        latest_query = f"SELECT {keys}, max({write_number}) AS _write FROM {files_table} WHERE {write_number} > 0 GROUP BY {keys}"
        query += f" ANTI JOIN ({latest_query}) AS latest ON {snapshot.is_superseded}"
    _get_definition_property(snapshot.data.spark, identifier)
    snapshot.data.spark.sql(
        f"CREATE OR REPLACE VIEW {identifier} {_tblproperties_clause(snapshot, 'view')} AS {query}"
    )


def unregister(spark: SparkSession, identifier: str) -> None:
    """Drop the catalog entries created by `register`, keeping the files. Raise if the table is not owned by a lake."""
    if (definition_property := _get_definition_property(spark, identifier)) == "view":
        spark.sql(f"DROP VIEW {identifier}")
        unregister(spark, identifier + _FILES_SUFFIX)
    elif definition_property:
        spark.sql(f"DROP TABLE {identifier}")


def describe(snapshot: Snapshot) -> DataFrame:
    """Return the columns, partitioning, constraints, properties and row count as (`section`, `name`, `value`) rows."""
    definition = snapshot.definition
    sections = {
        "column": {
            column.name: column.dataType.simpleString()
            for column in definition.schema or ()
        },
        "partition": {
            name: str(position)
            for position, name in enumerate(definition.partitioned_by, start=1)
        },
        "zorder": {
            name: str(position)
            for position, name in enumerate(definition.zorder_by, start=1)
        },
        "bucket": {name: str(definition.buckets) for name in definition.bucket_by},
        "constraint": {rule.name: rule.condition for rule in definition.rules},
        "property": definition.properties,
    }
    metadata_rows = (
        {"section": section, "name": name, "value": value}
        for section, entries in sections.items()
        for name, value in entries.items()
    )
    row_count_df = snapshot.read().selectExpr(
        "'statistic'", "'row_count'", "CAST(count(*) AS STRING)"
    )
    return create_literal_df(
        snapshot.data.spark, metadata_rows, "section STRING, name STRING, value STRING"
    ).union(row_count_df)


def _register_files(snapshot: Snapshot, identifier: str) -> None:
    spark = snapshot.data.spark
    definition = snapshot.definition
    columns = [
        f"{quote_identifier(column.name)} {type_sql(column.dataType)}"
        for column in definition.schema
    ]
    columns += [
        f"{name} INT"
        for name in definition.folder_columns
        if name not in definition.partitioned_by
    ]
    table_ddl = f"""({", ".join(columns)}, {BATCH_COLUMN} STRING) USING parquet
        PARTITIONED BY ({column_list([BATCH_COLUMN, *definition.folder_columns])}) LOCATION {literal(snapshot.data.path)}"""
    digest = hashlib.sha256(
        f"{table_ddl} {_tblproperties_clause(snapshot, '')}".encode()
    ).hexdigest()
    registered_specs = set()
    if _get_definition_property(spark, identifier) == digest:
        registered_specs = {
            _partition_spec(folder)
            for (folder,) in spark.sql(f"SHOW PARTITIONS {identifier}").collect()
        }
    else:
        unregister(spark, identifier)
        snapshot.data.create()
        spark.sql(
            f"CREATE TABLE {identifier} {table_ddl} {_tblproperties_clause(snapshot, digest)}"
        )

    locations = {
        _partition_spec(folder): literal(f"{snapshot.data.path}/{folder}")
        for folder in snapshot.folders
    }
    for specs_to_drop in batched(
        sorted(registered_specs - locations.keys()), PARTITIONS_PER_STATEMENT
    ):
        spark.sql(
            f"ALTER TABLE {identifier} DROP {', '.join(f'PARTITION ({spec})' for spec in specs_to_drop)}"
        )
    for specs_to_add in batched(
        sorted(locations.keys() - registered_specs), PARTITIONS_PER_STATEMENT
    ):
        partition_clauses = " ".join(
            f"PARTITION ({spec}) LOCATION {locations[spec]}" for spec in specs_to_add
        )
        spark.sql(f"ALTER TABLE {identifier} ADD {partition_clauses}")


def _get_definition_property(spark: SparkSession, identifier: str) -> str | None:
    """Return a catalog entry's definition property, or None if there is no entry. Raise if no lake owns the entry."""
    if not spark.catalog.tableExists(identifier):
        return None
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {identifier}").collect())
    if _DEFINITION_PROPERTY not in properties:
        raise ValueError(f"the catalog's table {identifier} does not belong to a lake")
    return properties[_DEFINITION_PROPERTY]


def _tblproperties_clause(snapshot: Snapshot, definition_property: str) -> str:
    constraints = {
        f"constraint.{rule.name}": rule.condition for rule in snapshot.definition.rules
    }
    properties = {
        **constraints,
        **snapshot.definition.properties,
        _DEFINITION_PROPERTY: definition_property,
    }
    return f"TBLPROPERTIES ({', '.join(f'{literal(key)} = {literal(value)}' for key, value in properties.items())})"


def _partition_spec(folder: str) -> str:
    pairs = (map(unquote, segment.split("=", 1)) for segment in folder.split("/"))
    values = {
        name: "NULL" if value == NULL_PARTITION else literal(value)
        for name, value in pairs
    }
    return ", ".join(
        f"{quote_identifier(name)} = {value}" for name, value in values.items()
    )
