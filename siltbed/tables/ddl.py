"""Parse table definitions from CREATE TABLE statements."""

from __future__ import annotations

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def parse_create_table(spark: SparkSession, statement: str) -> dict[str, Any]:
    """Parse a CREATE TABLE statement into the table `name` and settings for `TableDefinition.from_dict`.

    The statement is parsed but not executed, because the Spark catalog would drop NOT NULL from a Parquet
    table and reject CHECK constraints.
    """
    plan = spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
    if plan.nodeName() != "CreateTable":
        raise ValueError(f"expected CREATE TABLE with a column list, not {statement!r}")
    spec = plan.tableSpec()
    partitions = _scala_seq_to_list(plan.partitioning())
    constraints = _scala_seq_to_list(spec.constraints())
    if any(partition.name() != "identity" for partition in partitions):
        raise ValueError("a table can be partitioned by plain columns only")
    if any(constraint.nodeName() != "CheckConstraint" for constraint in constraints):
        raise ValueError("a table can have NOT NULL and CHECK constraints only")
    return {
        "name": plan.name().nameParts().mkString("."),
        "schema": json.loads(plan.tableSchema().json()),
        "partitioned_by": [
            partition.references()[0].fieldNames()[0] for partition in partitions
        ],
        "checks": {
            constraint.name(): constraint.condition() for constraint in constraints
        },
        "properties": {
            entry._1(): entry._2()
            for entry in _scala_seq_to_list(spec.properties().toSeq())
        },
        "location": spec.location().get() if spec.location().isDefined() else None,
    }


def _scala_seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]
