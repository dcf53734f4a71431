"""Backfill multiple daily loads in one batch, accepting or rejecting each load atomically."""

from __future__ import annotations

from pyspark.sql import DataFrame

from siltbed.functions.expressions import literal, quote_identifier
from siltbed.functions.literals import create_literal_df
from siltbed.operators.constraints import validate_loads
from siltbed.tables import Lake, Mark, Table


def append_valid_loads(
    lake: Lake,
    table: Table,
    rows: DataFrame,
    date_column: str,
    mark: Mark | None = None,
) -> DataFrame:
    """Append the daily loads, identified by `date_column`, that have no constraint violations.

    Equivalent to attempting each load separately, but takes two passes instead of one job per load. All
    validation results, including the violated constraints, are appended to `<table>_verdicts` and returned.
    """
    validation_df = validate_loads(rows, table.snapshot().definition.rules, date_column)
    results = [row.asDict() for row in validation_df.collect()]
    accepted_dates_sql = "".join(
        f", {literal(result[date_column])}" for result in results if result["accepted"]
    )
    table.append(
        rows.filter(f"{quote_identifier(date_column)} IN (NULL{accepted_dates_sql})"),
        mark=mark,
    )
    results_df = create_literal_df(lake.spark, results, validation_df.schema)
    lake.create(f"{table.name}_verdicts").append(results_df, mark=mark)
    return results_df
