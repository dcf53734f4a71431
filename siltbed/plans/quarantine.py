"""Per-target quarantine tables for rows that violate the target's constraints."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from siltbed.functions.expressions import literal, quote_identifiers
from siltbed.functions.literals import create_empty_df
from siltbed.plans.runs import SIDE_TABLE_DEFINITION, Run
from siltbed.tables import Lake, StagedWrite, Table

RUN_ID = "_quarantine_run_id"
RUN_TIMESLICE = "_quarantine_timeslice"


def get_or_create_quarantine(lake: Lake, name: str) -> Table:
    """Return the quarantine table for the table `name`, creating it on first use."""
    return lake.create(f"{name}_quarantine", SIDE_TABLE_DEFINITION)


def stage_quarantine(
    lake: Lake,
    name: str,
    rejected_df: DataFrame,
    run: Run,
    counts: Mapping[date | None, int] | None = None,
) -> StagedWrite:
    """Stage the rows rejected by the table `name`, tagged with the run ID and timeslice; see `Run.due`.

    A column whose type conflicts with the existing quarantine schema is stored as `<column>_<type>`.
    """
    quarantine = get_or_create_quarantine(lake, name)
    existing_types = {
        column.name.lower(): column.dataType
        for column in quarantine.snapshot().definition.schema or ()
    }
    for column in rejected_df.schema.toNullable():
        if existing_types.get(column.name.lower(), column.dataType) != column.dataType:
            rejected_df = rejected_df.withColumnRenamed(
                column.name, f"{column.name}_{column.dataType.typeName()}"
            )
    tagged_df = rejected_df.selectExpr(
        "*",
        f"{literal(run.run_id)} AS {RUN_ID}",
        f"{literal(str(run.timeslice))} AS {RUN_TIMESLICE}",
    )
    if counts is None:
        return quarantine.stage(tagged_df, merge_schema=True, mark=run.mark)
    pending = run.due(quarantine, tagged_df, counts)
    return quarantine.stage(
        pending.rows, merge_schema=True, mark=pending.mark, row_count=pending.row_count
    )


def quarantined_keys(
    lake: Lake, name: str, keys: StructType, run_ids: Mapping[date, str]
) -> DataFrame:
    """Return the `keys` and `day` of the rows rejected by the table `name` in the given run for each day."""
    snapshot = get_or_create_quarantine(lake, name).snapshot()
    if not snapshot.folders:
        return create_empty_df(lake.spark, StructType(list(keys)).add("day", "date"))
    run_literals = "".join(
        f", {literal(f'{day}{run_id}')}" for day, run_id in run_ids.items()
    )
    rejected_df = snapshot.read().filter(
        f"{RUN_TIMESLICE} || {RUN_ID} IN (NULL{run_literals})"
    )
    return rejected_df.selectExpr(
        *quote_identifiers(keys.names), f"try_cast({RUN_TIMESLICE} AS DATE) AS day"
    )
