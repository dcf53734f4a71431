"""Write snapshots to a Type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from siltbed.functions.expressions import literal, start_of_day
from siltbed.operators.scd2 import apply_snapshot, backfill_snapshot
from siltbed.tables import Mark, StagedWrite, Table

# Metric reported when a load replaces an earlier snapshot for the same date.
CORRECTION_APPLIED = "correction_applied"

_SNAPSHOTS = "snapshots"


def stage_snapshot(
    dimension: Table,
    snapshot_df: DataFrame,
    keys: Sequence[str],
    day: date,
    mark: Mark,
    get_held_keys: Callable[[Mapping[date, str]], DataFrame],
) -> StagedWrite:
    """Stage the full snapshot for `day`, whether it is in order, late-arriving or a correction for that date.

    `snapshot_df` has one row per key and a boolean `_held` column. `get_held_keys` returns the keys and `day` of
    the rows held by the given runs. If the dimension's `month_of` is `to_date`, versions closed in earlier months
    are untouched: an in-order snapshot rewrites only the open versions and appends the ones it closes.
    """
    existing = dimension.snapshot()
    applied_runs = existing.notes.get(_SNAPSHOTS, {})
    already_applied = str(day) in applied_runs
    later_runs = {
        date.fromisoformat(ds): run_id
        for ds, run_id in applied_runs.items()
        if ds > str(day)
    }
    if existing.definition.month_of == "to_date":
        existing = existing.since(day if later_runs or already_applied else date.max)

    if later_runs or already_applied:
        versions_df = existing.read()
        predicate = f"to_date >= {start_of_day(literal(day))}"
        updated_df = backfill_snapshot(
            versions_df.filter(predicate),
            snapshot_df,
            keys,
            day,
            list(later_runs),
            get_held_keys(later_runs),
        )
    else:
        if "current" in existing.definition.partitioned_by:
            existing = existing.where_partition("current", [True])
        versions_df = existing.read()
        predicate = "current"
        updated_df = apply_snapshot(
            versions_df.filter(predicate), snapshot_df, keys, day
        )
    df = updated_df.unionByName(versions_df.filter(f"NOT ({predicate})"))
    # Each task writes one file of open versions and one per month with closed versions, too few to justify a shuffle.
    write = dimension.stage(
        df,
        existing,
        mark=mark,
        arranged=set(existing.definition.partitioned_by) <= {"current"},
    )
    is_correction = already_applied and applied_runs[str(day)] != mark.writer
    metadata = {_SNAPSHOTS: {**applied_runs, str(day): mark.writer}}
    return replace(
        write, notes=metadata, metrics={CORRECTION_APPLIED: 1} if is_correction else {}
    )
