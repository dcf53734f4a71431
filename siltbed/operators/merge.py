"""MERGE as a DataFrame operator, implemented with one join and one projection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.errors import AmbiguousMergeError
from siltbed.functions.expressions import (
    any_column_differs,
    literal,
    all_not_null,
    quote_identifier,
    quote_identifiers,
)
from siltbed.operators.versions import DELETE, ChangeLog

ACTION = "_action"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
KEPT = "kept"
ACTION_COUNTS = tuple(
    f"count_if({ACTION} = '{action}') AS {action}"
    for action in (INSERTED, UPDATED, DELETED)
)

_MATCHED = "target._present AND source._present"
_IN_SOURCE = "source._present"
_ONLY_IN_SOURCE = "target._present IS NULL"
_ONLY_IN_TARGET = "source._present IS NULL"

Assignments = Mapping[str, str]


@dataclass(frozen=True)
class MergeClause:
    """A single WHEN clause. Conditions and values are SQL expressions over the aliases `source` and `target`."""

    rows: str
    action: str
    condition: str = "true"
    values: Assignments = field(default_factory=dict)
    copies_source: bool = False


def insert_all(when: str = "true", also: Assignments | None = None) -> MergeClause:
    """Insert unmatched source rows. Columns missing from the source are null unless set by `also`."""
    return MergeClause(_ONLY_IN_SOURCE, INSERTED, when, also or {}, copies_source=True)


def update_all(when: str = "true", also: Assignments | None = None) -> MergeClause:
    """Update matched rows with all source columns. Other columns are unchanged unless set by `also`."""
    return MergeClause(_MATCHED, UPDATED, when, also or {}, copies_source=True)


def update(assignments: Assignments, when: str = "true") -> MergeClause:
    """Update only the specified columns of matched rows."""
    return MergeClause(_MATCHED, UPDATED, when, assignments)


def delete(when: str = "true") -> MergeClause:
    """Delete matched rows."""
    return MergeClause(_MATCHED, DELETED, when)


def delete_missing(when: str = "true") -> MergeClause:
    """Delete target rows that are not matched by the source."""
    return MergeClause(_ONLY_IN_TARGET, DELETED, when)


def ignore(when: str) -> MergeClause:
    """Skip source rows that satisfy `when`: they are not inserted, and the target rows they match are unchanged."""
    return MergeClause(_IN_SOURCE, KEPT, when)


def upsert(when: str = "true") -> list[MergeClause]:
    """Insert new keys, and update existing keys where `when` is true."""
    return [update_all(when), insert_all()]


def snapshot_sync_clauses(
    columns: Sequence[str],
    on_insert: Assignments | None = None,
    on_update: Assignments | None = None,
) -> list[MergeClause]:
    """Build clauses that sync the target to a full snapshot, updating only rows that differ in `columns`."""
    has_changed = any_column_differs("source", "target", columns)
    return [
        update_all(has_changed, on_update),
        insert_all(also=on_insert),
        delete_missing(),
    ]


def cdc_clauses(
    change_log: ChangeLog,
    on_insert: Assignments | None = None,
    on_update: Assignments | None = None,
) -> list[MergeClause]:
    """Build clauses that apply one change per key. Deletes always apply; other changes overwrite only older rows."""
    is_delete = change_log.has_flag(DELETE, "source")
    time_col = quote_identifier(change_log.time)
    return [
        delete(is_delete),
        update_all(f"source.{time_col} > target.{time_col}", on_update),
        insert_all(f"NOT {is_delete}", on_insert),
    ]


def is_insert_only(clauses: Sequence[MergeClause]) -> bool:
    return all(clause.action in (INSERTED, KEPT) for clause in clauses)


def changes_unmatched_targets(clauses: Sequence[MergeClause]) -> bool:
    return any(clause.rows == _ONLY_IN_TARGET for clause in clauses)


def merge(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    clauses: Sequence[MergeClause],
    tasks: int | None = None,
    unmatched_condition: str = "false",
) -> DataFrame:
    """Return the merged target, with an `_action` column recording the action applied to each row.

    The first matching clause applies to each row. Deleted rows are flagged rather than removed, so that
    callers can count them. Columns are resolved by name, case-insensitively. Null keys never match.
    The source must have one row per matched key, which `require_unambiguous` checks.

    Rows with a null key, and source rows known to be unmatched (`unmatched_condition`), bypass the join because
    they could skew it. If `tasks` is set, the remaining rows are distributed with `repartition(tasks, *on)`.
    """
    has_key = all_not_null(on)
    may_match = f"{all_not_null(on)} AND NOT ({unmatched_condition})"
    join_inputs = [target.filter(has_key), source.filter(may_match)]
    if tasks:
        join_inputs = [
            df.repartition(tasks, *quote_identifiers(on)) for df in join_inputs
        ]
    # Catalyst optimizes a join against an empty relation into a projection.
    join_pairs = [join_inputs, (target.filter(f"NOT ({has_key})"), source.limit(0))]
    join_pairs.append((target.limit(0), source.filter(f"NOT ({may_match})")))
    return reduce(
        DataFrame.union,
        (_join_and_apply_clauses(*pair, on, clauses) for pair in join_pairs),
    )


def filter_by_action(merged_df: DataFrame, *actions: str) -> DataFrame:
    """Filter a `merge` result to the given `actions`, returning only the target's columns."""
    return merged_df.filter(f"{ACTION} IN ({', '.join(map(literal, actions))})").drop(
        ACTION
    )


def find_ambiguous_keys(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    per: Sequence[str] = (),
    details: Sequence[str] = (),
) -> DataFrame:
    """Return the target keys matched by multiple source rows, with the match count as `source_rows`.

    `per` lists the source columns that identify separate merges, and `details` adds aggregate expressions.
    """
    duplicate_keys_df = (
        source.groupBy(*quote_identifiers([*per, *on]))
        .agg(*map(F.expr, ["count(*) AS source_rows", *details]))
        .filter("source_rows > 1")
    )
    ambiguous_df = duplicate_keys_df.join(
        target.select(*quote_identifiers(on)).distinct(), list(on), "left_semi"
    )
    return ambiguous_df.select(*quote_identifiers(duplicate_keys_df.columns))


def require_unambiguous(
    target: DataFrame, source: DataFrame, on: Sequence[str]
) -> None:
    ambiguous_row = find_ambiguous_keys(target, source, on).first()
    if ambiguous_row is not None:
        raise AmbiguousMergeError(
            f"several source rows match one target row: {ambiguous_row.asDict()}"
        )


def _join_and_apply_clauses(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    clauses: Sequence[MergeClause],
) -> DataFrame:
    has_insert_clause = any(clause.rows == _ONLY_IN_SOURCE for clause in clauses)
    join_condition = " AND ".join(
        f"target.{key} = source.{key}" for key in quote_identifiers(on)
    )
    flagged_target_df, flagged_source_df = (
        df.selectExpr("*", "true AS _present") for df in (target, source)
    )
    joined_df = flagged_target_df.alias("target").join(
        flagged_source_df.alias("source"),
        F.expr(join_condition),
        "full" if has_insert_clause else "left",
    )
    clause_cases = "".join(
        f" WHEN {clause.rows} AND ({clause.condition}) THEN {index}"
        for index, clause in enumerate(clauses)
    )
    action_cases = "".join(
        f" WHEN {index} THEN '{clause.action}'" for index, clause in enumerate(clauses)
    )
    action_expr = f"CASE _clause{action_cases} ELSE '{KEPT}' END"
    source_cols = {name.lower() for name in source.columns}
    return (
        joined_df.withColumn("_clause", F.expr(f"CASE{clause_cases} END"))
        .filter(f"target._present OR {action_expr} = '{INSERTED}'")
        .selectExpr(
            *(
                _merged_column(name, name.lower() in source_cols, clauses)
                for name in target.columns
            ),
            f"{action_expr} AS {ACTION}",
        )
    )


def _merged_column(name: str, in_source: bool, clauses: Sequence[MergeClause]) -> str:
    column, cases = quote_identifier(name), ""
    for index, clause in enumerate(clauses):
        assignments = {key.lower(): value for key, value in clause.values.items()}
        if name.lower() in assignments:
            cases += f" WHEN {index} THEN {assignments[name.lower()]}"
        elif clause.copies_source and in_source:
            cases += f" WHEN {index} THEN source.{column}"
    value_expr = (
        f"CASE _clause{cases} ELSE target.{column} END" if cases else f"target.{column}"
    )
    return f"{value_expr} AS {column}"
