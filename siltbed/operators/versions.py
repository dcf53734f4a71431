"""Build numbered SCD Type 2 versions with validity intervals from a CDC feed of inserts, updates and deletes."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.functions.expressions import (
    OPEN_DATE,
    OPEN_TIME,
    column_list,
    literal,
    all_not_null,
    quote_identifier,
    quote_identifiers,
)
from siltbed.operators.constraints import Rule
from siltbed.operators.dedupe import first_per_key
from siltbed.operators.skew import HotKeys
from siltbed.operators.timeline import Timeline

# CDC operation flags.
INSERT, UPDATE, DELETE = "I", "U", "D"

VALIDITY_COLUMNS = ("from_date", "to_date", "version", "active")

# Origin of each row in a change set. Stored rows sort before incoming ones.
ORIGIN = "data_name"
FROM_CURRENT = "dst_current"
FROM_HISTORY = "dst_history"
FROM_FEED = "src"

IS_DELETE = "_is_delete"


@dataclass(frozen=True)
class ChangeLog:
    """The key, time and operation flag columns of a CDC feed.

    A change is identified by its key, its time and whether it is a delete; on equal times the delete is
    considered newer. `prefer` holds the sort expressions used to deduplicate a change: the first row is kept.
    """

    keys: tuple[str, ...]
    time: str
    flag: str
    prefer: tuple[str, ...] = ()

    def has_flag(self, flag: str, alias: str = "") -> str:
        return f"{alias}{'.' if alias else ''}{quote_identifier(self.flag)} = {literal(flag)}"

    @property
    def is_delete(self) -> str:
        return f"({self.has_flag(DELETE)})"

    @property
    def rules(self) -> list[Rule]:
        """Validation rules requiring non-null keys, a non-null time and a known operation flag."""
        valid_flags = ", ".join(map(literal, (INSERT, UPDATE, DELETE)))
        not_null_rules = [
            Rule.not_null(name) for name in (*self.keys, self.time, self.flag)
        ]
        return [
            *not_null_rules,
            Rule(
                f"{self.flag}_known",
                f"{quote_identifier(self.flag)} IN ({valid_flags})",
            ),
        ]

    @property
    def identity(self) -> list[str]:
        return [
            *quote_identifiers(self.keys),
            quote_identifier(self.time),
            self.is_delete,
        ]

    @property
    def newest_first(self) -> list[str]:
        return [
            f"{quote_identifier(self.time)} DESC",
            f"{self.is_delete} DESC",
            *self.prefer,
        ]

    @property
    def day(self) -> str:
        return f"CAST({quote_identifier(self.time)} AS DATE)"

    def timeline(self, changes: DataFrame, **options) -> Timeline:
        """Build a deduplicated timeline of changes with an `_is_delete` column; see `Timeline.of` for options."""
        flagged_df = changes.selectExpr("*", f"{self.is_delete} AS {IS_DELETE}")
        timeline = Timeline.of(flagged_df, self.keys, self.time, [IS_DELETE], **options)
        return timeline.without_copies(self.prefer)


def get_latest_changes(changes: DataFrame, log: ChangeLog, *group_by: str) -> DataFrame:
    """Return the latest change for each key and any additional `group_by` columns, including deletes."""
    return first_per_key(
        changes, quote_identifiers([*log.keys, *group_by]), log.newest_first
    )


def build_date_versions(
    changes: DataFrame,
    log: ChangeLog,
    hot: HotKeys | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Deduplicate changes and add `from_date`, `to_date`, `version` (1 is the latest) and `active`.

    A version ends the day before the next one starts, so one superseded on the same day has `to_date` before
    `from_date`. Use `build_timestamp_versions` for exact bounds. See `Timeline.of` for `hot` and `tasks`.
    """
    ranked_df = log.timeline(changes, hot=hot, tasks=tasks).scan(
        rank="version", previous={"_newer_day": log.day}
    )
    return ranked_df.selectExpr(
        *quote_identifiers(changes.columns), *_date_validity_exprs(log)
    )


def build_timestamp_versions(changes: DataFrame, log: ChangeLog) -> DataFrame:
    """Deduplicate changes and add `valid_to` (exclusive), `version` (1 is the latest) and `active`."""
    ranked_df = log.timeline(changes).scan(
        rank="version", previous={"_newer_time": quote_identifier(log.time)}
    )
    return ranked_df.selectExpr(
        *quote_identifiers(changes.columns),
        f"coalesce(_newer_time, {OPEN_TIME}) AS valid_to",
        "version",
        f"version = 1 AND NOT {IS_DELETE} AS active",
    )


def get_first_versions(changes: DataFrame, log: ChangeLog, limit: int) -> DataFrame:
    """Return the first `limit` rows of `build_date_versions`, ordered by key and version and numbered in `row_no`.

    These rows belong to the first `limit` keys, and a version depends only on its key's newer changes, which
    sort before it. The limit is therefore pushed down so that only those rows are versioned.
    """
    keys = quote_identifiers(log.keys)
    first_keys_df = changes.select(*keys).distinct().orderBy(*keys).limit(limit)
    candidates_df = changes.join(
        F.broadcast(first_keys_df), list(log.keys), "left_semi"
    )
    deduped_df = first_per_key(
        candidates_df.select(*quote_identifiers(changes.columns)),
        log.identity,
        log.prefer,
    )
    sort_exprs = [*keys, *log.newest_first]
    limited_df = changes.sparkSession.sql(
        f"SELECT * FROM {{changes}} ORDER BY {', '.join(sort_exprs)} LIMIT {limit:d}",
        changes=deduped_df,
    )
    versions_df = build_date_versions(
        limited_df, log, HotKeys.find(limited_df, log.keys, largest_key=limit)
    )
    return versions_df.selectExpr(
        f"row_number() OVER (ORDER BY {column_list(log.keys)}, version) AS row_no", "*"
    )


def preview_change_set(
    changes: DataFrame, log: ChangeLog, is_incoming: str
) -> DataFrame:
    """Preview the result of loading the rows of `changes` that match the SQL predicate `is_incoming`.

    Returns the `build_date_versions` output for every key in `changes`, with `data_name` indicating whether
    a row comes from the incoming load, the current table or the history table.
    """
    ranked_df = log.timeline(changes).scan(
        rank="version",
        previous={"_newer_day": log.day},
        least_before={"_newer_are_incoming": is_incoming},
    )
    origin_expr = f"""CASE WHEN {is_incoming} THEN '{FROM_FEED}'
                      WHEN coalesce(_newer_are_incoming, true) AND NOT {IS_DELETE} THEN '{FROM_CURRENT}'
                      ELSE '{FROM_HISTORY}' END"""
    return ranked_df.selectExpr(
        f"{origin_expr} AS {ORIGIN}",
        *quote_identifiers(changes.columns),
        *_date_validity_exprs(log),
    )


def find_misplaced_versions(
    stored_df: DataFrame, log: ChangeLog, in_current: str
) -> DataFrame:
    """Validate the combined rows of a current and a history table, distinguished by the predicate `in_current`.

    Returns the key, time and `is_delete` of each change with an `issue`: stored_twice, wrong_table, or, if the
    tables have validity columns, wrong_validity. The result is empty if all loads ran to completion.
    """
    key_time_columns = quote_identifiers([*log.keys, log.time])
    has_validity_columns = set(VALIDITY_COLUMNS) <= set(stored_df.columns)
    validity_expr = (
        f"struct({column_list(VALIDITY_COLUMNS)})" if has_validity_columns else "0"
    )
    expected_df = build_date_versions(
        stored_df.select(*key_time_columns, quote_identifier(log.flag)),
        replace(log, prefer=()),
    ).selectExpr(
        *key_time_columns,
        f"{log.is_delete} AS is_delete",
        "active",
        f"{validity_expr} AS implied",
    )
    agg_exprs = [
        "count(*) AS copies",
        f"bool_or({in_current}) AS in_current",
        f"min({validity_expr}) AS found",
    ]
    actual_df = stored_df.groupBy(
        *key_time_columns, F.expr(f"{log.is_delete} AS is_delete")
    ).agg(*map(F.expr, agg_exprs))
    issue_expr = """CASE WHEN copies > 1 THEN 'stored_twice'
                    WHEN in_current <> active THEN 'wrong_table'
                    WHEN found IS DISTINCT FROM implied THEN 'wrong_validity' END"""
    return (
        actual_df.join(expected_df, [*log.keys, log.time, "is_delete"])
        .selectExpr(*key_time_columns, "is_delete", f"{issue_expr} AS issue")
        .filter("issue IS NOT NULL")
    )


def rank_key_versions(changes: DataFrame, log: ChangeLog) -> DataFrame:
    """Rank distinct (key, time, flag) rows within each key as `version`, latest first.

    Rows with equal times share a rank and are flagged as `tied`; `to_history` marks superseded rows and deletes.
    """
    column_names = [*log.keys, log.time, log.flag]
    quoted_columns = quote_identifiers(column_names)
    non_null_df = changes.select(*quoted_columns).filter(all_not_null(column_names))
    timeline = Timeline.of(non_null_df, log.keys, log.time).reduced(DataFrame.distinct)
    return timeline.scan(rank="version", tied="tied").selectExpr(
        *quoted_columns,
        "version",
        f"version <> 1 OR {log.is_delete} AS to_history",
        "tied",
    )


def _date_validity_exprs(log: ChangeLog) -> list[str]:
    return [
        f"{log.day} AS from_date",
        f"coalesce(date_sub(_newer_day, 1), {OPEN_DATE}) AS to_date",
        "version",
        f"version = 1 AND NOT {IS_DELETE} AS active",
    ]
