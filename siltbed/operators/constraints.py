"""NOT NULL and CHECK constraints: flag, filter, count and reject the rows that violate them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.functions.expressions import (
    any_of,
    literal,
    concat_matching_names,
    quote_identifier,
    quote_identifiers,
)

VIOLATED_RULES = "broken_rules"
VIOLATION_MESSAGE = "row breaks constraints: "


@dataclass(frozen=True)
class Rule:
    """A named SQL condition. As with a CHECK constraint, a row violates it only if it is false; null passes."""

    name: str
    condition: str

    @staticmethod
    def not_null(column: str) -> Rule:
        return Rule(f"{column}_not_null", f"{quote_identifier(column)} IS NOT NULL")

    @property
    def is_broken(self) -> str:
        return f"({self.condition}) IS FALSE"


def violates_any(rules: Sequence[Rule]) -> str:
    return any_of(rule.is_broken for rule in rules)


def violated_rule_names(rules: Sequence[Rule]) -> str:
    """Return a SQL expression for the comma-separated names of the rules a row violates, or null if none."""
    return concat_matching_names({rule.name: rule.is_broken for rule in rules})


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return df.filter(f"NOT {violates_any(rules)}")


def filter_invalid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that `filter_valid_rows` drops, with every violated rule listed in `broken_rules`."""
    return df.filter(violates_any(rules)).selectExpr(
        "*", f"{violated_rule_names(rules)} AS {VIOLATED_RULES}"
    )


def enforce_constraints(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the same rows, but fail the job when an invalid row is evaluated, avoiding a separate validation pass.

    The check wraps a column because Catalyst could push a filter below a join that drops the row anyway.
    """
    if not rules:
        return df
    first_column, *other_columns = quote_identifiers(df.columns)
    error_expr = f"raise_error({literal(VIOLATION_MESSAGE)} || {violated_rule_names(rules)} || ';')"
    return df.selectExpr(
        f"if({violates_any(rules)}, {error_expr}, {first_column}) AS {first_column}",
        *other_columns,
    )


def count_violations(
    df: DataFrame, rules: Sequence[Rule], group_columns: Sequence[str]
) -> DataFrame:
    """Count `checked_rows`, `violations` and `unknown_rows` (the condition is null, so they pass) per group and rule."""
    count_structs = ", ".join(
        f"struct({literal(rule.name)} AS rule, count(*) AS checked_rows, "
        f"count_if({rule.is_broken}) AS violations, count_if(({rule.condition}) IS NULL) AS unknown_rows)"
        for rule in rules
    )
    quoted_columns = quote_identifiers(group_columns)
    return (
        df.groupBy(*quoted_columns)
        .agg(F.expr(f"array({count_structs}) AS rules"))
        .selectExpr(*quoted_columns, "inline(rules)")
    )


def validate_loads(df: DataFrame, rules: Sequence[Rule], load_column: str) -> DataFrame:
    """Return `batch_rows`, `violating_rows`, `broken_rules` and `accepted` for each value of `load_column`."""
    violated_names = concat_matching_names(
        {rule.name: f"bool_or({rule.is_broken})" for rule in rules}
    )
    agg_exprs = [
        "count(*) AS batch_rows",
        f"count_if({violates_any(rules)}) AS violating_rows",
        f"{violated_names} AS {VIOLATED_RULES}",
    ]
    return (
        df.groupBy(quote_identifier(load_column))
        .agg(*map(F.expr, agg_exprs))
        .selectExpr("*", "violating_rows = 0 AS accepted")
    )
