"""Warning and error thresholds for a load's row count and malformed records."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.functions.expressions import (
    any_of,
    literal,
    quote_identifier,
    quote_identifiers,
)

WARNING, ERROR, OK = "warning", "error", "ok"

# Maps each rule to the metric it checks. Only min_rows is a lower bound; a value equal to the limit passes.
RULE_METRICS = {
    "min_rows": "records",
    "max_rows": "records",
    "exception_count": "exceptions",
    "exception_percent": "exception_percent",
}

EXCEPTION_PERCENT = (
    "if(records = 0, 0D, 100D * exceptions / records) AS exception_percent"
)

# The tolerance band spans this many robust standard deviations of past loads, clamped to the factors below.
BAND_DEVIATIONS = 5
NARROWEST_BAND, WIDEST_BAND = 1.5, 1.95
_MAD_TO_DEVIATION = 1.4826


@dataclass(frozen=True)
class Breach:
    source: str
    level: str
    rule: str
    limit_value: float
    actual: float


@dataclass(frozen=True)
class Thresholds:
    """Limits keyed by rule name for each severity level. Omitted rules are not checked."""

    warning: Mapping[str, float] = field(default_factory=dict)
    error: Mapping[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown_rules := {*self.warning, *self.error} - set(RULE_METRICS):
            raise ValueError(
                f"unknown threshold rules {sorted(unknown_rules)}; choose from {list(RULE_METRICS)}"
            )

    def breaches(
        self, source: str, record_count: int, exception_count: int
    ) -> list[Breach]:
        """Return the threshold breaches for a single load of `source`."""
        exception_percent = 100 * exception_count / record_count if record_count else 0
        metrics = {
            "records": record_count,
            "exceptions": exception_count,
            "exception_percent": exception_percent,
        }
        breaches = []
        for level, rule, limit in self._limits():
            actual = metrics[RULE_METRICS[rule]]
            if actual < limit if rule == "min_rows" else actual > limit:
                breaches.append(Breach(source, level, rule, limit, float(actual)))
        return breaches

    def report(self, counts: DataFrame) -> DataFrame:
        """Expand each row of `records` and `exceptions` counts into one row per level and rule, with `breached`."""
        check_structs = ", ".join(
            f"struct('{level}' AS level, '{rule}' AS rule, {limit}D AS limit_value, "
            f"CAST({RULE_METRICS[rule]} AS DOUBLE) AS actual, {_is_breached(rule, limit)} AS breached)"
            for level, rule, limit in self._limits()
        )
        label_columns = quote_identifiers(
            name for name in counts.columns if name not in RULE_METRICS.values()
        )
        return counts.selectExpr("*", EXCEPTION_PERCENT).selectExpr(
            *label_columns, f"inline(array({check_structs}))"
        )

    @property
    def status(self) -> str:
        """SQL expression for the highest severity breached, given `records`, `exceptions` and `exception_percent`."""
        has_error = any_of(
            _is_breached(rule, limit) for rule, limit in self.error.items()
        )
        has_warning = any_of(
            _is_breached(rule, limit) for rule, limit in self.warning.items()
        )
        return f"CASE WHEN {has_error} THEN '{ERROR}' WHEN {has_warning} THEN '{WARNING}' ELSE '{OK}' END"

    def _limits(self) -> Iterator[tuple[str, str, float]]:
        for level, limits in ((WARNING, self.warning), (ERROR, self.error)):
            for rule, limit in limits.items():
                yield level, rule, float(limit)


def predict_row_count_limits(
    rows: DataFrame, date_column: str, start_date: date
) -> DataFrame:
    """Check daily row counts from `start_date` onward against limits learned from loads before that date.

    The expected count is the median for the same weekday, or for all days if that weekday has no history. The
    tolerance band is multiplicative and based on the median absolute deviation, so both are robust to an
    initial bulk load or an outage in the training period. The windows only process one row per day.
    """
    date_column = quote_identifier(date_column)
    training_count = f"if({date_column} < {literal(start_date)}, actual_rows, NULL)"
    log_mad = f"median(abs(ln({training_count} / expected_rows))) OVER ()"
    band_factor = f"exp({BAND_DEVIATIONS * _MAD_TO_DEVIATION}D * {log_mad})"
    daily_counts_df = rows.groupBy(date_column).agg(F.expr("count(*) AS actual_rows"))
    return (
        daily_counts_df.selectExpr(
            "*",
            f"coalesce(median({training_count}) OVER (PARTITION BY weekday({date_column})), median({training_count}) OVER ()) "
            "AS expected_rows",
        )
        .selectExpr(
            "*",
            f"least(greatest({band_factor}, {NARROWEST_BAND}D), {WIDEST_BAND}D) AS band",
        )
        .filter(f"{date_column} >= {literal(start_date)}")
        .selectExpr(
            date_column,
            "actual_rows",
            "expected_rows",
            "expected_rows / band AS min_rows",
            "expected_rows * band AS max_rows",
            "actual_rows NOT BETWEEN expected_rows / band AND expected_rows * band AS breached",
        )
    )


def _is_breached(rule: str, limit: float) -> str:
    return f"{RULE_METRICS[rule]} {'<' if rule == 'min_rows' else '>'} {float(limit)}D"
