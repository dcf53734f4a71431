"""Timeslices and path patterns for selecting files by date."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime

from siltbed.functions.expressions import date_array, literal
from siltbed.storage import escape_glob

WILDCARD = "*"

_DATE_PARTS = {"%Y": ("year", 4), "%m": ("month", 2), "%d": ("day", 2)}
_TOKENS = re.compile(r"(%Y|%m|%d|\*)")


@dataclass(frozen=True)
class Timeslice:
    """A date filter on year, month and day, each either a number or the wildcard `*`.

    Parts are compared numerically and need not form a valid date: February 30 simply matches nothing. Dates
    in `without` are excluded, for example those already loaded by an earlier attempt.
    """

    year: int | str = WILDCARD
    month: int | str = WILDCARD
    day: int | str = WILDCARD
    without: tuple[date, ...] = ()

    def __post_init__(self) -> None:
        for part, _ in _DATE_PARTS.values():
            value = str(getattr(self, part))
            if value != WILDCARD and not re.fullmatch("0*[0-9]{1,9}", value):
                raise ValueError(
                    f"a timeslice's {part} is a number or {WILDCARD}, not {value!r}"
                )
            object.__setattr__(
                self, part, WILDCARD if value == WILDCARD else int(value)
            )

    @staticmethod
    def parse(text: str) -> Timeslice:
        """Parse a string such as `2022-07-11`, `2022-07-*` or `*-*-*`."""
        parts = text.split("-")
        if len(parts) != 3:
            raise ValueError(f"a timeslice is written year-month-day, not {text!r}")
        return Timeslice(*parts)

    @staticmethod
    def of(day: date) -> Timeslice:
        return Timeslice(day.year, day.month, day.day)

    @staticmethod
    def today() -> Timeslice:
        return Timeslice.of(datetime.now(UTC).date())

    def __str__(self) -> str:
        return "-".join(self.digits(token) or WILDCARD for token in _DATE_PARTS)

    def digits(self, token: str) -> str | None:
        """Return the zero-padded value for `%Y`, `%m` or `%d`, or None for a wildcard."""
        part, width = _DATE_PARTS[token]
        value = getattr(self, part)
        return None if value == WILDCARD else f"{value:0{width}d}"

    def parts(self) -> dict[str, int | None]:
        """Return the year, month and day keyed by name, with None for wildcards."""
        return {
            part: None if getattr(self, part) == WILDCARD else getattr(self, part)
            for part, _ in _DATE_PARTS.values()
        }

    def __contains__(self, day: date | None) -> bool:
        if day is None or day in self.without:
            return False
        return all(
            value in (None, getattr(day, part)) for part, value in self.parts().items()
        )

    def single_day(self) -> date | None:
        """Return the date if this timeslice specifies a single valid one, otherwise None."""
        try:
            return date.fromisoformat(str(self))
        except ValueError:
            return None

    def condition(self, day: str) -> str:
        """Build a SQL predicate that checks whether the date expression `day` is in this timeslice."""
        predicates = [
            f"{part}({day}) = {value}"
            for part, value in self.parts().items()
            if value is not None
        ]
        predicates += (
            [f"NOT array_contains({date_array(self.without)}, {day})"]
            if self.without
            else []
        )
        return " AND ".join([f"{day} IS NOT NULL", *predicates])


ALL_DATES = Timeslice()
NO_DATE = Timeslice(0, 0, 0)


@dataclass(frozen=True)
class PathPattern:
    """A relative path template with `%Y`, `%m` and `%d` placeholders for the file date and `*` as a wildcard.

    A placeholder may repeat, as in `landing/%Y%m/changes_%Y%m%d.csv`, but every occurrence must have the same
    value. A missing month or day defaults to 1. A path with an invalid date does not match.
    """

    template: str

    def __post_init__(self) -> None:
        if "%Y" not in self.template:
            raise ValueError(f"the path pattern {self.template!r} has no year (%Y)")

    @property
    def depth(self) -> int:
        return self.template.count("/") + 1

    def glob(self, timeslice: Timeslice = ALL_DATES) -> str:
        """Build a glob for the files in `timeslice`, to avoid listing other folders."""
        token_globs = {
            token: timeslice.digits(token) or "[0-9]" * width
            for token, (_, width) in _DATE_PARTS.items()
        }
        return "".join(
            {WILDCARD: WILDCARD, **token_globs}.get(token, escape_glob(token))
            for token in _TOKENS.split(self.template)
        )

    def may_match(self, path_expr: str, timeslice: Timeslice = ALL_DATES) -> str:
        """Build a cheap SQL predicate for Parquet data skipping that matches a superset of the paths in `timeslice`."""
        resolved = re.sub(
            "%[Ymd]",
            lambda match: timeslice.digits(match[0]) or WILDCARD,
            self.template,
        )
        prefix, *substrings, suffix = (
            resolved.split(WILDCARD) if WILDCARD in resolved else (resolved, resolved)
        )
        checks = [
            ("startswith", prefix),
            *(("contains", text) for text in substrings if text),
            ("endswith", suffix),
        ]
        return " AND ".join(
            f"{func_name}({path_expr}, {literal(text)})" for func_name, text in checks
        )

    def date_of(self, path: str) -> date | None:
        """Extract the date from `path`, or return None if it does not match."""
        regex, replacement = self._regex(group=r"\g<{}>")
        match = re.fullmatch(regex, path)
        try:
            return match and date.fromisoformat(match.expand(replacement))
        except ValueError:
            return None

    def date_sql(self, path_expr: str) -> str:
        """Build the SQL equivalent of `date_of`."""
        regex, replacement = self._regex(group="${}")
        regex_with_fallback = literal(rf"(?s)\A(?:{regex}\z|.*)")
        return f"try_cast(regexp_replace({path_expr}, {regex_with_fallback}, {literal(replacement)}) AS DATE)"

    def _regex(self, group: str) -> tuple[str, str]:
        """Return a regex for the path and a replacement string that formats its date as yyyy-MM-dd."""
        regex, group_numbers = "", {}
        for token in _TOKENS.split(self.template):
            if token in group_numbers:
                regex += f"(?:\\{group_numbers[token]})"
            elif token in _DATE_PARTS:
                group_numbers[token] = len(group_numbers) + 1
                regex += f"([0-9]{{{_DATE_PARTS[token][1]}}})"
            else:
                regex += "[^/]*" if token == "*" else re.escape(token)
        return regex, "-".join(
            group.format(group_numbers[token]) if token in group_numbers else "01"
            for token in _DATE_PARTS
        )
