"""Feeds of dated CSV or JSON Lines files, read with a declared schema."""

from __future__ import annotations

import csv
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltbed.functions.expressions import literal
from siltbed.functions.parsing import CORRUPT, LINE, NOT_BLANK, parse_csv, parse_json
from siltbed.sources.landing import POSITION, Landing
from siltbed.sources.timeslice import ALL_DATES, PathPattern, Timeslice

CSV, JSON_LINES = "csv", "jsonl"

IS_RECORD = "_is_record"
# Aggregate expressions over the output of `Feed.classify`.
RECORD_COUNTS = (
    f"count_if({IS_RECORD}) AS records",
    f"count_if({IS_RECORD} AND {CORRUPT} IS NOT NULL) AS exceptions",
)


@dataclass(frozen=True)
class Feed:
    """A set of dated files in which every line is a record, except blank lines and headers.

    By default, any CSV line that equals the schema's field names joined by the separator is a header, regardless
    of its position. Set `header` to a string to match different text, to True to treat only each file's first
    non-blank line as the header regardless of its content, or to False if the files have no header.
    """

    name: str
    pattern: PathPattern
    schema: StructType
    format: str = CSV
    separator: str = ","
    timestamp_format: str | None = None
    header: bool | str | None = None

    def __post_init__(self) -> None:
        if self.format not in (CSV, JSON_LINES):
            raise ValueError(
                f"feed {self.name} has the format {self.format!r}; choose {CSV} or {JSON_LINES}"
            )
        if conflicting_names := {name.lower() for name in self.schema.names} & {
            "file_path",
            "file_date",
            LINE,
        }:
            raise ValueError(
                f"feed {self.name} has fields named {sorted(conflicting_names)}, like the origin of its lines"
            )

    @property
    def is_record(self) -> str:
        if self.format == CSV and not isinstance(self.header, bool):
            return f"{NOT_BLANK} AND {LINE} <> {literal(self.header or self.separator.join(self.schema.names))}"
        return NOT_BLANK

    def lines(self, landing: Landing, timeslice: Timeslice = ALL_DATES) -> DataFrame:
        """Read the lines to evaluate `is_record` on. If `header` is True, header lines become empty strings."""
        if self.header is not True:
            return landing.lines(self.pattern, timeslice)
        lines_df = landing.lines(self.pattern, timeslice, ordered=True)
        # Safe to broadcast: one row per file, comparable in size to the file listing.
        headers_df = F.broadcast(
            lines_df.filter(NOT_BLANK)
            .groupBy("file_path")
            .agg(F.min(POSITION).alias("_header"))
        )
        blank_header_expr = f"if({POSITION} = _header, '', {LINE}) AS {LINE}"
        return lines_df.join(headers_df, "file_path", "left").selectExpr(
            "file_path", "file_date", blank_header_expr
        )

    def header_names(self, landing: Landing, timeslice: Timeslice) -> list[str]:
        """Return the field names from the first non-blank line of the timeslice's first file."""
        lines_df = landing.lines(self.pattern, timeslice, ordered=True).filter(
            NOT_BLANK
        )
        first_line = lines_df.selectExpr(
            f"min_by({LINE}, struct(file_path, {POSITION}))"
        ).first()[0]
        return (
            next(csv.reader([first_line], delimiter=self.separator))
            if first_line
            else []
        )

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Replace `raw_line` with the schema's fields and `_corrupt_record`."""
        if self.format == CSV:
            return parse_csv(
                lines_df, self.schema, self.separator, self.timestamp_format
            )
        return parse_json(lines_df, self.schema, self.timestamp_format)

    def classify(self, landing: Landing, timeslice: Timeslice = ALL_DATES) -> DataFrame:
        """Parse every line, setting `_is_record` to false for blank lines and headers."""
        return self.parse(
            self.lines(landing, timeslice).selectExpr(
                "*", f"{self.is_record} AS {IS_RECORD}"
            )
        )

    def scan(self, landing: Landing, timeslice: Timeslice = ALL_DATES) -> DataFrame:
        """Return parsed records with `file_path` and `file_date`. Malformed records have `_corrupt_record` set."""
        return self.parse(self.lines(landing, timeslice).filter(self.is_record))

    def file_counts(
        self, landing: Landing, timeslice: Timeslice = ALL_DATES
    ) -> DataFrame:
        """Count all `records` and malformed ones (`exceptions`) per file, including empty files."""
        return count_records_per_file(self.classify(landing, timeslice))


def count_records_per_file(classified_df: DataFrame) -> DataFrame:
    return classified_df.groupBy("file_path", "file_date").agg(
        *map(F.expr, RECORD_COUNTS)
    )


def filter_well_formed(df: DataFrame) -> DataFrame:
    return df.filter(f"{CORRUPT} IS NULL").drop(CORRUPT)


def filter_malformed(df: DataFrame) -> DataFrame:
    return df.filter(f"{CORRUPT} IS NOT NULL")
