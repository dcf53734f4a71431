"""Sources defined by parameterised SQL."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltbed.functions.expressions import literal


@dataclass(frozen=True)
class SqlTemplate:
    """A SELECT statement with Spark named parameters, such as `IDENTIFIER(:table)` and `:timeslice`.

    Spark binds the values; they are never interpolated into the SQL text.
    """

    text: str

    @staticmethod
    def from_file(file: Traversable) -> SqlTemplate:
        return SqlTemplate(file.read_text(encoding="utf-8"))

    def read(self, spark: SparkSession, parameters: Mapping[str, object]) -> DataFrame:
        return spark.sql(self.text, args=_bound(parameters))

    def create_view(
        self, spark: SparkSession, parameters: Mapping[str, object], name: str
    ) -> None:
        """Register the query as a catalog view if `name` is database-qualified, otherwise as a temporary view."""
        if "." in name:
            spark.sql(
                f"CREATE OR REPLACE VIEW {name} AS\n{self.text}",
                args=_bound(parameters),
            )
        else:
            self.read(spark, parameters).createOrReplaceTempView(name)


def _bound(parameters: Mapping[str, object]) -> dict[str, object]:
    """Convert dates and datetimes to SQL literals, as PySpark would interpret a datetime in the system time zone."""
    return {
        name: F.expr(literal(value)) if isinstance(value, date) else value
        for name, value in parameters.items()
    }
