"""Helpers for building small test inputs and comparing results with Python values or DuckDB."""

import contextlib
import io
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siltbed import ChangeLog, Folder, LandingFolder

CHANGE_LOG_SCHEMA = (
    "id BIGINT, at TIMESTAMP_NTZ, flag STRING, arrival BIGINT, value STRING"
)
CHANGE_LOG = ChangeLog(keys=("id",), time="at", flag="flag", prefer=("arrival",))
OPEN_END_TIMESTAMP = datetime(9999, 12, 31, 23, 59, 59, 999_000)


def create_arrow_table(schema_ddl: str, rows) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(schema_ddl: str, rows) -> DataFrame:
    return SparkSession.active().createDataFrame(
        create_arrow_table(schema_ddl, rows), StructType.fromDDL(schema_ddl)
    )


def to_multiset(rows) -> Counter:
    """Return rows as a multiset for order-independent comparison that preserves duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def explain_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextlib.contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Temporarily override a Spark session setting."""
    original_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, original_value)


@contextlib.contextmanager
def unreadable(df: DataFrame):
    """Temporarily corrupt the input files of `df` so that any job that scans one fails."""
    original_contents = {
        file: file.read_bytes()
        for file in (Path(url.removeprefix("file://")) for url in df.inputFiles())
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


class ReadCounter:
    """Count the rows read from watched DataFrames across all jobs."""

    def __init__(self):
        self._total = SparkSession.active().sparkContext.accumulator(0)

    @property
    def rows(self) -> int:
        return self._total.value

    def watch(self, df: DataFrame) -> DataFrame:
        accumulator = self._total

        def count_row():
            accumulator.add(1)
            return True

        return df.where(F.udf(count_row, "boolean").asNondeterministic()())


def create_landing_folder(root: Path, files: dict[str, str]) -> LandingFolder:
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    return LandingFolder(Folder.at(SparkSession.active(), str(root)))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet file in `data_dir`, named after the file."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `result_df` matches the DuckDB result in column names, column order and rows, ignoring row order."""
    cursor = connect_duckdb(data_dir).execute(sql)
    assert result_df.columns == [column[0] for column in cursor.description]
    actual = to_multiset(result_df)
    expected = to_multiset(cursor.fetchall())
    unexpected = list(actual - expected)[:3]
    missing = list(expected - actual)[:3]
    assert (unexpected, missing) == ([], [])


def generate_changes(seed: int, count: int = 300) -> list[tuple]:
    """Generate `CHANGE_LOG_SCHEMA` rows with duplicate events and tied timestamps. About a third have key 0."""
    rng = random.Random(seed)
    return [
        (
            0 if rng.random() < 1 / 3 else rng.randint(1, 25),
            datetime(2022, 3, 10) + timedelta(hours=2 * rng.randint(0, 80)),
            rng.choice("IUUUD"),
            arrival,
            rng.choice(["a", "b", "", None]),
        )
        for arrival in range(count)
    ]


def reference_versions(changes) -> list[tuple]:
    """Deduplicate `CHANGE_LOG_SCHEMA` rows, keeping the first occurrence, and add from_date, to_date, version and active."""
    changes_by_key = defaultdict(dict)
    for change in changes:
        key, ts, flag = change[:3]
        changes_by_key[key].setdefault((ts, flag == "D"), change)
    versions = []
    for key_changes in changes_by_key.values():
        to_date = date.max
        for version, (ts, is_delete) in enumerate(
            sorted(key_changes, reverse=True), start=1
        ):
            versions.append(
                (
                    *key_changes[ts, is_delete],
                    ts.date(),
                    to_date,
                    version,
                    version == 1 and not is_delete,
                )
            )
            to_date = ts.date() - timedelta(days=1)
    return versions
