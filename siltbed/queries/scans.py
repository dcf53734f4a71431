"""Reading landing files: permissive scans, lineage, timeslices and schema inference."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from siltbed.customers import CHANGE_COLUMNS, CUSTOMER_COLUMNS, PROJECT
from siltbed.functions.expressions import literal, start_of_day
from siltbed.functions.literals import nested_literal
from siltbed.functions.parsing import CORRUPT
from siltbed.plans.exceptions import to_exception_records
from siltbed.plans.intake import SAVED_SCHEMAS
from siltbed.plans.requests import summarise_matching_files
from siltbed.plans.runs import SIDE_TABLE_DEFINITION, Run
from siltbed.queries.inputs import read_landing_archive, read_table, restore
from siltbed.runtime import truncate_lineage, stored
from siltbed.sources.feeds import filter_well_formed
from siltbed.sources.schemas import (
    SchemaRepository,
    infer_csv_field_types,
    build_schema,
)
from siltbed.sources.timeslice import ALL_DATES
from siltbed.tables import Lake

CSV_SOURCES = ("landing.customer", "landing.customer_preferences")


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all customer CSV records; malformed ones have null fields and the raw line in `_corrupt_record`."""
    return _permissive_scan(spark, data_dir, "landing.customer", "landing_csv")


def scan_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all customer JSON Lines records; malformed ones have null fields and the raw line in `_corrupt_record`."""
    return _permissive_scan(spark, data_dir, "landing_json.customer", "landing_jsonl")


def scan_changes_with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read well-formed CDC records with lineage columns for source file, date, run id and load time."""
    lake = Lake.scratch(spark)
    source = PROJECT.source("landing.cdc_customer")
    run = Run(ALL_DATES, run_id="run-0001", load_time=datetime(2022, 9, 2, 6))
    records_df = stored(
        source.feed.scan(restore(lake, data_dir, "landing_cdc"), run.timeslice)
    )
    lake.create(source.exceptions_table, SIDE_TABLE_DEFINITION).append(
        to_exception_records(records_df, source.feed.name, run)
    )
    return filter_well_formed(records_df).selectExpr(
        *CHANGE_COLUMNS, *source.lineage_columns(run)
    )


def files_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the files each load request would read from each feed, without running the load."""
    daily_files = read_landing_archive(spark, data_dir, "landing_csv")
    cdc_files = read_landing_archive(spark, data_dir, "landing_cdc")
    files_by_feed = {
        **{PROJECT.feed(name): daily_files for name in CSV_SOURCES},
        PROJECT.feed("landing.cdc_customer"): cdc_files,
    }
    return summarise_matching_files(
        read_table(spark, data_dir, "load_requests"), files_by_feed
    )


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the schema inferred from each feed's first file and report schema drift in the other files."""
    files = read_landing_archive(spark, data_dir, "landing_csv")
    repository = SchemaRepository(Lake.scratch(spark).root / SAVED_SCHEMAS)
    per_source_dfs = (
        infer_csv_field_types(PROJECT.feed(name), files).selectExpr(
            "*", f"{literal(name)} AS source"
        )
        for name in CSV_SOURCES
    )
    field_types_df = truncate_lineage(reduce(DataFrame.unionByName, per_source_dfs))
    first_file_type = F.expr("min_by(inferred_type, file_date) AS inferred_type")
    first_file_fields = sorted(
        field_types_df.groupBy("source", "field_no", "field_name")
        .agg(first_file_type)
        .collect()
    )
    types_by_source = {}
    for name, fields in groupby(first_file_fields, key=lambda field: field.source):
        repository.save(name, build_schema(fields))
        types_by_source[name] = [
            field.dataType.simpleString() for field in repository.get(name)
        ]
    saved_types_sql = nested_literal(
        types_by_source, MapType(StringType(), ArrayType(StringType()))
    )
    return field_types_df.selectExpr(
        "file_path",
        "field_no",
        "field_name",
        "inferred_type",
        f"element_at({saved_types_sql}[source], field_no) AS saved_type",
        "inferred_type <> saved_type AS differs",
    )


def _permissive_scan(
    spark: SparkSession, data_dir: str, source_name: str, table_name: str
) -> DataFrame:
    records_df = PROJECT.feed(source_name).scan(
        restore(Lake.scratch(spark), data_dir, table_name), ALL_DATES
    )
    return records_df.selectExpr(
        *CUSTOMER_COLUMNS, CORRUPT, f"{start_of_day('file_date')} AS _timeslice"
    )
