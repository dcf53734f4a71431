"""Table maintenance jobs: creation, schema evolution, data layout and append-only enforcement."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltbed.customers import CUSTOMER_WITH_CONSENT_COLUMNS, PROJECT
from siltbed.errors import AppendOnlyViolationError
from siltbed.functions.expressions import date_key, month_key
from siltbed.operators import merge
from siltbed.operators.quantiles import range_bounds
from siltbed.operators.skew import repartition_by_day
from siltbed.plans.targets import Target
from siltbed.queries.inputs import read_table
from siltbed.tables import Lake, Table, TableDefinition
from siltbed.tables.catalog import describe
from siltbed.tables.definition import APPEND_ONLY, ZORDER_MIN_FILES

CUSTOMER_TABLE = "raw.customer"
_PARTITION_KEY = f"{date_key('timeslice')} AS _partition_key"


def create_and_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from its template, load it, repeat the create (a no-op), and describe the table."""
    lake = Lake.scratch(spark)
    definition = PROJECT.definition("customer_snapshots", lake, CUSTOMER_TABLE)
    Target(CUSTOMER_TABLE, definition).load(lake, _read_snapshots(spark, data_dir))
    return describe(lake.reopened().create(CUSTOMER_TABLE, definition).snapshot())


def append_new_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a batch with reordered, new and missing columns by name, evolving the schema to add the new ones."""
    lake = Lake.scratch(spark)
    lake.create(CUSTOMER_TABLE).append(_read_snapshots(spark, data_dir))
    lake.table(CUSTOMER_TABLE).append(
        read_table(spark, data_dir, "customer_redelivery"), merge_schema=True
    )
    return lake.table(CUSTOMER_TABLE).read()


def overwrite_with_new_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically overwrite a table's data and schema; readers see the previous version until the commit."""
    table = Lake.scratch(spark).create(CUSTOMER_TABLE)
    table.append(_read_snapshots(spark, data_dir))
    table.overwrite(
        read_table(spark, data_dir, "customer_redelivery"), with_schema=True
    )
    return table.read()


def reload_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace only the partitions present in a redelivered batch (dynamic partition overwrite)."""
    table = _create_partitioned_table(Lake.scratch(spark), data_dir)
    batch_df = read_table(spark, data_dir, "customer_redelivery").drop(
        "loyalty_tier", "signup_date"
    )
    table.replace_partitions(batch_df.selectExpr("*", _PARTITION_KEY))
    return table.read()


def read_one_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read July's contactable customers, using partition pruning to avoid listing files in other partitions."""
    lake = Lake.scratch(spark)
    _create_partitioned_table(lake, data_dir, requested_partitions=("_partition_key",))
    return lake.read(CUSTOMER_TABLE).filter(
        "_partition_key BETWEEN 20220701 AND 20220731 AND allow_contact"
    )


def zorder_by_email_and_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshots in Z-order and return each row with its data file number."""
    definition = TableDefinition(
        zorder_by=("email", "id"), properties={ZORDER_MIN_FILES: "32"}
    )
    table = Lake.scratch(spark).create(CUSTOMER_TABLE, definition)
    table.append(_read_snapshots(spark, data_dir))
    return table.snapshot().read(
        "CAST(split_part(_metadata.file_name, '-', 2) AS INT) AS file_no"
    )


def clustering_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantile bounds that split id and email into 16 even ranges, for planning clustered writes."""
    return range_bounds(_read_snapshots(spark, data_dir), ["id", "email"], 16)


def compact_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CDC feed as daily files, compact each monthly partition, and return its row and file statistics."""
    table = Lake.scratch(spark).create(
        "raw.change_journal", TableDefinition(partitioned_by=("load_month",))
    )
    cdc_df = read_table(spark, data_dir, "cdc_feed").selectExpr(
        "*", f"{month_key('timeslice')} AS load_month"
    )
    table.append(repartition_by_day(cdc_df, "timeslice"), arranged=True)
    files_before_df = table.snapshot().files().selectExpr("*", "false AS compacted")
    table.compact()
    files_after_df = table.snapshot().files().selectExpr("*", "true AS compacted")
    row_aggs = [
        "count(*) AS row_count",
        "count(DISTINCT id) AS distinct_ids",
        "count(DISTINCT timeslice) AS timeslices",
        "min(row_id) AS min_row_id",
        "max(row_id) AS max_row_id",
    ]
    file_aggs = [
        "count_if(NOT compacted) AS files_before",
        "count_if(compacted) AS files_after",
        "sum(length) FILTER (WHERE compacted) AS bytes_after",
    ]
    monthly_stats_df = table.read().groupBy("load_month").agg(*map(F.expr, row_aggs))
    return monthly_stats_df.join(
        files_before_df.unionByName(files_after_df)
        .groupBy("load_month")
        .agg(*map(F.expr, file_aggs)),
        "load_month",
    )


def guard_append_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempt five writes to an append-only table and return each outcome with the resulting row counts."""
    cdc_df = read_table(spark, data_dir, "cdc_feed")
    table = Lake.scratch(spark).create(
        "raw.change_journal", TableDefinition(properties={APPEND_ONLY: "true"})
    )
    earlier_df, later_df = (
        cdc_df.filter(f"timeslice {operator} DATE '2022-08-01'")
        for operator in ("<", ">=")
    )
    writes = [
        ("append", partial(table.append, earlier_df)),
        ("overwrite", partial(table.overwrite, later_df)),
        (
            "merge",
            partial(
                table.merge, earlier_df, ["row_id"], [merge.update({"amount": "0D"})]
            ),
        ),
        ("delete", partial(table.delete, "load_flag = 'D'")),
        ("append", partial(table.append, later_df)),
    ]
    outcome_dfs = []
    for step, (operation, write) in enumerate(writes, start=1):
        try:
            write()
            accepted = True
        except AppendOnlyViolationError:
            accepted = False
        attempt_columns = [
            f"{step} AS step_no",
            f"'{operation}' AS operation",
            f"{accepted} AS accepted",
        ]
        count_aggs = [
            "count(*) AS rows_after",
            "count_if(amount <> 0) AS nonzero_amounts",
        ]
        outcome_dfs.append(table.read().selectExpr(*attempt_columns, *count_aggs))
    return reduce(DataFrame.unionByName, outcome_dfs)


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_snapshots").select(
        "row_id", "timeslice", *CUSTOMER_WITH_CONSENT_COLUMNS
    )


def _create_partitioned_table(
    lake: Lake, data_dir: str, requested_partitions: tuple[str, ...] = ()
) -> Table:
    requested_definition = TableDefinition(partitioned_by=requested_partitions)
    table = lake.create(
        CUSTOMER_TABLE,
        PROJECT.definition("keyed_snapshots", lake, CUSTOMER_TABLE).completed_by(
            requested_definition
        ),
    )
    table.append(_read_snapshots(lake.spark, data_dir).selectExpr("*", _PARTITION_KEY))
    return table
