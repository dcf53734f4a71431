"""Transformations referenced by the customer dataflows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from siltbed.customers import CHANGE_COLUMNS, CUSTOMER_COLUMNS
from siltbed.functions.expressions import date_key
from siltbed.operators.skew import salted_join
from siltbed.operators.versions import UPDATE
from siltbed.plans.dataflow import Load

# Run parameter: join customers to preferences from any date in the timeslice, not just the same file date.
MATCH_ACROSS_DAYS = "match_across_days"


def join_preferences(load: Load) -> DataFrame:
    """Join customers to preferences on id and file date, or on id alone if `MATCH_ACROSS_DAYS` is set."""
    customers, preferences = load.sources.values()
    join_keys = (
        ["id"] if load.run.parameters.get(MATCH_ACROSS_DAYS) else ["id", "_timeslice"]
    )
    joined = salted_join(
        customers, preferences.select(*join_keys, "allow_contact"), join_keys
    )
    return load.keep(_with_partition_key(joined))


def select_customers(load: Load) -> DataFrame:
    return _with_partition_key(load.sources["landing.customer"])


def join_micro_batch(load: Load) -> dict[str, DataFrame]:
    """Return a micro-batch's new join results, plus its input records to store as state for later batches.

    A joined row is emitted by the batch in which its later side arrives. Reads of earlier records are pruned to
    the partitions for the current batch's file dates.
    """
    batch_id = load.run.sequence
    incoming = {
        "landing.arrived_customers": load.sources["landing.customer"],
        "landing.arrived_preferences": load.sources["landing.customer_preferences"],
    }
    incoming = {
        name: _with_partition_key(df, f"{batch_id}L AS _arrival")
        for name, df in incoming.items()
    }
    customers, preferences = (
        _union_earlier_batches(load, name, df) for name, df in incoming.items()
    )
    renamed_preferences = preferences.withColumnRenamed(
        "_arrival", "_partner_arrival"
    ).drop("_partition_key")
    joined = (
        salted_join(customers, renamed_preferences, ["id", "_timeslice"])
        .filter(f"greatest(_arrival, _partner_arrival) = {batch_id}")
        .drop("_arrival", "_partner_arrival")
    )
    return {**incoming, "raw.customer": load.keep(joined)}


def rename_validity_columns(load: Load) -> DataFrame:
    """Rename the snapshot's validity columns to match the dimension schema."""
    column_mapping = {
        "from_datetime": "from_date",
        "to_datetime": "to_date",
        "deleted_datetime": "deleted_date",
    }
    return load.sources["raw.customer_snapshots"].withColumnsRenamed(column_mapping)


def build_customer_change_feed(load: Load) -> DataFrame:
    """Union all channels into one change feed, treating each daily file record as an update on its file date."""
    update_exprs = [
        "_timeslice AS extract_date",
        f"'{UPDATE}' AS load_flag",
        *CUSTOMER_COLUMNS,
    ]
    channels = [
        load.sources["landing.customer"].selectExpr(*update_exprs, "'csv' AS channel"),
        load.sources["landing_json.customer"].selectExpr(
            *update_exprs, "'jsonl' AS channel"
        ),
        load.sources["landing.cdc_customer"].selectExpr(
            *CHANGE_COLUMNS, "'cdc' AS channel"
        ),
    ]
    return reduce(DataFrame.unionByName, channels)


def _with_partition_key(df: DataFrame, *extra_exprs: str) -> DataFrame:
    return df.selectExpr(
        "*", f"{date_key('_timeslice')} AS _partition_key", *extra_exprs
    )


def _union_earlier_batches(load: Load, table_name: str, df: DataFrame) -> DataFrame:
    table = load.lake.table(table_name)
    if not (load.days and table.exists() and table.snapshot().folders):
        return df
    pruned_snapshot = table.snapshot().where_partition(
        "_partition_key", [int(f"{day:%Y%m%d}") for day in load.days]
    )
    return df.unionByName(
        pruned_snapshot.read().filter(f"_arrival < {load.run.sequence}")
    )
