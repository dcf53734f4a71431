"""Single merges into a stored customer table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from siltbed.customers import (
    CHANGE_LOG,
    CUSTOMER_WITH_CONSENT_COLUMNS,
    CUSTOMER_COLUMNS,
    PROJECT,
)
from siltbed.errors import AmbiguousMergeError
from siltbed.functions.expressions import literal, start_of_day
from siltbed.operators import merge
from siltbed.operators.constraints import filter_invalid_rows
from siltbed.operators.dedupe import first_per_key
from siltbed.operators.versions import get_latest_changes
from siltbed.plans.quarantine import stage_quarantine
from siltbed.plans.runs import Run
from siltbed.queries.inputs import (
    get_latest_customers,
    read_table,
    filter_valid_changes,
)
from siltbed.runtime import truncate_lineage
from siltbed.sources.timeslice import ALL_DATES
from siltbed.tables import Lake, Table

logger = logging.getLogger(__name__)


def apply_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each customer's latest valid change into the table; `action` marks rows as inserted, updated or kept."""
    lake = Lake.scratch(spark)
    cdc_df = read_table(spark, data_dir, "cdc_feed")
    table = _create_customer_table(
        lake,
        data_dir,
        *CUSTOMER_COLUMNS,
        f"{start_of_day('timeslice')} AS extract_date",
        "'kept' AS action",
    )
    invalid_df = filter_invalid_rows(cdc_df, PROJECT.rules("customer_changes", spark))
    stage_quarantine(lake, table.name, invalid_df, Run(ALL_DATES)).publish()
    clauses = merge.cdc_clauses(
        CHANGE_LOG,
        on_insert={"action": "'inserted'"},
        on_update={"action": "'updated'"},
    )
    table.merge(
        get_latest_changes(filter_valid_changes(cdc_df), CHANGE_LOG),
        ["id"],
        clauses,
        unique_source=True,
    )
    return table.read()


def update_consent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update `allow_contact` from each customer's latest preference. Same-day conflicts resolve to false."""
    table = _create_customer_table(
        Lake.scratch(spark),
        data_dir,
        *CUSTOMER_WITH_CONSENT_COLUMNS,
        "false AS updated",
    )
    preferences_df = read_table(spark, data_dir, "preference_feed").dropna(
        subset=["id", "allow_contact"]
    )
    latest_df = first_per_key(
        preferences_df, ["id"], ["timeslice DESC", "allow_contact"]
    )
    update_clause = merge.update(
        {"allow_contact": "source.allow_contact", "updated": "true"},
        when="source.allow_contact IS DISTINCT FROM target.allow_contact",
    )
    table.merge(latest_df, ["id"], [update_clause], unique_source=True)
    return table.read()


def upsert_new_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch with new, missing and reordered columns, evolving the table schema to add the new ones."""
    table = _create_customer_table(
        Lake.scratch(spark), data_dir, *CUSTOMER_WITH_CONSENT_COLUMNS, "timeslice"
    )
    batch_df = get_latest_customers(
        read_table(spark, data_dir, "customer_redelivery")
    ).drop("row_id")
    table.merge(batch_df, ["id"], merge.upsert(), merge_schema=True, unique_source=True)
    return table.read()


def ambiguous_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate source ids that would make each daily merge ambiguous.

    Also attempts the earliest such merge and logs its rejection.
    """
    table = _create_customer_table(Lake.scratch(spark), data_dir, *CUSTOMER_COLUMNS)
    cdc_df = read_table(spark, data_dir, "cdc_feed")
    row_id_aggs = ["min(row_id) AS first_row_id", "max(row_id) AS last_row_id"]
    report_df = truncate_lineage(
        merge.find_ambiguous_keys(
            table.read(), cdc_df, ["id"], per=["timeslice"], details=row_id_aggs
        )
    )
    if first_date := report_df.selectExpr("min(timeslice)").first()[0]:
        try:
            table.merge(
                cdc_df.filter(f"timeslice = {literal(first_date)}"),
                ["id"],
                merge.upsert(),
            )
        except AmbiguousMergeError as error:
            logger.info("the merge of %s was refused: %s", first_date, error)
    return report_df


def _create_customer_table(lake: Lake, data_dir: str, *columns: str) -> Table:
    table = lake.create("raw.customer")
    table.append(
        get_latest_customers(
            read_table(lake.spark, data_dir, "customer_snapshots")
        ).selectExpr(*columns)
    )
    return table
