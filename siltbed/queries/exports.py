"""Load jobs and reports for ERP export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siltbed.functions.expressions import quote_identifier
from siltbed.plans.exports import ExportLoader
from siltbed.plans.intake import SAVED_SCHEMAS
from siltbed.plans.runs import Run
from siltbed.queries.inputs import read_landing_archive, read_table, restore
from siltbed.sources import exports
from siltbed.sources.schemas import SchemaRepository
from siltbed.sources.timeslice import ALL_DATES
from siltbed.tables import Lake

SALESPERSON_COLUMNS = (
    "business_entity_id",
    "territory_id",
    "sales_quota",
    "bonus",
    "commission_pct",
    "sales_ytd",
    "sales_last_year",
    "rowguid",
    "modified_date",
)
PRODUCT_REVIEW_COLUMNS = (
    "product_review_id",
    "product_id",
    "reviewer_name",
    "review_date",
    "email_address",
    "rating",
    "comments",
    "modified_date",
    "range_from",
    "range_to",
)


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each export file with its entity, export ID, date range and record count."""
    return exports.build_file_inventory(
        read_landing_archive(spark, data_dir, "landing_exports")
    )


def infer_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each entity's fields from all of its records and save them as its initial schema."""
    fields_df = exports.infer_fields(
        read_landing_archive(spark, data_dir, "landing_exports")
    )
    repository = SchemaRepository(Lake.scratch(spark).root / SAVED_SCHEMAS)
    repository.save_all(fields_df.selectExpr("'exports.' || entity AS dataset", "*"))
    return fields_df


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each export file and its entity's declared schema."""
    schemas = exports.build_declared_schemas(
        read_table(spark, data_dir, "export_schemas")
    )
    return exports.detect_schema_drift(
        read_landing_archive(spark, data_dir, "landing_exports"), schemas
    )


def load_all_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each declared entity into its own table and return its file and row counts."""
    loader = _create_loader(spark, data_dir)
    loader.append(Run(ALL_DATES))
    return loader.totals(modified="ModifiedDate")


def upsert_salespeople(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each salesperson's latest record across all exports, keeping monetary values as exact decimals."""
    loader = _create_loader(spark, data_dir)
    fields = _map_columns_to_fields(SALESPERSON_COLUMNS, loader.schemas["salesperson"])
    order_by = [
        fields["modified_date"],
        *(fields[name] for name in SALESPERSON_COLUMNS if name != "modified_date"),
    ]
    loader.upsert(
        Run(ALL_DATES), "salesperson", [fields["business_entity_id"]], order_by
    )
    return _select_snake_case(loader.table("salesperson").read(), SALESPERSON_COLUMNS)


def load_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product review exports, preserving line breaks, quotes and padding in text fields."""
    loader = _create_loader(spark, data_dir)
    loader.append(Run(ALL_DATES), ["productreview"])
    return _select_snake_case(
        loader.table("productreview").read(), PRODUCT_REVIEW_COLUMNS
    )


def _create_loader(spark: SparkSession, data_dir: str) -> ExportLoader:
    lake = Lake.scratch(spark)
    schemas = exports.build_declared_schemas(
        read_table(spark, data_dir, "export_schemas")
    )
    return ExportLoader(lake, restore(lake, data_dir, "landing_exports"), schemas)


def _map_columns_to_fields(
    columns: tuple[str, ...], schema: StructType
) -> dict[str, str]:
    """Map each column to the matching schema field name, ignoring case and underscores."""
    fields = {name.replace("_", "").lower(): name for name in schema.names}
    return {column: fields[column.replace("_", "")] for column in columns}


def _select_snake_case(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    fields = _map_columns_to_fields(columns, df.schema)
    return df.selectExpr(
        *(f"{quote_identifier(field)} AS {column}" for column, field in fields.items())
    )
