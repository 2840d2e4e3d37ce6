"""Dataset definitions for the subscription business: tables, declared schemas and the pending run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.functions.columns import column, format_key
from cupel.functions.dates import utc_day
from cupel.functions.metadata import Strategy, version_end_date
from cupel.operators.extracts import ExtractLayout
from cupel.parallel import parallel_map
from cupel.run import Run
from cupel.sources.manifest import LoadSpec, load_specs
from cupel.storage.backups import Backups
from cupel.storage.lake import Lake
from cupel.storage.scratch import create_scratch_folder

# The run that will process the stored bronze batches.
PENDING_RUN = Run.at("2024-06-01")

# Datasets with existing bronze and silver tables.
STORED_DATASETS = ("accounts", "subscriptions", "payments")
BRONZE_TABLES = tuple(f"bronze.{name}" for name in STORED_DATASETS)
SILVER_TABLES = tuple(f"silver.{name}" for name in STORED_DATASETS)

ACCOUNT_KEY = ("account_id",)
SUBSCRIPTION_KEY = ("account_id", "line_no")
PAYMENT_KEY = ("payment_id",)

STOCK_LAYOUT = ExtractLayout(
    keys=("depot_id", "product_id"),
    values=("bin_code", "on_hand", "unit_cost"),
    day="extract_date",
    precedence=("arrived_at", "record_id"),
)

# The schema agreed with the data producer for each manifest entry.
_DECLARED_COLUMNS = {
    "accounts": "account_id bigint, account_name string, tier string, country string, address string, "
    "credit_limit double, opened_on date",
    "subscriptions": "account_id bigint, line_no int, plan_code string, seats int, monthly_fee double, "
    "auto_renew boolean, renews_on date",
    "payments": "payment_id bigint, account_id bigint, paid_at timestamp, amount double, currency string, "
    "pay_channel string, memo string",
    "tariffs": "`Unit Price` double, zone_no int, currency string, product_id bigint",
    "sites": "site_id bigint, site_name string, floor_area double, opened_on date, staffed boolean",
    "devices": "site_id bigint, slot_no int, model_code string, watts double",
    "visits": "visit_id bigint, site_id bigint, visited_on date, remarks string",
}

# The source columns for `text_value` and `number_value` in each silver table's listing.
_LISTING_VALUE_COLUMNS = {
    "accounts": ("tier", "credit_limit"),
    "subscriptions": ("plan_code", "monthly_fee"),
    "payments": ("currency", "amount"),
    "tariffs": ("currency", "Unit Price"),
    "sites": ("site_name", "floor_area"),
    "devices": ("model_code", "watts"),
    "visits": ("remarks",),
}
LISTING_SCHEMA = (
    "row_key string, text_value string, number_value double, loaded_on date, changed_on date, iscurrent int, "
    "jobrunid int"
)


def get_declared_schema(name: str) -> StructType:
    return StructType.fromDDL(_DECLARED_COLUMNS[name])


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return parallel_map(spark, lambda table: read(spark, data_dir, table), tables)


def manifest(
    spark: SparkSession, data_dir: str, *names: str, file_type: str | None = None
) -> list[LoadSpec]:
    """Return the manifest's load specs with their declared schemas, optionally filtered by name and file type."""
    schemas = {name: get_declared_schema(name) for name in _DECLARED_COLUMNS}
    specs = load_specs(read(spark, data_dir, "load_manifest"), schemas)
    return [
        spec
        for spec in specs
        if (not names or spec.name in names) and file_type in (None, spec.file_type)
    ]


def create_scratch_lake(spark: SparkSession, data_dir: str, *tables: str) -> Lake:
    """Create a lake in scratch space and register the given tables (e.g. `silver.accounts`) without copying data."""
    lake = Lake(spark, create_scratch_folder(spark, "lake"))
    parallel_map(
        spark,
        lambda name: lake.table(name).adopt(
            f"{data_dir}/{name.replace('.', '_')}.parquet"
        ),
        tables,
    )
    return lake


def get_backups(lake: Lake) -> Backups:
    return Backups(lake.spark, f"{lake.root}/backups")


def build_silver_listing(spec: LoadSpec, silver: DataFrame) -> DataFrame:
    """Project a silver table onto the `LISTING_SCHEMA` columns that apply to its load strategy."""
    if spec.strategy is Strategy.SCD2:
        metadata_columns = [
            F.col("start_date").alias("loaded_on"),
            version_end_date(silver).alias("changed_on"),
            "iscurrent",
        ]
    elif spec.strategy is Strategy.UPSERT:
        metadata_columns = [
            utc_day("created_date").alias("loaded_on"),
            utc_day("updated_date").alias("changed_on"),
        ]
    else:
        metadata_columns = [utc_day("start_date").alias("loaded_on")]
    value_columns = [
        column(name).alias(alias)
        for name, alias in zip(
            _LISTING_VALUE_COLUMNS[spec.name], ("text_value", "number_value")
        )
    ]
    return silver.select(
        format_key(spec.keys).alias("row_key"),
        *value_columns,
        *metadata_columns,
        "jobrunid",
    )
