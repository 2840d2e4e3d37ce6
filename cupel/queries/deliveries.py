"""Read and validate the manifest and the delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.functions.frames import create_dataframe
from cupel.operators import file_checks, timeliness
from cupel.plans import delivery_checks, triage
from cupel.queries.datasets import (
    SILVER_TABLES,
    get_declared_schema,
    manifest,
    create_scratch_lake,
    read,
)
from cupel.sources import csv_files, csv_text
from cupel.sources.delivery import Delivery
from cupel.sources.landing import CsvArchive
from cupel.sources.manifest import Source, key_columns, read_entries
from cupel.storage.lake import Lake
from cupel.storage.scratch import create_scratch_folder


def manifest_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manifest from CSV as the jobs do, returning one row per entry and key column, with table names."""
    path = f"{create_scratch_folder(spark, 'config')}/manifest.csv"
    read(spark, data_dir, "load_manifest").write.csv(path, header=True, escape='"')
    return key_columns(read_entries(spark, path))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all accounts files with the declared schema, tagging each record with its source file."""
    schema = get_declared_schema("accounts")
    source = Source("accounts", "landing/accounts.csv", "csv", columns=schema)
    deliveries = CsvArchive(read(spark, data_dir, "csv_files"), "file_id").deliveries(
        [source]
    )
    if not deliveries:
        return create_dataframe(
            spark,
            [],
            StructType(
                [*StructType.fromDDL("file_id bigint, delivery_date date"), *schema]
            ),
        )
    return csv_files.read_records(
        deliveries, schema, "bigint(file_id) AS file_id", "delivery_date"
    )


def raw_key_gate(
    spark: SparkSession, data_dir: str, *, fail: bool = False
) -> DataFrame:
    """Check that each CSV delivery's key columns are present, non-null and uniquely identify its records."""
    specs = manifest(spark, data_dir, file_type="csv")
    deliveries = CsvArchive(read(spark, data_dir, "csv_files")).deliveries(specs)
    return delivery_checks.key_gate(spark, deliveries, fail=fail)


def duplicate_delivery_gate(
    spark: SparkSession, data_dir: str, *, fail: bool = False
) -> DataFrame:
    """For each CSV delivery with a silver table, report how much is already loaded and whether any record is new."""
    return delivery_checks.duplicate_gate(
        *_prepare_lake_and_deliveries(spark, data_dir), fail=fail
    )


def schema_gate(spark: SparkSession, data_dir: str, *, fail: bool = False) -> DataFrame:
    """For each CSV delivery with a silver table, check that every column exists in the table with the inferred type."""
    return delivery_checks.schema_gate(
        *_prepare_lake_and_deliveries(spark, data_dir), fail=fail
    )


def csv_bad_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed records that parsing would silently pad, truncate or null out, and count errors per file."""
    specs = manifest(spark, data_dir, file_type="csv")
    return triage.quarantine_bad_records(
        create_scratch_lake(spark, data_dir), read(spark, data_dir, "csv_files"), specs
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns that each source added, dropped or reordered since its previous delivery."""
    files = read(spark, data_dir, "csv_files").select(
        "read_path", "delivery_date", "csv_text"
    )
    return file_checks.detect_header_drift(csv_text.headers(files))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that are exact duplicates of an earlier file, each paired with its original."""
    return file_checks.find_duplicate_files(read(spark, data_dir, "csv_files"))


def delivery_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV delivery's completion time and the number of files that arrived after its delivery date."""
    return timeliness.measure_delivery_timeliness(read(spark, data_dir, "csv_files"))


def _prepare_lake_and_deliveries(
    spark: SparkSession, data_dir: str
) -> tuple[Lake, list[Delivery]]:
    lake = create_scratch_lake(spark, data_dir, *SILVER_TABLES)
    specs = [
        spec
        for spec in manifest(spark, data_dir, file_type="csv")
        if lake.table(spec.silver_name).exists
    ]
    return lake, CsvArchive(read(spark, data_dir, "csv_files")).deliveries(specs)
