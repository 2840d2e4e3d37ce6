"""Queries that read, validate and load the Excel workbooks uploaded by field offices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.functions.frames import create_dataframe, labelled, union_all
from cupel.plans import delivery_checks, triage
from cupel.plans.schedule import catch_up, refresh_with_inferred_types
from cupel.plans.verdicts import Gates
from cupel.queries.datasets import (
    LISTING_SCHEMA,
    get_declared_schema,
    build_silver_listing,
    manifest,
    create_scratch_lake,
    read,
)
from cupel.sources import workbooks
from cupel.sources.landing import Backlog, WorkbookArchive


def excel_first_sheet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sites from the first sheet of every workbook, with their source file and row number."""
    quarantine = create_scratch_lake(spark, data_dir).table("quarantine.workbooks")
    scanned = triage.scan_workbooks(
        quarantine, read(spark, data_dir, "workbooks"), workbooks.sheet_map(sites=None)
    )
    return workbooks.parse_typed_records(
        scanned, get_declared_schema("sites"), "file_id", "row_no", "delivery_date"
    )


def excel_named_sheets_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-null cell of the sheets listed in the manifest, without assuming a schema."""
    specs = [spec for spec in manifest(spark, data_dir) if spec.sheet_name is not None]
    quarantine = create_scratch_lake(spark, data_dir).table("quarantine.workbooks")
    scanned = triage.scan_workbooks(
        quarantine, read(spark, data_dir, "workbooks"), workbooks.manifest_sheets(specs)
    )
    return workbooks.explode_cells(scanned)


def excel_key_gate(
    spark: SparkSession, data_dir: str, *, fail: bool = False
) -> DataFrame:
    """Check per sheet and upload date that all workbooks open and contain the sheet, and that its keys are valid."""
    specs = manifest(spark, data_dir, file_type="excel")
    return delivery_checks.workbook_key_gate(
        read(spark, data_dir, "workbooks"), specs, fail=fail
    )


def excel_bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day's workbooks into one bronze table per sheet, with inferred types, and summarize every load."""
    specs = [spec.undeclared() for spec in manifest(spark, data_dir, file_type="excel")]
    backlog = Backlog(WorkbookArchive(read(spark, data_dir, "workbooks")), specs)
    load_report = refresh_with_inferred_types(
        create_scratch_lake(spark, data_dir), specs, backlog
    )
    workbook_counts = [
        (delivery.spec.name, delivery.day, delivery.n_workbooks)
        for delivery in backlog.deliveries(specs)
    ]
    workbook_counts = create_dataframe(
        spark,
        workbook_counts,
        "bronze_table string, delivery_date date, n_workbooks bigint",
    )
    return load_report.join(workbook_counts, ["bronze_table", "delivery_date"]).select(
        "bronze_table",
        "delivery_date",
        "column_name",
        "data_type",
        "n_workbooks",
        "n_rows",
        "n_null",
    )


def excel_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day's workbooks through bronze into the manifest's silver tables, and list their rows."""
    lake = create_scratch_lake(spark, data_dir)
    specs = manifest(spark, data_dir, file_type="excel")
    catch_up(
        lake,
        specs,
        WorkbookArchive(read(spark, data_dir, "workbooks")),
        backups=None,
        gates=Gates.NONE,
    )
    tables = [
        (spec, table)
        for spec in specs
        if (table := lake.table(spec.silver_name)).exists
    ]
    listings = [
        labelled(build_silver_listing(spec, table.read()), target_table=table.name)
        for spec, table in tables
    ]
    return union_all(
        [
            create_dataframe(spark, [], f"target_table string, {LISTING_SCHEMA}"),
            *listings,
        ]
    )
