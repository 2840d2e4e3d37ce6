"""Queries on the payments export, a single CSV file that holds most payments and must be read in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.casts import type_name
from cupel.functions.columns import column, get_header_name
from cupel.functions.dates import utc_day
from cupel.functions.frames import create_dataframe
from cupel.functions.metadata import Strategy
from cupel.plans.bronze import run_bronze
from cupel.plans.verdicts import Gates
from cupel.queries.datasets import (
    PAYMENT_KEY,
    PENDING_RUN,
    get_declared_schema,
    create_scratch_lake,
    read,
)
from cupel.sources.landing import CsvPieces
from cupel.sources.manifest import LoadSpec, Source

_READ_PATH = "exports/payments.csv"
_CELL_TYPE = "struct<column_name:string,data_type:string,instant:timestamp>"


def large_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export with the declared schema, splitting it across tasks even if it contains quoted line breaks."""
    source = Source(
        "payments", _READ_PATH, "csv", columns=get_declared_schema("payments")
    )
    deliveries = _read_payments_export(spark, data_dir).deliveries([source])
    return (
        deliveries[0].read(source.columns)
        if deliveries
        else create_dataframe(spark, [], source.columns)
    )


def iso_time_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into bronze with schema inference, parsing ISO times as timestamps, and profile the table.

    Returns one row per column with its cell count. Timestamp columns get one row per UTC day, with its min and max.
    """
    lake = create_scratch_lake(spark, data_dir)
    spec = LoadSpec(
        "payments_export",
        _READ_PATH,
        "csv",
        Strategy.INSERT_ONLY,
        PAYMENT_KEY,
        iso_times=True,
    )
    run_bronze(
        lake,
        [spec],
        _read_payments_export(spark, data_dir),
        PENDING_RUN,
        backups=None,
        gates=Gates.NONE,
    )
    bronze = lake.table(spec.bronze_name)
    column_structs = []
    for field in bronze.schema:
        timestamp = (
            column(field.name)
            if (dtype := type_name(field.dataType)) == "timestamp"
            else F.lit(None)
        )
        column_structs.append(
            F.struct(F.lit(get_header_name(field)), F.lit(dtype), timestamp).cast(
                _CELL_TYPE
            )
        )
    df = bronze.read() if column_structs else spark.range(0)
    unpivoted = df.select(
        F.inline(F.array(column_structs).cast(f"array<{_CELL_TYPE}>"))
    )
    return unpivoted.groupBy(
        "column_name", utc_day("instant").alias("utc_date"), "data_type"
    ).agg(
        F.count("*").alias("n_cells"),
        F.min("instant").alias("earliest"),
        F.max("instant").alias("latest"),
    )


def _read_payments_export(spark: SparkSession, data_dir: str) -> CsvPieces:
    return CsvPieces(
        read(spark, data_dir, "payments_export"), _READ_PATH, PENDING_RUN.day
    )
