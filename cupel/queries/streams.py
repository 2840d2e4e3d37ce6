"""Streaming loads. Each ingests its source in several micro-batches, stopping and restarting between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.queries.datasets import (
    PAYMENT_KEY,
    PENDING_RUN,
    STOCK_LAYOUT,
    get_declared_schema,
    create_scratch_lake,
    read,
)
from cupel.streaming.runner import replay
from cupel.streaming.sinks import (
    BronzeSink,
    HistorySink,
    InsertOnlySink,
    KeyMonitorSink,
    UpsertSink,
)


def stream_files_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every payments file exactly once and return the append-only bronze table."""
    lake = create_scratch_lake(spark, data_dir)
    files = read(spark, data_dir, "csv_files").filter(
        "read_path = 'landing/payments.csv'"
    )
    replay(files, BronzeSink(lake, "bronze.payments", get_declared_schema("payments")))
    return lake.read("bronze.payments")


def stream_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a payments stream into silver and return the appended rows, one per new payment_id."""
    lake = create_scratch_lake(spark, data_dir, "silver.payments")
    initial_table = lake.table("silver.payments")
    sink = InsertOnlySink(
        lake, initial_table.name, PAYMENT_KEY, clock=lambda: PENDING_RUN
    )
    replay(read(spark, data_dir, "bronze_payments"), sink)
    return lake.table(initial_table.name).read_since(initial_table)


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stock extracts with late and out-of-order rows, and return the latest row for each key."""
    lake = create_scratch_lake(spark, data_dir)
    replay(
        read(spark, data_dir, "stock_extracts"),
        UpsertSink(lake, "silver.stock", STOCK_LAYOUT),
    )
    return lake.read("silver.stock").drop("arrived_at")


def stream_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 stock history maintained from a stream with late-arriving rows and corrections."""
    lake = create_scratch_lake(spark, data_dir)
    replay(
        read(spark, data_dir, "stock_extracts"),
        HistorySink(lake, "silver.stock", STOCK_LAYOUT),
    )
    return lake.read("silver.stock").drop("jobrunid")


def stream_key_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key validation report for every stock extract, updated as its rows stream in."""
    lake = create_scratch_lake(spark, data_dir)
    monitor = KeyMonitorSink(
        lake, "audit.stock", STOCK_LAYOUT.keys, STOCK_LAYOUT.day, "arrived_at"
    )
    replay(read(spark, data_dir, "stock_extracts"), monitor)
    return lake.read("audit.stock")
