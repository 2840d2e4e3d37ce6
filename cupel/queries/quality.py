"""Exact data quality checks and profiles for the stored bronze and silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.functions.frames import labelled, union_all
from cupel.functions.metadata import Strategy
from cupel.operators import gates, key_search, profiling, timeliness
from cupel.plans import triage
from cupel.queries.datasets import (
    ACCOUNT_KEY,
    STORED_DATASETS,
    SUBSCRIPTION_KEY,
    manifest,
    create_scratch_lake,
    read,
    read_tables,
)


def bronze_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key checks for every bronze table, distinguishing exact duplicates from conflicting rows."""
    specs = manifest(spark, data_dir, *STORED_DATASETS)
    tables = read_tables(spark, data_dir, *(f"bronze_{spec.name}" for spec in specs))
    return union_all(
        labelled(gates.build_key_report(df, spec.keys), bronze_table=spec.name)
        for spec, df in zip(specs, tables)
    )


def key_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the subscriptions batch into clean and quarantine tables; return each distinct row with its `verdict`."""
    batch = read(spark, data_dir, "bronze_subscriptions")
    tables = triage.quarantine_invalid_keys(
        create_scratch_lake(spark, data_dir).table("clean.subscriptions"),
        batch,
        SUBSCRIPTION_KEY,
    )
    return union_all(table.read() for table in tables).selectExpr(
        *batch.columns,
        "_copies AS n_copies",
        "coalesce(_reason, 'accepted') AS verdict",
    )


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account keys in pending payments and subscriptions that have no current account version."""
    payments, subscriptions, history, pending_accounts = read_tables(
        spark,
        data_dir,
        "bronze_payments",
        "bronze_subscriptions",
        "silver_accounts",
        "bronze_accounts",
    )
    foreign_keys = union_all(
        labelled(df.select(*ACCOUNT_KEY), bronze_table=name)
        for name, df in (("payments", payments), ("subscriptions", subscriptions))
    )
    return gates.find_orphan_keys(
        foreign_keys, history, pending_accounts, ACCOUNT_KEY, by=["bronze_table"]
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, skew and text length for every column of the bronze tables."""
    tables = read_tables(
        spark, data_dir, *(f"bronze_{name}" for name in STORED_DATASETS)
    )
    return union_all(
        labelled(profiling.profile_columns(df), bronze_table=name)
        for name, df in zip(STORED_DATASETS, tables)
    )


def key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate keys for the subscriptions batch: minimal column sets that are nearly unique."""
    return key_search.find_candidate_keys(read(spark, data_dir, "bronze_subscriptions"))


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each daily run inserted and changed in each silver table."""
    strategies = {
        "accounts": Strategy.SCD2,
        "subscriptions": Strategy.UPSERT,
        "payments": Strategy.INSERT_ONLY,
    }
    tables = read_tables(spark, data_dir, *(f"silver_{name}" for name in strategies))
    return profiling.audit_job_runs(
        {name: (table, strategies[name]) for name, table in zip(strategies, tables)}
    )


def payment_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the days from payment to silver load per channel, to size the lookback window for extracts."""
    return timeliness.measure_load_lag(
        read(spark, data_dir, "silver_payments"), "paid_at", ["pay_channel"]
    )
