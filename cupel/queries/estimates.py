"""Low-cost data quality checks based on sketches, and anomaly detection gates fitted to earlier loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.functions.frames import labelled, union_all
from cupel.functions.metadata import business_columns
from cupel.operators import anomalies, key_filter, sketches
from cupel.operators.extracts import list_extract_dates
from cupel.queries.datasets import (
    ACCOUNT_KEY,
    PAYMENT_KEY,
    STOCK_LAYOUT,
    STORED_DATASETS,
    manifest,
    create_scratch_lake,
    read,
    read_tables,
)


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct keys and distinct business rows in each silver table."""
    specs = manifest(spark, data_dir, *STORED_DATASETS)
    tables = read_tables(spark, data_dir, *(f"silver_{spec.name}" for spec in specs))
    reports = []
    for spec, table in zip(specs, tables):
        estimates = sketches.estimate_key_counts(
            table, spec.keys, business_columns(table, spec.strategy)
        )
        reports.append(labelled(estimates, silver_table=spec.name))
    return union_all(reports)


def approx_extract_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise similarity of stock extracts to detect near-duplicates."""
    archive = read(spark, data_dir, "stock_extracts")
    return sketches.estimate_extract_similarity(
        archive,
        STOCK_LAYOUT.day,
        [*STOCK_LAYOUT.keys, *STOCK_LAYOUT.values],
        list_extract_dates(archive, STOCK_LAYOUT.day),
    )


def approx_loaded_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of silver's payment ids, then use only the filter to check which batch ids may be loaded."""
    batch, silver = read_tables(spark, data_dir, "bronze_payments", "silver_payments")
    filter_table = (
        create_scratch_lake(spark, data_dir)
        .table("summary.payment_ids")
        .replace(key_filter.build_bloom_filter(silver, PAYMENT_KEY))
    )
    return key_filter.check_key_membership(batch, filter_table.read(), PAYMENT_KEY)


def approx_amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment amount quantiles per currency in the batch and in silver to detect a change of unit."""
    layers = ("bronze", "silver")
    tables = read_tables(spark, data_dir, *(f"{layer}_payments" for layer in layers))
    amounts = union_all(
        labelled(df.select("currency", "amount"), layer=layer)
        for layer, df in zip(layers, tables)
    )
    quantiles = sketches.estimate_quantiles(
        amounts, "amount", ["layer", "currency"], {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    )
    return quantiles.withColumnRenamed("n_values", "n_amounts")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with at least 1% of silver's payments, which would skew a join on account_id."""
    payments = read(spark, data_dir, "silver_payments").dropna(subset=list(ACCOUNT_KEY))
    return sketches.find_hot_keys(payments, ACCOUNT_KEY, share=0.01).withColumnRenamed(
        "n_rows", "est_rows"
    )


def learned_volume_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each depot's daily extract volume with its historical trend, flagging truncated or missing extracts."""
    archive = read(spark, data_dir, "stock_extracts")
    return anomalies.flag_low_volume_extracts(
        archive,
        "depot_id",
        "product_id",
        STOCK_LAYOUT.day,
        list_extract_dates(archive, STOCK_LAYOUT.day),
    )


def learned_amount_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batch payments with outlier amounts for their currency and channel, using limits fitted to silver."""
    batch, silver = read_tables(spark, data_dir, "bronze_payments", "silver_payments")
    group_columns = ["currency", "pay_channel"]
    fitted_limits = anomalies.fit_outlier_limits(silver, "amount", group_columns)
    limits = (
        create_scratch_lake(spark, data_dir)
        .table("summary.amount_limits")
        .replace(fitted_limits)
        .read()
    )
    return anomalies.find_outliers(
        batch.select("payment_id", *group_columns, "amount"),
        limits,
        "amount",
        group_columns,
    )
