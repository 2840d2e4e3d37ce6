"""Build silver tables and change feeds from the archive of daily stock extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.operators import extracts
from cupel.plans.rewrites import overwrite_history
from cupel.queries.datasets import STOCK_LAYOUT, create_scratch_lake, read


def scd2_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the stock history that daily SCD2 merges would have produced."""
    history = extracts.replay_scd2(
        read(spark, data_dir, "stock_extracts"), STOCK_LAYOUT
    )
    return overwrite_history(
        create_scratch_lake(spark, data_dir).table("silver.stock"), history
    ).read()


def upsert_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the stock table that daily upserts would have produced."""
    state = extracts.replay_upsert(
        read(spark, data_dir, "stock_extracts"), STOCK_LAYOUT
    )
    return (
        create_scratch_lake(spark, data_dir).table("silver.stock").replace(state).read()
    )


def scd2_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the complete stock history, including deleted and reinserted keys."""
    history = extracts.backfill_history(
        read(spark, data_dir, "stock_extracts"), STOCK_LAYOUT
    )
    return (
        overwrite_history(
            create_scratch_lake(spark, data_dir).table("silver.stock"), history
        )
        .read()
        .drop("jobrunid")
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive stock extracts."""
    return extracts.diff_snapshots(
        read(spark, data_dir, "stock_extracts"), STOCK_LAYOUT
    )
