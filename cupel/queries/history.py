"""Query, audit and repair the SCD2 history of the accounts table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cupel.functions.dates import utc_day
from cupel.operators import history
from cupel.plans import maintenance
from cupel.queries.datasets import (
    ACCOUNT_KEY,
    PENDING_RUN,
    create_scratch_lake,
    read,
    read_tables,
)
from cupel.storage.lake import Table

PERIOD_ENDS = (date(2023, 6, 30), date(2023, 12, 31), date(2024, 5, 31))
LATE_BATCH_DAY = date(2024, 3, 1)
LAST_GOOD_DAY = date(2024, 3, 31)


def scd2_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account versions in effect at the end of each reporting period."""
    return history.get_versions_as_of(
        read(spark, data_dir, "silver_accounts"), ACCOUNT_KEY, PERIOD_ENDS
    )


def scd2_point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with its account's tier as of the payment date."""
    payments, accounts = read_tables(
        spark, data_dir, "silver_payments", "silver_accounts"
    )
    facts = payments.select("payment_id", "account_id", "paid_at", "amount")
    return history.point_in_time_join(
        facts, accounts, ACCOUNT_KEY, utc_day("paid_at"), ["tier"]
    )


def scd2_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of the columns that changed in each account version."""
    return history.detect_column_changes(
        read(spark, data_dir, "silver_accounts"), ACCOUNT_KEY
    )


def scd2_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose history has zero or multiple current versions, incorrect flags, gaps or overlaps."""
    return history.audit_integrity(
        read(spark, data_dir, "silver_accounts"), ACCOUNT_KEY
    )


def scd2_close_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the current versions of accounts missing from the pending full extract, and return those versions."""
    extract = read(spark, data_dir, "bronze_accounts")
    return maintenance.close_missing_keys(
        _create_accounts_table(spark, data_dir), extract, ACCOUNT_KEY, PENDING_RUN
    )


def scd2_late_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending batch as late-arriving data with a past effective date, and return the updated history."""
    batch = read(spark, data_dir, "bronze_accounts")
    updated_table = maintenance.splice_late_batch(
        _create_accounts_table(spark, data_dir),
        batch,
        ACCOUNT_KEY,
        LATE_BATCH_DAY,
        PENDING_RUN,
    )
    return updated_table.read().drop("jobrunid")


def scd2_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back all runs after `LAST_GOOD_DAY` and return the resulting history."""
    return maintenance.roll_back(
        _create_accounts_table(spark, data_dir), LAST_GOOD_DAY
    ).read()


def scd2_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history so that each account's versions are contiguous, and return it."""
    return (
        maintenance.repair_history(_create_accounts_table(spark, data_dir), ACCOUNT_KEY)
        .read()
        .drop("jobrunid")
    )


def _create_accounts_table(spark: SparkSession, data_dir: str) -> Table:
    return create_scratch_lake(spark, data_dir, "silver.accounts").table(
        "silver.accounts"
    )
