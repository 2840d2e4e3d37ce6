"""Queries that back up bronze tables as dated CSV files and restore them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.frames import labelled, total, union_all
from cupel.operators.reconciliation import diff_rows
from cupel.parallel import parallel_map
from cupel.plans.maintenance import restore_bronze
from cupel.queries.datasets import (
    PENDING_RUN,
    STOCK_LAYOUT,
    STORED_DATASETS,
    get_backups,
    create_scratch_lake,
    read,
)
from cupel.storage.backups import Backups, backup_folder
from cupel.storage.scratch import create_scratch_folder

RESTORE_DAYS = (date(2024, 5, 25), date(2024, 6, 15))


def bronze_snapshot(
    spark: SparkSession, data_dir: str, backup_root: str | None = None
) -> DataFrame:
    """Back up the bronze accounts for the pending run, and return the rows read back from the backup."""
    backups = Backups(spark, backup_root or create_scratch_folder(spark, "backups"))
    backups.save("accounts", PENDING_RUN.day, read(spark, data_dir, "bronze_accounts"))
    folder = backup_folder("accounts", PENDING_RUN.day)
    return labelled(backups.read(folder), folder=folder)


def snapshot_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up every bronze table and count the rows that a restore would lose or alter.

    CSV cannot distinguish an empty string from null, so rows with empty strings count as altered.
    """
    backups = Backups(spark, create_scratch_folder(spark, "backups"))

    def verify_backup(name: str) -> DataFrame:
        bronze = read(spark, data_dir, f"bronze_{name}")
        n_rows = backups.save(name, PENDING_RUN.day, bronze)
        altered_rows = diff_rows(
            bronze, backups.read(backup_folder(name, PENDING_RUN.day))
        ).filter("change = 'removed'")
        report = altered_rows.select(
            F.lit(n_rows).cast("bigint").alias("n_rows"),
            total("n_copies").alias("n_altered"),
        )
        return labelled(report, bronze_table=name)

    return union_all(parallel_map(spark, verify_backup, STORED_DATASETS))


def snapshot_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up every stock extract, restore bronze to two past dates, and return its rows after each restore."""
    lake = create_scratch_lake(spark, data_dir)
    archive = read(spark, data_dir, "stock_extracts")
    backups = get_backups(lake)
    backups.save_each_day("stock", archive, STOCK_LAYOUT.day)
    restored = [
        labelled(archive.filter("false"), restore_date=RESTORE_DAYS[0], folder="")
    ]
    for day in RESTORE_DAYS:
        if folder := restore_bronze(lake, backups, "stock", day):
            restored.append(
                labelled(lake.read("bronze.stock"), restore_date=day, folder=folder)
            )
    return union_all(restored).select(
        "restore_date", "folder", "record_id", *STOCK_LAYOUT.keys, *STOCK_LAYOUT.values
    )
