"""Jobs that correct previously loaded data: quarantine release and account erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.frames import create_dataframe, labelled, union_all
from cupel.functions.metadata import Strategy
from cupel.operators.scd2 import missing_keys
from cupel.parallel import parallel_map
from cupel.plans import erasure, maintenance
from cupel.plans.loads import load
from cupel.plans.quarantine import get_quarantine_table
from cupel.queries.datasets import (
    ACCOUNT_KEY,
    BRONZE_TABLES,
    PENDING_RUN,
    SILVER_TABLES,
    STORED_DATASETS,
    SUBSCRIPTION_KEY,
    get_backups,
    create_scratch_lake,
    read,
)
from cupel.run import Run
from cupel.storage.backups import backup_folder
from cupel.storage.scratch import scratch_space

RELEASE_RUN = Run.at("2024-06-02")


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert subscriptions, then load the source's corrections for rejected rows and release them from quarantine.

    Returns every row labelled with its `place`: `silver`, `quarantine`, or `refused` for a rejected correction.
    """
    lake = create_scratch_lake(
        spark, data_dir, "bronze.subscriptions", "silver.subscriptions"
    )
    batch = lake.read("bronze.subscriptions")
    corrections = read(spark, data_dir, "subscription_corrections")
    silver = load(
        lake.table("silver.subscriptions"),
        batch,
        Strategy.UPSERT,
        SUBSCRIPTION_KEY,
        PENDING_RUN,
    ).table
    rejected = maintenance.release(silver, corrections, SUBSCRIPTION_KEY, RELEASE_RUN)
    outputs = {"silver": lake.read(silver.name), "refused": rejected}
    if (quarantine := get_quarantine_table(silver)).exists:
        outputs["quarantine"] = quarantine.read().select(batch.columns)
    return union_all(labelled(df, place=label) for label, df in outputs.items())


def account_erasure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase accounts that no longer exist in the source from bronze, silver (including history) and the backups.

    Returns the number of erased rows, erased accounts and remaining rows for each dataset and layer.
    """
    lake = create_scratch_lake(spark, data_dir)
    backups = get_backups(lake)
    tables = [*BRONZE_TABLES, *SILVER_TABLES]
    parallel_map(
        spark,
        lambda name: lake.table(name).replace(
            read(spark, data_dir, name.replace(".", "_"))
        ),
        tables,
    )
    parallel_map(
        spark,
        lambda name: backups.save(name, PENDING_RUN.day, lake.read(f"bronze.{name}")),
        STORED_DATASETS,
    )

    def erase_accounts(target: tuple[str, str]) -> tuple:
        name, layer = target
        if layer == "backup":
            folder = backup_folder(name, PENDING_RUN.day)
            return (
                *target,
                *erasure.erase_from_backup(backups, folder, deleted_keys, ACCOUNT_KEY),
                backups.read(folder).count(),
            )
        erased_counts = erasure.erase_from_table(
            lake.table(f"{layer}.{name}"), deleted_keys, ACCOUNT_KEY
        )
        return *target, *erased_counts, lake.read(f"{layer}.{name}").count()

    with scratch_space(spark, "erasure") as scratch:
        all_versions = lake.read("silver.accounts").withColumn("iscurrent", F.lit(1))
        deleted_keys = scratch.materialize(
            missing_keys(all_versions, lake.read("bronze.accounts"), ACCOUNT_KEY)
        )
        report = parallel_map(
            spark,
            erase_accounts,
            [
                (name, layer)
                for name in STORED_DATASETS
                for layer in ("bronze", "silver", "backup")
            ],
        )
    maintenance.delete_own_unused_files(lake)
    return create_dataframe(
        spark,
        report,
        "bronze_table string, layer string, n_erased long, n_accounts long, n_left long",
    )
