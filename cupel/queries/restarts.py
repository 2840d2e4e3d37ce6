"""Failure recovery scenarios: abort a job mid-run, restart it, and summarize the stored data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.columns import any_null
from cupel.functions.frames import create_dataframe, labelled, union_all
from cupel.functions.metadata import IS_CURRENT, Strategy
from cupel.operators import gates
from cupel.plans.bronze import run_bronze
from cupel.plans.drills import abort_after_first_publish
from cupel.plans.silver import run_silver
from cupel.queries.datasets import (
    BRONZE_TABLES,
    PENDING_RUN,
    SILVER_TABLES,
    STORED_DATASETS,
    get_backups,
    manifest,
    create_scratch_lake,
    read,
)
from cupel.run import Run
from cupel.sources.landing import Backlog, CsvArchive
from cupel.sources.manifest import LoadSpec
from cupel.storage.lake import Lake


def bronze_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze job for every date, aborting and restarting the first run that loads data.

    Returns row and key counts read back from every bronze table and every backup.
    """
    lake = create_scratch_lake(spark, data_dir, *BRONZE_TABLES, *SILVER_TABLES)
    specs = manifest(spark, data_dir, file_type="csv")
    backlog = Backlog(CsvArchive(read(spark, data_dir, "csv_files")), specs)
    backups = get_backups(lake)
    has_aborted = False
    for day in backlog.days:
        job = partial(
            run_bronze,
            specs=specs,
            landing=backlog,
            run=Run.at(day),
            backups=backups,
            fail=False,
        )
        has_aborted = has_aborted or abort_after_first_publish(
            lake, [spec.bronze_name for spec in specs], job
        )
        if has_aborted:
            job(Lake(spark, lake.root))

    def summarize_table(spec: LoadSpec) -> DataFrame:
        copies = {
            folder: backups.read(folder)
            for folder in backups.folders(spec.name).values()
        }
        copies["bronze"] = lake.read(spec.bronze_name)
        keys = union_all(
            labelled(df.select(*spec.keys), stored_at=location)
            for location, df in copies.items()
        )
        counts = gates.compute_key_counts(keys, spec.keys, by=["stored_at"])
        locations = create_dataframe(
            spark,
            [(spec.name, location) for location in copies],
            "bronze_table string, stored_at string",
        )
        return locations.join(counts, "stored_at", "left").select(
            "bronze_table", "stored_at", "n_rows", "n_keys"
        )

    return union_all(
        summarize_table(spec) for spec in specs if lake.table(spec.bronze_name).exists
    ).fillna(0)


def silver_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abort the silver job after one table, restart it, and then repeat the completed run.

    Returns row counts per silver table and jobrunid, which match those of a single uninterrupted run.
    """
    lake = create_scratch_lake(spark, data_dir, *BRONZE_TABLES, *SILVER_TABLES)
    specs = manifest(spark, data_dir, *STORED_DATASETS)
    job = partial(run_silver, specs=specs, run=PENDING_RUN)
    abort_after_first_publish(lake, [spec.silver_name for spec in specs], job)
    job(Lake(spark, lake.root))
    job(Lake(spark, lake.root))

    def summarize_table(spec: LoadSpec) -> DataFrame:
        counts = [
            F.expr("count(1) AS n_rows"),
            F.count_if(any_null(spec.keys)).alias("n_null_keys"),
        ]
        if spec.strategy is Strategy.SCD2:
            counts.append(F.count_if(F.expr(IS_CURRENT)).alias("n_current"))
        if spec.strategy is Strategy.UPSERT:
            counts.append(
                F.count_if(F.col("updated_date") == PENDING_RUN.time).alias("n_updated")
            )
        return labelled(
            lake.read(spec.silver_name).groupBy("jobrunid").agg(*counts),
            bronze_table=spec.name,
        )

    return union_all(map(summarize_table, specs)).select(
        "bronze_table", "jobrunid", "n_rows", "n_null_keys", "n_current", "n_updated"
    )
