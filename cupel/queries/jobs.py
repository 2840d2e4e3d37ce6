"""Scheduled jobs: files to bronze, bronze to silver, and the end-to-end pipeline."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from datetime import date
from itertools import chain, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.columns import column, get_header_name, format_key
from cupel.functions.dates import utc_day, utc_midnight
from cupel.functions.frames import create_dataframe, labelled, union_all
from cupel.functions.metadata import METADATA_COLUMNS, Strategy, with_insert_metadata
from cupel.operators import gates
from cupel.parallel import parallel_map
from cupel.plans.bronze import BronzeOutcome, BronzeLoad, load_bronze
from cupel.plans.reports import count_distinct_by_version, append_audit_report
from cupel.plans.schedule import catch_up, load_arrivals, refresh_with_inferred_types
from cupel.plans.silver import SilverOutcome, run_silver
from cupel.plans.verdicts import OK, Gates, DeliveryValidator
from cupel.queries.datasets import (
    BRONZE_TABLES,
    LISTING_SCHEMA,
    PENDING_RUN,
    SILVER_TABLES,
    STORED_DATASETS,
    get_backups,
    build_silver_listing,
    manifest,
    create_scratch_lake,
    read,
)
from cupel.run import Run
from cupel.sources.landing import CsvArchive
from cupel.sources.manifest import LoadSpec, MergeMode
from cupel.storage.catalog_lake import CatalogLake
from cupel.storage.files import unique_name
from cupel.storage.lake import Lake, Table
from cupel.storage.scratch import create_scratch_folder

# The date each entry was added to the manifest, for entries that weren't there from the start.
ADDED_ON = {"tariffs": date(2024, 6, 17)}


def bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bronze job for every delivery date. Return one row per delivery with its verdict and row counts."""
    lake = create_scratch_lake(spark, data_dir, *BRONZE_TABLES, *SILVER_TABLES)
    specs = manifest(spark, data_dir, file_type="csv")
    deliveries = CsvArchive(read(spark, data_dir, "csv_files")).deliveries(specs)
    validator = DeliveryValidator(spark, Gates.DEFAULT, deliveries)
    backups = get_backups(lake)
    outcomes = []
    for day, daily_deliveries in groupby(deliveries, key=lambda delivery: delivery.day):
        outcomes += load_bronze(
            lake, list(daily_deliveries), validator, Run.at(day), backups
        )
    return append_audit_report(lake, "bronze", outcomes, BronzeOutcome)


def bronze_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite bronze with each CSV delivery in turn using schema inference, and profile the table after each load."""
    specs = [spec.undeclared() for spec in manifest(spark, data_dir, file_type="csv")]
    return refresh_with_inferred_types(
        create_scratch_lake(spark, data_dir),
        specs,
        CsvArchive(read(spark, data_dir, "csv_files")),
    )


def silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each bronze table into its silver table. Return one row of load metrics per table."""
    lake = create_scratch_lake(spark, data_dir, *BRONZE_TABLES, *SILVER_TABLES)
    specs = manifest(spark, data_dir, *STORED_DATASETS)
    report = append_audit_report(
        lake, "silver", run_silver(lake, specs, PENDING_RUN), SilverOutcome
    )
    key_counts = union_all(
        labelled(
            gates.compute_key_counts(lake.read(spec.silver_name), spec.keys).select(
                "n_keys"
            ),
            bronze_table=spec.name,
        )
        for spec in specs
    )
    return report.join(key_counts, "bronze_table")


def silver_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial silver load and return the key and metadata of every loaded row."""
    lake = create_scratch_lake(spark, data_dir, *BRONZE_TABLES)
    specs = manifest(spark, data_dir, *STORED_DATASETS)
    run_silver(lake, specs, PENDING_RUN)

    def read_row_metadata(spec: LoadSpec) -> DataFrame:
        df = lake.read(spec.silver_name).select(
            format_key(spec.keys).alias("row_key"), *METADATA_COLUMNS[spec.strategy]
        )
        if spec.strategy is Strategy.SCD2:
            df = df.withColumn("start_date", utc_midnight("start_date"))
        return labelled(df, bronze_table=spec.name)

    return union_all(map(read_row_metadata, specs)).select(
        "bronze_table",
        "row_key",
        "start_date",
        "end_date",
        "iscurrent",
        "created_date",
        "updated_date",
        "jobrunid",
    )


def files_to_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty lake by running both jobs for every delivery date. Return one status row per delivery."""
    lake = create_scratch_lake(spark, data_dir)
    archive = CsvArchive(read(spark, data_dir, "csv_files"))
    return catch_up(
        lake, manifest(spark, data_dir, file_type="csv"), archive, get_backups(lake)
    )


def accounts_files_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all accepted accounts deliveries and return the resulting SCD2 history."""
    (spec,) = manifest(spark, data_dir, "accounts")
    return _load_deliveries(
        create_scratch_lake(spark, data_dir, spec.silver_name), data_dir, spec
    ).read()


def tariffs_files_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tariffs SCD2 history, created by the first accepted delivery and extended by later ones."""
    (spec,) = manifest(spark, data_dir, "tariffs")
    silver = _load_deliveries(create_scratch_lake(spark, data_dir), data_dir, spec)
    history = (
        silver.read()
        if silver.exists
        else with_insert_metadata(
            create_dataframe(spark, [], spec.columns), spec.strategy, PENDING_RUN
        )
    )
    return history.select(
        *spec.keys,
        F.col("Unit Price").alias("unit_price"),
        "currency",
        *METADATA_COLUMNS[spec.strategy],
    )


def subscriptions_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all accepted subscriptions deliveries and return the silver table. Undeclared columns are dropped."""
    (spec,) = manifest(spark, data_dir, "subscriptions")
    return _load_deliveries(
        create_scratch_lake(spark, data_dir, spec.silver_name), data_dir, spec
    ).read()


def payments_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the accepted payments deliveries, which overlap, and return the rows appended to silver."""
    (spec,) = manifest(spark, data_dir, "payments")
    lake = create_scratch_lake(spark, data_dir, spec.silver_name)
    initial_version = lake.table(spec.silver_name)
    return _load_deliveries(lake, data_dir, spec).read_since(initial_version)


def upsert_add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert subscriptions with schema evolution and return them with the promo_code column."""
    (spec,) = manifest(spark, data_dir, "subscriptions")
    lake = create_scratch_lake(spark, data_dir, spec.silver_name)
    evolved = _load_deliveries(
        lake, data_dir, replace(spec, mode=MergeMode.EVOLVE), Gates.KEYS
    ).read()
    columns_by_header = {
        get_header_name(field): column(field.name) for field in evolved.schema
    }
    promo_code = columns_by_header.get("promo_code", F.lit(None).cast("string"))
    return evolved.select(
        *spec.columns.names,
        promo_code.alias("promo_code"),
        *METADATA_COLUMNS[spec.strategy],
    )


def catalog_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pending silver job on existing catalog tables, then run both jobs for every delivery date.

    Returns the rows of the CSV entries' silver tables, read by catalog name as a downstream consumer would read them.
    """
    root = create_scratch_folder(spark, "lake")
    schemas = {}
    for layer in ("bronze", "silver"):
        schemas[layer] = unique_name(layer).replace("-", "_")
        spark.sql(
            f"CREATE SCHEMA {schemas[layer]} LOCATION :folder",
            {"folder": f"{root}/warehouse/{layer}"},
        )

    def create_catalog_table(name: str) -> None:
        layer, table = name.split(".")
        read(spark, data_dir, f"{layer}_{table}").write.saveAsTable(
            f"{schemas[layer]}.{table}"
        )

    parallel_map(spark, create_catalog_table, [*BRONZE_TABLES, *SILVER_TABLES])
    lake = CatalogLake(spark, f"{root}/loader", schemas)
    specs = manifest(spark, data_dir, file_type="csv")
    run_silver(lake, specs, PENDING_RUN)
    catch_up(
        lake, specs, CsvArchive(read(spark, data_dir, "csv_files")), get_backups(lake)
    )
    listings = [
        labelled(build_silver_listing(spec, spark.table(name)), bronze_table=spec.name)
        for spec in specs
        if spark.catalog.tableExists(name := lake.catalog_name(spec.silver_name))
    ]
    return union_all(
        [
            create_dataframe(spark, [], f"bronze_table string, {LISTING_SCHEMA}"),
            *listings,
        ]
    )


def late_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the files that have arrived by each Monday. Return one row per file with its load outcome."""
    lake = create_scratch_lake(spark, data_dir)
    specs = manifest(spark, data_dir, file_type="csv")
    entries = [(spec.read_path, spec.name, ADDED_ON.get(spec.name)) for spec in specs]
    entries = create_dataframe(
        spark, entries, "read_path string, bronze_table string, added_on date"
    )
    files = read(spark, data_dir, "csv_files").join(entries, "read_path", "left")
    files = files.withColumn(
        "run_date",
        F.greatest(F.next_day(utc_day("arrived_at") - 1, "Monday"), "added_on"),
    )

    run_dates = sorted(day for (day,) in files.select("run_date").distinct().collect())
    for run_date in run_dates or [PENDING_RUN.day]:
        landing = CsvArchive(files.filter(F.col("run_date") <= run_date))
        load_arrivals(lake, specs, landing, Run.at(run_date), get_backups(lake))

    join_keys = ["bronze_table", "delivery_date", "run_date"]
    files_with_audit = files.join(lake.read("audit.arrivals"), join_keys, "left")
    outcome = F.coalesce("verdict", F.lit("no_entry")).alias("outcome")
    return files_with_audit.select(
        "file_id", *join_keys, outcome, "n_inserted", "n_changed"
    ).fillna(0)


def type_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files without a declared schema into the existing silver tables, widening numeric columns as needed.

    Returns one row per delivery and business column: verdict, cast failures, and post-load type and distinct count.
    """
    lake = create_scratch_lake(spark, data_dir, *SILVER_TABLES)
    specs = [spec.undeclared() for spec in manifest(spark, data_dir, *STORED_DATASETS)]
    deliveries = CsvArchive(read(spark, data_dir, "csv_files")).deliveries(specs)
    validator = DeliveryValidator(spark, Gates.KEY_VALUES, deliveries)

    def load_and_report_drift(spec: LoadSpec) -> Iterator[tuple]:
        outcomes, versions = [], []
        for delivery in (
            candidate for candidate in deliveries if candidate.spec == spec
        ):
            bronze_load = BronzeLoad(lake, delivery)
            verdict, _, _, column_checks = bronze_load.check(validator)
            if verdict == OK:
                bronze_load.replace()
                run_silver(lake, [spec], Run.at(delivery.day))
            outcomes.append(
                (
                    delivery.day,
                    "bad_key" if verdict in ("null_key", "duplicate_key") else verdict,
                    column_checks,
                )
            )
            versions.append(lake.table(spec.silver_name))
        for (day, verdict, column_checks), silver, distinct_counts in zip(
            outcomes, versions, count_distinct_by_version(versions, spec.strategy)
        ):
            for check in column_checks:
                data_type = silver.schema[check.name].dataType.simpleString()
                yield spec.name, day, check.name, verdict, check.n_misfits, data_type, distinct_counts[
                    check.name
                ]

    return create_dataframe(
        spark,
        chain(
            *parallel_map(spark, lambda spec: list(load_and_report_drift(spec)), specs)
        ),
        "bronze_table string, delivery_date date, column_name string, verdict string, n_misfits bigint, "
        "data_type string, n_distinct bigint",
    )


def _load_deliveries(
    lake: Lake, data_dir: str, spec: LoadSpec, checks: Gates = Gates.DEFAULT
) -> Table:
    """Run the pipeline for all deliveries of one manifest entry, and return its silver table."""
    catch_up(
        lake,
        [spec],
        CsvArchive(read(lake.spark, data_dir, "csv_files")),
        get_backups(lake),
        checks,
    )
    return lake.table(spec.silver_name)
