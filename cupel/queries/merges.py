"""Queries that merge pending bronze batches into silver tables using each load strategy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.frames import labelled, union_all
from cupel.functions.metadata import (
    IS_CURRENT,
    METADATA_COLUMNS,
    Strategy,
    business_schema,
)
from cupel.operators import matching, reconciliation
from cupel.operators.extracts import list_extract_dates
from cupel.plans import maintenance
from cupel.plans.loads import LoadResult, load
from cupel.plans.reports import compute_change_feed
from cupel.plans.silver import run_silver
from cupel.queries.datasets import (
    ACCOUNT_KEY,
    BRONZE_TABLES,
    PAYMENT_KEY,
    PENDING_RUN,
    SILVER_TABLES,
    STORED_DATASETS,
    SUBSCRIPTION_KEY,
    manifest,
    create_scratch_lake,
    read,
    read_tables,
)
from cupel.run import Run
from cupel.sources.manifest import MergeMode


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account history after an SCD2 merge that closes changed versions and inserts new ones."""
    return _load_pending_batch(
        spark, data_dir, "accounts", Strategy.SCD2, ACCOUNT_KEY
    ).table.read()


def scd2_merge_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account history after a null-safe SCD2 merge that also detects reappearing keys and reverts."""
    return _load_pending_batch(
        spark, data_dir, "accounts", Strategy.SCD2, ACCOUNT_KEY, MergeMode.STRICT
    ).table.read()


def scd2_untracked_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account history after an SCD2 merge that overwrites name and address without adding a version."""
    lake = create_scratch_lake(spark, data_dir, "bronze.accounts", "silver.accounts")
    history = lake.table("silver.accounts")
    batch = lake.read("bronze.accounts")
    untracked = ("account_name", "address")
    return load(
        history, batch, Strategy.SCD2, ACCOUNT_KEY, PENDING_RUN, untracked=untracked
    ).table.read()


def scd2_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the `scd2_merge` action for each distinct batch row, including changes the merge would drop."""
    batch, history = read_tables(spark, data_dir, "bronze_accounts", "silver_accounts")
    return reconciliation.preview_merge(batch, history, ACCOUNT_KEY, IS_CURRENT)


def upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscriptions after an upsert that overwrites changed rows and inserts new keys."""
    return _load_pending_batch(
        spark, data_dir, "subscriptions", Strategy.UPSERT, SUBSCRIPTION_KEY
    ).table.read()


def upsert_merge_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscriptions after a null-safe upsert that never inserts a duplicate or null key."""
    return _load_pending_batch(
        spark,
        data_dir,
        "subscriptions",
        Strategy.UPSERT,
        SUBSCRIPTION_KEY,
        MergeMode.STRICT,
    ).table.read()


def small_batch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscriptions, clustered by key range, after small daily upserts that rewrite only affected files."""
    silver = create_scratch_lake(spark, data_dir, "silver.subscriptions").table(
        "silver.subscriptions"
    )
    silver = maintenance.cluster_by_keys(silver, SUBSCRIPTION_KEY)
    followups = read(spark, data_dir, "subscription_followups")
    for day in list_extract_dates(followups, "batch_date"):
        batch = followups.filter(F.col("batch_date") == day)
        silver = load(
            silver, batch, Strategy.UPSERT, SUBSCRIPTION_KEY, Run.at(day)
        ).table
    return silver.read()


def upsert_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the `upsert_merge` action for each distinct batch row, including null-only changes it would drop."""
    batch, silver = read_tables(
        spark, data_dir, "bronze_subscriptions", "silver_subscriptions"
    )
    return reconciliation.preview_merge(batch, silver, SUBSCRIPTION_KEY)


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that `upsert_merge` adds and removes, as a change feed for downstream jobs."""
    silver = _load_pending_batch(
        spark, data_dir, "subscriptions", Strategy.UPSERT, SUBSCRIPTION_KEY
    ).table
    return compute_change_feed(silver.lake.table(silver.name, version=1), silver)


def insert_only_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments appended by an insert-only load: all batch rows whose key is not in silver."""
    silver = _load_pending_batch(
        spark, data_dir, "payments", Strategy.INSERT_ONLY, PAYMENT_KEY
    ).table
    return silver.read_since(silver.lake.table(silver.name, version=1))


def insert_only_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each new key once and return every distinct batch payment with its `outcome`."""
    result = _load_pending_batch(
        spark, data_dir, "payments", Strategy.INSERT_ONLY, PAYMENT_KEY, MergeMode.STRICT
    )
    return result.change_set.read().select(
        *business_schema(result.table.schema, Strategy.INSERT_ONLY).names,
        F.expr("coalesce(_reason, 'appended') AS outcome"),
        *[
            F.expr(f"IF(_reason IS NULL, {name}, NULL) AS {name}")
            for name in METADATA_COLUMNS[Strategy.INSERT_ONLY]
        ],
    )


def insert_only_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove and return the duplicate and conflicting payments that earlier loads wrote to silver."""
    silver = create_scratch_lake(spark, data_dir, "silver.payments").table(
        "silver.payments"
    )
    return maintenance.deduplicate_table(silver, PAYMENT_KEY)


def new_rows_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct batch payments that have no exact match in silver."""
    return matching.new_rows(
        *read_tables(spark, data_dir, "bronze_payments", "silver_payments")
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver job, then count how much of each bronze batch is reflected in silver and how much is missing."""
    lake = create_scratch_lake(spark, data_dir, *BRONZE_TABLES, *SILVER_TABLES)
    specs = manifest(spark, data_dir, *STORED_DATASETS)
    run_silver(lake, specs, PENDING_RUN)
    reports = []
    for spec in specs:
        silver = lake.read(spec.silver_name)
        current_rows = (
            silver.filter(IS_CURRENT) if spec.strategy is Strategy.SCD2 else silver
        )
        outcomes = reconciliation.reconcile_batch(
            lake.read(spec.bronze_name), current_rows, spec.keys
        )
        reports.append(labelled(outcomes, bronze_table=spec.name))
    return union_all(reports)


def _load_pending_batch(
    spark: SparkSession,
    data_dir: str,
    name: str,
    strategy: Strategy,
    keys: Sequence[str],
    mode: MergeMode = MergeMode.LENIENT,
) -> LoadResult:
    lake = create_scratch_lake(spark, data_dir, f"bronze.{name}", f"silver.{name}")
    return load(
        lake.table(f"silver.{name}"),
        lake.read(f"bronze.{name}"),
        strategy,
        keys,
        PENDING_RUN,
        mode,
    )
