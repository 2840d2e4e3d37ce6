"""The silver job: merge each bronze table into its silver table, using the strategy and keys from the manifest."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cupel.functions.columns import exclude_names
from cupel.parallel import parallel_map
from cupel.plans.loads import load, widen_table_schema
from cupel.run import Run
from cupel.sources.manifest import LoadSpec, MergeMode
from cupel.storage.lake import Batch, Lake, Table

log = logging.getLogger(__name__)


class SilverOutcome(NamedTuple):
    """The load metrics for one silver table. `n_changed` counts existing rows that were closed or updated."""

    bronze_table: str
    load_strategy: str
    n_batch: int
    n_before: int
    n_inserted: int
    n_changed: int
    n_rejected: int
    n_after: int


def run_silver(lake: Lake, specs: Sequence[LoadSpec], run: Run) -> list[SilverOutcome]:
    """Create or merge into the silver table for every spec that has a bronze table.

    Each silver table records the last merged bronze version in the same commit as the merge. This makes the job
    idempotent: a batch is applied exactly once, regardless of how often the job runs or which run time it uses.
    """

    def load_silver_table(spec: LoadSpec) -> SilverOutcome | None:
        bronze = lake.table(spec.bronze_name)
        silver = lake.table(spec.silver_name)
        if not bronze.schema:
            log.info("%s has nothing to load yet", spec.bronze_name)
            return None
        silver = _widen_silver_schema(silver.counted(), bronze, spec)
        batch = Batch(bronze.name, bronze.content_id)
        source_df = _select_silver_columns(bronze.read(), spec)
        result = load(
            silver,
            source_df,
            spec.strategy,
            spec.keys,
            run,
            spec.mode,
            batch,
            spec.untracked,
        )
        counts = (
            silver.n_rows,
            result.n_inserted,
            result.n_changed,
            result.n_rejected,
            result.table.count(),
        )
        return SilverOutcome(spec.name, spec.strategy.value, bronze.count(), *counts)

    return [
        outcome
        for outcome in parallel_map(lake.spark, load_silver_table, specs)
        if outcome
    ]


def _widen_silver_schema(silver: Table, bronze: Table, spec: LoadSpec) -> Table:
    """Persist the wider types that the batch requires. Only catalog readers need the data files rewritten."""
    if (widened := widen_table_schema(silver, bronze.schema, spec)) is silver:
        return silver
    log.warning("%s is widened to %s", silver.name, widened.schema.simpleString())
    if silver.can_keep_files and not silver.lake.catalog:
        return widened.publish(widened.schema, widened.parts, widened.n_rows)
    return widened.replace(widened.read())


def _select_silver_columns(bronze_df: DataFrame, spec: LoadSpec) -> DataFrame:
    """Drop the undeclared columns that bronze retains, unless the spec declares none or allows schema evolution."""
    if not spec.columns or spec.mode is MergeMode.EVOLVE:
        return bronze_df
    return bronze_df.drop(*exclude_names(bronze_df.columns, spec.columns.names))
