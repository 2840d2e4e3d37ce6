"""Sinks that apply a micro-batch to stored tables.

These tables accept arbitrarily late rows, so no watermark could expire their state. State is therefore stored in the
tables themselves, where it is columnar and pruned on read, rather than in an unbounded state store.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.errors import MissingTableError
from cupel.functions.columns import (
    any_null,
    column,
    pack_struct,
    quote,
    quoted,
    unpack_struct,
)
from cupel.functions.dates import utc_day
from cupel.functions.metadata import Strategy, with_insert_metadata
from cupel.operators import extracts, insert_only
from cupel.operators.extracts import ExtractLayout
from cupel.operators.key_filter import prefilter_by_keys
from cupel.operators.skew import Transform, salted_join
from cupel.plans.loads import align_to_table_schema
from cupel.plans.maintenance import compact
from cupel.plans.quarantine import get_quarantine_table
from cupel.plans.rewrites import (
    cluster_rows,
    find_paths_with_keys,
    publish_history,
    stage_history,
)
from cupel.run import Run
from cupel.sources import csv_text
from cupel.storage.lake import Batch, Lake, Table
from cupel.storage.scratch import scratch_space

logger = logging.getLogger(__name__)

VERSIONS_PER_COMPACTION = 32


@dataclass(frozen=True)
class BronzeSink:
    """Parses incoming CSV files (`file_id`, `delivery_date`, `csv_text`) and appends the typed records to a table."""

    lake: Lake
    table: str
    columns: StructType

    def __call__(self, files_df: DataFrame, batch: Batch) -> None:
        table = self.lake.table(self.table)
        if not table.has_applied(batch):
            csv_df = files_df.select("file_id", "delivery_date", "csv_text")
            table, _ = table.append(
                csv_text.parse_typed_records(csv_df, self.columns), batch
            )
            _compact_if_due(table)


@dataclass(frozen=True)
class InsertOnlySink:
    """Appends one row per key not yet in the table. `clock` supplies the run for each micro-batch's audit columns."""

    lake: Lake
    table: str
    keys: Sequence[str]
    clock: Callable[[], Run] = Run.now

    def __call__(self, df: DataFrame, batch: Batch) -> None:
        table = self.lake.table(self.table)
        if table.has_applied(batch):
            return
        with _stage_keyed_rows(table, df, self.keys, batch) as new_df:
            if table.exists:
                new_df = insert_only.filter_new_rows(
                    align_to_table_schema(new_df, table, Strategy.INSERT_ONLY),
                    table.read(),
                    self.keys,
                )
            inserts_df = with_insert_metadata(
                insert_only.deduplicate_by_key(new_df, self.keys),
                Strategy.INSERT_ONLY,
                self.clock(),
            )
            _compact_if_due(table.append(inserts_df, batch)[0])


@dataclass(frozen=True)
class UpsertSink:
    """Upserts the latest row for each key and tracks the key's `first_seen` and `last_seen` dates.

    The precedence columns are stored too, so that a late row can never overwrite a newer one. A micro-batch rewrites
    only the files that contain its keys.
    """

    lake: Lake
    table: str
    layout: ExtractLayout

    def __call__(self, df: DataFrame, batch: Batch) -> None:
        table = self.lake.table(self.table)
        layout = self.layout
        if table.has_applied(batch):
            return
        keys = quoted(layout.keys)
        payload_cols = [*layout.values, *layout.precedence]
        day = quote(layout.day)

        def get_latest_records(candidates_df: DataFrame) -> DataFrame:
            aggregated_df = candidates_df.groupBy(keys).agg(
                F.max(
                    pack_struct(["last_seen", *layout.precedence, *layout.values])
                ).alias("_newest"),
                F.min("first_seen").alias("first_seen"),
            )
            return aggregated_df.select(
                *keys,
                *unpack_struct("_newest", payload_cols),
                "first_seen",
                "_newest.last_seen",
            )

        with _stage_keyed_rows(table, df, layout.keys, batch) as incoming_df:
            updates_df = incoming_df.selectExpr(
                *keys,
                *quoted(payload_cols),
                f"{day} AS first_seen",
                f"{day} AS last_seen",
            )
            _merge_by_key(table, updates_df, layout.keys, get_latest_records, batch)


@dataclass(frozen=True)
class HistorySink:
    """Maintains SCD Type 2 history, rebuilding a key's versions when late rows or corrections arrive.

    A late row can split a version in two. The history alone does not record the values on the following days, so the
    highest-precedence row per key and day is stored in `<table>_rows`. Versions for a micro-batch's keys are derived
    from that table. In both tables, only the files that contain those keys are read in full and rewritten.
    """

    lake: Lake
    table: str
    layout: ExtractLayout

    def __call__(self, df: DataFrame, batch: Batch) -> None:
        history = self.lake.table(self.table)
        row_log = self.lake.table(f"{self.table}_rows")
        keys = self.layout.keys
        if history.has_applied(batch):
            return
        if history.parts and not row_log.exists:
            raise MissingTableError(
                f"{history.name} cannot be continued without the rows behind it in {row_log.name}"
            )
        with _stage_keyed_rows(history, df, keys, batch) as incoming_df:
            if not row_log.has_applied(batch):
                updates_df = incoming_df.select(
                    quoted(
                        [
                            *keys,
                            self.layout.day,
                            *self.layout.precedence,
                            *self.layout.values,
                        ]
                    )
                )
                row_log = _merge_by_key(
                    row_log, updates_df, keys, self._daily_winners, batch
                )
            batch_keys_df = incoming_df.select(quoted(keys)).distinct()
            matched_df = salted_join(
                row_log.read(
                    find_paths_with_keys(row_log, row_log.parts, incoming_df, keys)
                ),
                batch_keys_df,
                keys,
                "left_semi",
            )
            versions_df, source_dfs = extracts.build_change_history(
                matched_df, self.layout
            ), [incoming_df]
            if replaced_paths := find_paths_with_keys(
                history, history.parts, incoming_df, keys
            ):
                source_dfs.append(history.read(replaced_paths))
                versions_df = salted_join(
                    history.read(replaced_paths), batch_keys_df, keys, "left_anti"
                ).union(versions_df)
            staged = stage_history(
                history, cluster_rows(versions_df, keys, *source_dfs)
            )
        _compact_if_due(publish_history(history, staged, replaced_paths, batch=batch))

    def _daily_winners(self, df: DataFrame) -> DataFrame:
        group_cols = [*self.layout.keys, self.layout.day]
        payload_cols = [*self.layout.precedence, *self.layout.values]
        deduplicated_df = df.groupBy(quoted(group_cols)).agg(
            F.max(pack_struct(payload_cols)).alias("_winner")
        )
        return deduplicated_df.select(
            *quoted(group_cols), *unpack_struct("_winner", payload_cols)
        )


@dataclass(frozen=True)
class KeyMonitorSink:
    """Maintains the key validation report: counts of rows, null keys, duplicates and late rows for each `day`.

    A row is late if `arrived_at` falls on a later day. Previously seen keys are stored in the table `<table>_keys`.
    """

    lake: Lake
    table: str
    keys: Sequence[str]
    day: str
    arrived_at: str

    def __call__(self, df: DataFrame, batch: Batch) -> None:
        report = self.lake.table(self.table)
        seen_keys = self.lake.table(f"{self.table}_keys")
        if seen_keys.has_applied(batch):
            return
        group_cols = [self.day, *self.keys]
        is_late = (utc_day(column(self.arrived_at)) > column(self.day)).cast("int")
        keys_df = df.select(
            *quoted(group_cols), F.lit(1).alias("_n"), is_late.alias("_late")
        )
        if seen_keys.exists:
            keys_df = keys_df.union(
                prefilter_by_keys(seen_keys.read(), df, group_cols).selectExpr(
                    "*", "0", "0"
                )
            )
        key_counts_df = keys_df.groupBy(quoted(group_cols)).agg(
            F.expr("sum(_n) AS _n"),
            F.expr("sum(_late) AS _late"),
            F.expr("IF(min(_n) = 1, 'new', 'seen') AS _part"),
        )
        staged = seen_keys.stage(
            key_counts_df.filter("_n > 0"),
            "_part",
            n_new=F.expr("count_if(_part = 'new')"),
        )
        # Commit the report first: once the keys are stored, a retry of the batch could not tell which were new.
        if not report.has_applied(batch):
            report.replace(self._updated(report, staged.read()), batch)
        if n_new := staged.metrics["n_new"]:
            _compact_if_due(
                seen_keys.extend(
                    df.select(quoted(group_cols)).schema,
                    staged.splits["new"],
                    n_new,
                    batch,
                )
            )

    def _updated(self, report: Table, key_counts_df: DataFrame) -> DataFrame:
        counts_df = key_counts_df.select(
            column(self.day),
            F.col("_n").alias("n_rows"),
            F.when(any_null(self.keys), F.col("_n")).otherwise(0).alias("n_null_keys"),
            F.expr("_n - int(_part = 'new') AS n_duplicates"),
            F.expr("coalesce(_late, 0) AS n_late"),
        )
        if report.exists:
            counts_df = counts_df.unionByName(report.read().drop("passed"))
        totals_df = counts_df.groupBy(column(self.day)).agg(
            *[F.sum(name).alias(name) for name in counts_df.columns[1:]]
        )
        return totals_df.withColumn(
            "passed", F.expr("n_null_keys = 0 AND n_duplicates = 0")
        )


@contextmanager
def _stage_keyed_rows(
    table: Table, df: DataFrame, keys: Sequence[str], batch: Batch
) -> Iterator[DataFrame]:
    """Stage a micro-batch, quarantine rows with null keys and yield the remaining rows.

    The batch is materialized once, which also gives the planner its size. The staged copy is deleted on exit.
    """
    with scratch_space(df.sparkSession, "micro-batch") as scratch:
        staged = table.lake.stage(
            f"{scratch.folder}/rows", df, n_keyless=F.count_if(any_null(keys))
        )
        if (n_null_keys := staged.metrics["n_keyless"]) and not (
            quarantine := get_quarantine_table(table)
        ).has_applied(batch):
            logger.warning(
                "%d rows are kept out of %s; see %s",
                n_null_keys,
                table.name,
                quarantine.name,
            )
            quarantine.append(
                staged.read()
                .filter(any_null(keys))
                .withColumn("_reason", F.lit("null_key")),
                batch,
            )
        yield staged.read().filter(~any_null(keys))


def _merge_by_key(
    table: Table,
    incoming_df: DataFrame,
    keys: Sequence[str],
    merge_fn: Transform,
    batch: Batch,
) -> Table:
    """Merge incoming and stored rows by key using `merge_fn`. Other rows in the rewritten files are left unchanged."""
    merged_df = merge_fn(incoming_df)
    source_dfs = [incoming_df]
    if replaced_paths := find_paths_with_keys(table, table.parts, incoming_df, keys):
        existing_df = table.read(replaced_paths).select(quoted(incoming_df.columns))
        batch_keys_df = incoming_df.select(quoted(keys)).distinct()
        merged_df = merge_fn(
            incoming_df.union(
                salted_join(existing_df, batch_keys_df, keys, "left_semi")
            )
        )
        merged_df = merged_df.union(
            salted_join(existing_df, batch_keys_df, keys, "left_anti")
        )
        source_dfs = [incoming_df, existing_df]
    staged = table.stage(cluster_rows(merged_df, keys, *source_dfs))
    return _compact_if_due(
        table.swap(replaced_paths, {staged.folder: ""}, staged.schema, batch=batch)
    )


def _compact_if_due(table: Table) -> Table:
    return compact(table) if table.version % VERSIONS_PER_COMPACTION == 0 else table
