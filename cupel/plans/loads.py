"""Load a single batch into a silver table.

A merge stages its change set before applying it, so the change set is computed only once. The staged data provides
the rejected rows for the quarantine, determines which files to rewrite, and has size statistics that let Spark
decide whether the rewrite can avoid a shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cupel.functions.casts import conform_to_schema, wider_types
from cupel.functions.columns import (
    get_header_name,
    rename_columns,
    require_columns,
    resolve_column_names,
    exclude_names,
)
from cupel.functions.metadata import (
    METADATA_COLUMNS,
    Strategy,
    business_schema,
    has_typed_end_dates,
    with_insert_metadata,
    with_typed_end_dates,
)
from cupel.operators import insert_only, scd2, upsert
from cupel.operators.matching import INSERT, REJECT, UPDATE
from cupel.plans.quarantine import append_to_quarantine
from cupel.plans.rewrites import (
    cluster_rows,
    change_count_metrics,
    get_mutable_part_label,
    get_mutable_parts,
    find_paths_with_keys,
    publish_history,
    stage_history,
)
from cupel.run import Run
from cupel.sources.manifest import LoadSpec, MergeMode
from cupel.storage.lake import Batch, StagedWrite, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The table after a load, with counts of inserted rows, closed or updated rows, and distinct rejected rows."""

    table: Table
    n_inserted: int = 0
    n_changed: int = 0
    n_rejected: int = 0
    change_set: StagedWrite | None = None


def load(
    table: Table,
    source_df: DataFrame,
    strategy: Strategy,
    keys: Sequence[str],
    run: Run,
    mode: MergeMode = MergeMode.LENIENT,
    batch: Batch | None = None,
    untracked: Sequence[str] = (),
) -> LoadResult:
    """Merge `source_df` into the table, creating the table if needed. An already applied `batch` is skipped.

    In a lenient SCD2 table, a change that only affects `untracked` columns overwrites them without adding a version.
    """
    if table.has_applied(batch):
        return LoadResult(table)
    require_columns(source_df.columns, keys, "key")
    require_columns(source_df.columns, untracked, "untracked")
    if untracked and (strategy, mode) != (Strategy.SCD2, MergeMode.LENIENT):
        raise ValueError("only a lenient type 2 table can have untracked columns")
    strict = mode is not MergeMode.LENIENT
    if strict and not table.exists:
        # Strict mode must reject invalid keys on the initial load too, so merge into an empty table.
        table = table.publish(
            with_insert_metadata(source_df, strategy, run, real_end_dates=True).schema,
            {},
            n_rows=0,
        )
    if table.exists:
        require_columns(
            table.schema.names, METADATA_COLUMNS[strategy], f"{strategy.value} metadata"
        )
        source_df = align_to_table_schema(source_df, table, strategy, mode)
        result = _Merge(table, source_df, keys, run, strict, batch, untracked).by(
            strategy
        )
        if batch and not result.table.has_applied(batch):
            # Record the batch as applied even if it added no rows.
            result = replace(
                result,
                table=table.publish(table.schema, table.parts, table.n_rows, batch),
            )
    else:
        # Insert-only tables are never rewritten, so they do not benefit from clustering.
        initial_df = (
            source_df
            if strategy is Strategy.INSERT_ONLY
            else cluster_rows(source_df, keys, source_df)
        )
        new_table = table.replace(
            with_insert_metadata(initial_df, strategy, run), batch
        )
        result = LoadResult(new_table, n_inserted=new_table.count())
    log.info(
        "%s: %d rows inserted and %d changed",
        table.name,
        result.n_inserted,
        result.n_changed,
    )
    return result


def align_to_table_schema(
    df: DataFrame, table: Table, strategy: Strategy, mode: MergeMode = MergeMode.LENIENT
) -> DataFrame:
    """Conform `df` to the table's business columns and types. With schema evolution, `df` keeps its own columns."""
    target_schema = business_schema(table.schema, strategy)
    if mode is MergeMode.EVOLVE:
        header_to_column = {
            get_header_name(field): field.name for field in target_schema
        }
        new_headers = [
            header
            for field in df.schema
            if (header := get_header_name(field)) not in header_to_column
        ]
        header_to_column |= zip(
            new_headers, resolve_column_names(new_headers, reserved=table.schema.names)
        )
        df = rename_columns(
            df, [header_to_column[get_header_name(field)] for field in df.schema]
        )
        target_schema = StructType(
            [
                target_schema[c.name] if c.name in target_schema.names else c
                for c in df.schema
            ]
        )
    return conform_to_schema(df, target_schema)


def widen_table_schema(
    table: Table, source_schema: StructType, spec: LoadSpec
) -> Table:
    """Return the table with numeric types widened to match `source_schema`, if the spec declares no columns.

    Nothing is written: existing Parquet files are read with the wider types, and the next version records the schema.
    """
    source_types = {
        field.name: field.dataType for field in source_schema if not spec.columns
    }
    fields = [
        (
            StructField(c.name, source_types[c.name], metadata=c.metadata)
            if source_types.get(c.name) in wider_types(c.dataType)
            else c
        )
        for c in table.schema
    ]
    return (
        table
        if fields == table.schema.fields
        else replace(table, schema=StructType(fields))
    )


def stage_changes(
    table: Table, changes_df: DataFrame, run: Run, batch: Batch | None = None
) -> StagedWrite:
    """Stage a change set, partitioned and counted by action, and append its rejected rows to the quarantine table."""
    action_counts = {
        action: F.expr(f"count_if(_action = '{action}')")
        for action in (INSERT, UPDATE, REJECT)
    }
    staged = table.stage(
        changes_df.withColumn("_run_time", F.lit(run.time)), "_action", **action_counts
    )
    append_to_quarantine(table, staged, REJECT, staged.metrics[REJECT], batch)
    return staged


def filter_by_action(action: str, changes: StagedWrite) -> DataFrame:
    """Return the source rows with the given action from a staged change set."""
    return changes.read_split(action).drop("_reason", "_run_time")


@dataclass(frozen=True)
class _Merge:
    """Merge strategies for a batch that is already aligned to the schema of an existing table."""

    table: Table
    rows: DataFrame
    keys: Sequence[str]
    run: Run
    strict: bool
    batch: Batch | None
    untracked: Sequence[str]

    def by(self, strategy: Strategy) -> LoadResult:
        match strategy:
            case Strategy.SCD2:
                return self._into_history()
            case Strategy.UPSERT:
                return self._upsert()
            case Strategy.INSERT_ONLY:
                return self._append_once() if self.strict else self._append()

    def _into_history(self) -> LoadResult:
        table = self.table
        keys = self.keys
        strict = self.strict
        target_df = table.read(get_mutable_parts(table) if strict else None)
        changes = self._stage(scd2.classify(self.rows, target_df, keys, strict=strict))
        updates_df = filter_by_action(UPDATE, changes)
        inserts_df = filter_by_action(INSERT, changes)
        if strict and not has_typed_end_dates(target_df):
            rewrite_paths = list(table.parts)
            history_df = with_typed_end_dates(table.read())
        else:
            n_closing_rows = changes.metrics[UPDATE] + (
                changes.metrics[INSERT] if strict else 0
            )
            rewrite_paths = self._to_rewrite(
                get_mutable_parts(table),
                scd2.get_closing_rows(updates_df, inserts_df, strict=strict),
                n_closing_rows,
            )
            history_df = table.read(rewrite_paths)
        merged_df = scd2.apply_changes(
            history_df,
            updates_df,
            inserts_df,
            keys,
            self.run,
            strict=strict,
            untracked=self.untracked,
        )
        if not table.can_keep_files:
            return self._rewrite(
                merged_df, merged_df.drop("_effect").schema, rewrite_paths, changes
            )
        staged = stage_history(
            table, self._in_key_order(merged_df, rewrite_paths, inserts_df)
        )
        merged_table = publish_history(
            table, staged, rewrite_paths, staged.metrics["n_inserted"], self.batch
        )
        return _build_load_result(merged_table, staged, changes)

    def _upsert(self) -> LoadResult:
        table = self.table
        keys = self.keys
        strict = self.strict
        changes = self._stage(
            upsert.classify(
                self.rows,
                upsert.add_missing_columns(table.read(), self.rows),
                keys,
                strict=strict,
            )
        )
        updates_df = filter_by_action(UPDATE, changes)
        inserts_df = filter_by_action(INSERT, changes)
        has_new_columns = bool(exclude_names(self.rows.columns, table.schema.names))
        n_updates = changes.metrics[UPDATE]
        rewrite_paths = (
            list(table.parts)
            if has_new_columns
            else self._to_rewrite(table.parts, updates_df, n_updates)
        )
        target_df = upsert.add_missing_columns(table.read(rewrite_paths), self.rows)
        merged_df = upsert.apply(
            target_df, updates_df, inserts_df, keys, self.run, strict=strict
        )
        return self._rewrite(
            self._in_key_order(merged_df, rewrite_paths, inserts_df),
            target_df.schema,
            rewrite_paths,
            changes,
        )

    def _to_rewrite(
        self, parts: Iterable[str], changes_df: DataFrame, n_changes: int
    ) -> list[str]:
        """Return the paths in `parts` that `changes_df` may affect. No files are scanned if there are no changes."""
        if not n_changes and self.table.can_keep_files:
            return []
        return find_paths_with_keys(self.table, parts, changes_df, self.keys)

    def _rewrite(
        self,
        df: DataFrame,
        schema: StructType,
        rewrite_paths: Sequence[str],
        changes: StagedWrite,
    ) -> LoadResult:
        """Publish `df` as a single part that replaces `rewrite_paths`."""
        table = self.table
        staged = table.stage(df, drop=["_effect"], **change_count_metrics())
        new_parts = (
            {staged.folder: get_mutable_part_label(table)} if staged.n_rows else {}
        )
        merged_table = table.swap(
            rewrite_paths, new_parts, schema, staged.metrics["n_inserted"], self.batch
        )
        return _build_load_result(merged_table, staged, changes)

    def _append(self) -> LoadResult:
        inserts_df = insert_only.filter_new_rows(
            self.rows, self.table.read(), self.keys
        )
        return LoadResult(
            *self.table.append(
                with_insert_metadata(inserts_df, Strategy.INSERT_ONLY, self.run),
                self.batch,
            )
        )

    def _append_once(self) -> LoadResult:
        """Stage the change set and add its insert partition to the table without rewriting it."""
        table = self.table
        classified_df = insert_only.classify_changes(self.rows, table.read(), self.keys)
        changes = self._stage(
            with_insert_metadata(classified_df, Strategy.INSERT_ONLY, self.run)
        )
        if n_inserted := changes.metrics[INSERT]:
            table = table.extend(
                table.schema, changes.splits[INSERT], n_inserted, self.batch
            )
        return LoadResult(table, n_inserted, 0, changes.metrics[REJECT], changes)

    def _in_key_order(
        self, merged_df: DataFrame, rewrite_paths: Sequence[str], inserts_df: DataFrame
    ) -> DataFrame:
        """Cluster rows by key if the table supports partial rewrites. Otherwise later loads would not benefit."""
        if not self.table.can_keep_files:
            return merged_df
        n_files = (
            max(1, len(rewrite_paths)) if get_mutable_part_label(self.table) else 0
        )
        return cluster_rows(
            merged_df,
            self.keys,
            self.table.read(rewrite_paths),
            inserts_df,
            n_files=n_files,
        )

    def _stage(self, changes_df: DataFrame) -> StagedWrite:
        return stage_changes(self.table, changes_df, self.run, self.batch)


def _build_load_result(
    table: Table, staged: StagedWrite, changes: StagedWrite
) -> LoadResult:
    metrics = staged.metrics
    return LoadResult(
        table,
        metrics["n_inserted"],
        metrics["n_changed"],
        changes.metrics[REJECT],
        changes,
    )
