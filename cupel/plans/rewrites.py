"""File pruning and clustering to minimize how much of a table a change rewrites.

Large tables are clustered by key, and only files that contain a changed key are rewritten. SCD2 tables also store
closed versions in separate folders, which merges never rewrite.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import column, quoted, row_hash
from cupel.functions.frames import estimate_size_bytes
from cupel.functions.metadata import IS_CURRENT
from cupel.operators.key_filter import prefilter_by_keys
from cupel.operators.matching import AMENDED, CHANGED, INSERTED, KEPT
from cupel.operators.skew import Transform, lookup_join
from cupel.storage.files import uri_to_path
from cupel.storage.lake import Batch, StagedWrite, Table

# Label for the parts of an SCD2 table that contain no current versions.
CLOSED = "closed"

# Label for parts that were explicitly clustered by key. File pruning applies to them regardless of size.
BY_KEY = "by_key"

# Below this size, a full rewrite is cheaper than scanning for affected files, and it keeps small tables compact.
MIN_BYTES_TO_SEARCH = 256 * 2**20


def get_mutable_parts(table: Table) -> list[str]:
    """Return the parts that a merge may change, i.e. all except those holding closed SCD2 versions."""
    return [part for part, label in table.parts.items() if label != CLOSED]


def get_mutable_part_label(table: Table) -> str:
    """Return the label for the mutable parts that a merge writes."""
    return BY_KEY if BY_KEY in table.parts.values() else ""


def find_paths_with_rows(
    table: Table, parts: Iterable[str], row_filter: Transform
) -> list[str]:
    """Return the files in `parts` that contain a row matching `row_filter`, or all `parts` if they are small.

    Only the columns that the filter needs are read, and one path per file is collected to the driver.
    """
    parts = list(parts)
    if not parts or not table.can_keep_files:
        return parts
    if estimate_size_bytes(
        target_df := table.read(parts)
    ) < MIN_BYTES_TO_SEARCH and not get_mutable_part_label(table):
        return parts
    files_df = (
        row_filter(target_df.selectExpr("*", "_metadata.file_path AS _file"))
        .select("_file")
        .distinct()
    )
    return [uri_to_path(uri) for (uri,) in files_df.collect()]


def find_paths_with_keys(
    table: Table, parts: Iterable[str], lookup_df: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Return the paths in `parts` that may contain a key from `lookup_df`. See `find_paths_with_rows`."""

    def filter_matching_keys(target_df: DataFrame) -> DataFrame:
        lookup_keys_df = lookup_df.select(quoted(keys))
        candidates_df = (
            prefilter_by_keys(target_df, lookup_keys_df, keys)
            .select(*quoted(keys), "_file")
            .distinct()
        )
        return lookup_join(candidates_df, lookup_keys_df.distinct(), keys, "left_semi")

    return find_paths_with_rows(table, parts, filter_matching_keys)


def cluster_rows(
    df: DataFrame, keys: Sequence[str], *source_dfs: DataFrame, n_files: int = 0
) -> DataFrame:
    """Range-partition and sort `df` by key, so that later changes to adjacent keys touch few files.

    If `source_dfs` are large, adaptive query execution sizes the files. Otherwise `df` gets `n_files` partitions, or is
    returned unchanged if that is 0. The row hash is the last partitioning column, so a hot key can span multiple files.
    """
    range_columns = [*map(column, keys), row_hash(df.columns)]
    if sum(map(estimate_size_bytes, source_dfs)) >= MIN_BYTES_TO_SEARCH:
        return df.repartitionByRange(*range_columns).sortWithinPartitions(
            *range_columns[:-1]
        )
    return (
        df.repartitionByRange(n_files, *range_columns).sortWithinPartitions(
            *range_columns[:-1]
        )
        if n_files
        else df
    )


def stage_history(table: Table, history_df: DataFrame) -> StagedWrite:
    """Stage SCD2 rows, partitioned into `current`, `just_closed` and previously `closed` versions."""
    if "_effect" not in history_df.columns:
        history_df = history_df.withColumn("_effect", F.lit(KEPT))
    partition_expr = f"CASE WHEN {IS_CURRENT} THEN 'current' WHEN _effect = '{CHANGED}' THEN 'just_closed' ELSE '{CLOSED}' END"
    return table.stage(
        history_df.withColumn("_part", F.expr(partition_expr)),
        "_part",
        drop=["_effect"],
        **change_count_metrics(),
    )


def publish_history(
    table: Table,
    staged: StagedWrite,
    rewrite_paths: Iterable[str],
    n_added: int | None = None,
    batch: Batch | None = None,
) -> Table:
    """Replace `rewrite_paths` with the output of `stage_history`, publishing closed and new versions atomically."""
    return table.swap(
        rewrite_paths,
        _label_history_parts(staged, get_mutable_part_label(table)),
        staged.row_schema,
        n_added,
        batch,
    )


def overwrite_history(table: Table, history_df: DataFrame, label: str = "") -> Table:
    """Overwrite an entire SCD2 table."""
    staged = stage_history(table, history_df)
    return table.publish(
        staged.row_schema, _label_history_parts(staged, label), staged.n_rows
    )


def change_count_metrics() -> dict[str, Column]:
    """Return the `n_inserted` and `n_changed` metric expressions for a merge result."""
    effect = F.col("_effect")
    return {
        "n_inserted": F.count_if(effect == INSERTED),
        "n_changed": F.count_if(effect.isin(CHANGED, AMENDED)),
    }


def _label_history_parts(staged: StagedWrite, mutable_label: str) -> dict[str, str]:
    return {
        folder: mutable_label if partition == "current" else CLOSED
        for partition, folder in staged.splits.items()
    }
