"""Erase records by key, such as former customers' accounts, from every copy the loader maintains.

Tables and backups are rewritten without those keys. The loader only deletes files that it wrote during the same run.
Anything else that may still contain an erased row is listed for manual deletion.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from cupel.functions.columns import quoted
from cupel.operators.gates import compute_key_counts
from cupel.operators.skew import salted_join
from cupel.plans.rewrites import (
    CLOSED,
    cluster_rows,
    find_paths_with_keys,
    publish_history,
    stage_history,
)
from cupel.storage.backups import Backups
from cupel.storage.lake import Table


class ErasureResult(NamedTuple):
    """Counts of the rows and distinct keys deleted from one table or backup."""

    n_rows: int
    n_keys: int


def erase_from_table(
    table: Table, deletes: DataFrame, keys: Sequence[str]
) -> ErasureResult:
    """Delete rows whose key is in `deletes`, including closed versions. Only affected files are rewritten.

    Earlier table versions still contain the rows until `maintenance.delete_own_unused_files` runs. The table's
    quarantine is a separate table and must be erased separately.
    """
    result = _count_rows_to_erase(table.read(), deletes, keys)
    if result.n_rows:
        affected_paths = find_paths_with_keys(table, table.parts, deletes, keys)
        retained = cluster_rows(
            salted_join(table.read(affected_paths), deletes, keys, "left_anti"),
            keys,
            table.read(affected_paths),
        )
        if CLOSED in table.parts.values():
            publish_history(
                table, stage_history(table, retained), affected_paths, -result.n_rows
            )
        else:
            table.swap(
                affected_paths,
                {table.stage(retained).folder: ""},
                table.schema,
                -result.n_rows,
            )
    return result


def erase_from_backup(
    backups: Backups, folder: str, deletes: DataFrame, keys: Sequence[str]
) -> ErasureResult:
    """Delete rows whose key is in `deletes` from a backup. The backup remains restorable from the same folder."""
    backup_df = backups.read(folder)
    result = _count_rows_to_erase(backup_df, deletes, keys)
    if result.n_rows:
        backups.revise(folder, salted_join(backup_df, deletes, keys, "left_anti"))
    return result


def _count_rows_to_erase(
    df: DataFrame, deletes: DataFrame, keys: Sequence[str]
) -> ErasureResult:
    matched = salted_join(df.select(quoted(keys)), deletes, keys, "left_semi")
    return ErasureResult(
        *compute_key_counts(matched, keys).select("n_rows", "n_keys").first()
    )
