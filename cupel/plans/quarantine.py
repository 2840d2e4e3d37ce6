"""Quarantine tables for rows rejected by a load. Each table has its own, and every quarantined row has a `_reason`."""

from __future__ import annotations

import logging

from cupel.functions.frames import union_all
from cupel.storage.lake import Batch, StagedWrite, Table

log = logging.getLogger(__name__)


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table for `table`, e.g. `quarantine.silver_accounts` for `silver.accounts`."""
    return table.lake.table(f"quarantine.{table.name.replace('.', '_')}")


def append_to_quarantine(
    table: Table,
    staged: StagedWrite,
    partition: str,
    n_rows: int,
    batch: Batch | None = None,
) -> None:
    """Append a staged partition to the quarantine table, once per batch, reusing its files where possible.

    Loads call this before publishing the target table, so a failure between the two steps loses no data.
    """
    if n_rows == 0 or (quarantine := get_quarantine_table(table)).has_applied(batch):
        return
    log.warning(
        "%d rows are kept out of %s; see %s", n_rows, table.name, quarantine.name
    )
    folder = staged.splits[partition]
    if quarantine.accepts(staged.row_schema):
        quarantine.extend(staged.row_schema, folder, n_rows, batch)
    else:
        rejected_df = table.lake.spark.read.schema(staged.row_schema).parquet(folder)
        quarantine.replace(union_all([quarantine.read(), rejected_df]), batch)
