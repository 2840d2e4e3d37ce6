"""Load reconciliation: preview a merge, reconcile a batch against its target, and diff two table snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import any_null, quoted, exclude_names
from cupel.functions.frames import union_all
from cupel.operators.matching import compare_batch


def preview_merge(
    batch: DataFrame, table: DataFrame, keys: Sequence[str], is_current: str = "true"
) -> DataFrame:
    """Return each distinct batch row with the `outcome` it would have in a default merge.

    The merge inserts or applies null_key, new_key and changed rows, and rejects conflict rows. It silently drops
    unchanged, old_state (matches a row that is not `is_current`), closed_key (the key has no current row) and
    null_only rows (the only changes are to or from null).
    """
    value_columns = quoted(exclude_names(batch.columns, keys))
    # A value differs from at least one current row if and only if it differs from their minimum or maximum.
    key_aggs = {"_n_current": "count(IF(_rank = 1, 1, NULL))"}
    for i, name in enumerate(value_columns):
        key_aggs |= {
            f"_{agg}{i}": f"{agg}(IF(_rank = 1, {name}, NULL))"
            for agg in ("min", "max", "count")
        }
    value_changes = [
        f"{name} <> _min{i} OR {name} <> _max{i}"
        for i, name in enumerate(value_columns)
    ]
    null_changes = [
        f"IF({name} IS NULL, _count{i} > 0, _count{i} < _n_current)"
        for i, name in enumerate(value_columns)
    ]
    non_null_key_outcome = f"""CASE
        WHEN _stored = 0 THEN 'new_key'
        WHEN _held THEN IF(_rank = 1, 'unchanged', 'old_state')
        WHEN _pending > 1 THEN 'conflict'
        WHEN _n_current = 0 THEN 'closed_key'
        WHEN {" OR ".join(value_changes) or "false"} THEN 'changed'
        WHEN {" OR ".join(null_changes) or "false"} THEN 'null_only'
        ELSE 'unchanged' END"""
    outcome = F.when(any_null(keys), "null_key").otherwise(F.expr(non_null_key_outcome))
    compared = compare_batch(batch, table, keys, rank=f"int({is_current})", **key_aggs)
    return compared.select(*quoted(batch.columns), outcome.alias("outcome"))


def reconcile_batch(
    batch: DataFrame, current_rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare the batch with the table's `current_rows` and count batch rows and keys per outcome.

    The outcomes are null_key, reflected (an identical current row exists), differs (only the key matches) and absent.
    """
    outcome = F.when(any_null(keys), "null_key").otherwise(
        F.expr(
            "CASE WHEN _rank IS NOT NULL THEN 'reflected' WHEN _stored > 0 THEN 'differs' ELSE 'absent' END"
        )
    )
    grouped = compare_batch(batch, current_rows, keys).groupBy(
        *quoted(keys), outcome.alias("_outcome")
    )
    key_counts = grouped.agg(F.expr("sum(_copies) AS _n")).selectExpr(
        "_outcome AS outcome", "_n"
    )
    return key_counts.groupBy("outcome").agg(
        F.expr("sum(_n) AS n_rows"), F.expr("count(1) AS n_keys")
    )


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between `before` and `after`, using null-safe equality.

    `change` is 'added' or 'removed', and `n_copies` is the absolute difference in count.
    """
    combined = union_all(
        [after.selectExpr("*", "1 AS _sign"), before.selectExpr("*", "-1 AS _sign")]
    )
    columns = quoted(combined.drop("_sign").columns)
    net_counts = (
        combined.groupBy(columns).agg(F.expr("sum(_sign) AS _net")).filter("_net <> 0")
    )
    return net_counts.selectExpr(
        *columns, "IF(_net > 0, 'added', 'removed') AS change", "abs(_net) AS n_copies"
    )
