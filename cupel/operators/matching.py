"""Change detection between a batch and its target table: the first phase of every merge.

A merge has two phases. *Classify* assigns an action to each distinct batch row and produces a change set no
larger than the batch: rows with an `_action` and, if rejected, a `_reason`. *Apply* uses that change set to
produce the table's next state, in which `_effect` records what happened to each row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import any_null, pack_struct, quoted
from cupel.operators.key_filter import prefilter_by_keys
from cupel.operators.skew import salted_join, with_key_totals

# Values of `_action`. An update only affects rows that have the same key and different values.
INSERT = "insert"
UPDATE = "update"
REJECT = "reject"
SKIP = "skip"

# Values of `_effect`. An SCD Type 2 version is "changed" when closed and "amended" when untracked columns are overwritten.
KEPT = "kept"
CHANGED = "changed"
AMENDED = "amended"
INSERTED = "inserted"


def compare_batch(
    batch: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    rank: str = "0",
    **extra_aggs: str,
) -> DataFrame:
    """Return distinct batch rows with match statistics from a null-safe comparison on the batch's columns.

    ========= ==============================================================================
    _copies   number of times the row occurs in the batch
    _rank     maximum of the SQL expression `rank` over identical table rows; null if none
    _held     the row has no nulls and is in the table, so it matches under any null handling
    _stored   number of distinct table rows with the same key
    _rivals   number of distinct batch rows with the same key, including this one
    _pending  number of those batch rows that are not `_held`
    ========= ==============================================================================

    `extra_aggs` are additional SQL aggregates over each key's distinct rows across the batch and the table.
    `_rank` and `_stored` are undefined for keys containing a null. Rows are compared by aggregation rather than
    pairwise, so duplicate or conflicting rows for one key cost no more than the same number of unrelated rows.
    """
    columns = quoted(batch.columns)
    existing = prefilter_by_keys(table, batch, keys).selectExpr(*columns, "0", rank)
    combined = batch.selectExpr(
        "*", "1 AS _copies", "CAST(NULL AS int) AS _rank"
    ).union(existing)
    row_aggs = [
        F.expr("sum(_copies) AS _copies"),
        F.expr("max(_rank) AS _rank"),
        (F.expr("max(_rank) IS NOT NULL") & ~any_null(batch.columns)).alias("_held"),
    ]
    key_aggs = {
        "_stored": "count(_rank)",
        "_rivals": "sum(int(_copies > 0))",
        "_pending": "sum(int(_copies > 0 AND NOT _held))",
        **extra_aggs,
    }
    return with_key_totals(
        combined, keys, key_aggs, lambda df: df.groupBy(columns).agg(*row_aggs)
    ).filter("_copies > 0")


def distinct_rows(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return distinct batch rows with `_copies` and `_rivals`, as defined in `compare_batch`."""
    columns = quoted(batch.columns)
    copy_count = F.expr("count(1) AS _copies")
    return with_key_totals(
        batch,
        keys,
        {"_rivals": "count(1)"},
        lambda df: df.groupBy(columns).agg(copy_count),
    )


def new_rows(batch: DataFrame, table: DataFrame) -> DataFrame:
    """Return distinct batch rows that match no table row on all the batch's columns. Nulls never match."""
    columns = quoted(batch.columns)
    existing = prefilter_by_keys(table, batch, batch.columns).filter(
        ~any_null(batch.columns)
    )
    combined = batch.selectExpr("*", "false AS _stored").union(
        existing.selectExpr(*columns, "true")
    )
    return (
        combined.groupBy(columns)
        .agg(F.expr("max(_stored) AS _stored"))
        .filter("NOT _stored")
        .drop("_stored")
    )


def build_lenient_change_set(
    batch: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build the change set for the default SCD Type 2 merge and upsert.

    Rows already in the table are dropped. All rows with a null or new key are inserted. If multiple rows remain
    for an existing key, none takes precedence and all are rejected as conflicts.
    """
    pending = compare_batch(batch, table, keys).filter("NOT _held")
    is_new = any_null(keys) | F.expr("_stored = 0")
    return _drop_noop_updates(
        pending,
        batch.columns,
        F.when(~is_new & F.expr("_pending > 1"), "conflict"),
        is_new,
    )


def build_strict_change_set(
    batch: DataFrame, table: DataFrame, keys: Sequence[str], is_new: str
) -> DataFrame:
    """Build a change set that rejects null and conflicting keys. `is_new` is a SQL predicate on `compare_batch` output."""
    return _drop_noop_updates(
        compare_batch(batch, table, keys),
        batch.columns,
        key_rejection_reason(keys),
        F.expr(is_new),
    )


def _drop_noop_updates(
    compared: DataFrame, columns: Sequence[str], reason: Column, is_new: Column
) -> DataFrame:
    """Build the `change_set`, excluding updates that are identical to every existing row for their key."""
    is_noop = F.expr("_rank IS NOT NULL AND _stored = 1") & reason.isNull() & ~is_new
    return change_set(compared.filter(~is_noop), columns, reason, is_new)


def key_rejection_reason(keys: Sequence[str]) -> Column:
    """Return a distinct row's rejection reason in a strict load: 'null_key', 'conflict' (`_rivals` > 1) or null."""
    return F.when(any_null(keys), "null_key").when(F.expr("_rivals > 1"), "conflict")


def change_set(
    df: DataFrame, columns: Sequence[str], reason: Column, is_new: Column
) -> DataFrame:
    """Assign each row an `_action`: reject if it has a `reason`, else insert if `is_new`, else update."""
    action = F.when(reason.isNotNull(), REJECT).when(is_new, INSERT).otherwise(UPDATE)
    return df.select(*quoted(columns), reason.alias("_reason"), action.alias("_action"))


def filter_by_action(changes: DataFrame, action: str) -> DataFrame:
    """Return the batch rows in a change set that have the given action."""
    return changes.filter(F.col("_action") == action).drop("_action", "_reason")


def join_incoming(
    table: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join `table` to the matching `incoming` row as the struct `_incoming`. Incoming keys must be unique."""
    packed = incoming.select(
        *quoted(keys), pack_struct(incoming.columns).alias("_incoming")
    )
    return salted_join(table, packed, keys, "left")
