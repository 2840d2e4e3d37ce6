"""Insert-only tables: rows with a new key are appended, and existing rows are never updated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import (
    any_null,
    differs,
    pack_struct,
    quoted,
    unpack_struct,
    exclude_names,
)
from cupel.functions.metadata import Strategy, business_columns
from cupel.operators.gates import find_duplicate_keys
from cupel.operators.key_filter import flag_candidates, prefilter_by_keys
from cupel.operators.matching import INSERT, REJECT, SKIP, compare_batch
from cupel.operators.skew import salted_join, with_key_totals


def filter_new_rows(
    batch: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return batch rows whose key is not in the table, including duplicate and conflicting rows.

    A key containing a null is always new. Only the table's key columns are read, and the right side of the anti join
    is no larger than the batch.
    """
    existing_keys = prefilter_by_keys(table, batch, keys).selectExpr(
        *quoted(keys), "true AS _stored"
    )
    all_keys = existing_keys.union(batch.selectExpr(*quoted(keys), "false")).filter(
        ~any_null(keys)
    )
    key_membership = all_keys.groupBy(quoted(keys)).agg(
        F.expr("min(_stored) <> max(_stored) AS _in_both")
    )
    return salted_join(batch, key_membership.filter("_in_both"), keys, "left_anti")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, choosing the smallest so that the result does not depend on row order."""
    deduplicated = df.groupBy(quoted(keys)).agg(
        F.min(pack_struct(df.columns)).alias("_row")
    )
    return deduplicated.select(unpack_struct("_row", df.columns))


def classify_changes(
    batch: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build the change set for a strict load: each distinct batch row, with a `_reason` if it is not appended.

    Rejection reasons are null_key, amended (the key exists with different values) and conflict (the batch has several
    distinct rows for a new key). Rows marked loaded (an identical row exists) are skipped. Comparisons are null-safe.
    """
    non_null_key_reason = """CASE
        WHEN _rank IS NOT NULL THEN 'loaded'
        WHEN _stored > 0 THEN 'amended'
        WHEN _rivals > 1 THEN 'conflict' END"""
    reason = F.when(any_null(keys), "null_key").otherwise(F.expr(non_null_key_reason))
    classified = compare_batch(batch, table, keys).select(
        *quoted(batch.columns), reason.alias("_reason")
    )
    action = f"CASE WHEN _reason IS NULL THEN '{INSERT}' WHEN _reason = 'loaded' THEN '{SKIP}' ELSE '{REJECT}' END"
    return classified.withColumn("_action", F.expr(action))


def flag_surplus_rows(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flag duplicate rows with a `_reason`, which is null for the one row retained per key.

    The earliest loaded row is retained, with ties broken by smallest values. Rows with a null in the key are only
    compared with rows that match on all business columns. Each flagged row represents `_copies` rows. Its reason is
    'repeat' if its business values match the retained row's, and 'conflict' otherwise.
    """
    data_columns = business_columns(table, Strategy.INSERT_ONLY)
    columns = quoted(table.columns)
    flagged = flag_candidates(table, find_duplicate_keys(table, keys), keys)
    unique_rows = flagged.filter("NOT _candidate").selectExpr(
        *columns, "CAST(NULL AS string) AS _reason", "1L AS _copies"
    )

    candidates = flagged.filter("_candidate").withColumn(
        "_keyless", F.when(any_null(keys), pack_struct(data_columns))
    )
    sort_key = pack_struct(
        ["start_date", *exclude_names(data_columns, keys), "jobrunid"]
    ).alias("_order")
    with_retained_row = with_key_totals(
        candidates,
        [*keys, "_keyless"],
        {"_kept": "min(_order)"},
        lambda df: df.groupBy(*columns, "_keyless").agg(
            F.expr("count(1) AS _n"), sort_key
        ),
    )
    classified = with_retained_row.withColumns(
        {
            "_wins": F.expr("bigint(_kept = _order)"),
            "_why": F.when(
                differs(exclude_names(data_columns, keys), "_kept", see_nulls=True),
                "conflict",
            ).otherwise("repeat"),
        }
    )
    outcomes_sql = (
        "stack(2, CAST(NULL AS string), _wins, _why, _n - _wins) AS (_reason, _copies)"
    )
    return unique_rows.union(
        classified.selectExpr(*columns, outcomes_sql).filter("_copies > 0")
    )
