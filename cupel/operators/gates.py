"""Pre-load data quality checks. Each returns a report, and `require_passed` raises if the report has failures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.errors import GateError
from cupel.functions.casts import type_name
from cupel.functions.columns import (
    any_null,
    pack_struct,
    quote,
    quoted,
    require_columns,
    row_hash,
)
from cupel.functions.frames import create_dataframe, total, union_all
from cupel.functions.metadata import IS_CURRENT
from cupel.operators.key_filter import flag_candidates, prefilter_by_keys
from cupel.operators.matching import distinct_rows, key_rejection_reason, new_rows
from cupel.operators.skew import lookup_join, with_key_totals
from cupel.storage.scratch import scratch_space

_MAX_FAILURES_SHOWN = 20


def require_passed(report: DataFrame, passed_col: str = "passed") -> DataFrame:
    """Return the report if every row passed; otherwise raise a `GateError` with a sample of the failures."""
    failures = report.filter(~F.col(passed_col)).take(_MAX_FAILURES_SHOWN)
    if failures:
        raise GateError(
            "\n  ".join(["a check failed:", *(str(row.asDict()) for row in failures)])
        )
    return report


def compute_key_counts(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute all key quality metrics in one pass, for the whole DataFrame or for each `by` group.

    Returns `n_rows`, `n_null_keys` (rows with a null in any key column), `n_nulls` (an array of null counts, one per
    key column), `n_keys` (distinct keys with no nulls) and `n_duplicates` (rows minus distinct keys, treating null
    as a value).
    """
    require_columns(df.columns, keys, "key")
    key_counts = (
        df.groupBy(quoted([*by, *keys]))
        .agg(F.expr("count(1) AS _n"))
        .withColumn("_null", any_null(keys))
    )
    null_counts_sql = ", ".join(
        f"coalesce(sum(_n) FILTER (WHERE {key} IS NULL), 0)" for key in quoted(keys)
    )
    return key_counts.groupBy(quoted(by)).agg(
        total("_n").alias("n_rows"),
        F.expr("coalesce(sum(_n) FILTER (WHERE _null), 0) AS n_null_keys"),
        F.expr(f"array({null_counts_sql}) AS n_nulls"),
        F.expr("count_if(NOT _null) AS n_keys"),
        F.expr("coalesce(sum(_n - 1), 0) AS n_duplicates"),
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, treating null as a value. Only the key columns are read."""
    return (
        df.groupBy(quoted(keys))
        .agg(F.expr("count(1) AS _n"))
        .filter("_n > 1")
        .drop("_n")
    )


def build_key_report(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a single-row key report that distinguishes harmless `n_exact_repeats` from `n_conflicting_keys`.

    For large tables, full rows are compared only for the duplicate keys found by an initial scan of the key columns.
    """
    require_columns(table.columns, keys, "key")
    flagged_df = flag_candidates(table, find_duplicate_keys(table, keys), keys)
    # Rows known to be unique share one group, which partial aggregation reduces to a count.
    row_counts = flagged_df.groupBy(
        any_null(keys).alias("is_null"),
        F.when(F.col("_candidate"), pack_struct(keys)).alias("key"),
        F.when(F.col("_candidate"), pack_struct(table.columns)).alias("row"),
    ).count()
    key_counts = row_counts.groupBy("is_null", "key").agg(
        F.expr("sum(count) AS n"), F.expr("count(1) AS n_different")
    )
    report = key_counts.selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        "coalesce(sum(n) FILTER (WHERE is_null), 0) AS n_null_keys",
        "coalesce(sum(n - 1) FILTER (WHERE key IS NOT NULL), 0) AS n_duplicates",
        "coalesce(sum(n - n_different) FILTER (WHERE key IS NOT NULL), 0) AS n_exact_repeats",
        "count_if(n_different > 1 AND NOT is_null) AS n_conflicting_keys",
    )
    return report.withColumn("passed", F.expr("n_null_keys = 0 AND n_duplicates = 0"))


def flag_invalid_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows with their count (`_copies`) and rejection `_reason`: null_key, conflict or null.

    All conflicting rows are rejected, so rows without a reason have unique, non-null keys.
    """
    require_columns(batch.columns, keys, "key")
    return (
        distinct_rows(batch, keys)
        .withColumn("_reason", key_rejection_reason(keys))
        .drop("_rivals")
    )


def has_new_row(batch: DataFrame, table: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any batch row has no match in the table on the batch's columns. Nulls never match.

    Checks for a new key first, reading only the key columns, and then for a new row hash. One of these almost always
    short-circuits the check; otherwise rows are compared column by column. The last two steps read the batch several
    times, so it is materialized to scratch space before they run.
    """
    target = table.select(quoted(batch.columns))
    if not new_rows(batch.select(quoted(keys)), target).isEmpty():
        return True
    with scratch_space(batch.sparkSession, "novelty") as scratch:
        batch = scratch.materialize(batch)
        return (
            not new_rows(_hash_rows(batch, keys), _hash_rows(target, keys)).isEmpty()
            or not new_rows(
                _hash_long_strings(batch),
                _hash_long_strings(
                    prefilter_by_keys(target, batch.select(quoted(keys)), keys)
                ),
            ).isEmpty()
        )


def measure_overlap(
    batch: DataFrame, table: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Measure how much of the batch, or of each `by` group, already exists in the table. Nulls never match.

    `n_overlap` is the number of matching row pairs, computed by multiplying counts to avoid a many-to-many join.
    `n_new` is the number of distinct batch rows with no match.
    """
    target = _hash_long_strings(
        prefilter_by_keys(table, batch, columns)
        .filter(~any_null(columns))
        .select(quoted(columns))
    )
    source = _hash_long_strings(batch.select(quoted([*by, *columns])), spared=by)
    combined = union_all(
        [
            source.selectExpr("*", "false AS _is_stored"),
            target.selectExpr("*", "true AS _is_stored"),
        ]
    )
    row_counts = with_key_totals(
        combined,
        columns,
        {"_n_stored": "sum(IF(_is_stored, _n, 0))"},
        lambda df: df.groupBy(quoted(combined.columns)).agg(F.expr("count(1) AS _n")),
    )
    return (
        row_counts.filter("NOT _is_stored")
        .groupBy(quoted(by))
        .agg(
            total("_n").alias("n_batch"),
            total(F.expr("_n * _n_stored")).alias("n_overlap"),
            F.expr("count_if(_n_stored = 0) AS n_new"),
        )
    )


def type_names(schema: StructType) -> dict[str, str]:
    return {field.name: type_name(field.dataType) for field in schema}


def type_check_result() -> Column:
    """Return the result of comparing `delivery_type` with `table_type`. Even int vs. bigint is a mismatch."""
    return F.expr("""CASE
            WHEN table_type IS NULL THEN 'missing_in_table'
            WHEN table_type = delivery_type THEN 'ok'
            ELSE 'type_mismatch' END""")


def build_schema_report(batch: DataFrame, table_schema: StructType) -> DataFrame:
    """Report whether each batch column is in the table with the exact name and type. The table may have extras."""
    table_types = type_names(table_schema)
    rows = [
        (name, batch_type, table_types.get(name))
        for name, batch_type in type_names(batch.schema).items()
    ]
    columns = create_dataframe(
        batch.sparkSession,
        rows,
        "column_name string, delivery_type string, table_type string",
    )
    return columns.withColumn("verdict", type_check_result()).withColumn(
        "passed", F.expr("verdict = 'ok'")
    )


def find_orphan_keys(
    child_df: DataFrame,
    history: DataFrame,
    parent_batch: DataFrame,
    keys: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the foreign keys in `child_df` that have no current dimension version, with their row counts (`n_rows`).

    The `reason` is closed_only, in_this_batch (the key is in the dimension's pending batch) or unknown.
    """
    counts = (
        child_df.filter(~any_null(keys))
        .groupBy(quoted([*by, *keys]))
        .agg(F.expr("count(1) AS n_rows"))
    )
    versions = prefilter_by_keys(history, child_df, keys).selectExpr(
        *quoted(keys), f"IF({IS_CURRENT}, 3, 2) AS _rank"
    )
    parent_keys = versions.union(parent_batch.selectExpr(*quoted(keys), "1"))
    ranks = parent_keys.groupBy(quoted(keys)).agg(F.max("_rank").alias("_rank"))
    reason = "CASE _rank WHEN 2 THEN 'closed_only' WHEN 1 THEN 'in_this_batch' ELSE 'unknown' END AS reason"
    return (
        lookup_join(counts, ranks, keys)
        .filter("NOT _rank <=> 3")
        .selectExpr(*quoted([*by, *keys]), reason, "n_rows")
    )


def _hash_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the keys and a hash of each row. Rows containing a null get a null hash, so they still never match."""
    return df.select(
        *quoted(keys),
        F.when(~any_null(df.columns), row_hash(df.columns)).alias("_row_hash"),
    )


def _hash_long_strings(df: DataFrame, spared: Sequence[str] = ()) -> DataFrame:
    """Replace long strings with their SHA-256 digests to reduce shuffle size while preserving row equality."""
    digest_sql = "IF(octet_length({0}) < 32, binary({0}), unhex(sha2({0}, 256))) AS {0}"
    string_cols = {
        name for name, dtype in df.dtypes if dtype == "string" and name not in spared
    }
    return df.selectExpr(
        *[
            digest_sql.format(quote(name)) if name in string_cols else quote(name)
            for name in df.columns
        ]
    )
