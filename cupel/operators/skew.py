"""Utilities for skewed data, where a single key, the null key or one duplicated row may be a third of all rows.

Rows of a non-skewed key are shuffled once into a single partition. Rows of a skewed key never go to a single task:
they are partially aggregated first, salted for joins, or range-partitioned for sorting.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.functions.columns import column, quote, quoted, row_hash, row_hash_sql
from cupel.functions.frames import estimate_size_bytes, create_dataframe
from cupel.storage.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]

# Approximate row count at which a key is treated as skewed.
LARGE_KEY_ROWS = 50_000

# Maximum number of skewed keys tracked individually, which bounds the data collected and broadcast.
MAX_LISTED_KEYS = 10_000

# Broadcast the aggregates for up to this many skewed keys. Above that, adaptive query execution (AQE) picks the join.
MAX_BROADCAST_TOTALS = 1_000

# Below this size, Spark reads the input in a single task or broadcasts it in a join, so skew does not matter.
MIN_BYTES_TO_SAMPLE = 4 * 2**20

COPIES_PER_CHUNK = 10_000

# Expected number of sampled rows for a key at the skew threshold, enough that a much larger key is not missed.
_SAMPLED_ROWS_PER_SKEWED_KEY = 20


def transform_by_key(
    df: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    skewed_transform: Transform | None = None,
) -> DataFrame:
    """Apply a per-key `transform`, using a single shuffle where it is safe to do so.

    Non-skewed rows are repartitioned by key first, so the transform's aggregations and windows need no further shuffle.
    Skewed rows are not repartitioned, and their transform must reduce them before shuffling by key.
    """
    return _route_by_skew(
        df, keys, find_skewed_keys(df, keys), transform, skewed_transform or transform
    )


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return approximate row counts for the most skewed keys, keyed by `row_hash`.

    The counts come from a small sample of the key columns. They only affect how rows are routed, never the result.
    """
    if estimate_size_bytes(df) < MIN_BYTES_TO_SAMPLE:
        return {}
    fraction = min(1.0, _SAMPLED_ROWS_PER_SKEWED_KEY / LARGE_KEY_ROWS)
    counts = (
        df.select(quoted(keys)).sample(fraction, seed=0).groupBy(row_hash(keys)).count()
    )
    top_keys = (
        counts.filter(F.col("count") >= fraction * LARGE_KEY_ROWS)
        .orderBy(F.desc("count"))
        .take(MAX_LISTED_KEYS)
    )
    return {key_hash: round(n_sampled / fraction) for key_hash, n_sampled in top_keys}


def with_key_totals(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Mapping[str, str],
    reducer: Transform = lambda df: df,
) -> DataFrame:
    """Return `reducer(df)` with the SQL aggregates in `agg_exprs` computed per key and added to every row."""
    skewed_keys = find_skewed_keys(df, keys)

    def aggregate_with_window(subset: DataFrame) -> DataFrame:
        over_clause = f"OVER (PARTITION BY {', '.join(quoted(keys))})"
        return reducer(subset).selectExpr(
            "*",
            *[f"{expr} {over_clause} AS {name}" for name, expr in agg_exprs.items()],
        )

    def aggregate_with_join(subset: DataFrame) -> DataFrame:
        reduced = reducer(subset)
        totals = reduced.groupBy(quoted(keys)).agg(
            *[F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]
        )
        return lookup_join(
            reduced,
            F.broadcast(totals) if len(skewed_keys) <= MAX_BROADCAST_TOTALS else totals,
            keys,
        )

    return _route_by_skew(
        df, keys, skewed_keys, aggregate_with_window, aggregate_with_join
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have at most one row per key, using null-safe equality.

    The join never fans out. The null-safe comparison also forces a separate shuffle on both sides, which AQE
    needs to split a skewed key across tasks. AQE cannot do that when the join reuses the partitioning of the
    aggregation that produced `lookup_df`.
    """
    renamed, aliases = _with_key_aliases(lookup_df, keys)
    key_condition = " AND ".join(
        f"{quote(key)} <=> {alias}" for key, alias in zip(keys, aliases)
    )
    return df.join(renamed, F.expr(key_condition), how).drop(*aliases)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: str = "true",
) -> DataFrame:
    """Join on equal, non-null keys and the SQL `condition`, salting each skewed key of `left` according to its size.

    Only rows of `right` with a skewed key are replicated, once per salt bucket, so `how` must not preserve unmatched
    right rows. Use inner, left, left_semi or left_anti.
    """
    if estimate_size_bytes(right) >= MIN_BYTES_TO_SAMPLE and (
        skewed_keys := find_skewed_keys(left, keys)
    ):
        left, right = _add_salt(left, right, keys, skewed_keys)
        keys = [*keys, "_salt"]
    renamed, aliases = _with_key_aliases(right, keys)
    key_condition = " AND ".join(
        f"{quote(key)} = {alias}" for key, alias in zip(keys, aliases)
    )
    return left.join(renamed, F.expr(f"{key_condition} AND ({condition})"), how).drop(
        "_salt", *aliases
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, with a 0-based index in `_copy`. Large counts are split across tasks."""
    chunk_starts = (
        f"explode(sequence(0L, {quote(count_col)} - 1, {COPIES_PER_CHUNK})) AS _first"
    )
    chunks = df.filter(f"{quote(count_col)} > 0").selectExpr("*", chunk_starts)
    copy_indices = f"explode(sequence(_first, least(_first + {COPIES_PER_CHUNK}, {quote(count_col)}) - 1)) AS _copy"
    return (
        chunks.repartition(_get_shuffle_partitions(df.sparkSession))
        .selectExpr("*", copy_indices)
        .drop("_first")
    )


def sequence_by_key(
    df: DataFrame, keys: Sequence[str], sort_struct: Column
) -> DataFrame:
    """Order each key's rows by `sort_struct` and return the keys, `_item`, its 1-based `_position` and `_previous`.

    Non-skewed keys use a regular window. Skewed keys are range-partitioned and sorted across tasks.
    """
    key_window = Window.partitionBy(quoted(keys)).orderBy("_item")
    window_cols = {
        "_position": F.row_number().over(key_window).cast("bigint"),
        "_previous": F.lag("_item").over(key_window),
    }
    return transform_by_key(
        df.select(*quoted(keys), sort_struct.alias("_item")),
        keys,
        lambda subset: subset.withColumns(window_cols),
        lambda subset: _sequence_by_ranges(subset, keys),
    )


def _route_by_skew(
    df: DataFrame,
    keys: Sequence[str],
    skewed_keys: Mapping[int, int],
    transform: Transform,
    skewed_transform: Transform,
) -> DataFrame:
    if not skewed_keys:
        return transform(df.repartition(*quoted(keys)))
    if len(skewed_keys) >= MAX_LISTED_KEYS:
        # The list of skewed keys may be truncated, so treat every key as skewed.
        return skewed_transform(df)
    is_skewed = F.expr(
        f"{row_hash_sql(keys)} IN ({', '.join(f'{key_hash}L' for key_hash in skewed_keys)})"
    )
    non_skewed = transform(df.filter(~is_skewed).repartition(*quoted(keys)))
    return non_skewed.unionByName(skewed_transform(df.filter(is_skewed)))


def _add_salt(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    skewed_keys: Mapping[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt` to both sides: left rows get one of their key's buckets, and right rows are replicated to all."""
    max_buckets = 4 * _get_shuffle_partitions(left.sparkSession)
    bucket_counts = [
        (key_hash, min(max_buckets, math.ceil(n_rows / LARGE_KEY_ROWS)))
        for key_hash, n_rows in skewed_keys.items()
    ]
    bucket_lookup = F.broadcast(
        create_dataframe(
            left.sparkSession, bucket_counts, "_hash bigint, _n_slices int"
        )
    )

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        joined = df.withColumn("_hash", row_hash(keys)).join(
            bucket_lookup, "_hash", "left"
        )
        return joined.withColumn("_salt", F.expr(salt_sql)).drop("_hash", "_n_slices")

    # Hashing the partition ID also spreads exact duplicates. The salt is deterministic, so task retries are safe.
    left_salt = f"IF(_n_slices IS NULL, 0, pmod(hash(spark_partition_id(), {row_hash_sql(left.columns)}), _n_slices))"
    key_schema = left.select(quoted(keys)).schema
    right = right.withColumns(
        {
            key: column(key).try_cast(field.dataType)
            for key, field in zip(keys, key_schema)
        }
    )
    return with_salt(left, left_salt), with_salt(
        right, "explode(sequence(0, coalesce(_n_slices, 1) - 1))"
    )


def _sequence_by_ranges(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number rows within range partitions, carrying each partition's row count and last item into the next."""
    key_columns = quoted(keys)
    item_counts = df.groupBy(*key_columns, "_item").agg(F.expr("count(1) AS _copies"))
    partitioned = item_counts.repartitionByRange(
        _get_shuffle_partitions(df.sparkSession), *key_columns, "_item"
    )
    # Range boundaries are sampled, so materialize the result to give both uses below the same partitioning.
    partitioned = materialize(
        partitioned.withColumn("_range", F.spark_partition_id()), "key-ranges"
    )

    key_window = Window.partitionBy(key_columns).orderBy("_range")
    range_stats = partitioned.groupBy(*key_columns, "_range").agg(
        F.sum("_copies").alias("_n"), F.max("_item").alias("_last")
    )
    range_offsets = range_stats.select(
        *key_columns,
        "_range",
        (F.sum("_n").over(key_window) - F.col("_n")).alias("_offset"),
        F.lag("_last").over(key_window).alias("_carried"),
    )

    range_window = Window.partitionBy(*key_columns, "_range").orderBy("_item")
    sequenced = lookup_join(partitioned, range_offsets, [*keys, "_range"]).withColumns(
        {
            "_before": F.col("_offset")
            + F.sum("_copies").over(range_window)
            - F.col("_copies"),
            "_previous": F.coalesce(F.lag("_item").over(range_window), "_carried"),
        }
    )
    return repeat_rows(sequenced, "_copies").selectExpr(
        *key_columns,
        "_item",
        "_before + _copy + 1 AS _position",
        "IF(_copy = 0, _previous, _item) AS _previous",
    )


def _with_key_aliases(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    aliases = [f"_key{i}" for i in range(len(keys))]
    return df.withColumnsRenamed(dict(zip(keys, aliases))), aliases


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
