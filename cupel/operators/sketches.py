"""Approximate statistics for tables too large to check exactly on every run.

Only fixed-size sketches are shuffled, never the rows. Theta sketches retain the smallest hashes of a set, so their
estimates are independent of duplicates, row order and partitioning, and are exact for small sets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import (
    any_null,
    column,
    pack_struct,
    quoted,
    row_hash,
    unpack_struct,
)

# Sketches retain 2 ** n hashes. The standard error is 0.8% for counts and at most 0.008 for similarities.
_COUNT_SKETCH_BITS = 14
_SIMILARITY_SKETCH_BITS = 12

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def estimate_distinct_count(hash_col: Column) -> Column:
    """Return an aggregate expression that estimates the distinct non-null count of a 64-bit column."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(hash_col, _COUNT_SKETCH_BITS))


def estimate_key_counts(
    df: DataFrame, keys: Sequence[str], business_cols: Sequence[str]
) -> DataFrame:
    """Return exact `n_rows` and `n_null_keys`, plus estimated distinct counts of non-null keys and business rows."""
    return df.agg(
        F.expr("count(1) AS n_rows"),
        F.count_if(any_null(keys)).alias("n_null_keys"),
        estimate_distinct_count(F.when(~any_null(keys), row_hash(keys))).alias(
            "est_keys"
        ),
        estimate_distinct_count(row_hash(business_cols)).alias("est_business_rows"),
    )


def estimate_extract_similarity(
    extracts: DataFrame, date_col: str, columns: Sequence[str], dates: Sequence[date]
) -> DataFrame:
    """Estimate the Jaccard similarity of the distinct rows for each pair of `dates`.

    Only the per-date sketches are joined, never the underlying rows.
    """
    sketch = F.theta_sketch_agg(row_hash(columns), _SIMILARITY_SKETCH_BITS)
    sketches = (
        extracts.filter(column(date_col).isNotNull())
        .groupBy(column(date_col).alias("day"))
        .agg(sketch.alias("sketch"))
    )
    later_dates = F.filter(
        F.lit(list(dates)).cast("array<date>"),
        lambda other_date: other_date > F.col("earlier_date"),
    )
    pairs = (
        sketches.toDF("earlier_date", "earlier")
        .withColumn("later_date", F.explode_outer(later_dates))
        .join(sketches.toDF("later_date", "later"), "later_date")
    )
    # Estimate both cardinalities from the union's sample so their errors cancel and identical sets score exactly 1.
    union_sketch = F.theta_union("earlier", "later", _SIMILARITY_SKETCH_BITS + 1)
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("earlier", "later")
    )
    similarity = F.least(
        intersection_size / F.theta_sketch_estimate(union_sketch), F.lit(1.0)
    )
    return pairs.select(
        "earlier_date", "later_date", similarity.alias("est_similarity")
    )


def estimate_quantiles(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's non-null count `n_values` and one approximate quantile column per entry in `quantiles`."""
    estimates = F.percentile_approx(
        column(value_col), list(quantiles.values()), _QUANTILE_ACCURACY
    )
    grouped = df.filter(column(value_col).isNotNull()).groupBy(quoted(group_cols))
    summary = grouped.agg(F.expr("count(1) AS n_values"), estimates.alias("_quantiles"))
    return summary.withColumns(
        {name: F.get("_quantiles", i) for i, name in enumerate(quantiles)}
    ).drop("_quantiles")


def find_hot_keys(df: DataFrame, keys: Sequence[str], share: float = 0.01) -> DataFrame:
    """Return keys accounting for at least `share` of the rows, with their exact `n_rows` and the table's `n_total`.

    A frequent-items sketch yields at most 2 / `share` candidates with no false negatives. A second pass counts
    each candidate exactly and aggregates all other rows into one group.
    """
    hashed = df.select(pack_struct(keys).alias("_key"), row_hash(keys).alias("_hash"))
    candidates = ", ".join(
        f"{key_hash}L" for key_hash in hashed.freqItems(["_hash"], share / 2).first()[0]
    )
    counts = hashed.groupBy(
        F.expr(f"IF(_hash IN ({candidates or 'NULL'}), _key, NULL) AS _key")
    ).count()
    summary = counts.agg(
        F.collect_list(F.struct("_key", "count")).alias("_counts"),
        F.sum("count").alias("n_total"),
    )
    hot_keys = summary.select(F.inline("_counts"), "n_total").filter(
        f"_key IS NOT NULL AND count / n_total >= {share}D"
    )
    return hot_keys.select(
        *unpack_struct("_key", keys), F.col("count").alias("n_rows"), "n_total"
    )
