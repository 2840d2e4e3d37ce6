"""Anomaly checks that use baselines fitted on previous loads to catch issues that key and schema checks miss."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import any_null, column, quoted
from cupel.operators.skew import salted_join

# Prevents floating-point error from flagging an extract that is exactly at its threshold.
_TOLERANCE = 0.001


def fit_outlier_limits(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    *,
    n_deviations: float = 3.0,
    min_rows: int = 30,
) -> DataFrame:
    """Fit per-group outlier limits (`low_limit`, `high_limit`) for positive, approximately log-normal values.

    Groups with fewer than `min_rows` training rows (`n_trained`) or only one distinct value are omitted.
    """
    value = column(value_col)
    log_value = F.log(column(value_col))
    limits = (
        df.filter((value > 0) & ~any_null(by))
        .groupBy(quoted(by))
        .agg(
            F.exp(F.avg(log_value) - n_deviations * F.stddev_samp(log_value)).alias(
                "low_limit"
            ),
            F.exp(F.avg(log_value) + n_deviations * F.stddev_samp(log_value)).alias(
                "high_limit"
            ),
            F.expr("count(1) AS n_trained"),
            (F.min(value) < F.max(value)).alias("_varies"),
        )
    )
    return limits.filter(f"_varies AND n_trained >= {min_rows}").drop("_varies")


def find_outliers(
    batch: DataFrame, limits: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Return the batch rows with a positive value outside their group's fitted limits, along with those limits."""
    value = column(value_col)
    is_in_range = value.between(F.col("low_limit"), F.col("high_limit"))
    return salted_join(batch.filter(value > 0), limits, by, "inner").filter(
        ~is_in_range
    )


def flag_low_volume_extracts(
    extracts: DataFrame,
    sender_col: str,
    key_col: str,
    day_col: str,
    days: Sequence[date],
    *,
    min_days: int = 3,
    min_share: float = 0.7,
) -> DataFrame:
    """Return the distinct key count (`n_keys`), `expected_keys` and a `too_small` flag for each sender and day.

    The expected count comes from a linear regression over the sender's previous days, and requires at least `min_days`
    of history. Days with no data from the sender count as 0.
    """
    counts = extracts.filter(column(sender_col).isNotNull()).groupBy(
        column(sender_col).alias("sender"), column(day_col).alias("day")
    )
    counts = counts.agg(F.count_distinct(column(key_col)).alias("n_keys"))
    per_sender = counts.groupBy("sender").agg(
        F.expr("map_from_entries(collect_list(struct(day, n_keys))) AS by_day")
    )
    series = per_sender.withColumn(
        "day", F.explode(F.lit(list(days)).cast("array<date>"))
    ).selectExpr(
        "sender",
        "day",
        "coalesce(try_element_at(by_day, day), 0) AS n_keys",
        "unix_date(day) AS x",
    )
    window = (
        Window.partitionBy("sender")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slope = F.regr_slope("n_keys", "x").over(window)
    trend = F.avg("n_keys").over(window) + slope * (
        F.col("x") - F.avg("x").over(window)
    )
    fitted = series.withColumns(
        {
            "expected_keys": F.greatest(trend, F.lit(1.0)),
            "n_days": F.count("x").over(window),
        }
    )
    return fitted.filter(F.col("n_days") >= min_days).select(
        F.col("sender").alias(sender_col),
        F.col("day").alias(day_col),
        "n_keys",
        "expected_keys",
        (min_share * F.col("expected_keys") - F.col("n_keys") > _TOLERANCE).alias(
            "too_small"
        ),
    )
