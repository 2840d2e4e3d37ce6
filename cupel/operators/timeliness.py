"""Metrics on late-arriving data, for choosing job schedules and extract lookback windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import column, quoted
from cupel.functions.dates import utc_day


def measure_delivery_timeliness(files: DataFrame) -> DataFrame:
    """Return total and late file counts, and the last file's arrival and delay, per `read_path` and `delivery_date`.

    Files arriving after the delivery date are late. A bronze job run on that date misses them, and no gate detects it.
    """
    files_with_delay = files.withColumn(
        "days_late", F.datediff(utc_day("arrived_at"), "delivery_date")
    )
    return files_with_delay.groupBy("read_path", "delivery_date").agg(
        F.expr("count(1) AS n_files"),
        F.expr("count_if(days_late > 0) AS n_late"),
        F.expr("max(arrived_at) AS complete_at"),
        F.expr("greatest(max(days_late), 0) AS days_to_complete"),
    )


def measure_load_lag(
    facts: DataFrame, event_time_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Count the rows of an insert-only table by group and `lag_days`, the days between event time and load time.

    `share_loaded` is the cumulative fraction of the group with at most that lag, which is what an extract with that
    lookback would capture. The window has one row per group and lag, so its size is bounded by the date range.
    """
    lag = F.datediff(utc_day("start_date"), utc_day(column(event_time_col))).alias(
        "lag_days"
    )
    counts = (
        facts.filter(column(event_time_col).isNotNull())
        .groupBy(*quoted(group_cols), lag)
        .agg(F.expr("count(1) AS n_rows"))
    )
    group_window = Window.partitionBy(quoted(group_cols))
    n_loaded = F.sum("n_rows").over(group_window.orderBy("lag_days"))
    return counts.withColumn(
        "share_loaded", n_loaded / F.sum("n_rows").over(group_window)
    )
