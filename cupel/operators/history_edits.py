"""Retroactive corrections to SCD Type 2 history: rollbacks, late-arriving batches and repairs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import (
    any_null,
    differs,
    pack_struct,
    quoted,
    unpack_struct,
)
from cupel.functions.dates import job_id
from cupel.functions.frames import update_where, with_expressions
from cupel.functions.metadata import (
    version_end_date,
    has_typed_end_dates,
    open_end_date_sql,
    with_typed_end_dates,
)
from cupel.operators.history import (
    OPEN_END_EPOCH_DAY,
    end_epoch_day,
    get_tracked_columns,
)
from cupel.operators.key_filter import prefilter_by_keys
from cupel.operators.matching import join_incoming
from cupel.operators.skew import lookup_join, transform_by_key
from cupel.run import Run


def with_scd2_metadata(versions: DataFrame) -> DataFrame:
    """Add the iscurrent and jobrunid values that daily merges would have set. Requires typed start and end dates."""
    metadata_exprs = {
        "iscurrent": "int(end_date IS NULL)",
        "jobrunid": job_id("coalesce(end_date, start_date)"),
    }
    return with_expressions(versions, metadata_exprs)


def roll_back(history: DataFrame, as_of_date: date) -> DataFrame:
    """Restore the history to the end of `as_of_date`: drop later versions and reopen those closed after that date."""
    reopen_updates = {
        "end_date": open_end_date_sql(has_typed_end_dates(history)),
        "iscurrent": "1",
        "jobrunid": job_id("start_date"),
    }
    retained = history.filter(F.col("start_date") <= as_of_date).withColumn(
        "_reopens", version_end_date(history) > as_of_date
    )
    return update_where(retained, "_reopens", reopen_updates).drop("_reopens")


def merge_late_batch(
    history: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    effective_date: date,
    run: Run,
) -> DataFrame:
    """Merge a late-arriving `batch` into the history as of `effective_date`. Batch keys must be unique and non-null.

    If the version effective on that date has different values, it is split there and the batch row covers the rest of
    its interval. A key with no effective version gets one that ends at its next version. Later versions are unchanged.
    """
    history = with_typed_end_dates(history)
    date_sql = f"DATE '{effective_date}'"
    is_effective = (
        f"start_date <= {date_sql} AND (end_date IS NULL OR end_date > {date_sql})"
    )

    joined = join_incoming(history.filter(is_effective), batch, keys).withColumn(
        "_stored", pack_struct(batch.columns)
    )
    segments = F.when(
        ~differs(batch.columns, "_incoming", see_nulls=True), F.lit(["whole"])
    )
    segments = segments.when(
        F.col("start_date") < effective_date, F.lit(["before", "after"])
    ).otherwise(F.lit(["after"]))
    split_versions = joined.withColumn("_piece", F.explode(segments)).selectExpr(
        "IF(_piece = 'after', _incoming, _stored) AS _values",
        f"IF(_piece = 'after', {date_sql}, start_date) AS start_date",
        f"IF(_piece = 'before', {date_sql}, end_date) AS end_date",
        "IF(_piece = 'before', 0, iscurrent) AS iscurrent",
        f"IF(_piece = 'whole', jobrunid, {run.job_id}) AS jobrunid",
    )

    versions_by_key = prefilter_by_keys(history, batch, keys).groupBy(quoted(keys))
    coverage = versions_by_key.agg(
        F.expr(f"max({is_effective}) AS _covered"),
        F.expr(f"min(start_date) FILTER (WHERE start_date > {date_sql}) AS _next"),
    )
    uncovered = lookup_join(batch, coverage, keys).filter("_covered IS NOT TRUE")
    new_versions = uncovered.selectExpr(
        *quoted(batch.columns),
        f"{date_sql} AS start_date",
        "_next AS end_date",
        "int(_next IS NULL) AS iscurrent",
        f"{run.job_id} AS jobrunid",
    )
    unchanged = history.filter(f"({is_effective}) IS NOT TRUE")
    return unchanged.unionByName(
        split_versions.select("_values.*", "*").drop("_values")
    ).unionByName(new_versions)


def repair(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebuild a contiguous history per key, with typed end dates and identical consecutive versions merged.

    Rows with null keys are dropped. Versions that share a start date are deduplicated to the one with the latest end
    date, so the window functions process at most one row per key and day.
    """
    key_columns = quoted(keys)
    tracked_columns = get_tracked_columns(history, keys)
    candidate = F.struct(
        (-end_epoch_day(history)).alias("shortness"),
        pack_struct(tracked_columns).alias("values"),
    )
    versions = history.filter(~any_null(keys)).select(
        *key_columns, "start_date", candidate.alias("_candidate")
    )
    rebuilt = transform_by_key(
        versions, keys, lambda df: _rebuild_version_chain(df, key_columns)
    )
    repaired = rebuilt.select(
        *key_columns,
        *unpack_struct("_values", tracked_columns),
        "start_date",
        "end_date",
    )
    return with_scd2_metadata(repaired).select(quoted(history.columns))


def _rebuild_version_chain(versions: DataFrame, key_columns: list[str]) -> DataFrame:
    """Keep the minimum `_candidate` per key and day, merge consecutive duplicates and end each at the next start."""
    daily_versions = versions.groupBy(*key_columns, "start_date").agg(
        F.min("_candidate").alias("_kept")
    )
    key_window = Window.partitionBy(key_columns).orderBy("start_date")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes = daily_versions.withColumns(
        {
            "_opens": ~F.col("_kept.values").eqNullSafe(
                F.lag("_kept.values").over(key_window)
            ),
            "_final_end": F.last(
                F.expr("greatest(-_kept.shortness, unix_date(start_date))")
            ).over(unbounded_window),
        }
    ).filter("_opens")
    end_date = F.coalesce(
        F.lead("start_date").over(key_window),
        F.expr(f"date_from_unix_date(nullif(_final_end, {OPEN_END_EPOCH_DAY}))"),
    )
    return changes.select(
        *key_columns,
        F.col("_kept.values").alias("_values"),
        "start_date",
        end_date.alias("end_date"),
    )
