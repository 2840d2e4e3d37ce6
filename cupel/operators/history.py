"""Queries over SCD Type 2 history. A version is effective from start_date (inclusive) to end_date (exclusive)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import (
    any_null,
    quote,
    quoted,
    unpack_struct,
    exclude_names,
)
from cupel.functions.metadata import (
    IS_CURRENT,
    Strategy,
    business_columns,
    version_end_date,
)
from cupel.operators.skew import (
    sequence_by_key,
    transform_by_key,
    salted_join,
    with_key_totals,
)

# Sentinel epoch day for open-ended versions; later than any real date.
OPEN_END_EPOCH_DAY = 2**31 - 1


def get_tracked_columns(history: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the non-key business columns, whose changes the history tracks."""
    return exclude_names(business_columns(history, Strategy.SCD2), keys)


def end_epoch_day(history: DataFrame) -> Column:
    """Return the end date as an epoch day, using `OPEN_END_EPOCH_DAY` so that open versions compare and sort last."""
    return F.coalesce(F.unix_date(version_end_date(history)), F.lit(OPEN_END_EPOCH_DAY))


def get_versions_as_of(
    history: DataFrame, keys: Sequence[str], as_of_dates: Sequence[date]
) -> DataFrame:
    """Return the versions effective on each given date (`as_of_date`), based on date ranges rather than iscurrent.

    `n_in_force` counts the key's effective versions on that date, which exposes overlaps. It is null for null keys.
    """
    exploded = history.withColumn("_end", version_end_date(history)).withColumn(
        "as_of_date", F.explode(F.lit(sorted(set(as_of_dates))))
    )
    effective = exploded.filter(
        "start_date <= as_of_date AND (_end IS NULL OR _end > as_of_date)"
    )
    return with_key_totals(effective, [*keys, "as_of_date"], {"_n": "count(1)"}).select(
        "as_of_date",
        *quoted(business_columns(history, Strategy.SCD2)),
        "start_date",
        F.when(~any_null(keys), F.col("_n")).alias("n_in_force"),
    )


def build_timeline(
    history: DataFrame, keys: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Build non-overlapping epoch-day intervals [`_from`, `_until`) per key, each with its effective version.

    Overlaps are resolved by latest start date, then by smallest attributes, nulls last. A version is dropped first
    if a higher-priority version with the same start date fully covers it. Every entry collected for a key then has
    a distinct date range, so the array size is bounded by the number of dates rather than the key's row count.
    """
    key_columns = quoted(keys)
    tiebreakers = ", ".join(
        f"{name} IS NULL AS _null{i}, {name}"
        for i, name in enumerate(quoted(attributes))
    )
    spans = history.filter(~any_null(keys)).select(
        *key_columns,
        F.unix_date("start_date").alias("_start"),
        end_epoch_day(history).alias("_end"),
        F.expr(f"struct(-unix_date(start_date) AS _age, {tiebreakers}) AS _version"),
    )
    priority_window = Window.partitionBy(*key_columns, "_start").orderBy(
        "_version", F.desc("_end")
    )
    max_preceding_end = F.max("_end").over(
        priority_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def collect_spans(df: DataFrame) -> DataFrame:
        deduplicated = df.groupBy(*key_columns, "_start", "_end").agg(
            F.min("_version").alias("_version")
        )
        trimmed = deduplicated.withColumn(
            "_start", F.coalesce(max_preceding_end, "_start")
        ).filter("_start < _end")
        return trimmed.groupBy(key_columns).agg(
            F.expr("collect_list(struct(_version, _start, _end)) AS _spans")
        )

    spans_by_key = transform_by_key(spans.filter("_start < _end"), keys, collect_spans)
    with_boundaries = spans_by_key.withColumn(
        "_cuts", F.expr("sort_array(array_union(_spans._start, _spans._end))")
    )
    intervals_sql = """inline(transform(_cuts, (day, n) -> struct(
        day AS _from,
        get(_cuts, n + 1) AS _until,
        array_min(filter(_spans, span -> span._start <= day AND day < span._end))._version AS _version)))"""
    return (
        with_boundaries.selectExpr(*key_columns, intervals_sql)
        .filter("_version IS NOT NULL")
        .selectExpr(
            *key_columns,
            "_from",
            "_until",
            "date_from_unix_date(-_version._age) AS version_start",
            *unpack_struct("_version", attributes),
        )
    )


def point_in_time_join(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    as_of_date: Column,
    attributes: Sequence[str],
) -> DataFrame:
    """Left join each fact to the `version_start` and `attributes` effective for its key on `as_of_date`.

    Each fact is returned exactly once. Overlaps are resolved on the dimension side, so the facts go through a single
    join, in which hot keys are salted.
    """
    dated_facts = facts.withColumn("_day", F.unix_date(as_of_date))
    joined = salted_join(
        dated_facts,
        build_timeline(history, keys, attributes),
        keys,
        "left",
        "_from <= _day AND _day < _until",
    )
    return joined.drop("_day", "_from", "_until")


def detect_column_changes(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare each version after a key's first with the previous one: `version_no`, `changed_columns`, `days_since`."""
    tracked_columns = get_tracked_columns(history, keys)
    version = F.struct(
        "start_date", end_epoch_day(history).alias("_end"), *quoted(tracked_columns)
    )
    changed_names = [
        F.when(F.expr(f"NOT _item.{quote(name)} <=> _previous.{quote(name)}"), name)
        for name in tracked_columns
    ]
    return (
        sequence_by_key(history.filter(~any_null(keys)), keys, version)
        .filter("_position > 1")
        .select(
            *quoted(keys),
            F.col("_position").cast("int").alias("version_no"),
            "_item.start_date",
            F.concat_ws(",", *changed_names).alias("changed_columns"),
            F.datediff("_item.start_date", "_previous.start_date").alias("days_since"),
        )
    )


def audit_integrity(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with invalid history, with counts of incorrect flags, inverted date ranges, gaps and overlaps.

    Each version is compared with the next, ordered by start and end date. Versions are pre-aggregated by start date:
    the latest end date in a group is compared with the next start date, and all others with the group's own.
    """
    versions = history.filter(~any_null(keys)).select(
        *quoted(keys),
        F.unix_date("start_date").alias("_start"),
        end_epoch_day(history).alias("_end"),
        F.expr(IS_CURRENT).alias("_current"),
    )
    violation_counts = transform_by_key(
        versions, keys, lambda df: _count_violations(df, quoted(keys))
    )
    return violation_counts.filter(
        "n_current <> 1 OR n_bad_flags + n_backward + n_gaps + n_overlaps > 0"
    )


def _count_violations(versions: DataFrame, key_columns: list[str]) -> DataFrame:
    counts_by_start = versions.groupBy(*key_columns, "_start").agg(
        F.expr("count(1) AS _n"),
        F.expr("count_if(_current) AS _n_current"),
        F.expr(f"count_if(_current <> (_end = {OPEN_END_EPOCH_DAY})) AS _n_bad_flags"),
        F.expr("count_if(_end < _start) AS _n_backward"),
        F.expr("count_if(_end > _start) AS _n_forward"),
        F.expr("max(_end) AS _last_end"),
    )
    with_next_start = counts_by_start.withColumn(
        "_next",
        F.lead("_start").over(Window.partitionBy(key_columns).orderBy("_start")),
    )
    return with_next_start.groupBy(key_columns).agg(
        F.expr("sum(_n) AS n_versions"),
        F.expr("sum(_n_current) AS n_current"),
        F.expr("sum(_n_bad_flags) AS n_bad_flags"),
        F.expr("sum(_n_backward) AS n_backward"),
        F.expr(
            "sum(_n_backward) - count_if(_last_end < _start) + count_if(_last_end < _next) AS n_gaps"
        ),
        F.expr(
            "sum(_n_forward) - count_if(_last_end > _start) + count_if(_last_end > _next) AS n_overlaps"
        ),
    )
