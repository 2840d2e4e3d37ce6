"""Process an archive of daily full extracts in a single pass instead of running one merge per day.

Every operator first deduplicates the archive to one row per key and day. Subsequent per-key sorts and aggregations
therefore handle at most one entry per calendar day, regardless of how many input rows the key had.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cupel.functions.columns import (
    any_null,
    column,
    pack_struct,
    quote,
    quoted,
    unpack_struct,
)
from cupel.functions.dates import job_id, utc_midnight
from cupel.functions.frames import create_dataframe
from cupel.functions.metadata import OPEN_END_TEXT
from cupel.operators.history_edits import with_scd2_metadata
from cupel.operators.skew import Transform, transform_by_key


@dataclass(frozen=True)
class ExtractLayout:
    """Column roles in an extract archive. Deduplication keeps the row with the highest `precedence` per key and day."""

    keys: tuple[str, ...]
    values: tuple[str, ...]
    day: str
    precedence: tuple[str, ...]

    def by_day(self) -> WindowSpec:
        return Window.partitionBy(quoted(self.keys)).orderBy("_day")


def list_extract_dates(extracts: DataFrame, day_col: str) -> list[date]:
    """Return the distinct extract dates in ascending order. Even a century of dates is small enough to collect."""
    return sorted(
        row[0] for row in extracts.select(column(day_col)).dropna().distinct().collect()
    )


def diff_snapshots(extracts: DataFrame, layout: ExtractLayout) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive extracts, with `old_` and `new_` value columns."""
    # Each row emits up to two events: an insert or update on its own date, and a delete on the next extract date if
    # the key is missing from that extract.
    events_sql = """stack(2,
        _day,
        CASE
            WHEN _continues THEN IF(_values = _earlier, NULL, 'update')
            WHEN _day_before IS NOT NULL THEN 'insert' END,
        IF(_continues, _earlier, NULL),
        _values,
        _day_after, IF(_vanishes, 'delete', NULL), _values, NULL
    ) AS (_on, change_type, _old, _new)"""
    daily_df = _transform_daily_records(
        extracts, layout, _make_adjacent_days_transform(extracts, layout)
    )
    changes = daily_df.selectExpr(*quoted(layout.keys), events_sql).filter(
        "change_type IS NOT NULL"
    )
    return changes.selectExpr(
        f"_on AS {quote(layout.day)}",
        *quoted(layout.keys),
        "change_type",
        *[
            f"_{side}.{quote(name)} AS {quote(f'{side}_{name}')}"
            for side in ("old", "new")
            for name in layout.values
        ],
    )


def backfill_history(extracts: DataFrame, layout: ExtractLayout) -> DataFrame:
    """Build the full SCD2 history, closing a version when its values change or its key is missing from an extract."""
    add_adjacent_days = _make_adjacent_days_transform(extracts, layout)

    def build_versions(daily_df: DataFrame) -> DataFrame:
        df = add_adjacent_days(daily_df).withColumn(
            "_opens", F.expr("NOT (_continues AND _values = _earlier)")
        )
        next_change_date = F.lead(F.expr("IF(_opens, _day, _day_after)")).over(
            layout.by_day()
        )
        end_date = F.when(F.col("_vanishes"), F.col("_day_after")).otherwise(
            next_change_date
        )
        return (
            df.filter("_opens OR _vanishes")
            .withColumn("_end", end_date)
            .filter("_opens")
        )

    return _to_scd2_history(
        _transform_daily_records(extracts, layout, build_versions), layout
    )


def build_change_history(extracts: DataFrame, layout: ExtractLayout) -> DataFrame:
    """Build SCD2 history with a new version for every change. A missing key does not close its version."""

    def build_versions(df: DataFrame) -> DataFrame:
        changes = df.withColumn(
            "_earlier", F.lag("_values").over(layout.by_day())
        ).filter("NOT _values <=> _earlier")
        return changes.withColumn("_end", F.lead("_day").over(layout.by_day()))

    return _to_scd2_history(
        _transform_daily_records(extracts, layout, build_versions), layout
    )


def replay_scd2(extracts: DataFrame, layout: ExtractLayout) -> DataFrame:
    """Reproduce the result of one default SCD2 merge per day, ignoring null-only changes and reverts to past states."""
    has_no_nulls = (
        " AND ".join(
            f"today._values.{name} IS NOT NULL" for name in quoted(layout.values)
        )
        or "true"
    )
    is_in_history = (
        f"{has_no_nulls} AND array_contains(versions._values, today._values)"
    )
    is_new_version = f"{_has_changed_sql('today', 'element_at(versions, -1)', layout)} AND NOT ({is_in_history})"
    merge_sql = f"(versions, today) -> IF({is_new_version}, array_append(versions, today), versions)"
    merged_df = _collect_daily_records(extracts, layout).selectExpr(
        *quoted(layout.keys),
        f"aggregate(_days, array(get(_days, 0)), {merge_sql}) AS _versions",
    )
    explode_sql = "inline(transform(_versions, (v, n) -> struct(v._day, v._values, get(_versions, n + 1)._day AS _end)))"
    history = _to_scd2_history(
        merged_df.selectExpr(*quoted(layout.keys), explode_sql), layout
    )
    return history.withColumn(
        "end_date", F.coalesce(F.col("end_date").cast("string"), F.lit(OPEN_END_TEXT))
    )


def replay_upsert(extracts: DataFrame, layout: ExtractLayout) -> DataFrame:
    """Reproduce the result of one default upsert per day, ignoring rows that differ only in nulls."""
    merge_sql = f"(stored, today) -> IF({_has_changed_sql('today', 'stored', layout)}, today, stored)"
    merged_df = _collect_daily_records(extracts, layout).selectExpr(
        *quoted(layout.keys),
        "_days[0]._day AS _first_day",
        f"aggregate(_days, _days[0], {merge_sql}) AS _last",
    )
    return merged_df.withColumn("_values", F.col("_last._values")).select(
        *quoted(layout.keys),
        *unpack_struct("_values", layout.values),
        utc_midnight("_first_day").alias("created_date"),
        utc_midnight("_last._day").alias("updated_date"),
        F.expr(job_id("_first_day")).alias("jobrunid"),
    )


def _transform_daily_records(
    extracts: DataFrame, layout: ExtractLayout, transform: Transform
) -> DataFrame:
    """Drop null keys, deduplicate to one (keys, `_day`, `_values`) row per key and day, and apply `transform`."""
    keys = quoted(layout.keys)
    entry = F.struct(
        *quoted(layout.precedence), pack_struct(layout.values).alias("_values")
    )
    df = extracts.filter(~any_null(layout.keys)).select(
        *keys, column(layout.day).alias("_day"), entry.alias("_entry")
    )
    top_values = F.expr("max(_entry)._values AS _values")
    return transform_by_key(
        df,
        layout.keys,
        lambda subset: transform(subset.groupBy(*keys, "_day").agg(top_values)),
    )


def _collect_daily_records(extracts: DataFrame, layout: ExtractLayout) -> DataFrame:
    """Collect each key's records into a date-sorted `_days` array.

    Each merge depends on the previous result, so a key's records must be processed sequentially.
    """
    sorted_days = F.expr("sort_array(collect_list(struct(_day, _values))) AS _days")
    return _transform_daily_records(
        extracts, layout, lambda df: df.groupBy(quoted(layout.keys)).agg(sorted_days)
    )


def _make_adjacent_days_transform(
    extracts: DataFrame, layout: ExtractLayout
) -> Transform:
    """Return a transform that adds the previous and next extract dates and the key's previous values (`_earlier`).

    `_continues` is true if the key was in the previous extract, and `_vanishes` if it is missing from the next one.
    """
    days = list_extract_dates(extracts, layout.day)
    date_rows = zip(days, [None, *days], [*days[1:], None])
    dates_df = F.broadcast(
        create_dataframe(
            extracts.sparkSession,
            date_rows,
            "_day date, _day_before date, _day_after date",
        )
    )
    window = layout.by_day()
    window_cols = {
        "_earlier": F.lag("_values").over(window),
        "_continues": F.coalesce(
            F.lag("_day").over(window) == F.col("_day_before"), F.lit(False)
        ),
        "_vanishes": ~F.lead("_day").over(window).eqNullSafe(F.col("_day_after")),
    }
    return lambda df: df.join(dates_df, "_day").withColumns(window_cols)


def _has_changed_sql(source: str, target: str, layout: ExtractLayout) -> str:
    """Return a SQL predicate that is true if two `_days` entries have different non-null values in any column."""
    condition = " OR ".join(
        f"{source}._values.{name} <> {target}._values.{name}"
        for name in quoted(layout.values)
    )
    return f"({condition or 'false'}) IS TRUE"


def _to_scd2_history(versions: DataFrame, layout: ExtractLayout) -> DataFrame:
    columns = [
        *quoted(layout.keys),
        *unpack_struct("_values", layout.values),
        "_day AS start_date",
        "_end AS end_date",
    ]
    return with_scd2_metadata(versions.selectExpr(*columns))
