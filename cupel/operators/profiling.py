"""Exact table profiling: column statistics and per-run audit counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from cupel.functions.casts import type_name
from cupel.functions.columns import column, quote, quoted
from cupel.functions.dates import utc_day
from cupel.functions.frames import create_dataframe, labelled, union_all
from cupel.functions.metadata import Strategy, version_end_date

COLUMN_STATS_SCHEMA = (
    "column_name string, column_no int, data_type string, n_rows bigint, n_null bigint"
)


def describe(table: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Return one `COLUMN_STATS_SCHEMA` row per column, numbered from 1. `names` can supply the source column names."""
    null_counts_sql = ", ".join(
        f"count_if({name} IS NULL)" for name in quoted(table.columns)
    )
    counts = table.selectExpr(
        "count(1) AS n_rows", f"array({null_counts_sql}) AS nulls"
    )
    type_names = F.lit([type_name(field.dataType) for field in table.schema])
    return counts.selectExpr("n_rows", "posexplode(nulls) AS (place, n_null)").select(
        F.get(F.lit(list(names or table.columns)), "place").alias("column_name"),
        F.expr("place + 1 AS column_no"),
        F.get(type_names, "place").alias("data_type"),
        "n_rows",
        "n_null",
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Compute `n_rows`, `n_null`, `n_distinct`, `n_top` (count of the most frequent value) and `max_length` per column.

    The table is scanned once. Values are unpivoted into one column per data type to avoid comparing them as strings.
    """
    unpivoted, value_columns = _unpivot_by_type(table)
    value_counts = unpivoted.groupBy("place", *value_columns.values()).count()
    value_counts = value_counts.withColumn(
        "is_null",
        F.expr(" AND ".join(f"{name} IS NULL" for name in value_columns.values())),
    )
    string_column = value_columns.get(StringType(), "NULL")
    stats = value_counts.groupBy("place").agg(
        F.expr("sum(count) AS n_rows"),
        F.expr("sum(count) FILTER (WHERE is_null) AS n_null"),
        F.expr("count_if(NOT is_null) AS n_distinct"),
        F.expr("max(count) FILTER (WHERE NOT is_null) AS n_top"),
        F.expr(f"max(length({string_column})) AS max_length"),
    )
    columns_df = create_dataframe(
        table.sparkSession, enumerate(table.columns), "place int, column_name string"
    )
    return (
        columns_df.join(stats, "place", "left")
        .drop("place")
        .fillna(0, ["n_rows", "n_null", "n_distinct", "n_top"])
    )


def count_first_seen_values(table: DataFrame, step_column: str) -> DataFrame:
    """Count the values first seen at each step in `step_column` (`n_values`), for every other column (index `place`).

    Nulls are ignored. The table is scanned once, and a running sum of the result gives the cumulative distinct count.
    """
    unpivoted, value_columns = _unpivot_by_type(table, step_column)
    non_null_values = unpivoted.filter(
        " OR ".join(f"{name} IS NOT NULL" for name in value_columns.values())
    )
    first_seen = non_null_values.groupBy("place", *value_columns.values()).agg(
        F.min(column(step_column)).alias(step_column)
    )
    return first_seen.groupBy(column(step_column), "place").agg(
        F.expr("count(1) AS n_values")
    )


def audit_job_runs(tables: Mapping[str, tuple[DataFrame, Strategy]]) -> DataFrame:
    """Derive `n_inserted`, `n_changed` and `n_rows_after` per `silver_table` and `run_date` from the metadata columns.

    jobrunid cannot be used for this, because closing a version overwrites it and updating a row does not.
    """
    events = union_all(
        labelled(_row_events(*table_and_strategy), silver_table=name)
        for name, table_and_strategy in tables.items()
    )
    daily_counts = events.groupBy("silver_table", "run_date").agg(
        F.expr("count_if(is_change = 0) AS n_inserted"),
        F.expr("count_if(is_change = 1) AS n_changed"),
    )
    cumulative_window = Window.partitionBy("silver_table").orderBy("run_date")
    return daily_counts.withColumn(
        "n_rows_after", F.sum("n_inserted").over(cumulative_window)
    )


def _unpivot_by_type(
    table: DataFrame, *id_columns: str
) -> tuple[DataFrame, dict[DataType, str]]:
    """Unpivot all columns except `id_columns` into a column index (`place`) and one value column per data type.

    Return the unpivoted DataFrame and a mapping from data type to value column name.
    """
    fields = table.drop(*id_columns).schema.fields
    value_columns = {
        data_type: f"value{i}"
        for i, data_type in enumerate(dict.fromkeys(field.dataType for field in fields))
    }
    stack_args = ", ".join(
        ", ".join(
            [
                str(index),
                *(
                    quote(field.name) if field.dataType == data_type else "NULL"
                    for data_type in value_columns
                ),
            ]
        )
        for index, field in enumerate(fields)
    )
    stack_sql = f"stack({len(fields)}, {stack_args}) AS (place, {', '.join(value_columns.values())})"
    return table.selectExpr(*quoted(id_columns), stack_sql), value_columns


def _row_events(table: DataFrame, strategy: Strategy) -> DataFrame:
    """Return one event for each row's insert date and another for its last change date, if any."""
    if strategy is Strategy.SCD2:
        insert_date = F.col("start_date")
        change_date = version_end_date(table)
    elif strategy is Strategy.UPSERT:
        insert_date = utc_day("created_date")
        change_date = F.when(
            F.expr("updated_date > created_date"), utc_day("updated_date")
        )
    else:
        insert_date = utc_day("start_date")
        change_date = F.lit(None).cast("date")
    return table.select(
        F.posexplode(F.array(insert_date, change_date)).alias("is_change", "run_date")
    ).dropna()
