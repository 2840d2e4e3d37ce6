"""Load strategies and the metadata columns that each adds to a silver table.

All other columns, including keys, are business columns.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from cupel.errors import SchemaError
from cupel.functions.casts import parse
from cupel.functions.columns import exclude_names
from cupel.functions.frames import with_expressions
from cupel.run import Run


class Strategy(Enum):
    """Strategy for merging a batch into a silver table. Values match those used in the manifest."""

    SCD2 = "SCD-Type2"
    UPSERT = "Upsert"
    INSERT_ONLY = "Insertsonly"


# The metadata columns of each strategy, in table order.
METADATA_COLUMNS = {
    Strategy.SCD2: ("start_date", "end_date", "iscurrent", "jobrunid"),
    Strategy.UPSERT: ("created_date", "updated_date", "jobrunid"),
    Strategy.INSERT_ONLY: ("start_date", "jobrunid"),
}

# Sentinel that marks an open version when end_date is stored as a string.
OPEN_END_TEXT = "null"

# SQL predicate that matches current SCD2 versions. It never evaluates to null.
IS_CURRENT = "(iscurrent <=> 1)"


def business_columns(df: DataFrame, strategy: Strategy) -> list[str]:
    return exclude_names(df.columns, METADATA_COLUMNS[strategy])


def business_schema(schema: StructType, strategy: Strategy) -> StructType:
    return StructType(
        [
            schema[name]
            for name in exclude_names(schema.names, METADATA_COLUMNS[strategy])
        ]
    )


def insert_metadata_sql(
    strategy: Strategy, run: Run, *, real_end_dates: bool = False
) -> dict[str, str]:
    """Return the SQL expression for each metadata column of a row inserted by `run`."""
    timestamp_sql = f"TIMESTAMP_LTZ '{run.time.isoformat()}'"
    exprs_by_strategy = {
        Strategy.SCD2: [f"DATE '{run.day}'", open_end_date_sql(real_end_dates), "1"],
        Strategy.UPSERT: [timestamp_sql, timestamp_sql],
        Strategy.INSERT_ONLY: [timestamp_sql],
    }
    return dict(
        zip(METADATA_COLUMNS[strategy], [*exprs_by_strategy[strategy], str(run.job_id)])
    )


def with_insert_metadata(
    df: DataFrame, strategy: Strategy, run: Run, *, real_end_dates: bool = False
) -> DataFrame:
    """Append the metadata columns for rows inserted by `run`."""
    if conflicts := exclude_names(df.columns, business_columns(df, strategy)):
        raise SchemaError(
            f"column(s) {conflicts} are reserved by the {strategy.value} strategy"
        )
    return with_expressions(
        df, insert_metadata_sql(strategy, run, real_end_dates=real_end_dates)
    )


def has_typed_end_dates(df: DataFrame) -> bool:
    """Return whether an SCD2 table stores end_date as a date. By default it is a string: yyyy-MM-dd or 'null'."""
    return any(
        name.lower() == "end_date" and data_type == "date"
        for name, data_type in df.dtypes
    )


def with_typed_end_dates(df: DataFrame) -> DataFrame:
    """Cast an SCD2 table's end_date to a date. Strings that are not valid yyyy-MM-dd dates become null (open)."""
    return (
        df
        if has_typed_end_dates(df)
        else df.withColumn("end_date", version_end_date(df))
    )


def version_end_date(df: DataFrame) -> Column:
    """Return the exclusive end date of each version, or null for open versions."""
    return (
        F.col("end_date") if has_typed_end_dates(df) else parse("end_date", DateType())
    )


def open_end_date_sql(real_end_dates: bool) -> str:
    """Return SQL for the end_date of an open version."""
    return "CAST(NULL AS date)" if real_end_dates else f"'{OPEN_END_TEXT}'"
