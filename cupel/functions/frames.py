"""Helpers for creating small DataFrames, combining DataFrames, and updating their columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.functions.columns import quote, quoted

# Typical Parquet row group size. A scan cannot split a row group across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Using Arrow gives the planner its exact size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    # Each union analyzes its entire subplan, so combine the DataFrames as a balanced tree.
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def labelled(rows: DataFrame, **labels: object) -> DataFrame:
    """Prepend a literal column for each label."""
    return rows.select(
        *[F.lit(value).alias(name) for name, value in labels.items()], "*"
    )


def with_expressions(rows: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Append columns from a mapping of column name to SQL expression."""
    return rows.selectExpr(
        "*", *[f"{sql} AS {quote(name)}" for name, sql in expressions.items()]
    )


def update_where(
    rows: DataFrame, condition: str, assignments: Mapping[str, str]
) -> DataFrame:
    """Apply the equivalent of `UPDATE rows SET assignments WHERE condition`, preserving column order and casing."""
    sql_by_name = {name.lower(): sql for name, sql in assignments.items()}
    select_exprs = [
        (
            f"IF({condition}, {sql_by_name[name.lower()]}, {col}) AS {col}"
            if name.lower() in sql_by_name
            else col
        )
        for name, col in zip(rows.columns, quoted(rows.columns))
    ]
    return rows.selectExpr(*select_exprs)


def total(col: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(col), F.lit(0))


def repartition_if_small(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition for compute-heavy work if the scan would leave cores idle. Large inputs are not shuffled.

    When repartitioning, rows with equal `keys` go to the same partition.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if estimate_size_bytes(rows) >= n_cores * _ROW_GROUP_BYTES
        else rows.repartition(n_cores, *keys)
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate without running a job. Only used to choose between equivalent plans."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
