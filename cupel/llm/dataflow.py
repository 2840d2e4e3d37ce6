"""Shared operator utilities: Arrow UDFs over text, deterministic sampling and salted joins for skewed keys."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cupel.functions.columns import column
from cupel.functions.frames import estimate_size_bytes

# Approximate amount of text processed in Python at a time, regardless of Spark's batch size.
CHUNK_BYTES = 2**18

_SMALL_FILE_BYTES = 2**27

ArrowRows = TypeVar("ArrowRows", pa.Array, pa.RecordBatch)
TextFunction = Callable[[list[bytes]], pa.Array]


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_file(df: DataFrame) -> DataFrame:
    """Repartition a single small file, which one task would scan, across all cores. Other inputs are not shuffled."""
    if estimate_size_bytes(df) < _SMALL_FILE_BYTES and len(df.inputFiles()) == 1:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def hash_fraction(*values: Column | str) -> Column:
    """Hash `values` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(2**53)


def bounded_sample(
    df: DataFrame, n_rows: int, max_rows: int, *key: Column | str
) -> DataFrame:
    """Sample approximately, and at most, `max_rows` of the `n_rows` input rows by the hash of `key`."""
    sample_hash = hash_fraction(*key)
    return (
        df.where(sample_hash * n_rows < max_rows).orderBy(sample_hash).limit(max_rows)
    )


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: Column
) -> DataFrame:
    """Left join `df` to `lookup_df`, which must be unique on `join_key`, using salting to handle skewed keys.

    Each key's rows are distributed across partitions by the hash of `salt_by`, and its lookup row is replicated only
    for the salt values that occur.
    """
    salt = F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df.sparkSession)))
    replicated_df = (
        df.select(join_key, salt.alias("_salt")).distinct().join(lookup_df, join_key)
    )
    return (
        df.withColumn("_salt", salt)
        .join(replicated_df, [join_key, "_salt"], "left")
        .drop("_salt")
    )


def chunks(rows: ArrowRows, sizes: pa.Array, chunk_size: int) -> Iterator[ArrowRows]:
    """Split `rows` into consecutive slices whose `sizes` sum to about `chunk_size`. A row is never split."""
    end_offsets = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // chunk_size)) + 1),
        len(rows),
    ]
    return (rows[start:stop] for start, stop in zip(boundaries, boundaries[1:]))


def map_texts(
    text_col: str, result_type: str, func_factory: Callable[[], TextFunction]
) -> Column:
    """Apply a Python function, created once per task by `func_factory`, to a text column through an Arrow UDF.

    The function receives lists of complete UTF-8 texts, with nulls passed as empty. No other column leaves the JVM.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = None
        for texts in batches:
            func = func or func_factory()
            results = [
                func(chunk.to_pylist())
                for chunk in chunks(texts, pc.binary_length(texts), CHUNK_BYTES)
            ]
            yield pa.concat_arrays(results).cast(arrow_type)

    return text_udf(text_or_empty(text_col).cast("binary"))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a top-level column, replacing any existing column of the same name."""
    tmp_col = "_" + max(df.columns, key=len) + "_fields"
    tmp_df = df.withColumn(tmp_col, struct)
    return tmp_df.withColumns(
        {name: column(tmp_col)[name] for name in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)
