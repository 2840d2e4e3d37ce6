"""Standalone readers that load a file or folder without a manifest, exactly as the bronze job would."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.functions.frames import union_all
from cupel.sources.landing import LandingFolder
from cupel.sources.manifest import Source


def read_csv(
    spark: SparkSession, path: str, schema_ddl: str | None = None
) -> DataFrame:
    """The records of CSV files with a header. `columns` are like `id bigint, name string`; else they are inferred."""
    return _read(spark, path, "csv", None, schema_ddl)


def read_excel(
    spark: SparkSession,
    path: str,
    sheet: str | None = None,
    schema_ddl: str | None = None,
) -> DataFrame:
    """Read the named sheet (the first by default) from .xlsx workbooks. See `read_csv` for `schema_ddl`."""
    return _read(spark, path, "excel", sheet, schema_ddl)


def _read(
    spark: SparkSession,
    path: str,
    file_type: str,
    sheet: str | None,
    schema_ddl: str | None,
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl) if schema_ddl else None
    deliveries = LandingFolder(spark).deliveries(
        [Source("files", path, file_type, sheet_name=sheet, columns=schema)]
    )
    for delivery in deliveries:
        if (skipped_df := delivery.skipped_files()) is not None:
            first_skipped = skipped_df.first()
            raise OSError(
                f"cannot read {first_skipped.file_id}: {first_skipped.status}"
            )
    if not deliveries:
        raise FileNotFoundError(f"no {file_type} file under {path}")
    return union_all(delivery.records() for delivery in deliveries)
