"""Split a delivery or batch into valid records to load and invalid records to report back to the source."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.errors import ManifestError
from cupel.functions.frames import labelled, union_all
from cupel.operators import gates
from cupel.parallel import parallel_map
from cupel.plans.quarantine import get_quarantine_table
from cupel.sources import csv_text, workbooks
from cupel.sources.manifest import LoadSpec
from cupel.storage.lake import Lake, Table
from cupel.storage.scratch import materialize

log = logging.getLogger(__name__)


def quarantine_invalid_keys(
    table: Table, source_df: DataFrame, keys: Sequence[str]
) -> tuple[Table, Table]:
    """Write deduplicated rows with valid keys to `table`, and the rest with their `_reason` to its quarantine table.

    In both tables, `_copies` is the number of times the row occurred in `source_df`.
    """
    flagged_df = gates.flag_invalid_keys(source_df, keys)
    return _split(
        table,
        flagged_df,
        F.col("_reason").isNull(),
        flagged_df.drop("_reason").schema,
        flagged_df.schema,
    )


def quarantine_bad_records(
    lake: Lake, files_df: DataFrame, specs: Sequence[LoadSpec]
) -> DataFrame:
    """Split the records of archived CSV files into `sound.<spec name>` tables and their quarantine tables.

    A record is malformed if parsing it with the spec's declared schema would pad it, truncate it or null out a value.
    Return the number of records per file, fault and column.
    """

    def split_records(spec: LoadSpec) -> DataFrame:
        if not spec.columns:
            raise ManifestError(
                f"checking the records of {spec.name!r} needs its declared columns"
            )
        csv_df = files_df.filter(F.col("read_path") == spec.read_path).select(
            "file_id", "delivery_date", "csv_text"
        )
        parsed_df = csv_text.parse_checked_records(csv_df, spec.columns)
        _, quarantine = _split(
            lake.table(f"sound.{spec.name}"),
            parsed_df,
            F.col("faults").isNull(),
            parsed_df.drop("cells", "faults").schema,
            parsed_df.select("file_id", "delivery_date", "cells", "faults").schema,
        )
        return labelled(quarantine.read(), bronze_table=spec.name)

    faults_df = union_all(parallel_map(lake.spark, split_records, specs)).select(
        "*", F.inline("faults")
    )
    grouped_faults = faults_df.groupBy(
        "file_id", "fault", "column_name", "bronze_table", "delivery_date"
    )
    return grouped_faults.agg(F.expr("count(1) AS n_records"))


def scan_workbooks(
    report_table: Table, uploads_df: DataFrame, sheets: Column
) -> DataFrame:
    """Materialize and return the result of `workbooks.scan_sheets`, recording skipped files in `report_table`."""
    scanned_df = materialize(workbooks.scan_sheets(uploads_df, sheets), "sheets")
    if n_skipped := report_table.replace(
        workbooks.skipped_workbooks(scanned_df)
    ).count():
        log.warning(
            "%d sheets are absent or in unreadable workbooks; see %s",
            n_skipped,
            report_table.name,
        )
    return scanned_df


def _split(
    table: Table,
    df: DataFrame,
    is_valid: Column,
    valid_schema: StructType,
    invalid_schema: StructType,
) -> tuple[Table, Table]:
    """Overwrite `table` with the valid rows and its quarantine table with the invalid rows, using a single write."""
    staged = table.stage(
        df.withColumn("_part", F.when(is_valid, "sound").otherwise("faulty")), "_part"
    )
    quarantine = get_quarantine_table(table).publish(
        invalid_schema, staged.parts("faulty")
    )
    return table.publish(valid_schema, staged.parts("sound")), quarantine
