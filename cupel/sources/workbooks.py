"""Read many Excel workbooks in a single Spark job.

Python tasks only unzip the files and extract their cells. Column lookup, casting and type inference are Spark
expressions over those rows, and need no shuffle because a record's cells stay in one row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import islice
from threading import Lock

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from cupel.errors import SchemaError
from cupel.functions.casts import type_bits
from cupel.functions.columns import quote, to_sql_literal
from cupel.functions.frames import repartition_if_small, union_all
from cupel.sources import xlsx
from cupel.sources.delivery import Delivery
from cupel.sources.manifest import Source
from cupel.storage.scratch import materialize

cloudpickle.register_pickle_by_value(xlsx)

_SHEET_SCHEMA = (
    "bronze_table string, status string, header array<string>, "
    "row_no int, cells map<string, struct<kind: string, text: string, number: double>>"
)
_ROWS_PER_BATCH = 10_000

# To store a cell of any kind in a string column, format it as the first of these types that it fits.
_STRINGIFIABLE_TYPES = (
    StringType(),
    LongType(),
    DoubleType(),
    BooleanType(),
    TimestampNTZType(),
)

# Excel serial dates (days since 1899-12-30) for 1970-01-01, 0001-01-01 and 9999-12-31.
_UNIX_EPOCH = 25_569
_FIRST_DAY = -693_593
_LAST_DAY = 2_958_465


def scan_sheets(workbooks_df: DataFrame, sheets: Column) -> DataFrame:
    """Open each workbook (`file_id`, `delivery_date`, `xlsx_bytes`) once and read the requested `sheets`.

    `sheets` maps entry names to sheet names, where null selects the first sheet. Each workbook and entry
    (`bronze_table`) produces one row with a `status` (ok, no_sheet or unreadable) and the sheet's `header`, plus
    one row per record with its `row_no` and its non-null `cells` keyed by column name.
    """
    input_df = workbooks_df.select(
        "file_id", "delivery_date", "xlsx_bytes", sheets.alias("sheets")
    )
    schema = StructType(
        [
            *input_df.select("file_id", "delivery_date").schema,
            *StructType.fromDDL(_SHEET_SCHEMA),
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    iter_sheet_rows = xlsx.iter_sheet_rows
    corrupt_workbook_errors = xlsx.CORRUPT_WORKBOOK_ERRORS

    def to_record_batches(
        file_metadata: dict, rows: Iterator[dict]
    ) -> Iterator[pa.RecordBatch]:
        while chunk := [file_metadata | row for row in islice(rows, _ROWS_PER_BATCH)]:
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    def parse_workbook(
        xlsx_bytes: bytes | None, sheets: list, **file_metadata: object
    ) -> list[pa.RecordBatch]:
        """Parse one workbook, buffering all batches so that a corrupt file never emits partial records."""
        try:
            return list(
                to_record_batches(
                    file_metadata, iter_sheet_rows(xlsx_bytes or b"", sheets)
                )
            )
        except corrupt_workbook_errors:
            return list(
                to_record_batches(
                    file_metadata,
                    (
                        dict(bronze_table=entry, status="unreadable")
                        for entry, _ in sheets
                    ),
                )
            )

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(batch.num_rows):
                yield from parse_workbook(**batch.slice(row_index, 1).to_pylist()[0])

    return repartition_if_small(input_df.where("size(sheets) > 0")).mapInArrow(
        parse_workbooks, schema
    )


def sheet_map(**sheets: str | None) -> Column:
    """Build a `sheets` argument for `scan_sheets` that selects the same sheets from every workbook."""
    return F.map_from_arrays(F.lit(list(sheets)), F.lit(list(sheets.values()))).cast(
        "map<string, string>"
    )


def manifest_sheets(specs: Sequence[Source]) -> Column:
    """Build a `sheets` argument for `scan_sheets` from the entries that match each workbook's `read_path`."""
    sheets = sheet_map()
    for path in sorted({spec.read_path for spec in specs}):
        sheets_by_entry = {
            spec.name: spec.sheet_name for spec in specs if spec.read_path == path
        }
        sheets = F.when(
            F.col("read_path") == path, sheet_map(**sheets_by_entry)
        ).otherwise(sheets)
    return sheets


def skipped_workbooks(scanned_df: DataFrame) -> DataFrame:
    """Return one row per entry and workbook that is unreadable or is missing the entry's sheet."""
    return scanned_df.where("status <> 'ok'").select(
        "bronze_table", "delivery_date", "file_id", "status"
    )


def cell_value(column_name: str, data_type: DataType | None) -> Column:
    """Return the cell in `column_name` as `data_type`, or null if the cell's kind does not match.

    If `data_type` is None, a cell of any kind is converted to a string.
    """
    return F.expr(_value_sql(_cell_sql(column_name), data_type))


def parse_typed_records(
    scanned_df: DataFrame,
    schema: StructType,
    *lineage_exprs: str,
    keep_mixed: bool = False,
) -> DataFrame:
    """Return one row per record, with the SQL expressions `lineage_exprs` followed by the columns of `schema`.

    With `keep_mixed`, string columns accept cells of any kind, so mixed-type columns lose no values.
    """
    types = [
        None if keep_mixed and field.dataType == StringType() else field.dataType
        for field in schema
    ]
    value_exprs = [
        f"{_value_sql(f'_c{n}', types[n])} AS {quote(name)}"
        for n, name in enumerate(schema.names)
    ]
    cell_exprs = [f"{_cell_sql(name)} AS _c{n}" for n, name in enumerate(schema.names)]
    return (
        scanned_df.where("row_no IS NOT NULL")
        .selectExpr("*", *cell_exprs)
        .selectExpr(*lineage_exprs, *value_exprs)
    )


def explode_cells(scanned_df: DataFrame) -> DataFrame:
    """Return one row per non-null cell, for sheets with an unknown schema."""
    cells_df = scanned_df.select(
        "bronze_table",
        "file_id",
        "row_no",
        F.explode("cells").alias("column_name", "cell"),
    )
    return cells_df.selectExpr(
        "bronze_table",
        "file_id",
        "row_no",
        "column_name",
        "cell.kind AS cell_kind",
        f"{_value_sql('cell', StringType())} AS text_value",
        "CASE WHEN cell.kind IN ('number', 'boolean') THEN cell.number END AS number_value",
        f"{_value_sql('cell', DateType())} AS date_value",
    )


@dataclass(frozen=True)
class _StoredScan:
    """The materialized scan that contains a delivery's sheets, with file counts per status and header name."""

    scanned: DataFrame
    summary: list[Row]


class Uploads:
    """The workbooks of a set of deliveries, each with a `read_path`. Every file is parsed once, on first use."""

    def __init__(self, files_df: DataFrame, specs: Sequence[Source]):
        self._files, self._specs = files_df, specs
        self._opened: dict[tuple[str, date], _StoredScan] = {}
        self._lock = Lock()

    def open(self, deliveries: Sequence[Delivery]) -> list[_StoredScan]:
        delivery_keys = [(delivery.spec.name, delivery.day) for delivery in deliveries]
        with self._lock:
            if unscanned_days := sorted(
                {day for _, day in set(delivery_keys) - set(self._opened)}
            ):
                self._opened |= self._scan(unscanned_days)
        return [self._opened[key] for key in delivery_keys]

    def _scan(self, days: list[date]) -> dict[tuple[str, date], _StoredScan]:
        scanned_df = scan_sheets(
            self._files.where(F.col("delivery_date").isin(days)),
            manifest_sheets(self._specs),
        )
        scanned_df = materialize(scanned_df, "sheets", "bronze_table", "delivery_date")
        headers_df = scanned_df.where("status IS NOT NULL").select(
            "bronze_table",
            "delivery_date",
            "status",
            F.posexplode_outer("header").alias("place", "name"),
        )
        summary_df = headers_df.groupBy(
            "bronze_table", "delivery_date", "status", "name"
        ).agg(
            F.expr("min(coalesce(place, 0)) AS place"),
            F.expr("count_if(coalesce(place, 0) = 0) AS n_files"),
        )
        scans = {
            (spec.name, day): _StoredScan(scanned_df, [])
            for spec in self._specs
            for day in days
        }
        for row in sorted(
            summary_df.collect(), key=lambda row: (row.place, row.name or "")
        ):
            scans[row.bronze_table, row.delivery_date].summary.append(row)
        return scans


@dataclass(frozen=True)
class SheetDelivery(Delivery):
    """One entry's sheet across all workbooks delivered on one day."""

    uploads: Uploads

    @property
    def column_names(self) -> tuple[str, ...]:
        return tuple(row.name for row in self._summary() if row.name is not None)

    @property
    def n_workbooks(self) -> int:
        """The number of workbooks that contain the sheet."""
        return sum(row.n_files for row in self._summary() if row.status == "ok")

    @staticmethod
    def open_together(deliveries: Sequence[SheetDelivery]) -> None:
        for uploads in {delivery.uploads for delivery in deliveries}:
            uploads.open(
                [delivery for delivery in deliveries if delivery.uploads is uploads]
            )

    @staticmethod
    def read_together(
        deliveries: Sequence[SheetDelivery], schema: StructType
    ) -> DataFrame:
        is_inferred = not deliveries[0].spec.columns
        return parse_typed_records(
            _read_scanned_rows(deliveries),
            schema,
            "delivery_date AS _day",
            keep_mixed=is_inferred,
        )

    @staticmethod
    def types_together(deliveries: Sequence[SheetDelivery]) -> DataFrame:
        type_bits_sql = f"""CASE cell.kind
            WHEN 'number' THEN CASE
                WHEN {_is_integer_sql("cell", 32)} THEN {type_bits("int", "bigint", "double")}
                WHEN {_is_integer_sql("cell", 64)} THEN {type_bits("bigint", "double")}
                ELSE {type_bits("double")} END
            WHEN 'boolean' THEN {type_bits("boolean")}
            WHEN 'date' THEN {type_bits("timestamp")}
            ELSE 0 END"""
        cells_df = _read_scanned_rows(deliveries).select(
            "delivery_date", F.explode("cells").alias("column_name", "cell")
        )
        return cells_df.groupBy("delivery_date", "column_name").agg(
            F.bit_and(F.expr(type_bits_sql)).alias("type_bits")
        )

    def skipped_files(self) -> DataFrame | None:
        return (
            skipped_workbooks(_read_scanned_rows([self]))
            if any(row.status != "ok" for row in self._summary())
            else None
        )

    def _summary(self) -> list[Row]:
        return self.uploads.open([self])[0].summary


def find_deliveries(
    workbooks_df: DataFrame,
    specs: Sequence[Source],
    fingerprints: Mapping[tuple[str, date], str],
) -> list[SheetDelivery]:
    """Return the deliveries for `specs` in `workbooks_df`, given fingerprints keyed by read path and day."""
    uploads = Uploads(workbooks_df, specs)
    return [
        SheetDelivery(spec, day, fingerprint, uploads)
        for spec in specs
        for (path, day), fingerprint in fingerprints.items()
        if path == spec.read_path
    ]


def _read_scanned_rows(deliveries: Sequence[SheetDelivery]) -> DataFrame:
    """Read the scanned rows for one entry's deliveries, pruning the partitions of other entries and days."""
    SheetDelivery.open_together(deliveries)
    days_by_scan = defaultdict(list)
    for delivery in deliveries:
        days_by_scan[delivery.uploads.open([delivery])[0].scanned].append(delivery.day)
    matches_entry = F.col("bronze_table") == deliveries[0].spec.name
    return union_all(
        df.where(matches_entry & F.col("delivery_date").isin(days))
        for df, days in days_by_scan.items()
    )


def _cell_sql(column_name: str) -> str:
    return f"try_element_at(cells, {to_sql_literal(column_name)})"


def _is_integer_sql(cell: str, n_bits: int) -> str:
    limit = f"{2 ** (n_bits - 1)}D"
    return f"{cell}.number % 1 = 0 AND {cell}.number >= -{limit} AND {cell}.number < {limit}"


def _value_sql(cell: str, data_type: DataType | None) -> str:
    """Build SQL that converts the struct `cell` to `data_type`, as described in `cell_value`."""
    if data_type is None:
        return f"coalesce({', '.join(f'string({_value_sql(cell, candidate_type)})' for candidate_type in _STRINGIFIABLE_TYPES)})"
    epoch_millis = f"""CASE
        WHEN {cell}.number >= {_FIRST_DAY} AND {cell}.number < {_LAST_DAY + 1}
        THEN CAST(rint(({cell}.number - {_UNIX_EPOCH}) * 86400000) AS bigint) END"""
    match data_type:
        case StringType():
            kind, value = "text", f"{cell}.text"
        case IntegralType():
            integer_cast = f"try_cast({cell}.number AS {data_type.simpleString()})"
            kind = "number"
            value = f"CASE WHEN {_is_integer_sql(cell, 64)} THEN {integer_cast} END"
        case NumericType():
            kind = "number"
            value = f"try_cast({cell}.number AS {data_type.simpleString()})"
        case BooleanType():
            kind, value = "boolean", f"{cell}.number = 1"
        case DateType():
            kind = "date"
            value = (
                f"date_from_unix_date(CAST(floor(({epoch_millis}) / 86400000) AS int))"
            )
        case TimestampType():
            kind = "date"
            value = f"timestamp_millis({epoch_millis})"
        case TimestampNTZType():
            kind = "date"
            value = f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.001' SECOND * ({epoch_millis})"
        case _:
            raise SchemaError(f"a workbook cell cannot hold {data_type.simpleString()}")
    return f"CASE WHEN {cell}.kind = '{kind}' THEN {value} END"
