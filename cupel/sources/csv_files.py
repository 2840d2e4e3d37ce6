"""CSV delivery reader that reads each file exactly once.

A single scan splits the files into cells and stages them as strings in scratch space. Header discovery, type inference,
validation and casting all use the staged data. Each record references its own file's header, so senders may add, rename
and reorder columns. Headers and records with an unclosed quote are written to a separate partition, so they can be
found without scanning other records.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.errors import SchemaError
from cupel.functions.casts import compatible_type_mask, try_cast_sql
from cupel.functions.columns import quote, quoted, to_sql_literal
from cupel.functions.frames import labelled, union_all, with_expressions
from cupel.sources import csv_splits, csv_text
from cupel.sources.delivery import Delivery, DropLocation
from cupel.storage.files import Files
from cupel.storage.scratch import Scratch, create_scratch_folder, scratch_space

# If one scan finds more distinct headers than this, the files are assumed to have no header row.
MAX_HEADERS = 100_000

# Sentinel read path index for the partition that holds a scan's headers and records with an unclosed quote.
_NOTABLE = -1

DeliveryKey = tuple[str, date]
"""A (read path, delivery date) pair."""

RecordScan = Callable[[Collection[DeliveryKey], Scratch], DataFrame]
"""Returns `csv_text.split_records` output for the given deliveries, with `read_path`, `delivery_date` and `_file`."""


@dataclass(frozen=True)
class _StoredCells:
    """The staged cells of one scan, with one partition per non-empty delivery."""

    spark: SparkSession
    root: str
    schema: StructType

    def read(self, folders: Iterable[str]) -> DataFrame:
        """Read the given partition folders. Unlike a filter, this limits the planner's size estimate to them."""
        return self.spark.read.schema(self.schema).parquet(*sorted(folders))


@dataclass
class _ParsedDelivery:
    """A delivery's staging location, its headers by ID, and any records with an unclosed quote."""

    cells: _StoredCells
    folders: set[str]
    headers: dict[int, list[str | None]] = field(default_factory=dict)
    unclosed: DataFrame | None = None


class CsvFiles:
    """A cache of parsed CSV deliveries. Each is parsed on first use, or batched with others on request."""

    def __init__(self, spark: SparkSession, scan: RecordScan):
        self._spark, self._scan = spark, scan
        self._parsed: dict[DeliveryKey, _ParsedDelivery] = {}
        self._lock = Lock()

    def parse(self, delivery_keys: Sequence[DeliveryKey]) -> list[_ParsedDelivery]:
        with self._lock:
            if missing := sorted(set(delivery_keys) - set(self._parsed)):
                self._parsed |= self._store(missing)
        return [self._parsed[key] for key in delivery_keys]

    def _store(
        self, delivery_keys: Sequence[DeliveryKey]
    ) -> dict[DeliveryKey, _ParsedDelivery]:
        paths = sorted({path for path, _ in delivery_keys})
        with scratch_space(self._spark, "csv-lines") as scratch:
            cells = self._scan(delivery_keys, scratch).withColumns(
                {
                    "read_path": F.array_position(F.lit(paths), F.col("read_path")) - 1,
                    "_header": F.when(
                        F.expr("_is_header AND NOT _is_unclosed"),
                        csv_text.split_cells("_record"),
                    ),
                    "_cells": F.expr(
                        f"IF(_is_header OR _is_unclosed, NULL, {csv_text.raw_cells('_record')})"
                    ),
                    "_file": F.when(F.col("_is_unclosed"), F.col("_file")),
                }
            )
            partition_exprs = {
                "_path_no": f"IF(_is_header OR _is_unclosed, {_NOTABLE}, read_path)",
                "_day": "IF(_is_header OR _is_unclosed, NULL, delivery_date)",
            }
            cells = with_expressions(cells, partition_exprs).drop(
                "_record", "_is_header", "_is_unclosed"
            )
            stored = _StoredCells(
                self._spark,
                f"{create_scratch_folder(self._spark, 'csv-cells')}/rows",
                cells.drop(*partition_exprs).schema,
            )
            cells.write.partitionBy(*partition_exprs).parquet(stored.root)
        files = Files(self._spark)
        parsed = {
            (path, day): _ParsedDelivery(
                stored,
                set(
                    files.glob(f"{stored.root}/_path_no={paths.index(path)}/_day={day}")
                ),
            )
            for path, day in delivery_keys
        }

        headers_and_unclosed = stored.read(
            files.glob(f"{stored.root}/_path_no={_NOTABLE}/_day=*")
        )
        header_rows = (
            headers_and_unclosed.select(
                "read_path", "delivery_date", "_header_id", "_header"
            )
            .distinct()
            .take(MAX_HEADERS + 1)
        )
        if len(header_rows) > MAX_HEADERS:
            raise SchemaError(
                f"the files of {paths} have over {MAX_HEADERS} different first records, so no headers"
            )
        for path_index, day, header_id, header in header_rows:
            delivery = parsed[paths[path_index], day]
            if header is None:
                matches_delivery = (F.col("read_path") == path_index) & (
                    F.col("delivery_date") == day
                )
                delivery.unclosed = headers_and_unclosed.filter(
                    matches_delivery & F.col("_header").isNull()
                )
            else:
                delivery.headers[header_id] = header
        return parsed


@dataclass(frozen=True)
class CsvDelivery(Delivery):
    files: CsvFiles

    @property
    def key(self) -> DeliveryKey:
        return self.spec.read_path, self.day

    @property
    def column_names(self) -> tuple[str, ...]:
        headers = sorted(self._parsed().headers.values(), key=repr)
        return tuple(
            dict.fromkeys(
                name for header in headers for name in header if name is not None
            )
        )

    @staticmethod
    def open_together(deliveries: Sequence[CsvDelivery]) -> None:
        for files in {delivery.files for delivery in deliveries}:
            files.parse(
                [delivery.key for delivery in deliveries if delivery.files is files]
            )

    @staticmethod
    def read_together(
        deliveries: Sequence[CsvDelivery], schema: StructType
    ) -> DataFrame:
        return read_records(deliveries, schema, "delivery_date AS _day")

    @staticmethod
    def types_together(deliveries: Sequence[CsvDelivery]) -> DataFrame:
        records, headers = _records(deliveries)
        cells = records.selectExpr(
            "delivery_date", "_header_id", "posexplode(_cells) AS (place, cell)"
        )
        cells = cells.withColumn("text", F.expr(csv_text.cell_text("cell")))
        type_mask = F.bit_and(
            compatible_type_mask("text", deliveries[0].spec.iso_times)
        ).alias("type_bits")
        masks_by_position = cells.groupBy("delivery_date", "_header_id", "place").agg(
            type_mask
        )

        def build_column_name_sql(header: list[str | None]) -> str:
            return f"get(array({', '.join(to_sql_literal(name) if name else 'NULL' for name in header)}), place)"

        name = F.expr(_build_header_case_sql(headers, build_column_name_sql)).alias(
            "column_name"
        )
        return masks_by_position.groupBy("delivery_date", name).agg(
            F.bit_and("type_bits").alias("type_bits")
        )

    def skipped_files(self) -> DataFrame | None:
        if (unclosed := self._parsed().unclosed) is None:
            return None
        return unclosed.selectExpr(
            "_file AS file_id", "delivery_date", "'unclosed_quote' AS status"
        )

    def _parsed(self) -> _ParsedDelivery:
        return self.files.parse([self.key])[0]


def scan_drop_locations(
    spark: SparkSession,
    locations: Mapping[str, DropLocation],
    large_keys: Collection[DeliveryKey],
    partition_columns: Sequence[str] = (),
) -> RecordScan:
    """Build a `RecordScan` over the files in the given drop locations.

    `large_keys` identifies deliveries that contain a large file. `partition_columns` come from `name=value` folders.
    """

    def read_text_files(
        delivery_keys: Iterable[DeliveryKey], **options: object
    ) -> Iterable[DataFrame]:
        days_by_path = defaultdict(list)
        for path, day in delivery_keys:
            days_by_path[path].append(day)
        for path, days in days_by_path.items():
            yield labelled(
                locations[path].scan(
                    spark.read.format("text").options(**options), days
                ),
                read_path=path,
            )

    def scan(delivery_keys: Collection[DeliveryKey], scratch: Scratch) -> DataFrame:
        columns = [
            "read_path",
            "delivery_date",
            *quoted(partition_columns),
            "_metadata.file_path AS _file",
            "value",
        ]
        position_exprs = [
            "_metadata.file_block_start AS _split",
            "monotonically_increasing_id() AS _line_no",
        ]
        is_large = csv_splits.is_large_file()
        small_files = union_all(
            files.filter(~is_large).selectExpr(*columns)
            for files in read_text_files(delivery_keys, wholetext=True)
        )
        large_file_records = [
            csv_splits.assemble_records(
                lines.filter(is_large).selectExpr(*columns, *position_exprs), scratch
            )
            for lines in read_text_files(
                set(delivery_keys) & set(large_keys), lineSep="\n"
            )
        ]
        return union_all(
            [csv_text.split_records(small_files, "value"), *large_file_records]
        )

    return scan


def read_records(
    deliveries: Sequence[CsvDelivery], schema: StructType, *lineage_exprs: str
) -> DataFrame:
    """Read typed records from deliveries of one manifest entry, with `lineage_exprs` as the leading columns.

    These SQL expressions can reference `delivery_date` and the scan's lineage columns.
    """
    records, headers = _records(deliveries)

    def build_cell_sql(name: str) -> str:
        position_sql = _build_header_case_sql(
            headers, lambda header: str(header.index(name) if name in header else -1)
        )
        return f"get(_cells, int({position_sql}))"

    text_exprs = [
        f"{csv_text.cell_text(build_cell_sql(name))} AS _text{n}"
        for n, name in enumerate(schema.names)
    ]
    cast_exprs = [
        f"{try_cast_sql(f'_text{n}', column.dataType, deliveries[0].spec.iso_times)} AS {quote(column.name)}"
        for n, column in enumerate(schema)
    ]
    return records.selectExpr("*", *text_exprs).selectExpr(*lineage_exprs, *cast_exprs)


def _records(
    deliveries: Sequence[CsvDelivery],
) -> tuple[DataFrame, dict[int, list[str | None]]]:
    """Return the staged records and all headers for deliveries of one manifest entry."""
    CsvDelivery.open_together(deliveries)
    folders_by_scan, headers = defaultdict(set), {}
    for delivery in deliveries:
        (parsed,) = delivery.files.parse([delivery.key])
        folders_by_scan[parsed.cells] |= parsed.folders
        headers |= parsed.headers
    rows = union_all(cells.read(folders) for cells, folders in folders_by_scan.items())
    return rows.filter("_cells IS NOT NULL"), headers


def _build_header_case_sql(
    headers: Mapping[int, list[str | None]],
    build_sql: Callable[[list[str | None]], str],
) -> str:
    """Build SQL that selects the `build_sql(header)` expression matching each record's header."""
    cases = {
        header_id: build_sql(header) for header_id, header in sorted(headers.items())
    }
    if len(distinct_exprs := set(cases.values())) <= 1:
        return distinct_exprs.pop() if distinct_exprs else "CAST(NULL AS string)"
    return f"CASE _header_id {' '.join(f'WHEN {header_id}L THEN {sql}' for header_id, sql in cases.items())} END"
