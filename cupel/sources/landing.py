"""Delivery discovery in landing folders and in tables that store received files as rows."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.frames import labelled, repartition_if_small, union_all
from cupel.run import Run
from cupel.sources import csv_splits, workbooks
from cupel.sources.csv_bundles import bundle_files
from cupel.sources.csv_files import (
    CsvDelivery,
    CsvFiles,
    DeliveryKey,
    scan_drop_locations,
)
from cupel.sources.delivery import DAY_FOLDER_PREFIX, Delivery, DropLocation, Spec
from cupel.sources.manifest import Source
from cupel.storage.files import Files
from cupel.storage.scratch import Scratch

Fingerprints = dict[DeliveryKey, str]


class Landing(ABC):
    """Base class for landing zones that receive deliveries."""

    def deliveries(
        self, specs: Sequence[Spec], day: date | None = None
    ) -> list[Delivery[Spec]]:
        """List the deliveries for `specs` on one day or all days, sorted by day and entry, without parsing any files."""
        return sorted(
            self._find(specs, day),
            key=lambda delivery: (delivery.day, delivery.spec.name),
        )

    @abstractmethod
    def _find(self, specs: Sequence[Source], day: date | None) -> Sequence[Delivery]:
        """Return the matching deliveries in any order."""


class LandingFolder(Landing):
    """Files under the entries' read paths, which are relative to `root` unless they are absolute.

    A read path contains one `delivery_date=yyyy-MM-dd` partition per delivery. An unpartitioned read path is a
    file or folder that the source overwrites, and is treated as the delivery for whichever day is being loaded.
    A delivery's fingerprint covers the names, sizes and modification times of its files.
    """

    def __init__(self, spark: SparkSession, root: str = "."):
        self.spark = spark
        self.files = Files(spark)
        self.root = root

    def _find(self, specs: Sequence[Source], day: date | None) -> Sequence[Delivery]:
        locations = {
            spec.read_path: location
            for spec in specs
            if (location := self._drop(spec, day)).days
        }
        if not locations:
            return []
        files_df = union_all(
            labelled(
                location.scan(self.spark.read.format("binaryFile")), read_path=path
            ).select("*", "_metadata")
            for path, location in locations.items()
        )
        file_hash = F.xxhash64("_metadata.file_name", "length", "modificationTime")
        scanned_fingerprints, large_delivery_keys = _fingerprint_deliveries(
            files_df, file_hash, csv_splits.is_large_file()
        )
        fingerprints = {
            (path, day): scanned_fingerprints.get((path, day), "")
            for path, location in locations.items()
            for day in location.days
        }
        workbooks_df = files_df.selectExpr(
            "path AS file_id", "read_path", "delivery_date", "content AS xlsx_bytes"
        )
        return [
            *_build_csv_deliveries(
                specs,
                fingerprints,
                CsvFiles(
                    self.spark,
                    scan_drop_locations(self.spark, locations, large_delivery_keys),
                ),
            ),
            *workbooks.find_deliveries(
                workbooks_df, _filter_by_file_type(specs, "excel"), fingerprints
            ),
        ]

    def _drop(self, spec: Source, day: date | None) -> DropLocation:
        is_absolute = spec.read_path.startswith("/") or ":/" in spec.read_path
        path = spec.read_path if is_absolute else f"{self.root}/{spec.read_path}"
        folders = self.files.glob(f"{path}/{DAY_FOLDER_PREFIX}*")
        if days := sorted(
            {date.fromisoformat(folder.rpartition("=")[2]) for folder in folders}
        ):
            return DropLocation(
                path,
                tuple(folder_day for folder_day in days if day in (None, folder_day)),
                is_dated=True,
            )
        if not self.files.glob(path):
            raise FileNotFoundError(
                f"the read path of {spec.name!r} does not exist: {path}"
            )
        return DropLocation(path, (day or Run.now().day,), is_dated=False)


class CsvArchive(Landing):
    """A table of received CSV files (`read_path`, `delivery_date`, `csv_text`).

    Executors stage the requested rows as files, which are then read like any landing folder. Small files with the
    same delivery and header are compacted, so the staged file count depends on data size, not on input file count.
    The `lineage_cols` become partition columns so that records can be traced to their source; files that differ in
    these columns are never compacted together.
    """

    def __init__(self, files_df: DataFrame, *lineage_cols: str):
        self.files = files_df
        self.origin = lineage_cols

    def _find(self, specs: Sequence[Source], day: date | None) -> Sequence[Delivery]:
        spark = self.files.sparkSession
        paths = sorted({spec.read_path for spec in _filter_by_file_type(specs, "csv")})
        files_df = _filter_by_day(self.files, day).filter(
            F.col("read_path").isin(paths)
        )
        is_large = F.octet_length("csv_text") >= csv_splits.LARGE_FILE_BYTES
        fingerprints, large_delivery_keys = _fingerprint_deliveries(
            files_df, F.xxhash64("csv_text"), is_large
        )

        def scan(delivery_keys: Collection[DeliveryKey], scratch: Scratch) -> DataFrame:
            staging_dir = f"{scratch.folder}/files"
            path_index = F.array_position(F.lit(paths), F.col("read_path")) - 1
            is_requested = F.concat_ws("/", path_index, "delivery_date").isin(
                [f"{paths.index(p)}/{d}" for p, d in delivery_keys]
            )
            # Only a simple predicate is pushed down to the scan, letting it skip the data for other days.
            is_requested &= F.col("delivery_date").isin(
                sorted({d for _, d in delivery_keys})
            )
            requested_df = files_df.filter(is_requested).select(
                path_index.alias("sender"), "delivery_date", *self.origin, "csv_text"
            )
            bundles_df = bundle_files(repartition_if_small(requested_df), "csv_text")
            bundles_df.write.partitionBy(*requested_df.columns[:-1]).option(
                "maxRecordsPerFile", 1
            ).text(staging_dir)
            locations = {
                path: DropLocation(f"{staging_dir}/sender={index}", (), is_dated=True)
                for index, path in enumerate(paths)
            }
            return scan_drop_locations(
                spark, locations, large_delivery_keys, self.origin
            )(delivery_keys, scratch)

        return _build_csv_deliveries(specs, fingerprints, CsvFiles(spark, scan))


class CsvPieces(Landing):
    """A single CSV file of any size, stored as chunk rows (`piece_no`, `piece_text`) split at arbitrary characters."""

    def __init__(self, chunks_df: DataFrame, read_path: str, day: date):
        self.pieces = chunks_df
        self.origin = dict(read_path=read_path, delivery_date=day, _file=read_path)

    def _find(self, specs: Sequence[Source], day: date | None) -> Sequence[Delivery]:
        def scan(_: Collection[DeliveryKey], scratch: Scratch) -> DataFrame:
            lines_df = csv_splits.split_pieces_into_lines(self.pieces, scratch)
            return csv_splits.assemble_records(
                labelled(lines_df, **self.origin), scratch
            )

        chunks_df = _filter_by_day(labelled(self.pieces, **self.origin), day)
        fingerprints, _ = _fingerprint_deliveries(
            chunks_df, F.xxhash64("piece_no", "piece_text"), F.lit(True)
        )
        return _build_csv_deliveries(
            specs, fingerprints, CsvFiles(chunks_df.sparkSession, scan)
        )


class WorkbookArchive(Landing):
    """A table of received workbooks (`file_id`, `read_path`, `delivery_date`, `xlsx_bytes`)."""

    def __init__(self, files_df: DataFrame):
        self.files = files_df

    def _find(self, specs: Sequence[Source], day: date | None) -> Sequence[Delivery]:
        files_df = _filter_by_day(self.files, day)
        fingerprints, _ = _fingerprint_deliveries(
            files_df, F.xxhash64("file_id", "xlsx_bytes"), F.lit(False)
        )
        return workbooks.find_deliveries(
            files_df, _filter_by_file_type(specs, "excel"), fingerprints
        )


class Backlog(Landing):
    """All deliveries in a landing zone, discovered in a single pass and cached for day-by-day loading."""

    def __init__(self, landing: Landing, specs: Sequence[Source]):
        self._deliveries = landing.deliveries(specs)
        self.days = sorted({delivery.day for delivery in self._deliveries})

    def _find(self, specs: Sequence[Source], day: date | None) -> Sequence[Delivery]:
        return [
            delivery
            for delivery in self._deliveries
            if delivery.spec in specs and day in (None, delivery.day)
        ]


def _fingerprint_deliveries(
    files_df: DataFrame, file_hash: Column, is_large: Column
) -> tuple[Fingerprints, set[DeliveryKey]]:
    """Return delivery fingerprints (`file_hash` summed on executors) and the keys of deliveries with a large file."""
    hash_sum = F.sum(file_hash.cast("decimal(20, 0)")).cast("string")
    delivery_stats = (
        files_df.groupBy("read_path", "delivery_date")
        .agg(hash_sum, F.bool_or(is_large))
        .collect()
    )
    large_delivery_keys = {
        (path, day) for path, day, _, has_large_file in delivery_stats if has_large_file
    }
    return {
        (path, day): fingerprint for path, day, fingerprint, _ in delivery_stats
    }, large_delivery_keys


def _build_csv_deliveries(
    specs: Sequence[Source], fingerprints: Fingerprints, files: CsvFiles
) -> list[Delivery]:
    return [
        CsvDelivery(spec, day, fingerprint, files)
        for spec in _filter_by_file_type(specs, "csv")
        for (path, day), fingerprint in fingerprints.items()
        if path == spec.read_path
    ]


def _filter_by_file_type(specs: Sequence[Source], file_type: str) -> list[Source]:
    return [spec for spec in specs if spec.file_type == file_type]


def _filter_by_day(files_df: DataFrame, day: date | None) -> DataFrame:
    return files_df.filter(
        F.col("delivery_date").isNotNull()
        if day is None
        else F.col("delivery_date") == day
    )
