"""Dated CSV backups that preserve bronze data a full refresh would otherwise overwrite."""

from __future__ import annotations

import json
import logging
from datetime import date
from posixpath import basename

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.functions.columns import column
from cupel.storage.files import Files, unique_name

log = logging.getLogger(__name__)

# English month names, so that folder names do not depend on the locale.
MONTHS = "January February March April May June July August September October November December".split()

# These options round-trip every value, except that empty strings become null.
_CSV_OPTIONS = dict(
    header=True,
    escape='"',
    lineSep="\n",
    quoteAll=True,
    multiLine=True,
    ignoreLeadingWhiteSpace=False,
    ignoreTrailingWhiteSpace=False,
    timeZone="UTC",
    timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
)

# Multiline CSV files are not splittable, so write large backups as many files to allow parallel reads.
_RECORDS_PER_FILE = 1_000_000
_SCHEMA_FILE = "_schema.json"
_REVISION_FILE = "_revision-"


def backup_folder(table_name: str, backup_date: date) -> str:
    """Where a backup lies under the backup root, such as RAW/accounts/2024/June/2024-06-01."""
    return f"RAW/{table_name}/{backup_date.year}/{MONTHS[backup_date.month - 1]}/{backup_date.isoformat()}"


class Backups:
    """Manages the backups under a root folder, with at most one per table and date.

    A backup is written to a staging folder and renamed on completion. A committed backup is never
    replaced, so a rerun cannot overwrite the old rows with new ones. `compression` is a codec supported by
    Spark's CSV writer, such as gzip.
    """

    def __init__(self, spark: SparkSession, root: str, compression: str = "none"):
        self.spark = spark
        self.compression = compression
        self.files = Files(spark)
        self.root = self.files.absolute(root)

    def save(self, table_name: str, backup_date: date, df: DataFrame) -> int:
        """Back up `df` unless a backup already exists for the date. Return the number of rows written."""
        folder = f"{self.root}/{backup_folder(table_name, backup_date)}"
        if not df.columns or self.files.exists(folder):
            return 0
        observation = Observation()
        staging_dir = self._write_draft(
            df.observe(observation, F.expr("count(1) AS n_rows"))
        )
        return (
            observation.get["n_rows"]
            if self._finish(staging_dir, folder, df.schema)
            else 0
        )

    def save_each_day(self, table_name: str, df: DataFrame, date_column: str) -> None:
        """Write historical extracts as one backup per date in `date_column`, in a single pass."""
        backup_date = F.coalesce(
            column(date_column).cast("date"),
            F.raise_error(F.lit(f"{date_column} is null")),
        )
        staging_dir = self._write_draft(df.withColumn("_day", backup_date), "_day")
        for path in self.files.glob(f"{staging_dir}/_day=*"):
            folder = backup_folder(
                table_name, date.fromisoformat(path.rpartition("=")[2])
            )
            self._finish(path, f"{self.root}/{folder}", df.schema)

    def folders(self, table_name: str) -> dict[date, str]:
        """Return the table's committed backup folders, relative to the root and keyed by date in ascending order."""
        folders_by_date = {}
        for path in self.files.glob(f"{self.root}/RAW/{table_name}/*/*/????-??-??"):
            year, month, iso_date = path.split("/")[-3:]
            try:
                folders_by_date[date.fromisoformat(iso_date)] = (
                    f"RAW/{table_name}/{year}/{month}/{iso_date}"
                )
            except ValueError:
                continue
        return dict(sorted(folders_by_date.items()))

    def newest(self, table_name: str, as_of_date: date) -> str | None:
        candidates = [
            folder
            for backup_date, folder in self.folders(table_name).items()
            if backup_date <= as_of_date
        ]
        return candidates[-1] if candidates else None

    def read(self, folder: str, schema: StructType | None = None) -> DataFrame:
        """Read a backup, using its saved schema unless `schema` is given."""
        path = f"{self.root}/{folder}"
        schema = schema or StructType.fromJson(
            json.loads(self.files.read_text(f"{path}/{_SCHEMA_FILE}"))
        )
        if revision := self._revision(path):
            path = (
                f"{path}/{self.files.read_text(f'{path}/{_REVISION_FILE}{revision}')}-*"
            )
        return (
            self.spark.read.schema(schema)
            .options(mode="FAILFAST", **_CSV_OPTIONS)
            .csv(path)
        )

    def revise(self, folder: str, df: DataFrame) -> list[str]:
        """Rewrite a committed backup with `df`, as required for data erasure. A single marker file commits the change.

        Old files written by this run are deleted. The rest are returned for an operator to delete.
        """
        path = f"{self.root}/{folder}"
        prefix = unique_name("revised")
        staging = self._write_draft(df)
        old_files = self.files.glob(f"{path}/[!_.]*")
        for file in self.files.glob(f"{staging}/part-*"):
            if self.files.rename_if_free(
                file, revised_path := f"{path}/{prefix}-{basename(file)}"
            ):
                self.files.note_made(revised_path)
        self.files.write_text(f"{staging}/{_REVISION_FILE}", prefix)
        self.files.rename_if_free(
            f"{staging}/{_REVISION_FILE}",
            f"{path}/{_REVISION_FILE}{self._revision(path) + 1}",
        )
        if orphans := [
            file for file in old_files if not self.files.remove_if_own(file)
        ]:
            log.warning(
                "these files are no longer part of the backup %s and should be deleted: %s",
                folder,
                orphans,
            )
        return orphans

    def _revision(self, path: str) -> int:
        return len(self.files.glob(f"{path}/{_REVISION_FILE}*"))

    def _write_draft(self, df: DataFrame, *partition_by: str) -> str:
        staging_dir = f"{self.root}/_drafts/{unique_name('backup')}"
        writer = df.write.partitionBy(*partition_by).options(
            maxRecordsPerFile=_RECORDS_PER_FILE, **_CSV_OPTIONS
        )
        writer.csv(staging_dir, compression=self.compression)
        return staging_dir

    def _finish(self, staging_dir: str, target_dir: str, schema: StructType) -> bool:
        self.files.write_text(f"{staging_dir}/{_SCHEMA_FILE}", schema.json())
        if is_new := self.files.rename_if_free(staging_dir, target_dir):
            self.files.note_made(target_dir)
        return is_new
