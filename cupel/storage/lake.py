"""Versioned tables backed by immutable Parquet files.

Plain Parquet has no MERGE and cannot be overwritten while it is being read. A load therefore *stages* its output
in a new folder and then *publishes* a small manifest listing the parts (folders and files) that make up the table::

    <root>/silver/accounts/load-<id>/         rows written by one load
    <root>/silver/accounts/_versions/7.json   manifest for version 7: parts, schema and applied batches

Commits are atomic: readers see either the old or the new version, and an interrupted job leaves no partial update.
Unchanged parts are referenced by the new manifest instead of being rewritten. Each table supports one writer at a time.
"""

from __future__ import annotations

import dataclasses
import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from posixpath import dirname
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.errors import ConcurrentWriteError, MissingTableError, SchemaError
from cupel.storage.catalog import is_catalog_table, create_parquet_view
from cupel.storage.files import Files, uri_to_path, unique_name


class Batch(NamedTuple):
    """An idempotency key for a unit of work, such as a bronze version or a micro-batch."""

    source: str
    id: str


@dataclass(frozen=True)
class StagedWrite:
    """Data written but not yet committed to a table, with the metrics collected during the write."""

    lake: Lake
    folder: str
    schema: StructType
    split_by: str | None
    metrics: Mapping[str, Any]

    @property
    def n_rows(self) -> int:
        return self.metrics["n_rows"]

    @property
    def row_schema(self) -> StructType:
        return StructType(
            [column for column in self.schema if column.name != self.split_by]
        )

    def read(self) -> DataFrame:
        return self.lake.spark.read.schema(self.schema).parquet(self.folder)

    def read_split(self, value: str) -> DataFrame:
        """Read one `split_by` partition. The planner's size estimate covers only that partition."""
        return self.lake.spark.read.schema(self.row_schema).parquet(*self.parts(value))

    def parts(self, value: str) -> dict[str, str]:
        """Return one partition as a `Table.parts` mapping, which is empty if the partition does not exist."""
        return {self.splits[value]: ""} if value in self.splits else {}

    @cached_property
    def splits(self) -> dict[str, str]:
        """The written partition folders, keyed by `split_by` value."""
        return {
            path.rpartition("=")[2]: path
            for path in self.lake.files.glob(f"{self.folder}/{self.split_by}=*")
        }


@dataclass(frozen=True)
class Table:
    """A snapshot of a table at one version. Version 0 means the table does not exist yet.

    `parts` maps its folders and individual files to labels that loads use for data skipping.
    `applied` maps each source to its last batch ID, with the most recent last. `n_rows` is the row count, if known.
    """

    lake: Lake
    name: str
    version: int = 0
    schema: StructType = field(default_factory=StructType)
    parts: Mapping[str, str] = field(default_factory=dict)
    applied: Mapping[str, str] = field(default_factory=dict)
    n_rows: int | None = 0

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def can_keep_files(self) -> bool:
        """Whether a load can replace individual files without rewriting the whole table."""
        return True

    @property
    def content_id(self) -> str:
        """An identifier that changes whenever the table's data may have changed."""
        return str(self.version)

    @property
    def last_batch(self) -> Batch | None:
        return next(map(Batch._make, reversed(self.applied.items())), None)

    def has_applied(self, batch: Batch | None) -> bool:
        return batch is not None and self.applied.get(batch.source) == batch.id

    def read(self, paths: Iterable[str] | None = None) -> DataFrame:
        """Read this snapshot, optionally restricted to `paths`. Later loads do not affect the result."""
        if not self.exists:
            raise MissingTableError(f"no table {self.name} under {self.lake.root}")
        paths = tuple(self.parts if paths is None else paths)
        if paths not in self._scans:
            self._scans[paths] = self.lake.spark.read.schema(self.schema).parquet(
                *paths
            )
        return self._scans[paths]

    @cached_property
    def _scans(self) -> dict[tuple[str, ...], DataFrame]:
        """Cached scans, keyed by paths. A version's files are immutable, so they only need to be listed once."""
        return {}

    def read_since(self, base_snapshot: Table) -> DataFrame:
        """Read the files added since `base_snapshot`. For append-only changes, these hold exactly the new rows."""
        return self.read(self.files() - base_snapshot.files())

    def files(self, parts: Iterable[str] | None = None) -> set[str]:
        return (
            set(map(uri_to_path, self.read(parts).inputFiles()))
            if self.parts
            else set()
        )

    def counted(self) -> Table:
        """Return this version with `n_rows` set, so that later loads can update it without recounting."""
        return (
            self
            if self.n_rows is not None
            else dataclasses.replace(self, n_rows=self.read().count())
        )

    def count(self) -> int:
        return self.counted().n_rows

    def stage(
        self,
        df: DataFrame,
        split_by: str | None = None,
        drop: Iterable[str] = (),
        **metrics: Column,
    ) -> StagedWrite:
        """Write `df` to a new folder, computing the row count and the `metrics` aggregates in the same pass.

        Columns in `drop` are available to the metrics but are not written.
        """
        return self.lake.stage(
            f"{self.lake.home(self.name)}/{unique_name('load')}",
            df,
            split_by,
            drop,
            **metrics,
        )

    def publish(
        self,
        schema: StructType,
        parts: Mapping[str, str],
        n_rows: int | None = None,
        batch: Batch | None = None,
    ) -> Table:
        """Atomically commit `parts` as the table's next version and record `batch` as applied."""
        applied = dict(self.applied)
        if batch:
            applied.pop(batch.source, None)
            applied[batch.source] = batch.id
        return self.lake.record(
            Table(
                self.lake,
                self.name,
                self.version + 1,
                schema,
                dict(parts),
                applied,
                n_rows,
            )
        )

    def swap(
        self,
        replaced_paths: Iterable[str],
        new_parts: Mapping[str, str],
        schema: StructType,
        n_added: int | None = None,
        batch: Batch | None = None,
    ) -> Table:
        """Publish a version with `new_parts` in place of `replaced_paths`, retaining all other folders and files."""
        replaced_paths = set(replaced_paths)
        affected_dirs = set(map(dirname, replaced_paths))
        retained_parts = {
            path: label
            for part, label in self.parts.items()
            for path in (self.files([part]) if part in affected_dirs else [part])
            if path not in replaced_paths
        }
        n_rows = (
            None if self.n_rows is None or n_added is None else self.n_rows + n_added
        )
        return self.publish(schema, {**retained_parts, **new_parts}, n_rows, batch)

    def replace(self, df: DataFrame, batch: Batch | None = None) -> Table:
        """Overwrite the table's data and schema."""
        staged = self.stage(df)
        return self.publish(df.schema, {staged.folder: ""}, staged.n_rows, batch)

    def accepts(self, schema: StructType) -> bool:
        """Return whether rows with this schema can be appended."""
        return not self.exists or _column_types(schema) == _column_types(self.schema)

    def extend(
        self, schema: StructType, folder: str, n_added: int, batch: Batch | None = None
    ) -> Table:
        """Append a staged folder without rewriting existing data, creating the table if needed."""
        if not self.accepts(schema):
            raise SchemaError(
                f"{self.name} is {self.schema.simpleString()}, not {schema.simpleString()}"
            )
        return self.swap(
            [], {folder: ""}, self.schema if self.exists else schema, n_added, batch
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> tuple[Table, int]:
        """Append `df` and return the table and the number of rows added.

        Empty input writes no data files and publishes a version only if the table does not exist yet.
        """
        staged = self.stage(df.withColumn("_part", F.lit("added")), "_part")
        if staged.n_rows:
            return (
                self.extend(df.schema, staged.splits["added"], staged.n_rows, batch),
                staged.n_rows,
            )
        return self if self.exists else self.publish(df.schema, {}, 0, batch), 0

    def adopt(self, path: str) -> Table:
        """Register existing Parquet data as the table's contents. Loads never modify the source files.

        The data is referenced in place, unless it uses Hive-style partitioning, in which case it is copied.
        """
        df = self.lake.spark.read.parquet(path)
        path = self.lake.files.absolute(path)
        return (
            self.replace(df)
            if self.lake.files.glob(f"{path}/*=*")
            else self.publish(df.schema, {path: ""})
        )


class Lake:
    """A collection of tables under one root folder, with names like `bronze.accounts`.

    If `catalog` is enabled, each published table is also registered as a view of the same name in the session
    catalog, for use with `spark.table` and SQL.
    """

    def __init__(self, spark: SparkSession, root: str, *, catalog: bool = False):
        self.spark = spark
        self.files = Files(spark)
        self.root = self.files.absolute(root)
        self.catalog = catalog

    def home(self, name: str) -> str:
        name_parts = name.split(".")
        if not all(name_parts) or len(name_parts) > 3 or set(name) & set("/\\:*?[]{}"):
            raise ValueError(f"{name!r} is not a table name")
        return "/".join([self.root, *name_parts])

    def table_names(self) -> list[str]:
        version_dirs = [
            path
            for depth in (1, 2, 3)
            for path in self.files.glob(f"{self.root}{'/*' * depth}/_versions")
        ]
        return sorted(
            dirname(path).removeprefix(f"{self.root}/").replace("/", ".")
            for path in version_dirs
        )

    def table(self, name: str, version: int | None = None) -> Table:
        """Return the given version of a table, defaulting to the latest."""
        version = self._latest_version(name) if version is None else version
        if self.catalog and is_catalog_table(self.spark, name):
            raise SchemaError(
                f"the catalog has a table {name} of its own; use a CatalogLake to load into it"
            )
        if version == 0:
            return Table(self, name)
        manifest = json.loads(self.files.read_text(self._version_file(name, version)))
        schema = StructType.fromJson(manifest["schema"])
        return Table(
            self,
            name,
            version,
            schema,
            manifest["parts"],
            manifest["applied"],
            manifest["n_rows"],
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def stage(
        self,
        folder: str,
        df: DataFrame,
        split_by: str | None = None,
        drop: Iterable[str] = (),
        **metrics: Column,
    ) -> StagedWrite:
        """Stage `df` like `Table.stage`, but in the given `folder`, which must not already exist."""
        observation = Observation()
        metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
        output_df = df.observe(
            observation, F.expr("count(1) AS n_rows"), *metric_exprs
        ).drop(*drop)
        output_df.write.parquet(folder, partitionBy=split_by)
        self.files.note_made(folder)
        return StagedWrite(self, folder, output_df.schema, split_by, observation.get)

    def record(self, table: Table) -> Table:
        """Commit the manifest for a new version. This single step makes a load visible to readers."""
        manifest = dict(
            schema=table.schema.jsonValue(),
            parts=table.parts,
            applied=table.applied,
            n_rows=table.n_rows,
        )
        temp_path = self._version_file(table.name, unique_name("draft"))
        self.files.write_text(temp_path, json.dumps(manifest, indent=1))
        if not self.files.rename_if_free(
            temp_path, self._version_file(table.name, table.version)
        ):
            raise ConcurrentWriteError(
                f"version {table.version} of {table.name} was written by another job"
            )
        self.refresh_view(table)
        return table

    def refresh_view(self, table: Table) -> None:
        """Point the table's view at this version if `catalog` is enabled."""
        if self.catalog and table.schema:
            create_parquet_view(self.spark, table.name, table.schema, table.parts)

    def _version_file(self, name: str, version: int | str) -> str:
        return f"{self.home(name)}/_versions/{version}.json"

    def _latest_version(self, name: str) -> int:
        """Find the latest version by exponential search, which relies on version numbers being contiguous."""
        latest, step = 0, 1
        while step:
            if self.files.exists(self._version_file(name, latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


def _column_types(schema: StructType) -> dict[str, str]:
    return {column.name.lower(): column.dataType.simpleString() for column in schema}
