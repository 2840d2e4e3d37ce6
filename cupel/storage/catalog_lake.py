"""Store bronze and silver as regular catalog tables, for lakes whose consumers already query them by name."""

from __future__ import annotations

import dataclasses
import hashlib
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.errors import MissingTableError
from cupel.functions.columns import column, quoted
from cupel.functions.frames import create_dataframe
from cupel.storage.catalog import ensure_parent_schema, sql_name
from cupel.storage.lake import Lake, Table

# The loader's side outputs, which are always stored under the lake root.
_SIDE_OUTPUT_PREFIXES = ("audit.", "quarantine.")

# Sentinel used as a catalog table's only part. It represents the table's current contents in the catalog.
_CATALOG_MARKER = "catalog"

# Formats that need table-specific options to round-trip data. Recreating the table loses those options.
_FORMATS_REQUIRING_OPTIONS = ("csv", "json", "xml", "text", "hive", "jdbc")


class CatalogTable(Table):
    """The current state of a catalog table. Unlike a table under the lake root, it has no version history."""

    @property
    def exists(self) -> bool:
        return bool(self.parts)

    def read(self, paths: Iterable[str] | None = None) -> DataFrame:
        if not self.exists:
            raise MissingTableError(
                f"the catalog has no table {self.lake.catalog_name(self.name)}"
            )
        if paths is not None and _CATALOG_MARKER not in paths:
            return create_dataframe(self.lake.spark, [], self.schema)
        df = self.lake.spark.table(self.lake.catalog_name(self.name))
        return df.select(
            [
                column(c.name).cast(c.dataType).alias(c.name, metadata=c.metadata)
                for c in self.schema
            ]
        )

    @property
    def can_keep_files(self) -> bool:
        return False

    @property
    def content_id(self) -> str:
        """The version plus a hash of the file list, since external writers may also modify the table."""
        return f"{self.version}-{_hash_file_list(self.files())}"

    def counted(self) -> Table:
        """Return the table with `n_rows` set, reusing the last write's or scan's count if its files are unchanged."""
        if self.n_rows is not None:
            return self
        files = self.files()
        n_rows = self.lake.known_count(self.name, files)
        table = (
            super().counted()
            if n_rows is None
            else dataclasses.replace(self, n_rows=n_rows)
        )
        self.lake.note_count(self.name, files, table.n_rows)
        return table


class CatalogLake(Lake):
    """A lake that resolves, reads and writes tables by catalog name. Missing tables are created in the catalog.

    `schemas` maps the first part of a name, such as `silver`, to a catalog schema, such as `prod.refined`. A table
    cannot be overwritten while it is being read, so new data is staged under `root` and then written with Spark's
    writer API, whose atomicity depends on the table format. An interrupted write is retried from the staged data.
    On a schema change, the table is recreated as a managed table, preserving its partition columns and, except for
    text and Hive formats, its format.
    """

    def __init__(
        self, spark: SparkSession, root: str, schemas: Mapping[str, str] | None = None
    ):
        super().__init__(spark, root)
        self.schemas = dict(schemas or {})
        self._counts: dict[str, tuple[str, int | None]] = {}

    def catalog_name(self, name: str) -> str:
        layer, dot, table_name = name.partition(".")
        return sql_name(self.schemas.get(layer, layer) + dot + table_name)

    def table(self, name: str, version: int | None = None) -> Table:
        snapshot = super().table(name, version)
        if name.startswith(_SIDE_OUTPUT_PREFIXES):
            return snapshot
        if snapshot.exists and not self.files.exists(self._receipt(snapshot)):
            self._write(snapshot, is_repeat=True)
        if not self.spark.catalog.tableExists(self.catalog_name(name)):
            return CatalogTable(self, name, snapshot.version)
        schema = self.spark.table(self.catalog_name(name)).schema
        return CatalogTable(
            self,
            name,
            snapshot.version,
            schema,
            {_CATALOG_MARKER: ""},
            snapshot.applied,
            None,
        )

    def record(self, table: Table) -> Table:
        super().record(table)
        if table.name.startswith(_SIDE_OUTPUT_PREFIXES):
            return table
        self._write(table, is_repeat=False)
        committed_table = dataclasses.replace(
            self.table(table.name), n_rows=table.n_rows
        )
        self.note_count(
            committed_table.name, committed_table.files(), committed_table.n_rows
        )
        return committed_table

    def note_count(self, name: str, files: set[str], n_rows: int | None) -> None:
        self._counts[name] = _hash_file_list(files), n_rows

    def known_count(self, name: str, files: set[str]) -> int | None:
        """Return the cached row count for this exact set of files, or None.

        An empty set is always a cache miss, since external writes cannot be detected without a file list.
        """
        digest, n_rows = self._counts.get(name, (None, None))
        return n_rows if files and digest == _hash_file_list(files) else None

    def _write(self, table: Table, is_repeat: bool) -> None:
        name = self.catalog_name(table.name)
        target_df = (
            self.spark.table(name) if self.spark.catalog.tableExists(name) else None
        )
        schema = table.schema or (
            StructType() if target_df is None else target_df.schema
        )
        staged_df = self.spark.read.schema(schema).parquet(
            *(part for part in table.parts if part != _CATALOG_MARKER)
        )
        if _CATALOG_MARKER in table.parts:
            if len(table.parts) > 1 and not (
                is_repeat and target_df.count() == table.n_rows
            ):
                staged_df.select(quoted(target_df.columns)).write.insertInto(name)
        elif target_df is not None and sorted(target_df.dtypes) == sorted(
            staged_df.dtypes
        ):
            writer = staged_df.select(quoted(target_df.columns)).write.option(
                "partitionOverwriteMode", "static"
            )
            writer.insertInto(name, overwrite=True)
        elif schema:
            ensure_parent_schema(self.spark, name)
            columns = [] if target_df is None else self.spark.catalog.listColumns(name)
            partition_columns = [
                c.name for c in columns if c.isPartition and c.name in schema.names
            ]
            table_format = None if target_df is None else self._format_to_keep(name)
            staged_df.write.saveAsTable(
                name, table_format, mode="overwrite", partitionBy=partition_columns
            )
        self.files.write_text(self._receipt(table), "")

    def _format_to_keep(self, name: str) -> str | None:
        """Return the table's format, or None if it is unknown or requires table-specific options.

        DESCRIBE lists table metadata after the columns, so it takes precedence over a column named Provider.
        """
        details = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        }
        provider = details.get("Provider")
        return (
            provider
            if provider and provider.lower() not in _FORMATS_REQUIRING_OPTIONS
            else None
        )

    def _receipt(self, table: Table) -> str:
        return f"{self.home(table.name)}/_written/{table.version}"


def _hash_file_list(files: set[str]) -> str:
    return hashlib.sha256(repr(sorted(files)).encode()).hexdigest()[:16]
