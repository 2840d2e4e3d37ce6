"""The format-independent interface that jobs use to read a delivery."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cupel.functions.casts import narrowest_type
from cupel.functions.columns import rename_columns, resolve_column_names
from cupel.sources.manifest import Source

Spec = TypeVar("Spec", bound=Source)

DAY_FOLDER_PREFIX = "delivery_date="


@dataclass(frozen=True)
class DropLocation:
    """A source's file location. If `is_dated`, each of `days` is a partition; otherwise `path` is a single delivery."""

    path: str
    days: tuple[date, ...]
    is_dated: bool

    def scan(
        self, reader: DataFrameReader, days: Sequence[date] | None = None
    ) -> DataFrame:
        """Load the files for `days` (all days by default) with `reader`, adding a `delivery_date` column."""
        days = days or self.days
        if not self.is_dated:
            return reader.load(self.path, recursiveFileLookup=True).withColumn(
                "delivery_date", F.lit(days[0])
            )
        df = reader.option("basePath", self.path).load(
            [f"{self.path}/{DAY_FOLDER_PREFIX}{day}" for day in days]
        )
        delivery_date = (
            F.col("delivery_date") if "delivery_date" in df.columns else F.lit(None)
        )
        return df.withColumn("delivery_date", delivery_date.cast("date"))


@dataclass(frozen=True)
class Delivery(ABC, Generic[Spec]):
    """One manifest entry's files for one day. The `fingerprint` changes when a file is added, modified or removed."""

    spec: Spec
    day: date
    fingerprint: str

    @property
    @abstractmethod
    def column_names(self) -> tuple[str, ...]:
        """The union of the column names in all file headers."""

    @staticmethod
    @abstractmethod
    def open_together(deliveries: Sequence[Delivery]) -> None:
        """Parse the files of several deliveries in one job. Otherwise each is parsed lazily on first use."""

    @staticmethod
    @abstractmethod
    def read_together(deliveries: Sequence[Delivery], schema: StructType) -> DataFrame:
        """Read several deliveries of one entry like `read`, in as few scans as possible, prepending a `_day` column."""

    @staticmethod
    @abstractmethod
    def types_together(deliveries: Sequence[Delivery]) -> DataFrame:
        """Return the `type_bits` mask of types that fit all values, per `delivery_date` and `column_name` of one entry."""

    @abstractmethod
    def skipped_files(self) -> DataFrame | None:
        """Return the files that could not be fully read, or None if there are none."""

    def read(self, schema: StructType) -> DataFrame:
        """Read the records with `schema`, matching columns by exact name. Missing or invalid values become null."""
        return self.read_together([self], schema).drop("_day")

    def inferred_schema(self, known_schema: StructType | None = None) -> StructType:
        """Take each column's type from `known_schema`, or infer the narrowest type that fits its values in all files."""
        types = {field.name: field.dataType for field in known_schema or ()}
        if unknown_cols := set(self.column_names) - set(types):
            # The filter is pushed down to individual cells, so known columns skip the trial casts.
            type_bits_df = self.types_together([self]).filter(
                F.col("column_name").isin(sorted(unknown_cols))
            )
            bits_by_column = {
                row.column_name: row.type_bits for row in type_bits_df.collect()
            }
            types |= {
                name: narrowest_type(bits_by_column.get(name)) for name in unknown_cols
            }
        return StructType(
            [StructField(name, types[name]) for name in self.column_names]
        )

    def records(self, table_schema: StructType | None = None) -> DataFrame:
        """Read all delivered columns, using declared types (undeclared columns as strings) or else inferred types.

        Columns in `table_schema` skip inference and are read directly as the table's types, so the string 007 is never
        parsed as a number first. A declared or existing column missing from the delivery is null, unless the source may
        omit columns. If a column must be renamed for storage, `get_header_name` still returns its original name.
        """
        expected_schema = self.spec.columns or table_schema or StructType()
        expected_fields = [
            field
            for field in expected_schema
            if field.name in self.column_names or not self.spec.may_omit_columns
        ]
        if self.spec.columns:
            undeclared_fields = [
                StructField(name, StringType())
                for name in self.column_names
                if name not in expected_schema.names
            ]
            schema = StructType(expected_fields + undeclared_fields)
        else:
            missing_fields = [
                field
                for field in expected_fields
                if field.name not in self.column_names
            ]
            schema = StructType(
                [*self.inferred_schema(expected_schema), *missing_fields]
            )
        return rename_columns(
            self.read(schema),
            resolve_column_names(
                schema.names, existing=resolve_column_names(expected_schema.names)
            ),
        )


def parse_deliveries(deliveries: Sequence[Delivery]) -> None:
    """Parse the deliveries' files in one job per file type."""
    for delivery_cls in {type(delivery) for delivery in deliveries}:
        delivery_cls.open_together(
            [delivery for delivery in deliveries if type(delivery) is delivery_cls]
        )
