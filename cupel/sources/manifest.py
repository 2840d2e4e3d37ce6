"""Manifest parsing and validation. Each entry defines where a dataset's files land and how they load into silver."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import KW_ONLY, dataclass, replace
from enum import Enum
from typing import Any

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cupel.errors import ManifestError
from cupel.functions.frames import create_dataframe
from cupel.functions.metadata import Strategy
from cupel.storage.files import Files

REQUIRED_FIELDS = (
    "bronze_table",
    "read_path",
    "file_type",
    "load_strategy",
    "primary_keys",
)
FIELDS = (
    *REQUIRED_FIELDS,
    "sheet_name",
    "target_table",
    "columns",
    "merge_mode",
    "times",
    "untracked_columns",
)
FILE_TYPES = ("csv", "excel")
TIME_FORMATS = ("plain", "iso")

_CSV_OPTIONS = dict(
    multiLine=True,
    escape='"',
    ignoreLeadingWhiteSpace=True,
    ignoreTrailingWhiteSpace=True,
)


class MergeMode(Enum):
    """How a merge handles null values, null or conflicting keys, and new columns."""

    LENIENT = "lenient"
    """Comparisons are not null-safe, so changes to or from null go undetected. Rows with a null key are inserted."""

    STRICT = "strict"
    """Comparisons are null-safe, so every change is detected. Rows with a null or conflicting key are quarantined."""

    EVOLVE = "evolve"
    """A strict upsert with schema evolution: new source columns are added to the silver table."""


@dataclass(frozen=True)
class Source:
    """A dataset's landing path and read options. Without declared `columns`, types are inferred.

    With `iso_times`, CSV timestamps may also have a T separator, fractional seconds, and Z or a UTC offset.
    """

    name: str
    read_path: str
    file_type: str
    _: KW_ONLY
    sheet_name: str | None = None
    columns: StructType | None = None
    iso_times: bool = False

    @property
    def may_omit_columns(self) -> bool:
        return False


@dataclass(frozen=True)
class LoadSpec(Source):
    """A validated manifest entry: a source and the settings for loading it into silver.

    In an SCD Type 2 table, changes to `untracked` columns are applied in place without creating a new version.
    """

    strategy: Strategy
    keys: tuple[str, ...]
    _: KW_ONLY
    target_table: str | None = None
    mode: MergeMode = MergeMode.LENIENT
    untracked: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.file_type not in FILE_TYPES:
            raise ManifestError(
                f"file_type must be one of {FILE_TYPES}, not {self.file_type!r}"
            )
        if not self.keys or len(set(self.keys)) < len(self.keys):
            raise ManifestError("primary_keys must name one or more different columns")
        if self.columns and not set(self.keys) <= set(self.columns.names):
            raise ManifestError("every key column must be among the declared columns")
        if self.mode is MergeMode.EVOLVE and self.strategy is not Strategy.UPSERT:
            raise ManifestError("only an upserted table can evolve")
        if self.untracked and (self.strategy, self.mode) != (
            Strategy.SCD2,
            MergeMode.LENIENT,
        ):
            raise ManifestError(
                "only a lenient type 2 table can have untracked columns"
            )

    @property
    def may_omit_columns(self) -> bool:
        return self.mode is MergeMode.EVOLVE

    @property
    def bronze_name(self) -> str:
        return f"bronze.{self.name}"

    @property
    def silver_name(self) -> str:
        return self.target_table or f"silver.{self.name}"

    def undeclared(self) -> LoadSpec:
        """Return a copy without a declared schema, so that the schema is inferred from each delivery."""
        return replace(self, columns=None)


def read_manifest(spark: SparkSession, path: str) -> list[LoadSpec]:
    """Read and validate a CSV, JSON or YAML manifest."""
    return load_specs(read_entries(spark, path))


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read manifest entries into a DataFrame of string columns. The file extension determines the format."""
    suffix = path.rstrip("/").rpartition(".")[2].lower()
    if suffix == "csv":
        return spark.read.options(header=True, lineSep="\n", **_CSV_OPTIONS).csv(path)
    if suffix not in ("json", "yaml", "yml"):
        raise ManifestError(
            f"{path}: a manifest must be a .csv, .json, .yaml or .yml file"
        )
    text = Files(spark).read_text(path)
    try:
        document = json.loads(text) if suffix == "json" else _load_yaml(text)
    except ValueError as exc:
        raise ManifestError(f"{path}: {exc}") from exc
    rows = [
        [_as_text(entry.get(name)) for name in FIELDS]
        for entry in _parse_document_entries(document)
    ]
    return create_dataframe(
        spark, rows, StructType([StructField(name, StringType()) for name in FIELDS])
    )


def load_specs(
    entries_df: DataFrame, default_schemas: Mapping[str, StructType] | None = None
) -> list[LoadSpec]:
    """Validate manifest rows and return specs sorted by name. Entries without `columns` use `default_schemas`."""
    if not set(REQUIRED_FIELDS) <= set(entries_df.columns):
        raise ManifestError(
            f"a manifest needs the fields {REQUIRED_FIELDS}; found {entries_df.columns}"
        )
    rows = entries_df.withColumn("key_names", _parse_primary_keys()).collect()
    specs = sorted(
        (_to_spec(row, default_schemas or {}) for row in rows),
        key=lambda spec: spec.name,
    )
    table_counts = Counter(
        table for spec in specs for table in (spec.bronze_name, spec.silver_name)
    )
    if duplicate_tables := [
        table for table, n_entries in table_counts.items() if n_entries > 1
    ]:
        raise ManifestError(f"more than one entry writes {duplicate_tables}")
    return specs


def key_columns(entries_df: DataFrame) -> DataFrame:
    """Return one row per entry and key column, with the entry's table names. Raise if the manifest is invalid."""
    load_specs(entries_df)
    entries_df = entries_df.withColumns(
        {
            name: F.lit(None).cast("string")
            for name in FIELDS
            if name not in entries_df.columns
        }
    )
    return entries_df.select(
        "*", F.posexplode(_parse_primary_keys()).alias("place", "key_column")
    ).select(
        "bronze_table",
        (F.col("place") + 1).alias("key_no"),
        "key_column",
        F.concat(F.lit("bronze."), "bronze_table").alias("bronze_name"),
        F.coalesce("target_table", F.concat(F.lit("silver."), "bronze_table")).alias(
            "silver_name"
        ),
        "read_path",
        "file_type",
        "load_strategy",
        "sheet_name",
    )


def _parse_primary_keys() -> Column:
    return F.array_remove(F.split(F.trim("primary_keys"), r"\s*,\s*"), "")


def _to_spec(row: Row, default_schemas: Mapping[str, StructType]) -> LoadSpec:
    entry = row.asDict()
    try:
        if missing_fields := [name for name in REQUIRED_FIELDS if not entry.get(name)]:
            raise ManifestError(f"no value for {missing_fields}")
        if (entry.get("times") or "plain") not in TIME_FORMATS:
            raise ManifestError(f"times must be one of {TIME_FORMATS}")
        return LoadSpec(
            name=entry["bronze_table"],
            read_path=entry["read_path"],
            file_type=entry["file_type"],
            strategy=Strategy(entry["load_strategy"]),
            keys=tuple(entry["key_names"]),
            sheet_name=entry.get("sheet_name"),
            target_table=entry.get("target_table"),
            columns=(
                StructType.fromDDL(ddl)
                if (ddl := entry.get("columns"))
                else default_schemas.get(entry["bronze_table"])
            ),
            mode=MergeMode(entry.get("merge_mode") or "lenient"),
            iso_times=entry.get("times") == "iso",
            untracked=tuple(
                filter(
                    None,
                    map(str.strip, (entry.get("untracked_columns") or "").split(",")),
                )
            ),
        )
    except (ValueError, ParseException) as exc:
        raise ManifestError(
            f"manifest entry {entry.get('bronze_table')!r}: {exc}"
        ) from exc


def _load_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as exc:
        raise ManifestError("reading a YAML manifest needs the PyYAML package") from exc
    try:
        return yaml.safe_load(text)
    except yaml.YAMLError as exc:
        raise ManifestError(str(exc)) from exc


def _parse_document_entries(document: Any) -> Iterator[Mapping]:
    for entry in document if isinstance(document, list) else [document]:
        if not isinstance(entry, Mapping):
            raise ManifestError(f"a manifest entry must be a mapping, not {entry!r}")
        yield from (
            _expand_workbook_entries(entry) if "excel_file_path" in entry else [entry]
        )


def _expand_workbook_entries(workbook: Mapping) -> Iterator[Mapping]:
    """Expand the workbook shorthand into one entry per listed sheet, defaulting to the first sheet."""
    for sheet in workbook.get("sheetname") or [None]:
        table = sheet or workbook.get("bronze_table")
        yield {
            **workbook,
            "bronze_table": table,
            "read_path": workbook["excel_file_path"],
            "sheet_name": sheet,
            "primary_keys": workbook.get("business_keys", {}).get(table),
            "target_table": workbook.get("tableName", {}).get(table),
        }


def _as_text(value: Any) -> str | None:
    if isinstance(value, list):
        return ",".join(map(str, value))
    return None if value in (None, "") else str(value)
