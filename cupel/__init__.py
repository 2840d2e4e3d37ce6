"""Cupel ingests source files into bronze tables and merges them into silver tables using plain PySpark."""

from cupel.errors import (
    ConcurrentWriteError,
    GateError,
    ManifestError,
    MissingTableError,
    SchemaError,
)
from cupel.functions.metadata import Strategy
from cupel.plans.bronze import check_bronze, run_bronze
from cupel.plans.loads import load
from cupel.plans.schedule import catch_up, load_arrivals, run_day
from cupel.plans.silver import run_silver
from cupel.plans.verdicts import Gates
from cupel.run import Run
from cupel.sources.landing import CsvArchive, CsvPieces, LandingFolder, WorkbookArchive
from cupel.sources.manifest import LoadSpec, MergeMode, read_manifest
from cupel.sources.readers import read_csv, read_excel
from cupel.storage.backups import Backups
from cupel.storage.catalog_lake import CatalogLake
from cupel.storage.lake import Lake

__all__ = [
    "Backups",
    "CatalogLake",
    "ConcurrentWriteError",
    "CsvArchive",
    "CsvPieces",
    "GateError",
    "Gates",
    "Lake",
    "LandingFolder",
    "LoadSpec",
    "ManifestError",
    "MergeMode",
    "MissingTableError",
    "Run",
    "SchemaError",
    "Strategy",
    "WorkbookArchive",
    "catch_up",
    "check_bronze",
    "load",
    "load_arrivals",
    "read_csv",
    "read_excel",
    "read_manifest",
    "run_bronze",
    "run_day",
    "run_silver",
]
