"""Temporary storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cupel.storage.files import Files, unique_name


@dataclass(frozen=True)
class Scratch:
    """A temporary folder in shared storage, owned by this application."""

    folder: str

    def materialize(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize `rows` in the folder to truncate lineage and give the planner accurate size statistics."""
        path = f"{self.folder}/{unique_name('rows')}"
        rows.write.partitionBy(*partition_by).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared `spark.checkpoint.dir`, which lasts as long as the application."""
    return Files(spark).temporary_folder(_get_shared_folder(spark), f"cupel-{purpose}")


@contextmanager
def scratch_space(spark: SparkSession, purpose: str) -> Iterator[Scratch]:
    """A new folder under the shared `spark.checkpoint.dir`, which is removed at the end of the `with` block."""
    with Files(spark).work_folder(
        _get_shared_folder(spark), f"cupel-{purpose}"
    ) as folder:
        yield Scratch(folder)


def materialize(rows: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Materialize `rows` in shared storage. The result remains readable until the application exits."""
    return Scratch(create_scratch_folder(rows.sparkSession, purpose)).materialize(
        rows, *partition_by
    )
