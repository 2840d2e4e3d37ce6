"""File-level checks on deliveries: header drift and duplicate files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.operators.skew import salted_join
from cupel.storage.scratch import materialize


def detect_header_drift(headers: DataFrame) -> DataFrame:
    """Return the columns added, dropped or moved per delivery, given (`read_path`, `delivery_date`, `header`) rows.

    `old_no` and `new_no` are 1-based column positions. A renamed column is reported as one drop and one addition.
    """
    deliveries = headers.groupBy("read_path", "delivery_date").agg(
        F.min("header").alias("new")
    )
    paired = deliveries.withColumn(
        "old",
        F.lag("new").over(Window.partitionBy("read_path").orderBy("delivery_date")),
    )
    positions = paired.selectExpr(
        "*", "explode(array_union(old, new)) AS column_name"
    ).withColumns(
        {
            f"{side}_no": F.expr(f"int(nullif(array_position({side}, column_name), 0))")
            for side in ("old", "new")
        }
    )
    drift_sql = "CASE WHEN old_no IS NULL THEN 'added' WHEN new_no IS NULL THEN 'dropped' ELSE 'moved' END AS drift"
    return positions.filter("NOT old_no <=> new_no").selectExpr(
        "read_path", "delivery_date", "column_name", drift_sql, "old_no", "new_no"
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return non-empty files that exactly duplicate an earlier file under the same read path, with the original's ID.

    File contents are read once and compared by SHA-256 digest, so the contents are never shuffled.
    """
    digests = files.filter("csv_text <> ''").selectExpr(
        "file_id",
        "read_path",
        "delivery_date",
        "arrived_at",
        "unhex(sha2(csv_text, 256)) AS digest",
    )
    digests = materialize(digests, "file-digests")
    originals = digests.groupBy("read_path", "digest").agg(
        F.expr("min(struct(arrived_at, file_id, delivery_date)) AS original"),
        F.expr("count(1) AS n_files"),
    )
    return (
        salted_join(
            digests, originals.filter("n_files > 1"), ["read_path", "digest"], "inner"
        )
        .filter("file_id <> original.file_id")
        .selectExpr(
            "file_id",
            "read_path",
            "delivery_date",
            "original.file_id AS first_file_id",
            "delivery_date = original.delivery_date AS same_delivery",
        )
    )
