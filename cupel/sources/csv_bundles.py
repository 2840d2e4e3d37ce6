"""Compaction of small CSV files into fewer, larger files with the same records.

Creating, listing and opening a file costs far more than parsing a few kilobytes, and the driver does part of that work
serially. Files whose headers list the same columns can be concatenated under a single header instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cupel.functions.columns import column, quote, quoted
from cupel.sources import csv_splits, csv_text

BUNDLE_BYTES = 2**21


def bundle_files(files: DataFrame, text: str) -> DataFrame:
    """Within each partition, concatenate the `text` column of files whose CSV headers and other columns all match.

    A bundle is always small enough to be read whole. Larger files are left unchanged, as are files with an unclosed
    quote, which would cause the following files to be parsed as part of the quoted cell.
    """
    # Reserve one byte for the newline appended on write.
    max_bytes = min(BUNDLE_BYTES, csv_splits.LARGE_FILE_BYTES - 1)
    group_columns = quoted(files.drop(text).columns)
    content = column(text)
    with_prefix = files.withColumn(text, F.coalesce(content, F.lit(""))).withColumn(
        "_opening",
        F.when(
            F.octet_length(content) < max_bytes, csv_text.text_through_header(content)
        ),
    )
    with_header = with_prefix.withColumn("_header", csv_text.first_record("_opening"))
    can_concat = content.startswith(F.col("_opening")) & ~csv_text.ends_inside_cell(
        quote(text)
    )
    header_names = F.when(F.col("_header") == "", "").otherwise(
        F.to_json(csv_text.split_cells("_header"))
    )
    annotated = with_header.select(
        *group_columns,
        F.when(can_concat, header_names).alias("_names"),
        F.octet_length("_opening").alias("_body_start"),
        content.cast("binary").alias(text),
    )
    schema = annotated.drop("_names", "_body_start").schema
    arrow_schema = to_arrow_schema(schema)

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            tuple(value.as_py() for value in row)
            for batch in batches
            for row in zip(*batch.columns)
        )
        for (*group_values, header), group in groupby(rows, key=lambda row: row[:-2]):
            texts = (row[-2:] for row in group)
            for bundle in (
                (file_bytes for _, file_bytes in texts)
                if header is None
                else _concat_csv_texts(texts, max_bytes)
            ):
                yield pa.record_batch(
                    [[value] for value in (*group_values, bundle)], schema=arrow_schema
                )

    bundles = annotated.sortWithinPartitions(*group_columns, "_names").mapInArrow(
        bundle_partition, schema
    )
    return bundles.withColumn(text, content.cast("string"))


def _concat_csv_texts(
    texts: Iterable[tuple[int, bytes]], max_bytes: int
) -> Iterator[bytes]:
    """Yield bundles of one full file and the bodies of the next ones. A body starts at the newline after its header."""
    chunks, size = [], 0
    for body_start, text in texts:
        if chunks and size + len(text) - body_start > max_bytes:
            yield b"".join(chunks)
            chunks, size = [], 0
        chunks.append(text[body_start:] if chunks else text)
        size += len(chunks[-1])
    yield b"".join(chunks)
