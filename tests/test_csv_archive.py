"""Tests for reading deliveries from an archive table of many small CSV payloads."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from cupel import CsvArchive
from cupel.functions.frames import estimate_size_bytes
from cupel.sources import csv_bundles, csv_splits
from cupel.sources.delivery import parse_deliveries
from cupel.sources.manifest import Source
from tests.helpers import assert_rows, measure_rows_read, collect_sorted_values
from tests.test_csv import (
    SCHEMA,
    get_bytes_read,
    build_expected_records,
    generate_malformed_csv,
    generate_random_csv,
)

DELIVERY_DATE = date(2024, 6, 3)
ARCHIVE_SCHEMA = "read_path string, delivery_date date, csv_text string"
SOURCE = Source("files", "in", "csv")


@pytest.fixture
def delivery_of(frame):
    """Return a function that builds a single archived delivery from CSV payloads."""
    return lambda texts: CsvArchive(
        frame(ARCHIVE_SCHEMA, [("in", DELIVERY_DATE, text) for text in texts])
    ).deliveries([SOURCE])[0]


@pytest.fixture
def file_sizes(monkeypatch):
    """Record the size in bytes of every text file that Spark writes during the test."""
    sizes, write_text = [], DataFrameWriter.text

    def write_and_measure(writer, output_dir):
        write_text(writer, output_dir)
        sizes.extend(
            file.stat().st_size
            for file in Path(output_dir.removeprefix("file:")).rglob("part-*")
        )

    monkeypatch.setattr(DataFrameWriter, "text", write_and_measure)
    return sizes


def test_file_count_does_not_grow_with_payload_count(spark, delivery_of, file_sizes):
    n_tasks = spark.sparkContext.defaultParallelism
    templates = ["a,b\n{},x", '﻿"a", b\r\n{},"y\nz"\r\n', "b,a\nx,{}\n", "", "﻿ \n"]
    texts = [template.format(i) for i in range(10 * n_tasks) for template in templates]
    assert_rows(
        delivery_of(texts).read(StructType.fromDDL(SCHEMA)),
        build_expected_records(*texts),
    )
    assert 0 < len(file_sizes) <= 3 * n_tasks


def test_bundling_payloads_preserves_records(delivery_of):
    edge_cases = [
        "",
        "﻿",
        "\r",
        "c,a,b",
        "c,a,b\r",
        "c,a,b\nc,a,b",
        "c,a,b\n﻿1,2,3",
        '"c\n",a,b\n"x\n",1,2',
    ]
    texts = [
        *map(generate_random_csv, range(40)),
        *map(generate_malformed_csv, range(20)),
        *edge_cases * 20,
    ]
    assert_rows(
        delivery_of([*texts, None]).read(StructType.fromDDL(SCHEMA)),
        build_expected_records(*texts),
    )


def test_unclosed_quote_does_not_affect_other_payloads(delivery_of):
    # These payloads intentionally omit a closing quote; the second still has an even number of quotes.
    malformed_texts = [
        'a,b\n-1,x\n0,"open\n0,y\n',
        'a,b\n-2,5" pipe\n0,"open',
        '﻿"a,b\n0,x',
    ]
    delivery = delivery_of(
        [*malformed_texts * 10, *(f'a,b\n{i},"x"' for i in range(100))]
    )
    assert collect_sorted_values(delivery.records(), "a") == [-2] * 10 + [
        -1
    ] * 10 + list(range(100))
    assert len(set(collect_sorted_values(delivery.skipped_files(), "file_id"))) == 30


@pytest.mark.parametrize(
    "limit", [(csv_bundles, "BUNDLE_BYTES", 49), (csv_splits, "LARGE_FILE_BYTES", 50)]
)
def test_bundle_size_does_not_exceed_split_threshold(
    delivery_of, file_sizes, monkeypatch, limit
):
    monkeypatch.setattr(*limit)
    assert collect_sorted_values(
        delivery_of([f"a,b\n{number},é" for number in range(300)]).records(), "a"
    ) == list(range(300))
    assert max(file_sizes) <= 50


def test_late_delivery_is_parsed_without_reading_payloads_of_other_dates(
    spark, frame, tmp_path
):
    long_text = "a\n" + "1\n" * 1_000_000
    for row in [("in", DELIVERY_DATE, "a\n7"), ("in", date(2024, 6, 10), long_text)]:
        frame(ARCHIVE_SCHEMA, [row]).write.parquet(
            f"{tmp_path}/archive", "append", compression="none"
        )
    late_delivery, _ = CsvArchive(spark.read.parquet(f"{tmp_path}/archive")).deliveries(
        [SOURCE]
    )
    bytes_before = get_bytes_read(spark)
    assert collect_sorted_values(late_delivery.records()) == [7]
    assert get_bytes_read(spark) - bytes_before < len(long_text) / 10


def test_batch_parsed_deliveries_have_separate_size_estimates(frame):
    texts = ["", "a\n7", "a\n" + "\n".join(map(str, range(100_000)))]
    archive_df = frame(
        ARCHIVE_SCHEMA,
        [("in", date(2024, 6, day), text) for day, text in enumerate(texts, 1)],
    )
    parse_deliveries(deliveries := CsvArchive(archive_df).deliveries([SOURCE]))
    empty_df, small_df, large_df = (
        delivery.read(StructType.fromDDL("a int")) for delivery in deliveries
    )
    assert [df.count() for df in (empty_df, small_df, large_df)] == [0, 1, 100_000]
    assert estimate_size_bytes(small_df) < estimate_size_bytes(large_df) / 10


def test_header_lookup_does_not_scan_parsed_records(spark, delivery_of):
    delivery = delivery_of(["a,b\n" + "1,2\n" * 5_000, "b,c\n" + "3,4\n" * 5_000])
    column_names, n_read = measure_rows_read(spark, lambda: delivery.column_names)
    assert column_names == ("a", "b", "c") and 0 < n_read < 10


def test_batch_parsing_tracks_headers_and_errors_per_delivery(frame):
    # The last three payloads intentionally omit a closing quote.
    texts = [None, "b,c\n", "a,b\n,\n1,x\n1,x", '"a,b\n1,x', 'a\n2\n"open', 'a\n"open']
    keys = [(path, date(2024, 6, day)) for day in (1, 2, 3) for path in ("in", "other")]
    archive = CsvArchive(
        frame(ARCHIVE_SCHEMA, [(*key, text) for key, text in zip(keys, texts)])
    )
    parse_deliveries(
        deliveries := archive.deliveries([SOURCE, Source("more", "other", "csv")])
    )
    assert [delivery.column_names for delivery in deliveries] == [
        (),
        ("b", "c"),
        ("a", "b"),
        (),
        ("a",),
        ("a",),
    ]
    records = [
        collect_sorted_values(delivery.read(StructType.fromDDL("a int")))
        for delivery in deliveries
    ]
    assert records == [[], [], [None, 1, 1], [], [2], []]
    skipped_dfs = [delivery.skipped_files() for delivery in deliveries]
    assert skipped_dfs[:3] == [None] * 3
    assert [collect_sorted_values(df, "delivery_date") for df in skipped_dfs[3:]] == [
        [day] for _, day in keys[3:]
    ]
