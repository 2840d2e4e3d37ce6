"""Tests for CSV reading: dialect handling, multi-file schema inference, and files split across tasks."""

import gzip
import random
from datetime import date

import pytest
from pyspark.sql.types import StructType

from cupel import CsvPieces, LandingFolder, read_csv
from cupel.sources import csv_text
from cupel.sources.manifest import Source
from tests import models
from tests.helpers import assert_rows, collect_sorted_values

SCHEMA = "a string, b string, c string"


def generate_random_csv(seed, alphabet='x,"\n\r \t\\#é'):
    """Generate random CSV text whose fields contain many of the dialect's special characters."""
    rng = random.Random(seed)

    def format_field(text):
        needs_quotes = text != text.strip() or set(text) & set(',"\r\n')
        text = (
            '"' + text.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.3
            else text
        )
        return rng.choice(["", "", " "]) + text + rng.choice(["", "", "\t "])

    records = [["c", "a", "b"]]
    for _ in range(150):
        records.append(
            [
                "".join(rng.choices(alphabet, k=rng.randrange(6)))
                for _ in range(rng.randint(1, 4))
            ]
        )
    records.insert(70, ["long", alphabet * 80, "cell"])
    lines = [
        ",".join(map(format_field, record))
        + rng.choice(["\n", "\r\n", "\n\n", "\n \r\n"])
        for record in records
    ]
    return (
        rng.choice(["", "\N{BYTE ORDER MARK}"])
        + rng.choice(["", "\n"])
        + "".join(lines)
    )


def build_expected_records(*texts):
    records = [record for text in texts for record in models.parse_csv_records(text)]
    return models.cast_records(records, dict.fromkeys("abc", "string"))


def get_bytes_read(spark):
    """Return the total bytes the JVM has read from local files, including temporary files."""
    statistics = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileSystem"
    ).getGlobalStorageStatistics()
    return statistics.get("file").getLong("bytesRead")


@pytest.fixture
def tiny_splits(as_if_large, settings):
    settings({"spark.sql.files.maxPartitionBytes": "300"})


def test_files_are_parsed_with_expected_dialect(spark, write, tmp_path):
    texts = [generate_random_csv(seed) for seed in range(12)]
    for i, text in enumerate(texts):
        write(f"in/{i}.csv", text)
    assert_rows(
        read_csv(spark, f"{tmp_path}/in", SCHEMA), build_expected_records(*texts)
    )


def test_csv_text_column_is_parsed_with_same_dialect_as_files(frame):
    texts = [*map(generate_random_csv, range(12)), "", "\n", "a,b"]
    df = csv_text.parse_typed_records(
        frame("csv_text string", zip(texts)), StructType.fromDDL(SCHEMA)
    )
    assert_rows(df, build_expected_records(*texts))


def test_types_are_inferred_from_all_files(spark, write, tmp_path):
    write("in/1.csv", "id,Unit Price,day,note,unused\n1,2,2024-06-01,7,\n")
    write("in/2.csv", "id,Unit Price,day,note,unused\n5000000000,2.5,,x,\n")
    df = read_csv(spark, f"{tmp_path}/in")
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "date",
        "string",
        "string",
    ]
    assert collect_sorted_values(df) == [
        (1, 2.0, date(2024, 6, 1), "7", None),
        (5_000_000_000, 2.5, None, "x", None),
    ]


def test_each_file_is_parsed_with_its_own_header(spark, write, tmp_path):
    write("in/1.csv", "id,name\n1,Ash\n")
    write("in/2.csv", 'name,"two\nlines",id\nElm,x,2\n')
    write("in/3.csv", "")
    df = read_csv(spark, f"{tmp_path}/in")
    assert collect_sorted_values(df, "id", "name", "two\nlines") == [
        (1, "Ash", None),
        (2, "Elm", "x"),
    ]


@pytest.mark.parametrize(
    "folder",
    ["zone=north", "delivery_date=2024-06-03", "delivery_date=2024-06-03/zone=north"],
)
def test_partition_directories_do_not_override_column_values(
    spark, write, tmp_path, folder
):
    write(f"in/{folder}/1.csv", "delivery_date,id,ID,zone\nlate,1,2,south\n")
    assert collect_sorted_values(read_csv(spark, f"{tmp_path}/in")) == [
        ("late", 1, 2, "south")
    ]


def test_missing_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, f"{tmp_path}/nothing.csv")


def generate_malformed_csv(seed):
    """Generate CSV text with control characters, U+FFFF, unescaped quotes, bare CRs and 21,000 extra fields."""
    records = [
        "1,p\uffffq,\x0cnote\x1f",
        '2,5" pipe,"l1\nl2"',
        '3,5" pipe,x',
        '4,"closed" and more,a\rb\r,"\n\n"""',
        '5,"a,b,c\n' + "6,looks like,a record\r\n" * 40 + '",end',
        "\ufeff,,",
        "7,x,y" + "," * 21_000,
    ]
    return generate_random_csv(seed) + "\r\n".join(
        random.Random(seed).sample(records * 3, 21)
    )


@pytest.mark.parametrize("way", ["whole", "stitched", "compressed", "column", "pieces"])
def test_all_read_methods_return_same_records(
    request, spark, frame, write, settings, tmp_path, way
):
    texts = [
        generate_malformed_csv(1),
        generate_malformed_csv(2) + "\n",
        generate_random_csv(3, alphabet='x," \t\\#'),
        '"c\n",a,b\n"x\n",1,2\n' * 9,
    ]
    if way != "whole":
        request.getfixturevalue("tiny_splits")
        settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    if way == "column":
        df = csv_text.parse_typed_records(
            frame("csv_text string", zip(texts)), StructType.fromDDL(SCHEMA)
        )
    elif way == "pieces":
        texts = [text := texts[0]]
        chunks_df = frame(
            "piece_no long, piece_text string",
            [(n, text[n : n + 7]) for n in range(0, len(text), 7)],
        )
        (delivery,) = CsvPieces(chunks_df, "export", date(2024, 6, 1)).deliveries(
            [Source("files", "export", "csv")]
        )
        df = delivery.read(StructType.fromDDL(SCHEMA))
    else:
        for i, text in enumerate(texts):
            suffix, content = (
                (".gz", gzip.compress(text.encode()))
                if way == "compressed"
                else ("", text)
            )
            write(f"in/{i}.csv{suffix}", content)
        df = read_csv(spark, f"{tmp_path}/in", SCHEMA)
    assert_rows(df.select("a", "b", "c"), build_expected_records(*texts))


@pytest.mark.parametrize("is_large", [False, True])
def test_unclosed_quote_is_reported_for_any_file_size(request, spark, write, is_large):
    if is_large:
        request.getfixturevalue("tiny_splits")
    # One field is intentionally missing its closing quote.
    path = write(
        "open.csv",
        'a,b,c\n1,"two\nlines",x\n2,"never closed,y\n' + "3,swallowed,z\n" * 300,
    )
    with pytest.raises(OSError, match="open.csv: unclosed_quote"):
        read_csv(spark, path, SCHEMA)
    (delivery,) = LandingFolder(spark).deliveries([Source("files", path, "csv")])
    assert collect_sorted_values(delivery.records()) == [(1, "two\nlines", "x")]


def test_files_with_mixed_headers_and_inferred_types_are_read_once(
    spark, write, tmp_path
):
    texts = [f"id,name{i}\n" + f"1,x{' ' * 2000}\n" * 500 for i in range(4)]
    for i, text in enumerate(texts):
        write(f"in/{i}.csv", text)
    spark.read.text(write("warm-up", "x")).count()
    bytes_before = get_bytes_read(spark)
    assert read_csv(spark, f"{tmp_path}/in").filter("id = 1").count() == 2000
    assert 1 <= (get_bytes_read(spark) - bytes_before) / sum(map(len, texts)) < 1.1


def test_iso_timestamps_are_inferred_only_when_enabled(spark, write):
    path = write(
        "times.csv",
        "at,odd\n2024-03-10T02:30:00.5+01:00,2024-03-10T23:59:60\n2024-03-10,2024-03-10\n",
    )
    deliveries = LandingFolder(spark).deliveries(
        [Source("a", path, "csv"), Source("b", path, "csv", iso_times=True)]
    )
    assert [
        [dtype for _, dtype in delivery.records().dtypes] for delivery in deliveries
    ] == [["string"] * 2, ["timestamp", "string"]]
    assert collect_sorted_values(
        deliveries[1].records().selectExpr("unix_millis(at)")
    ) == [1710028800000, 1710034200500]
