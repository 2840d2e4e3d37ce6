"""Round-trip tests for dictionary-compressed WARC archives. The pages are synthetic."""

import hashlib
import io
import random
import struct
from datetime import UTC, datetime
from unittest.mock import Mock

import duckdb
import pytest
import zstandard
from pyspark.sql import functions as F

from cupel.llm import queries, warc
from cupel.llm.warc_format import read_frames
from tests.helpers import assert_rows, collect_rows, collect_sorted_values
from tests.llm.corpus import LONG_TEXT, generate_prose

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 6, 1, tzinfo=UTC)
MENU_TEXT = generate_prose(random.Random(0), 30)
SITE_PAGES = [
    (
        n,
        f"https://example.org/{n}",
        f"<nav>{MENU_TEXT}</nav><p>{generate_prose(random.Random(n), 3)}</p>",
    )
    for n in range(1, 301)
]


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "archives"


def test_records_decompress_independently_with_embedded_dictionary(
    spark, frame, folder
):
    warc.write_archives(
        frame(PAGES_SCHEMA, SITE_PAGES).coalesce(1),
        str(folder),
        CAPTURED_AT,
        archive_bytes=60_000,
    )
    records = collect_rows(warc.read_records(spark, str(folder)))
    assert (
        sorted((row["page_id"], row["url"], row["payload"].decode()) for row in records)
        == SITE_PAGES
    )
    assert len(list(folder.glob("part-*"))) > 1
    for file in folder.glob("part-*"):
        content = file.read_bytes()
        file_records = [row for row in records if row["archive"].endswith(file.name)]
        magic, length = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + length])
        )
        decompressor = zstandard.ZstdDecompressor(dictionary)
        decompressed = decompressor.stream_reader(
            io.BytesIO(content), read_across_frames=True
        ).read()
        assert (
            decompressed.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
            and decompressed.count(b"WARC/1.1\r\n") == len(file_records) + 1
        )
        for row in file_records:
            record = decompressor.decompress(
                content[row["offset"] :][: row["stored_bytes"]], allow_extra_data=False
            )
            assert b"WARC-Date: 2024-06-01T00:00:00Z" in record and record.endswith(
                row["payload"] + b"\r\n\r\n"
            )
            assert row["stored_bytes"] < len(zstandard.compress(record)) / 2


def test_dictionary_captures_shared_footer_of_long_pages(spark, frame, folder):
    footer = f"<footer>{random.Random(0).randbytes(2_000).hex()}</footer>"
    pages = [
        (n, f"https://example.org/{n}", f"<p>{n:03}</p>" * 2_000 + footer)
        for n in range(100)
    ]
    warc.write_archives(frame(PAGES_SCHEMA, pages), str(folder), CAPTURED_AT)
    stored_sizes = collect_sorted_values(
        warc.read_records(spark, str(folder)), "stored_bytes"
    )
    assert (
        len(stored_sizes) == len(pages)
        and max(stored_sizes) < len(zstandard.compress(footer.encode())) / 2
    )


@pytest.mark.parametrize("budget", [warc.SAMPLE_BYTES, 200_000])
def test_dictionary_is_trained_on_complete_records_within_byte_budget(
    spark, frame, folder, monkeypatch, budget
):
    train_spy = Mock(wraps=warc._train_dictionary)
    monkeypatch.setattr(warc, "_train_dictionary", train_spy)
    monkeypatch.setattr(warc, "SAMPLE_BYTES", budget)
    pages = [
        (
            n,
            f"https://example.org/{n}",
            f"<p>{n}</p>" * (20 if n else 30_000) + "</html>",
        )
        for n in range(2_500)
    ]
    warc.write_archives(frame(PAGES_SCHEMA, pages), str(folder), CAPTURED_AT)
    records = train_spy.call_args.args[0]
    assert all(record.endswith(b"</html>\r\n\r\n") for record in records)
    assert 100_000 < sum(map(len, records)) <= budget
    assert (len(records) == len(pages)) == (budget > 200_000)
    assert warc.read_records(spark, str(folder)).count() == len(pages)


def test_duplicate_payloads_of_at_least_1000_bytes_become_revisits_of_max_id(
    spark, frame, tmp_path, tiny_batches
):
    payloads = [
        "é" * 500,
        "x" * 999,
        None,
        "",
        LONG_TEXT,
        *[MENU_TEXT] * 20,
        "\r\n\r\nWARC/1.1\r\n\x00",
    ] * 3
    pages_df = frame(
        PAGES_SCHEMA,
        [
            (page_id, "https://example.org/", html)
            for page_id, html in enumerate(payloads)
        ],
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    with duckdb.connect() as conn:
        conn.register("pages", pages_df.toArrow())
        expected = conn.sql(queries.ARCHIVED_PAGES_SQL).fetchall()
    assert sum(row[3] == "revisit" for row in expected) == 2 + 2 + 59
    assert_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_edge_case_rows_and_column_name_collisions(spark, frame, folder):
    rows = [
        (None, None, MENU_TEXT),
        (1, "a", MENU_TEXT),
        (2, "a", MENU_TEXT),
        *[(2, "b c\r\nWARC-Type: x", MENU_TEXT)] * 2,
    ]
    pages_df = frame(PAGES_SCHEMA, rows).withColumns(
        {"payload": F.lit(1), "digest": F.lit(2), "_salt": F.lit(3)}
    )
    warc.write_archives(pages_df, str(folder), CAPTURED_AT)
    index_df = warc.read_index(spark, str(folder))
    assert collect_sorted_values(
        index_df, "page_id", "url", "record_type", "refers_to"
    ) == [
        (None, "about:blank", "revisit", 2),
        (1, "a", "revisit", 2),
        (2, "a", "revisit", 2),
        *[(2, "b%20c%0D%0AWARC-Type:%20x", "response", None)] * 2,
    ]
    assert set(collect_sorted_values(index_df, "payload_digest")) == {
        hashlib.sha1(MENU_TEXT.encode()).hexdigest()
    }


def test_empty_input(spark, frame, folder):
    warc.write_archives(frame(PAGES_SCHEMA), str(folder), CAPTURED_AT)
    assert warc.read_index(spark, str(folder)).isEmpty()


def test_corrupt_archive_raises(frame, folder):
    warc.write_archives(
        frame(PAGES_SCHEMA, SITE_PAGES[:3]).coalesce(1), str(folder), CAPTURED_AT
    )
    (content,) = [file.read_bytes() for file in folder.glob("part-*")]
    # Deliberately corrupt the archive by truncating it or flipping one bit.
    for corrupted in (
        content[:-30],
        content[:-30] + bytes([content[-30] ^ 1]) + content[-29:],
    ):
        with pytest.raises(zstandard.ZstdError):
            list(read_frames(memoryview(corrupted)))


def test_query_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/pages.parquet").create_view("pages")
        assert_rows(
            queries.archived_pages(spark, corpus_dir),
            conn.sql(queries.ARCHIVED_PAGES_SQL).fetchall(),
        )
