"""Tests for staging and publishing tables, and for date-partitioned backups."""

from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from cupel import Backups, ConcurrentWriteError, Lake, MissingTableError, SchemaError
from cupel.storage.lake import Batch
from cupel.storage.scratch import create_scratch_folder
from tests.helpers import assert_rows, collect_sorted_values


def test_missing_table_does_not_exist_and_raises_on_read(lake):
    assert not lake.table("silver.nothing").exists
    with pytest.raises(MissingTableError):
        lake.read("silver.nothing")


@pytest.mark.parametrize("name", ["", "silver.", "../x", "a/b", "a.*", "a.b.c.d"])
def test_rejects_invalid_table_names(lake, name):
    with pytest.raises(ValueError):
        lake.table(name)


def test_replace_supports_self_overwrite_and_time_travel(lake, frame):
    table_v1 = lake.table("bronze.t").replace(frame("id int", [(1,), (2,)]))
    table_v1.replace(table_v1.read().selectExpr("string(id * 10) AS code"))
    assert collect_sorted_values(lake.read("bronze.t"), "code") == ["10", "20"]
    assert collect_sorted_values(lake.table("bronze.t", version=1).read()) == [1, 2]
    assert lake.table_names() == ["bronze.t"]


def test_failed_write_leaves_table_unchanged(spark, lake, frame):
    table = lake.table("bronze.t").replace(frame("id bigint", [(1,)]))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).selectExpr("IF(id < 7, id, raise_error('lost')) AS id")
        )
    assert collect_sorted_values(lake.read("bronze.t")) == [1]


def test_rejects_concurrent_write(lake, frame):
    shared_snapshot = lake.table("bronze.t")
    shared_snapshot.replace(frame("id int", [(1,)]))
    with pytest.raises(ConcurrentWriteError):
        shared_snapshot.replace(frame("id int", [(2,)]))
    assert collect_sorted_values(lake.read("bronze.t")) == [1]


def test_append_matches_columns_by_name_and_records_batch(lake, frame):
    before, _ = lake.table("silver.t").append(frame("id int, v string", [(1, "a")]))
    before.append(frame("v string, id int", [("b", 2)]), Batch("feed", "7"))
    after = lake.table("silver.t")
    assert collect_sorted_values(after.read_since(before)) == [(2, "b")]
    assert (after.n_rows, after.has_applied(Batch("feed", "7"))) == (2, True)
    with pytest.raises(SchemaError):
        after.append(frame("id bigint, v string", [(3, "c")]))


def test_empty_append_is_noop(lake, frame, tmp_path):
    table = lake.table("silver.t").replace(frame("id int", [(1,)]))
    files = set(tmp_path.rglob("*.parquet"))
    assert table.append(frame("id int")) == (table, 0)
    assert set(tmp_path.rglob("*.parquet")) == files


def test_resolves_latest_table_version(lake, frame):
    table = lake.table("bronze.t")
    schema = frame("id int").schema
    for version in range(1, 12):
        table = table.publish(schema, {})
        assert lake.table("bronze.t").version == version


def test_adopt_preserves_partition_columns(lake, frame, tmp_path):
    frame("id int, zone string", [(1, "n"), (2, "s")]).write.parquet(
        f"{tmp_path}/old", partitionBy="zone"
    )
    table, _ = (
        lake.table("silver.t")
        .adopt(f"{tmp_path}/old")
        .append(frame("id int, zone string", [(3, "n")]))
    )
    assert collect_sorted_values(table.read()) == [(1, "n"), (2, "s"), (3, "n")]


def test_tables_are_queryable_through_catalog(spark, frame, tmp_path):
    table = Lake(spark, str(tmp_path), catalog=True).table("mart.Site Visits")
    assert not spark.catalog.tableExists("mart.Site_Visits")
    table = table.replace(frame("`visit id` int", [(1,), (2,), (3,)]))
    table, _ = table.append(frame("`visit id` int", [(4,)]))
    assert collect_sorted_values(
        spark.sql("SELECT `visit id` FROM mart.Site_Visits")
    ) == [1, 2, 3, 4]
    table = table.swap([min(table.files())], {}, table.schema)
    assert collect_sorted_values(
        spark.table("mart.Site_Visits")
    ) == collect_sorted_values(table.read())
    assert table.count() == 3


def test_scratch_folder_is_created_in_shared_checkpoint_dir(spark):
    assert Path(create_scratch_folder(spark, "trial")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_backup_round_trips_all_values_except_empty_strings(backups, frame):
    schema = "`a b` string, n bigint, x double, d decimal(20, 2), flag boolean, day date, moment timestamp"
    timestamp = datetime(2024, 3, 10, 10, 30, 0, 123456, timezone.utc)
    typed_values = (
        -(2**63),
        0.1 + 0.2,
        Decimal("-1.50"),
        True,
        date(1500, 1, 1),
        timestamp,
    )
    texts = [
        ' "a", \\',
        "\r\n\r",
        "null",
        "a b",
        "#",
        '""',
        "\\",
        "\ufeffx",
        "\x00",
        "é" * 40_000,
    ]
    rows = [*((text, *typed_values) for text in texts), (None,) * 7, (None,) * 7]
    assert (
        backups.save("t", date(2024, 6, 1), frame(schema, [*rows, ("", *typed_values)]))
        == len(rows) + 1
    )
    assert_rows(
        backups.read("RAW/t/2024/June/2024-06-01"), [*rows, (None, *typed_values)]
    )


def test_single_column_backup_preserves_null_rows(backups, frame):
    backups.save("t", date(2024, 6, 1), frame("id int", [(None,), (1,)]))
    assert collect_sorted_values(backups.read("RAW/t/2024/June/2024-06-01")) == [
        None,
        1,
    ]


def test_backups_can_be_compressed(spark, backups, frame, tmp_path):
    Backups(spark, backups.root, compression="gzip").save(
        "t", date(2024, 6, 1), frame("note string", [("a\nb",)])
    )
    assert any(tmp_path.rglob("*.csv.gz"))
    assert collect_sorted_values(backups.read("RAW/t/2024/June/2024-06-01")) == ["a\nb"]


def test_completed_backup_is_not_overwritten(backups, frame):
    backups.save("t", date(2024, 6, 1), frame("id int", [(1,)]))
    assert backups.save("t", date(2024, 6, 1), frame("id int", [(2,)])) == 0
    assert collect_sorted_values(backups.read("RAW/t/2024/June/2024-06-01")) == [1]


def test_latest_backup_is_selected_by_date_not_lexical_order(backups, frame):
    days = [date(2024, 3, 31), date(2024, 4, 1), date(2024, 8, 1)]
    backups.save_each_day("t", frame("day date", zip(days)), "day")
    assert backups.newest("t", date(2024, 7, 31)) == "RAW/t/2024/April/2024-04-01"
    assert backups.newest("t", date(2024, 3, 30)) is None
