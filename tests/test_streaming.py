"""Test that streaming sinks apply each row exactly once, even if a micro-batch aborts between writes."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from cupel import MissingTableError, Run
from cupel.operators.extracts import ExtractLayout
from cupel.plans.drills import abort_after_first_publish
from cupel.plans.maintenance import find_unused_files
from cupel.storage.lake import Batch
from cupel.streaming import runner, sinks
from tests.helpers import assert_rows, collect_sorted_values
from tests.models import to_utc_midnight

SCHEMA = "id int, day date, arrived timestamp, v string"
LAYOUT = ExtractLayout(keys=("id",), values=("v",), day="day", precedence=("arrived",))
MON, TUE, WED, THU = (date(2024, 6, day) for day in (3, 4, 5, 6))

ON_TIME_ROWS = [
    (1, MON, to_utc_midnight(MON), "a"),
    (1, WED, to_utc_midnight(WED), "a"),
    (2, MON, to_utc_midnight(MON), "z"),
]
# A late-arriving row that splits an SCD2 version, a duplicate, a new key and a null key.
LATE_ROWS = [
    (1, TUE, to_utc_midnight(THU), "b"),
    ON_TIME_ROWS[0],
    (3, WED, to_utc_midnight(THU), None),
    (None, WED, to_utc_midnight(WED), "x"),
]


def feed(lake, frame, make_sink, stop_after):
    """Write both micro-batches to a sink, aborting the second once, then retrying and replaying it."""
    make_sink(lake)(frame(SCHEMA, ON_TIME_ROWS), Batch("stream", "0"))

    def write_second_batch(target):
        make_sink(target)(frame(SCHEMA, LATE_ROWS), Batch("stream", "1"))

    assert abort_after_first_publish(lake, [stop_after], write_second_batch)
    write_second_batch(lake)
    write_second_batch(lake)


@pytest.mark.parametrize("stop_after", ["quarantine.silver_t", "silver.t_rows"])
def test_late_row_splits_scd2_version(lake, frame, stop_after):
    feed(
        lake,
        frame,
        lambda target: sinks.HistorySink(target, "silver.t", LAYOUT),
        stop_after,
    )
    versions = [
        (1, "a", MON, TUE),
        (1, "b", TUE, WED),
        (1, "a", WED, None),
        (2, "z", MON, None),
        (3, None, WED, None),
    ]
    assert_rows(
        lake.read("silver.t").select("id", "v", "start_date", "end_date"), versions
    )
    assert collect_sorted_values(lake.read("quarantine.silver_t"), "v", "_reason") == [
        ("x", "null_key")
    ]


def test_history_sink_rejects_existing_history_without_source_rows_table(lake, frame):
    lake.table("silver.t").replace(frame("id int", [(1,)]))
    with pytest.raises(MissingTableError):
        sinks.HistorySink(lake, "silver.t", LAYOUT)(
            frame(SCHEMA, LATE_ROWS), Batch("stream", "0")
        )


def test_late_row_does_not_overwrite_newer_row(lake, frame, as_if_large):
    feed(
        lake,
        frame,
        lambda target: sinks.UpsertSink(target, "silver.t", LAYOUT),
        "quarantine.silver_t",
    )
    state = collect_sorted_values(
        lake.read("silver.t"), "id", "v", "first_seen", "last_seen"
    )
    assert state == [(1, "a", MON, WED), (2, "z", MON, MON), (3, None, WED, WED)]


def test_each_key_is_appended_once(lake, frame):
    run = Run.at(THU)
    feed(
        lake,
        frame,
        lambda target: sinks.InsertOnlySink(target, "silver.t", ["id"], lambda: run),
        "silver.t",
    )
    assert collect_sorted_values(lake.read("silver.t"), "id") == [1, 2, 3]
    assert lake.read("quarantine.silver_t").count() == 1


@pytest.mark.parametrize("stop_after", ["audit.t", "audit.t_keys"])
def test_key_monitor_counts_duplicates_across_batches(lake, frame, stop_after):
    feed(
        lake,
        frame,
        lambda target: sinks.KeyMonitorSink(
            target, "audit.t", ["id"], "day", "arrived"
        ),
        stop_after,
    )
    report = [
        (MON, 3, 0, 1, 0, False),
        (TUE, 1, 0, 0, 1, True),
        (WED, 3, 1, 0, 1, False),
    ]
    assert collect_sorted_values(lake.read("audit.t")) == report


def test_restart_after_post_write_failure_does_not_duplicate_rows(
    spark, lake, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "VERSIONS_PER_COMPACTION", 2)
    schema = "file_id bigint, delivery_date date, csv_text string"
    for file_id in range(3):
        frame(schema, [(file_id, MON, f"n\n{file_id}\n")]).write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
    stream_df = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/inbox")
    )
    sink = sinks.BronzeSink(lake, "bronze.t", StructType.fromDDL("n int"))

    def failing_sink(files_df, batch):
        sink(files_df, batch)
        assert batch.id != "1"

    with pytest.raises(StreamingQueryException):
        runner.start(
            stream_df, failing_sink, f"{tmp_path}/checkpoint"
        ).awaitTermination()
    assert lake.table("bronze.t").count() == 2
    runner.start(stream_df, sink, f"{tmp_path}/checkpoint").awaitTermination()
    assert collect_sorted_values(lake.read("bronze.t"), "n") == [0, 1, 2]


@pytest.mark.parametrize(
    "sink, tables", [(sinks.UpsertSink, ["t"]), (sinks.HistorySink, ["t", "t_rows"])]
)
def test_small_batch_rewrites_only_affected_files_and_leaves_no_temp_files(
    spark, lake, frame, as_if_large, settings, sink, tables
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = frame(
        SCHEMA, [(i * 37 % 400, MON, to_utc_midnight(MON), "a") for i in range(800)]
    )
    sink(lake, "silver.t", LAYOUT)(df, Batch("stream", "0"))
    before = [lake.table(f"silver.{name}") for name in tables]
    assert {(len(table.files()), table.read().count()) for table in before} == {
        (8, 400)
    }

    sink(lake, "silver.t", LAYOUT)(
        frame(SCHEMA, [(7, TUE, to_utc_midnight(TUE), "b")]), Batch("stream", "1")
    )
    replaced_files = [
        table.files() - lake.table(table.name).files() for table in before
    ]
    assert {len(files) for files in replaced_files} == {1}
    assert set(find_unused_files(lake)) == set.union(*replaced_files)
    assert not list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*micro-batch*"))
