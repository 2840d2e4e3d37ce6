"""Tests for table maintenance: history corrections, deduplication and compaction."""

from datetime import date
from pathlib import Path

import pytest

from cupel import MergeMode, Run, Strategy, load
from cupel.plans import maintenance
from cupel.plans.quarantine import get_quarantine_table
from cupel.plans.rewrites import get_mutable_parts
from tests.helpers import collect_sorted_values

SCHEMA = "id int, name string"
JANUARY = Run.at("2024-01-01")
MARCH = Run.at("2024-03-01")
JUNE = Run.at("2024-06-01")


@pytest.fixture
def trees(lake, frame):
    df = frame(SCHEMA, [(1, "Ash"), (2, "Elm"), (None, "Yew")])
    return load(lake.table("silver.trees"), df, Strategy.SCD2, ["id"], JANUARY).table


def test_close_missing_keys_preserves_other_versions(trees, frame, as_if_large):
    extract_df = frame(SCHEMA, [(1, "any value"), (9, "Fir")])
    assert collect_sorted_values(
        maintenance.close_missing_keys(trees, extract_df, ["id"], JUNE),
        "id",
        "end_date",
    ) == [(2, "2024-06-01")]
    updated = trees.lake.table(trees.name)
    assert collect_sorted_values(updated.read(), "name", "iscurrent") == [
        ("Ash", 1),
        ("Elm", 0),
        ("Yew", 1),
    ]
    assert maintenance.close_missing_keys(updated, extract_df, ["id"], JUNE).isEmpty()


def test_extract_with_only_null_keys_closes_no_versions(trees, frame):
    assert maintenance.close_missing_keys(
        trees, frame(SCHEMA, [(None, "Yew")]), ["id"], JUNE
    ).isEmpty()


def test_rollback_reverts_merge(trees, frame, as_if_large):
    merged = load(
        trees, frame(SCHEMA, [(1, "Oak"), (3, "Fir")]), Strategy.SCD2, ["id"], JUNE
    ).table
    rolled_back = maintenance.roll_back(merged, MARCH.day)
    assert collect_sorted_values(rolled_back.read()) == collect_sorted_values(
        trees.read()
    )
    assert maintenance.roll_back(rolled_back, MARCH.day).version == rolled_back.version


@pytest.mark.parametrize("mode", [MergeMode.LENIENT, MergeMode.STRICT])
def test_late_arriving_batch_is_inserted_between_adjacent_versions(
    trees, frame, as_if_large, mode
):
    merged = load(
        trees, frame(SCHEMA, [(1, "Oak")]), Strategy.SCD2, ["id"], JUNE, mode
    ).table
    late_df = frame(SCHEMA, [(1, "Fir"), (2, "one"), (2, "other")])
    backfilled = maintenance.splice_late_batch(merged, late_df, ["id"], MARCH.day, JUNE)
    assert collect_sorted_values(
        backfilled.read().filter("id = 1"), "start_date", "end_date", "name"
    ) == [
        (JANUARY.day, MARCH.day, "Ash"),
        (MARCH.day, JUNE.day, "Fir"),
        (JUNE.day, None, "Oak"),
    ]
    assert backfilled.count() == merged.count() + 1
    assert collect_sorted_values(get_quarantine_table(trees).read(), "name") == [
        "one",
        "other",
    ]


def test_merge_succeeds_after_repair_casts_end_date_to_date(trees, frame):
    result = load(
        maintenance.repair_history(trees, ["id"]),
        frame(SCHEMA, [(1, "Oak")]),
        Strategy.SCD2,
        ["id"],
        JUNE,
    )
    end_dates = collect_sorted_values(result.table.read(), "name", "end_date")
    assert end_dates == [("Ash", date(2024, 6, 1)), ("Elm", None), ("Oak", None)]


def test_deduplicated_and_removed_rows_union_to_original_table(
    lake, frame, as_if_large
):
    rows = [
        (1, "b"),
        (1, "a"),
        (2, "a"),
        (None, "a"),
        (None, "b"),
        *[(None, "a"), (1, "a")] * 9,
    ]
    table = load(
        lake.table("silver.t"), frame(SCHEMA, rows), Strategy.INSERT_ONLY, ["id"], JUNE
    ).table
    removed_df = maintenance.deduplicate_table(table, ["id"]).drop("reason")
    deduplicated = lake.table("silver.t")
    assert collect_sorted_values(deduplicated.read(), "id", "name") == [
        (None, "a"),
        (None, "b"),
        (1, "a"),
        (2, "a"),
    ]
    assert collect_sorted_values(
        deduplicated.read().union(removed_df)
    ) == collect_sorted_values(table.read())
    assert maintenance.deduplicate_table(deduplicated, ["id"]).isEmpty()


def test_compaction_and_unused_file_cleanup_preserve_rows(trees, frame):
    table = trees
    for run, name in ((MARCH, "Oak"), (JUNE, "Fir")):
        table = load(
            table,
            frame(SCHEMA, [(1, name), (2, "one"), (2, "other")]),
            Strategy.SCD2,
            ["id"],
            run,
        ).table
    rows = collect_sorted_values(table.read())
    compacted = maintenance.compact(table)
    assert (
        len(table.parts),
        len(compacted.parts),
        len(get_mutable_parts(compacted)),
    ) == (3, 2, 1)
    assert (
        not set(maintenance.find_unused_files(table.lake, keep_versions=2))
        & table.files()
    )
    unused_files = maintenance.find_unused_files(table.lake)
    assert trees.files() <= set(unused_files)
    for path in unused_files:
        Path(path.removeprefix("file:")).unlink()
    assert collect_sorted_values(table.lake.read(table.name)) == rows
    assert get_quarantine_table(table).read().count() == 4
