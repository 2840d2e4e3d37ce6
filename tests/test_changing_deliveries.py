"""Tests that late, corrected or type-widening deliveries are loaded or reported, never silently skipped."""

from dataclasses import replace
from datetime import date
from functools import partial

import pytest

from cupel import (
    Gates,
    LandingFolder,
    LoadSpec,
    MergeMode,
    Run,
    Strategy,
    catch_up,
    load_arrivals,
)
from cupel.functions.columns import get_header_name
from cupel.plans.drills import abort_after_first_publish
from cupel.plans.maintenance import restore_bronze
from tests.helpers import collect_sorted_values

TREES_SPEC = LoadSpec("trees", "trees", "csv", Strategy.UPSERT, ("id",))
SALES_SPEC = LoadSpec("sales", "sales", "csv", Strategy.INSERT_ONLY, ("id",))


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, str(tmp_path / "in"))


@pytest.fixture
def deliver(write):
    """Return a function that writes a file to the landing partition for a given day in June."""
    return lambda spec, day, text, name="1.csv": write(
        f"in/{spec.name}/delivery_date=2024-06-{day:02}/{name}", text
    )


@pytest.fixture
def verdicts(lake, landing, backups):
    """Return a function that runs `catch_up` for the given specs and collects (table, day of month, verdict)."""

    def run_catch_up(*specs, **kwargs):
        report_df = catch_up(lake, specs, landing, backups, **kwargs)
        return collect_sorted_values(
            report_df.selectExpr("bronze_table", "day(delivery_date)", "verdict")
        )

    return run_catch_up


def test_new_manifest_entry_is_fully_backfilled(lake, deliver, verdicts):
    shrubs_spec = replace(TREES_SPEC, name="shrubs", read_path="shrubs")
    for spec in (TREES_SPEC, shrubs_spec):
        deliver(spec, 3, "id,name\n1,Ash\n")
        deliver(spec, 10, "id,name\n2,Elm\n")
    verdicts(TREES_SPEC)
    assert verdicts(TREES_SPEC, shrubs_spec) == [
        ("shrubs", 3, "ok"),
        ("shrubs", 10, "ok"),
    ]
    assert collect_sorted_values(lake.read("silver.shrubs"), "id") == [1, 2]
    assert verdicts(TREES_SPEC, shrubs_spec) == []


def test_late_and_corrected_files_are_ingested(lake, deliver, verdicts):
    deliver(TREES_SPEC, 3, "id,name\n1,Ash\n")
    verdicts(TREES_SPEC)
    deliver(TREES_SPEC, 3, "id,name\n2,Elm\n", "late.csv")
    assert verdicts(TREES_SPEC) == [("trees", 3, "ok")]
    deliver(TREES_SPEC, 3, "id,name\n1,Oak\n")
    assert verdicts(TREES_SPEC) == [("trees", 3, "ok")]
    assert collect_sorted_values(lake.read("silver.trees"), "id", "name") == [
        (1, "Oak"),
        (2, "Elm"),
    ]


def test_late_file_for_earlier_date_is_appended_but_not_upserted(
    lake, deliver, verdicts
):
    for spec in (TREES_SPEC, SALES_SPEC):
        deliver(spec, 3, "id,name\n1,Ash\n")
        deliver(spec, 10, "id,name\n1,Oak\n")
    verdicts(TREES_SPEC, SALES_SPEC)
    for spec in (TREES_SPEC, SALES_SPEC):
        deliver(spec, 3, "id,name\n2,Elm\n", "late.csv")
    assert verdicts(TREES_SPEC, SALES_SPEC) == [
        ("sales", 3, "ok"),
        ("trees", 3, "superseded"),
    ]
    assert collect_sorted_values(lake.read("silver.trees"), "name") == ["Oak"]
    assert collect_sorted_values(lake.read("silver.sales"), "name") == ["Ash", "Elm"]


def test_restored_rows_do_not_overwrite_newer_rows(lake, backups, deliver, verdicts):
    deliver(TREES_SPEC, 3, "id,name\n1,Ash\n")
    deliver(TREES_SPEC, 10, "id,name\n1,Oak\n")
    verdicts(TREES_SPEC)
    restore_bronze(lake, backups, "trees", date(2024, 6, 10))
    assert verdicts(TREES_SPEC) == [("trees", 10, "nothing_new")]
    assert collect_sorted_values(lake.read("silver.trees"), "name") == ["Oak"]
    assert verdicts(TREES_SPEC, gates=Gates.KEYS) == [("trees", 10, "ok")]
    assert collect_sorted_values(lake.read("bronze.trees"), "name") == ["Oak"]


def test_catch_up_resumes_run_interrupted_between_bronze_and_silver(
    lake, landing, deliver, verdicts
):
    deliver(SALES_SPEC, 3, "id,name\n1,Ash\n")
    deliver(SALES_SPEC, 10, "id,name\n2,Elm\n")
    assert abort_after_first_publish(
        lake,
        ["bronze.sales"],
        partial(catch_up, specs=[SALES_SPEC], landing=landing, backups=None),
    )
    assert verdicts(SALES_SPEC) == [("sales", 3, "ok"), ("sales", 10, "ok")]
    assert collect_sorted_values(lake.read("silver.sales"), "id", "jobrunid") == [
        (1, 20240603),
        (2, 20240610),
    ]


def test_rejected_delivery_is_not_retried_until_files_change(lake, landing, deliver):
    def run_load(day):
        return collect_sorted_values(
            load_arrivals(lake, [TREES_SPEC], landing, Run.at(f"2024-06-{day}"), None),
            "verdict",
        )

    deliver(TREES_SPEC, 3, "id,name\n,Ash\n")
    assert (run_load(10), run_load(11)) == (["null_key"], [])
    deliver(TREES_SPEC, 3, "id,name\n1,Ash\n")
    assert (run_load(12), run_load(13)) == (["ok"], [])
    assert collect_sorted_values(lake.read("silver.trees"), "jobrunid") == [20240612]


def test_string_keys_preserve_leading_zeros(lake, deliver, verdicts):
    deliver(TREES_SPEC, 3, "id,zip\n007,N1\nA1,01234\n")
    deliver(TREES_SPEC, 10, "id,zip\n007,01235\n")
    verdicts(TREES_SPEC)
    assert collect_sorted_values(lake.read("silver.trees"), "id", "zip") == [
        ("007", "01235"),
        ("A1", "01234"),
    ]


@pytest.mark.parametrize("strategy", Strategy)
def test_numeric_types_widen_and_conflicts_are_rejected_without_blocking_later_days(
    lake, deliver, verdicts, strategy
):
    for day, record in {3: "1,10", 4: "2,10.5", 5: "3,n/a", 6: "5000000000,1"}.items():
        deliver(TREES_SPEC, day, f"id,amount\n{record}\n")
    results = verdicts(replace(TREES_SPEC, strategy=strategy))
    assert [verdict for *_, verdict in results] == ["ok", "ok", "type_conflict", "ok"]
    assert lake.table("bronze.trees").version == 3
    assert lake.read("silver.trees").dtypes[:2] == [
        ("id", "bigint"),
        ("amount", "double"),
    ]
    assert collect_sorted_values(lake.read("silver.trees"), "id", "amount") == [
        (1, 10),
        (2, 10.5),
        (5_000_000_000, 1),
    ]


def test_columns_that_differ_only_in_case_keep_their_header_names(
    lake, deliver, verdicts
):
    for day, header in enumerate(["Promo", "promo", "promo_2", "promo"], 3):
        deliver(TREES_SPEC, day, f"id,{header}\n1,of day {day}\n")
    verdicts(replace(TREES_SPEC, mode=MergeMode.EVOLVE))
    silver_df = lake.read("silver.trees")
    row_by_header = dict(zip(map(get_header_name, silver_df.schema), silver_df.first()))
    assert [row_by_header[header] for header in ("Promo", "promo", "promo_2")] == [
        "of day 3",
        "of day 6",
        "of day 5",
    ]
