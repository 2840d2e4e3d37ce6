"""Tests for the bronze and silver jobs on a landing folder: data quality gates, backups, restarts and the CLI."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql.types import StructType

from cupel import (
    GateError,
    Gates,
    LandingFolder,
    LoadSpec,
    MergeMode,
    Run,
    Strategy,
    cli,
    run_bronze,
    run_day,
    run_silver,
)
from cupel.plans import delivery_checks
from cupel.plans.drills import abort_after_first_publish
from tests.helpers import collect_rows, collect_sorted_values
from tests.xlsx_files import workbook

TREES_SPEC = LoadSpec("trees", "trees.csv", "csv", Strategy.SCD2, ("id",))
SALES_SPEC = LoadSpec("sales", "sales.csv", "csv", Strategy.INSERT_ONLY, ("sale_id",))
SPECS = [SALES_SPEC, TREES_SPEC]
MONDAY, TUESDAY, WEDNESDAY = (Run.at(f"2024-06-0{day}T06:00:00") for day in (3, 4, 5))


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, str(tmp_path / "in"))


@pytest.fixture
def loaded_lake(lake, frame):
    """Return a lake with an initial batch loaded into bronze and silver."""
    lake.table("bronze.trees").replace(
        frame("id int, name string", [(1, "Ash"), (2, "Elm")])
    )
    lake.table("bronze.sales").replace(frame("sale_id int, amount double", [(1, 9.5)]))
    run_silver(lake, SPECS, MONDAY)
    return lake


def list_output_paths(tmp_path):
    return {
        path
        for path in tmp_path.rglob("*")
        if tmp_path / "in" not in (path, *path.parents)
    }


def test_daily_run_backs_up_bronze_and_merges_valid_deliveries(
    loaded_lake, landing, backups, write
):
    write("in/trees.csv", "name,id,height\nOak,2,30\nFir,3,25\n")
    write("in/sales.csv", "sale_id,amount\n1,9\n2,4\n")
    outcomes = run_day(loaded_lake, SPECS, landing, TUESDAY, backups)
    assert outcomes == [
        ("sales", TUESDAY.day, "ok", True, 1, 0, 2),
        ("trees", TUESDAY.day, "ok", True, 2, 1, 4),
    ]
    assert loaded_lake.read("bronze.trees").columns == ["name", "id", "height"]
    assert collect_sorted_values(backups.read("RAW/trees/2024/June/2024-06-04")) == [
        (1, "Ash"),
        (2, "Elm"),
    ]
    assert collect_sorted_values(
        loaded_lake.read("silver.trees").filter("iscurrent = 1"), "name"
    ) == ["Ash", "Fir", "Oak"]


def test_undeclared_columns_stay_in_bronze(lake, landing, write):
    write("in/trees.csv", "height,id,NAME\n30,2,Oak\n")
    run_day(
        lake,
        [replace(TREES_SPEC, columns=StructType.fromDDL("id bigint, name string"))],
        landing,
        MONDAY,
        None,
    )
    assert collect_rows(lake.read("bronze.trees")) == [
        dict(id=2, name=None, height="30", NAME_2="Oak")
    ]
    assert lake.read("silver.trees").columns[:3] == ["id", "name", "start_date"]


@pytest.mark.parametrize(
    "text, gates, verdict",
    [
        ("ID,name\n3,Fir\n", Gates.DEFAULT, "missing_key_column"),
        ("", Gates.DEFAULT, "missing_key_column"),
        ("id,name\n,Fir\n3,Fir\n3,Fir\n", Gates.DEFAULT, "null_key"),
        ("id,name\n3,Fir\n3,Fir\n", Gates.DEFAULT, "duplicate_key"),
        ("id,name\n1,Ash\n", Gates.DEFAULT, "nothing_new"),
        ("id,name\n", Gates.DEFAULT, "nothing_new"),
        ("id\n3\n", Gates.DEFAULT, "missing_column"),
        ("id,name\n3,7\n", Gates.SCHEMA, "schema_mismatch"),
    ],
)
def test_one_rejected_delivery_prevents_all_writes(
    loaded_lake, landing, backups, write, tmp_path, text, gates, verdict
):
    write("in/trees.csv", text)
    write("in/sales.csv", "sale_id,amount\n2,4.5\n")
    paths_before = list_output_paths(tmp_path)
    with pytest.raises(GateError, match=f"{{'trees': '{verdict}'}}"):
        run_bronze(loaded_lake, SPECS, landing, TUESDAY, backups, gates=gates)
    assert list_output_paths(tmp_path) == paths_before


@pytest.mark.parametrize(
    "mode, verdict", [(MergeMode.LENIENT, "nothing_new"), (MergeMode.STRICT, "ok")]
)
def test_scd2_reverts_to_previous_values_only_in_strict_mode(
    lake, landing, write, mode, verdict
):
    for run, name in zip([MONDAY, TUESDAY, WEDNESDAY], ["Ash", "Oak", "Ash"]):
        write("in/trees.csv", f"id,name\n1,{name}\n")
        (outcome,) = run_day(
            lake, [replace(TREES_SPEC, mode=mode)], landing, run, backups=None
        )
    assert outcome.verdict == verdict


def test_interrupted_bronze_job_completes_on_rerun(
    loaded_lake, landing, backups, write
):
    write("in/trees.csv", "id,name\n3,Fir\n")
    write("in/sales.csv", "sale_id,amount\n2,4.5\n")
    job = partial(
        run_bronze, specs=SPECS, landing=landing, run=TUESDAY, backups=backups
    )
    assert abort_after_first_publish(loaded_lake, ["bronze.trees", "bronze.sales"], job)
    assert sorted(loaded_lake.table(spec.bronze_name).version for spec in SPECS) == [
        1,
        2,
    ]
    job(loaded_lake)
    assert [loaded_lake.table(spec.bronze_name).version for spec in SPECS] == [2, 2]
    assert collect_sorted_values(backups.read("RAW/trees/2024/June/2024-06-04")) == [
        (1, "Ash"),
        (2, "Elm"),
    ]
    assert collect_sorted_values(backups.read("RAW/sales/2024/June/2024-06-04")) == [
        (1, 9.5)
    ]


def test_interrupted_silver_job_applies_each_batch_exactly_once(loaded_lake, frame):
    loaded_lake.table("bronze.trees").replace(
        frame("id int, name string", [(None, "Yew"), (1, "a"), (1, "b")])
    )
    loaded_lake.table("bronze.sales").replace(
        frame("sale_id int, amount double", [(None, 1.0)])
    )
    job = partial(run_silver, specs=SPECS, run=TUESDAY)
    assert abort_after_first_publish(loaded_lake, ["silver.trees", "silver.sales"], job)
    assert sorted(loaded_lake.table(spec.silver_name).version for spec in SPECS) == [
        1,
        2,
    ]
    run_silver(loaded_lake, SPECS, TUESDAY)
    run_silver(loaded_lake, SPECS, WEDNESDAY)
    assert [loaded_lake.read(spec.silver_name).count() for spec in SPECS] == [2, 3]
    assert collect_sorted_values(
        loaded_lake.read("quarantine.silver_trees"), "name"
    ) == ["a", "b"]


def test_unreadable_upload_is_rejected_or_reported_in_quarantine(lake, landing, write):
    spec = LoadSpec(
        "sites",
        "up",
        "excel",
        Strategy.UPSERT,
        ("id",),
        sheet_name="Sites",
        target_table="mart.site",
    )
    write(
        "in/up/north.xlsx",
        workbook({"Notes": [], "Sites": [["id", "name"], [1, "Yard"]]}),
    )
    # Simulate a corrupt upload.
    write("in/up/south.xlsx", "not a workbook")
    assert (
        run_day(lake, [spec], landing, MONDAY, backups=None)[0].verdict
        == "unusable_file"
    )
    run_day(lake, [spec], landing, MONDAY, backups=None, gates=Gates.NONE)
    assert collect_sorted_values(lake.read("mart.site"), "id", "name") == [(1, "Yard")]
    assert collect_sorted_values(lake.read("quarantine.sites_files"), "status") == [
        "unreadable"
    ]


@pytest.mark.parametrize(
    "gate, sound, faulty",
    [
        ("key_gate", "id,name\n1,Ash\n", "id,name\n1,Ash\n1,Elm\n"),
        ("duplicate_gate", "id,name\n1,\n", "id,name\n1,Ash\n"),
        ("schema_gate", "id\n1\n", "id,name,height\n1,Ash,30\n"),
    ],
)
def test_each_gate_can_fail_a_job(loaded_lake, landing, write, gate, sound, faulty):
    def run_gate(text):
        write("in/trees.csv", text)
        spark_or_lake = loaded_lake.spark if gate == "key_gate" else loaded_lake
        getattr(delivery_checks, gate)(
            spark_or_lake, landing.deliveries([TREES_SPEC], TUESDAY.day), fail=True
        )

    run_gate(sound)
    with pytest.raises(GateError):
        run_gate(faulty)


@pytest.fixture
def command(lake, write, tmp_path):
    """Return a CLI runner that uses the test's lake, manifest and landing folder and returns the exit code."""
    header = "bronze_table,read_path,file_type,load_strategy,primary_keys"
    manifest_args = [
        "--manifest",
        write("manifest.csv", f"{header}\ntrees,trees.csv,csv,Upsert,id\n"),
    ]
    ingest_args = [*manifest_args, "--landing", str(tmp_path / "in")]
    required_args = {
        "bronze": ingest_args,
        "catch-up": ingest_args,
        "check": ingest_args,
        "silver": manifest_args,
    }
    return lambda name, *options: cli.main(
        [name, "--lake", lake.root, *required_args.get(name, []), *options]
    )


def test_cli_multi_day_workflow_end_to_end(lake, command, write):
    write("in/trees.csv", "id,name\n1,Ash\n")
    assert (
        command("bronze", "--run", "2024-06-03")
        == command("silver", "--run", "2024-06-03")
        == 0
    )
    assert command("check") == command("bronze", "--run", "2024-06-04") == 1
    write("in/trees.csv", "id,name\n1,Oak\n")
    assert (
        command("check", "--gates", "keys", "schema")
        == command("bronze", "--run", "2024-06-05")
        == 0
    )
    assert command("silver") == command("tidy", "--catalog") == 0
    assert collect_sorted_values(lake.read("silver.trees"), "name", "jobrunid") == [
        ("Oak", 20240603)
    ]
    assert collect_sorted_values(
        lake.spark.table("silver.trees")
    ) == collect_sorted_values(lake.read("silver.trees"))
    assert collect_sorted_values(lake.read("audit.bronze"), "verdict") == [
        "nothing_new",
        "ok",
        "ok",
    ]
    assert command("restore", "--table", "trees", "--run", "2024-06-04") == 1
    assert command("restore", "--table", "trees") == 0
    assert collect_sorted_values(lake.read("bronze.trees"), "name") == ["Ash"]


def test_catch_up_continues_after_rejection_and_skips_processed_days(
    lake, command, write
):
    for day, record in {
        "2024-06-03": "1,Ash",
        "2024-06-04": ",Yew",
        "2024-06-05": "1,Oak",
    }.items():
        write(f"in/trees.csv/delivery_date={day}/part.csv", f"id,name\n{record}\n")
    assert command("catch-up") == 1
    write("in/trees.csv/delivery_date=2024-06-06/part.csv", "id,name\n2,Elm\n")
    assert command("catch-up") == 0
    assert collect_sorted_values(lake.read("silver.trees"), "id", "name") == [
        (1, "Oak"),
        (2, "Elm"),
    ]
    assert lake.table("silver.trees").version == 3
