"""Tests that loads avoid unnecessary scans and rewrites of silver tables."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from cupel import CsvArchive, LoadSpec, MergeMode, Run, Strategy, load
from cupel.plans.verdicts import Gates, DeliveryValidator
from tests import models
from tests.helpers import assert_rows, collect_rows, measure_rows_read

SCHEMA = "id int, name string"
MAY = Run.at("2024-05-01")
JUNE = Run.at("2024-06-01")
EXISTING_ROWS = [(1, "Ash"), (2, None), (None, "Yew")]


@pytest.mark.parametrize("strategy", [Strategy.SCD2, Strategy.UPSERT])
@pytest.mark.parametrize(
    "rows", [[*EXISTING_ROWS, (None, None), (3, "Box"), (3, "Box"), (3, "Fir")], []]
)
def test_merge_without_updates_rewrites_no_files(lake, frame, strategy, rows):
    before = load(
        lake.table("silver.t"), frame(SCHEMA, EXISTING_ROWS), strategy, ["id"], MAY
    ).table
    batch_df = frame(SCHEMA, rows)
    expected, _, _ = models.merge(
        collect_rows(before.read()),
        collect_rows(batch_df),
        strategy.value,
        ["id"],
        JUNE.day,
    )
    after = load(before, batch_df, strategy, ["id"], JUNE).table
    assert_rows(after.read(), expected)
    assert after.n_rows == len(expected)
    assert before.files() <= after.files()


@pytest.mark.parametrize(
    "mode, verdict", [(MergeMode.LENIENT, "nothing_new"), (MergeMode.EVOLVE, "ok")]
)
def test_empty_delivery_is_validated_without_scanning_silver(
    spark, lake, frame, mode, verdict
):
    spec = LoadSpec(
        "t",
        "in",
        "csv",
        Strategy.UPSERT,
        ("id",),
        columns=StructType.fromDDL(SCHEMA),
        mode=mode,
    )
    silver = load(
        lake.table(spec.silver_name),
        frame(SCHEMA, EXISTING_ROWS),
        spec.strategy,
        spec.keys,
        MAY,
    ).table
    file = ("in", date(2024, 6, 3), "id,name,added\n")
    deliveries = CsvArchive(
        frame("read_path string, delivery_date date, csv_text string", [file])
    ).deliveries([spec])
    validator = DeliveryValidator(spark, Gates.DEFAULT, deliveries)
    assert measure_rows_read(
        spark, lambda: validator(deliveries[0], silver).verdict
    ) == (verdict, 0)
