"""Tests that data quality gates avoid unnecessary scans and computation."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel import CsvArchive, LoadSpec, Strategy
from cupel.operators.gates import has_new_row
from cupel.plans.verdicts import Gates, DeliveryValidator
from tests.helpers import measure_rows_read


@pytest.fixture
def collected_plans(spark, monkeypatch):
    """Record the optimized plan of every DataFrame collected during the test."""
    plans, df_class = [], type(spark.range(0))
    original_collect = df_class.collect

    def record_plan_and_collect(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", record_plan_and_collect)
    return plans


@pytest.fixture
def judged(spark, frame, lake):
    """Return a function that runs gates on a delivery with a duplicate key and returns (verdict, record count)."""
    schema = StructType.fromDDL("id smallint, height double")
    spec = LoadSpec("trees", "in", "csv", Strategy.UPSERT, ("id",), columns=schema)
    row = ("in", date(2024, 6, 3), "id,height\n1,2.5\n1,3\n2,")
    deliveries = CsvArchive(
        frame("read_path string, delivery_date date, csv_text string", [row])
    ).deliveries([spec])

    def validate(gates):
        result = DeliveryValidator(spark, gates, deliveries)(
            deliveries[0], lake.table(spec.silver_name)
        )
        return result.verdict, result.n_records

    return validate


@pytest.fixture
def judge_of(spark, frame, lake):
    """Return a validator factory that takes daily CSV payloads for a spec with no declared schema.

    Each validator checks one day's delivery against a given silver schema.
    """
    spec = LoadSpec("trees", "in", "csv", Strategy.UPSERT, ("id",))

    def build_validator(*texts):
        rows = [("in", date(2024, 6, day), text) for day, text in enumerate(texts, 1)]
        archive = CsvArchive(
            frame("read_path string, delivery_date date, csv_text string", rows)
        )
        deliveries = archive.deliveries([spec])
        validator = DeliveryValidator(spark, Gates.KEY_VALUES, deliveries)

        def validate_day(day, schema_ddl):
            silver_table = lake.table(spec.silver_name).publish(
                StructType.fromDDL(schema_ddl), {}
            )
            verdict, _, n_records, type_checks = validator(
                deliveries[day - 1], silver_table
            )
            return verdict, n_records, [check.n_misfits for check in type_checks]

        return validate_day

    return build_validator


def test_key_gate_casts_only_key_columns(judged, collected_plans):
    assert judged(Gates.KEY_VALUES) == ("duplicate_key", 3)
    assert "as smallint" in str(collected_plans) and "as double" not in str(
        collected_plans
    )


def test_records_are_only_counted_when_gates_are_disabled(judged, collected_plans):
    assert judged(Gates.NONE) == ("ok", 3)
    assert collected_plans and "as smallint" not in str(collected_plans)


def test_duplicate_batch_values_are_computed_once(spark, as_if_large):
    n_calls = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def double_value(value):
        n_calls.add(1)
        return 2 * value

    target_df = spark.range(100).selectExpr("id", "2 * id AS value")
    assert not has_new_row(
        spark.range(10).withColumn("value", double_value("id")), target_df, ["id"]
    )
    assert n_calls.value == 10


def test_single_scan_finds_type_mismatches_and_invalid_keys_for_all_days(
    spark, judge_of
):
    bodies = ["1,2.5\n2,", "1,2.5\n01,2.5\n1,2.5", ",3\n,", "1,tall\n2,tall\n3", ""]
    validate = judge_of(*(f"id,height\n{body}" for body in bodies))
    first_result, n_read = measure_rows_read(
        spark, lambda: validate(1, "id int, height int")
    )
    assert first_result == ("ok", 2, [0, 1]) and 10 <= n_read <= 10 + len(bodies)
    results, n_read = measure_rows_read(
        spark, lambda: [validate(day, "id int, height double") for day in (2, 3, 4, 5)]
    )
    assert results[:2] == [("duplicate_key", 3, [0, 0]), ("null_key", 2, [0, 0])]
    assert results[2:] == [("type_conflict", 3, [0, 2]), ("ok", 0, [0, 0])]
    assert n_read == 0


def test_keys_are_validated_after_type_widening(judge_of):
    validate = judge_of(
        "id\n5000000000\n6000000000", "id\n1\n1.0", "id,age\n5000000000,old\n7,"
    )
    assert validate(1, "id int") == ("ok", 2, [2])
    assert validate(2, "id int") == ("duplicate_key", 2, [1])
    assert validate(3, "id bigint") == ("ok", 2, [0])
    assert validate(3, "id bigint, age int") == ("type_conflict", 2, [0, 1])


def test_types_are_inferred_only_for_unknown_columns(frame, collected_plans):
    rows = [
        ("in", date(2024, 6, 3), text)
        for text in ("id,height,blank\n007,2,,surplus\n,", "height,id\n2.5,007")
    ]
    archive = CsvArchive(
        frame("read_path string, delivery_date date, csv_text string", rows)
    )
    (delivery,) = archive.deliveries(
        [LoadSpec("trees", "in", "csv", Strategy.UPSERT, ("id",))]
    )
    df = delivery.records(StructType.fromDDL("id string"))
    assert dict(df.dtypes) == {"id": "string", "height": "double", "blank": "string"}
    pre_inference_plan = (
        collected_plans[-1].rpartition("Aggregate")[2].partition("Generate")[0]
    )
    assert "Filter" in pre_inference_plan
