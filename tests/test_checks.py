"""Tests for DataFrame checks and estimates on inputs that exceed the sketch and sample sizes."""

from datetime import date
from itertools import combinations
from pathlib import Path

import pytest

from cupel import GateError, SchemaError
from cupel.operators import gates, key_filter, key_search, sketches
from tests.helpers import get_final_plan, collect_rows, collect_sorted_values
from tests.models import complete


def test_nulls_count_as_values_of_a_composite_key(frame):
    df = frame(
        "a int, b int, v int",
        [(7, None, 1), (7, None, 2), (None, 7, 1), (1, 1, 1), (1, 1, 1), (1, 1, 2)],
    )
    assert collect_sorted_values(gates.build_key_report(df, ["a", "b"])) == [
        (6, 3, 3, 1, 1, False)
    ]
    with pytest.raises(GateError, match="'n_null_keys': 3"):
        gates.require_passed(gates.build_key_report(df, ["a", "b"]))


def test_missing_key_column_raises_schema_error(frame):
    with pytest.raises(SchemaError, match="code"):
        gates.build_key_report(frame("id int"), ["id", "code"])


def test_schema_check_requires_exact_name_and_type(frame):
    table_schema = frame("id bigint, name string, price double, jobrunid int").schema
    report_df = gates.build_schema_report(
        frame("price double, id int, Name string"), table_schema
    )
    verdicts = dict(collect_sorted_values(report_df, "column_name", "verdict"))
    assert verdicts == {
        "price": "ok",
        "id": "type_mismatch",
        "Name": "missing_in_table",
    }


def test_key_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    source_df = spark.range(300_000).selectExpr("id DIV 3 AS k", "id AS v")
    baseline, duplicated = (
        sketches.estimate_key_counts(df, ["k"], ["k", "v"]).first()
        for df in (source_df, source_df.union(source_df))
    )
    assert baseline[2:] == duplicated[2:] == pytest.approx((100_000, 300_000), rel=0.03)


def test_similarity_is_within_tolerance_and_exact_for_identical_extracts(spark):
    days = [date(2024, 6, day) for day in (1, 2, 3)]

    def build_extract(day, first_id, n_partitions):
        return spark.range(first_id, first_id + 100_000, 1, n_partitions).selectExpr(
            "id", f"DATE '{day}' AS day"
        )

    archive_df = (
        build_extract(days[0], 0, 2)
        .union(build_extract(days[1], 0, 7))
        .union(build_extract(days[2], 50_000, 3))
    )
    pairs_df = sketches.estimate_extract_similarity(archive_df, "day", ["id"], days)
    assert collect_sorted_values(pairs_df, "est_similarity") == [
        pytest.approx(1 / 3, abs=0.03)
    ] * 2 + [1.0]


@pytest.mark.parametrize("estimate", [None, 0, 10**9])
def test_candidate_key_search_is_exact_regardless_of_estimates(
    spark, monkeypatch, estimate
):
    if estimate is not None:
        monkeypatch.setattr(
            key_search,
            "_estimate",
            lambda df, column_sets, n_rows: [estimate] * len(column_sets),
        )
    columns = [
        "id DIV 60 AS a",
        "id % 60 AS b",
        "IF(id % 5 = 0, NULL, id) AS c",
        "least(id, 5398) AS d",
        "id % 2 AS e",
    ]
    df = spark.range(6_000).selectExpr(*columns)
    rows = collect_rows(df)
    column_sets = [
        names for size in range(1, 6) for names in combinations("abcde", size)
    ]
    candidates = [names for names in column_sets if len(complete(rows, names)) >= 5_400]
    minimal_keys = [
        ",".join(names)
        for names in candidates
        if not any(set(other) < set(names) for other in candidates)
    ]
    assert collect_sorted_values(
        key_search.find_candidate_keys(df), "key_columns"
    ) == sorted(minimal_keys)


def test_key_search_on_wide_table_stops_when_remaining_columns_cannot_form_a_key(spark):
    df = spark.range(500).selectExpr(
        "id", *[f"id % {2 + n % 3} AS flag{n}" for n in range(40)]
    )
    assert collect_sorted_values(key_search.find_candidate_keys(df), "key_columns") == [
        "id"
    ]


@pytest.mark.parametrize(
    "row, is_new, n_steps",
    [
        ((3, "c"), True, 1),
        ((1, "b"), True, 2),
        ((2, None), True, 2),
        ((1, "a" * 99), False, 3),
    ],
)
def test_new_key_is_detected_without_reading_string_columns(
    frame, lake, monkeypatch, row, is_new, n_steps
):
    batch_df = (
        lake.table("bronze.t").replace(frame("id int, memo string", [row])).read()
    )
    target_df = (
        lake.table("silver.t")
        .replace(frame("id int, memo string", [(1, "a" * 99), (2, None)]))
        .read()
    )
    diff_dfs, new_rows = [], gates.new_rows
    monkeypatch.setattr(
        gates,
        "new_rows",
        lambda *args: diff_dfs.append(new_rows(*args)) or diff_dfs[-1],
    )
    assert (gates.has_new_row(batch_df, target_df, ["id"]), len(diff_dfs)) == (
        is_new,
        n_steps,
    )
    assert "memo" not in get_final_plan(diff_dfs[0])


def test_stored_bloom_filter_uses_at_most_two_bytes_per_key(spark, lake):
    bloom_table = lake.table("summary.ids").replace(
        key_filter.build_bloom_filter(spark.range(200_000), ["id"])
    )
    assert (
        sum(
            Path(file.removeprefix("file:")).stat().st_size
            for file in bloom_table.files()
        )
        <= 2 * 200_000
    )
    matched_df = key_filter.check_key_membership(
        spark.range(300_000), bloom_table.read(), ["id"]
    ).filter("maybe_loaded")
    assert matched_df.filter("id < 200000").count() == 200_000
    assert matched_df.filter("id >= 200000").count() <= 0.01 * 100_000
