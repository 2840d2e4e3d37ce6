"""Test skew handling: results stay complete, skewed keys span tasks, and other keys are shuffled only once."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from cupel import SchemaError
from cupel.operators import extracts, history, history_edits, key_filter, matching, skew
from cupel.operators.extracts import ExtractLayout
from tests.helpers import assert_rows, get_final_plan, collect_sorted_values

# About a third of the rows have key 7, and a sixth have a null key.
RNG = random.Random(1)
SKEWED_ROWS = [
    (RNG.choice([7, 7, None, *RNG.sample(range(10, 200), 3)]), RNG.randrange(40))
    for _ in range(600)
]


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(collect_sorted_values(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def test_sampling_detects_skewed_keys_and_estimates_row_counts(spark):
    df = spark.range(1_500_000).selectExpr(
        "CASE WHEN id % 6 < 2 THEN 7 WHEN id % 6 > 2 THEN id END AS k"
    )
    assert sorted(skew.find_skewed_keys(df, ["k"]).values()) == pytest.approx(
        [250_000, 500_000], rel=0.3
    )


@pytest.mark.parametrize("max_listed", [10_000, 1])
def test_key_totals_are_correct_for_skewed_and_unskewed_keys(
    frame, as_if_large, monkeypatch, max_listed
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", max_listed)
    key_counts = Counter(key for key, _ in SKEWED_ROWS)
    totals_df = skew.with_key_totals(
        frame("k int, v int", SKEWED_ROWS), ["k"], {"n": "count(1)"}
    )
    assert_rows(
        totals_df, [(key, value, key_counts[key]) for key, value in SKEWED_ROWS]
    )


def test_sequence_by_key_orders_skewed_keys_across_partitions(frame, as_if_large):
    expected = []
    for key in {key for key, _ in SKEWED_ROWS}:
        values = sorted(value for row_key, value in SKEWED_ROWS if row_key == key)
        expected += [
            (key, value, n + 1, values[n - 1] if n else None)
            for n, value in enumerate(values)
        ]
    ordered_df = skew.sequence_by_key(
        frame("k int, v int", SKEWED_ROWS), ["k"], F.struct("v")
    )
    assert_rows(
        ordered_df.selectExpr("k", "_item.v", "_position", "_previous.v AS previous"),
        expected,
    )
    assert get_max_partition_fraction(ordered_df.filter("k = 7")) < 0.5


@pytest.mark.parametrize(
    "rows",
    [SKEWED_ROWS, [(k, 0 if k == 7 else v) for k, v in SKEWED_ROWS]],
    ids=["rivals", "copies"],
)
def test_salted_join_distributes_skewed_key_and_preserves_rows(
    frame, as_if_large, settings, rows
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ranges_df = frame(
        "k bigint, low int, high int",
        [(key, low, low + 15) for key in range(100) for low in (0, 15)],
    )
    facts_df = frame("k int, v int", rows).repartition(24)
    joined_df = skew.salted_join(
        facts_df, ranges_df, ["k"], "left", "low <= v AND v < high"
    )
    expected = [
        (k, v, v // 15 * 15 if k is not None and k < 100 and v < 30 else None)
        for k, v in rows
    ]
    assert_rows(joined_df.drop("high"), expected)
    assert get_max_partition_fraction(joined_df.filter("k = 7")) < 0.5


def test_lookup_join_supports_aqe_skew_splitting(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        }
    )
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 7, id) AS k", "id AS v")
    joined_df = skew.lookup_join(
        df, df.groupBy("k").agg(F.max("v").alias("top")), ["k"]
    )
    assert "skew=true" in get_final_plan(joined_df)


def test_each_operator_shuffles_once_without_skew(frame):
    day = date(2024, 6, 1)
    schema = (
        "id int, v int, start_date date, end_date string, iscurrent int, jobrunid int"
    )
    versions_df = frame(
        schema,
        [
            (1, 1, day, "null", 1, 1),
            (1, 2, day, "null", 1, 1),
            (2, 1, day, "null", 1, 1),
        ],
    )
    layout = ExtractLayout(
        keys=("id",), values=("v",), day="start_date", precedence=("jobrunid",)
    )
    results = [
        matching.build_lenient_change_set(
            frame("id int, v int", [(1, 3), (3, 1)]), versions_df, ["id"]
        ),
        history.build_timeline(versions_df, ["id"], ["v"]),
        history.detect_column_changes(versions_df, ["id"]),
        history.audit_integrity(versions_df, ["id"]),
        history_edits.repair(versions_df, ["id"]),
        extracts.backfill_history(versions_df, layout),
        extracts.replay_scd2(versions_df, layout),
    ]
    assert [
        get_final_plan(result).count("Exchange hashpartitioning") for result in results
    ] == [1] * len(results)


def test_prefilter_keeps_all_matches_with_few_false_positives(
    spark, frame, as_if_large, tmp_path
):
    spark.range(20_000).selectExpr("nullif(id, 0) AS k").write.parquet(
        f"{tmp_path}/table"
    )
    lookup_keys = [None, *range(5_000, 15_000, 10)]
    filtered_df = key_filter.prefilter_by_keys(
        spark.read.parquet(f"{tmp_path}/table"),
        frame("k bigint", zip(lookup_keys)),
        ["k"],
    )
    actual_keys = collect_sorted_values(filtered_df)
    assert set(lookup_keys) <= set(actual_keys) and len(actual_keys) < 1.1 * len(
        lookup_keys
    )
    table_plan, filter_plan = get_final_plan(filtered_df).split("BroadcastQueryStage")
    assert "GreaterThanOrEqual(k,5000)" in table_plan and "Exchange" not in table_plan
    assert "FileScan" not in filter_plan


def test_large_table_is_prefiltered_for_small_batch(spark):
    keys_df = spark.range(0, 3_000_000, 100)
    filtered_df = key_filter.prefilter_by_keys(spark.range(3_000_000), keys_df, ["id"])
    assert (
        filtered_df.count() < 2 * keys_df.count()
        and keys_df.subtract(filtered_df).isEmpty()
    )


def test_prefilter_skips_broadcast_above_key_limit(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(key_filter, "MAX_BROADCAST_KEYS", 10)
    filtered_df = key_filter.prefilter_by_keys(
        spark.range(100), spark.range(20, 60, 2), ["id"]
    )
    assert collect_sorted_values(filtered_df) == list(range(20, 59))
    assert "Broadcast" not in get_final_plan(filtered_df)


def test_stored_bloom_filter_supports_incremental_updates(spark, lake):
    bloom_table = lake.table("summary.ids").replace(
        key_filter.build_bloom_filter(spark.range(3_000), ["id"], room_to_grow=2)
    )
    bloom_df = bloom_table.replace(
        key_filter.add(bloom_table.read(), spark.range(3_000, 6_000), ["id"])
    ).read()
    candidate_ids = collect_sorted_values(
        key_filter.check_key_membership(spark.range(16_000), bloom_df, ["id"]).filter(
            "maybe_loaded"
        ),
        "id",
    )
    assert candidate_ids[:6_000] == list(range(6_000)) and len(candidate_ids) < 6_100
    with pytest.raises(SchemaError):
        key_filter.check_key_membership(
            spark.range(1).selectExpr("int(id) AS id"), bloom_df, ["id"]
        )
