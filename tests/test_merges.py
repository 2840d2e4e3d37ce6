"""Tests for SCD2, upsert and insert-only loads, including property-based checks against the reference model."""

from datetime import date
from itertools import count

import pytest
from hypothesis import HealthCheck, Phase, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from cupel import MergeMode, Run, SchemaError, Strategy, load
from cupel.functions.metadata import with_insert_metadata
from cupel.operators import scd2, upsert
from cupel.plans.maintenance import cluster_by_keys
from cupel.plans.quarantine import get_quarantine_table
from cupel.plans.reports import compute_change_feed
from cupel.storage.lake import Batch
from tests import models
from tests.helpers import assert_rows, collect_rows, collect_sorted_values

SCHEMA = "id int, a string, b string"
HISTORY_SCHEMA = (
    f"{SCHEMA}, start_date date, end_date string, iscurrent int, jobrunid int"
)
EARLIER = Run.at("2024-01-01")
TODAY = Run.at("2024-06-01T23:30:00")
TOMORROW = Run.at("2024-06-02")
OPEN = (EARLIER.day, "null", 1, 20240101)
CLOSED = (EARLIER.day, "2024-02-01", 0, 20240201)

EXISTING_VERSIONS = [
    (1, "same", "x", *OPEN),
    (2, "old", "x", *OPEN),
    (3, None, "x", *OPEN),
    (4, "first", "x", *CLOSED),
    (4, "second", "x", *OPEN),
    (5, "left", "x", *CLOSED),
    (6, "contested", "x", *OPEN),
    (7, "not sent", "x", *OPEN),
]
BATCH = [
    (1, "same", "x"),
    (2, "new", None),
    (2, "new", None),
    (3, "filled", "x"),
    (4, "first", "x"),
    (5, "back", "x"),
    (6, "one", "x"),
    (6, "other", "x"),
    (8, "new key", "x"),
    (None, "no key", "x"),
]


@pytest.fixture(params=["small", "large"])
def silver(request, lake):
    """Return a table that does not exist yet, parametrized over the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
    return lake.table("silver.t")


def test_default_scd2_merge(silver, frame):
    result = load(
        silver.replace(frame(HISTORY_SCHEMA, EXISTING_VERSIONS)),
        frame(SCHEMA, BATCH),
        Strategy.SCD2,
        ["id"],
        TODAY,
    )
    inserted_rows = [
        (*row, TODAY.day, "null", 1, 20240601)
        for row in [(2, "new", None), *BATCH[-2:]]
    ]
    closed_row = (2, "old", "x", EARLIER.day, "2024-06-01", 0, 20240601)
    assert_rows(
        result.table.read(),
        [row for row in EXISTING_VERSIONS if row[0] != 2]
        + [closed_row, *inserted_rows],
    )
    assert (
        result.n_inserted,
        result.n_changed,
        result.n_rejected,
        result.table.n_rows,
    ) == (3, 1, 2, 11)
    assert collect_sorted_values(
        get_quarantine_table(silver).read(), "a", "_reason"
    ) == [("one", "conflict"), ("other", "conflict")]


def test_strict_scd2_merge_captures_all_changes_and_is_idempotent(silver, frame):
    table = silver.replace(frame(HISTORY_SCHEMA, EXISTING_VERSIONS))
    batch_df = frame(SCHEMA, BATCH)
    table = load(table, batch_df, Strategy.SCD2, ["id"], TODAY, MergeMode.STRICT).table
    current = dict(
        collect_sorted_values(
            table.read().filter("iscurrent = 1 AND end_date IS NULL"), "id", "a"
        )
    )
    assert current == dict(
        enumerate(
            [
                "same",
                "new",
                "filled",
                "first",
                "back",
                "contested",
                "not sent",
                "new key",
            ],
            1,
        )
    )
    assert collect_sorted_values(
        table.read().filter("end_date = DATE '2024-06-01'"), "id"
    ) == [2, 3, 4]
    rerun = load(table, batch_df, Strategy.SCD2, ["id"], TOMORROW, MergeMode.STRICT)
    assert collect_sorted_values(rerun.table.read()) == collect_sorted_values(
        table.read()
    )


@pytest.mark.parametrize(
    "mode, filled", [(MergeMode.LENIENT, None), (MergeMode.STRICT, "filled")]
)
def test_upsert_preserves_created_date_and_is_null_safe_only_in_strict_mode(
    silver, frame, mode, filled
):
    table = load(
        silver,
        frame(SCHEMA, [(2, "old", "x"), (3, None, "x")]),
        Strategy.UPSERT,
        ["id"],
        EARLIER,
    ).table
    batch_df = frame(
        SCHEMA, [(2, "new", None), (3, "filled", "x"), (8, "new key", "x")]
    )
    expected = [
        (2, "new", None, EARLIER.time, TODAY.time, 20240101),
        (
            3,
            filled,
            "x",
            EARLIER.time,
            TODAY.time if filled else EARLIER.time,
            20240101,
        ),
        (8, "new key", "x", TODAY.time, TODAY.time, 20240601),
    ]
    assert_rows(
        load(table, batch_df, Strategy.UPSERT, ["id"], TODAY, mode).table.read(),
        expected,
    )


def test_schema_evolution_adds_new_columns_and_preserves_omitted_columns(silver, frame):
    table = load(
        silver,
        frame(SCHEMA, [(1, "a", "b"), (2, "a", "b")]),
        Strategy.UPSERT,
        ["id"],
        EARLIER,
    ).table
    batch_df = frame("promo string, id int, a string", [("p", 1, "a"), (None, 3, "c")])
    evolved_df = load(
        table, batch_df, Strategy.UPSERT, ["id"], TODAY, MergeMode.EVOLVE
    ).table.read()
    assert collect_sorted_values(evolved_df, *evolved_df.columns[:4]) == [
        (1, "a", "b", "p"),
        (2, "a", "b", None),
        (3, "c", None, None),
    ]


def test_insert_only_matches_on_key_only(silver, frame):
    table = load(
        silver,
        frame(SCHEMA, [(1, "a", "b"), (None, "a", "b")]),
        Strategy.INSERT_ONLY,
        ["id"],
        EARLIER,
    ).table
    new_rows = [(None, "a", "b"), (2, "a", "b"), (2, "a", "b"), (2, "rival", "b")]
    result = load(
        table,
        frame(SCHEMA, [(1, "amended", "b"), *new_rows]),
        Strategy.INSERT_ONLY,
        ["id"],
        TODAY,
    )
    assert_rows(
        result.table.read_since(table),
        [(*row, TODAY.time, 20240601) for row in new_rows],
    )


def test_strict_insert_only_appends_each_new_key_once(silver, frame):
    batch_df = frame(
        SCHEMA,
        [
            (1, "a", None),
            (1, "a", None),
            (2, "a", "b"),
            (2, "rival", "b"),
            (None, "a", "b"),
        ],
    )
    first = load(
        silver, batch_df, Strategy.INSERT_ONLY, ["id"], TODAY, MergeMode.STRICT
    )
    assert collect_sorted_values(get_quarantine_table(silver).read(), "_reason") == [
        "conflict",
        "conflict",
        "null_key",
    ]
    second = load(
        first.table, batch_df, Strategy.INSERT_ONLY, ["id"], TOMORROW, MergeMode.STRICT
    )
    assert collect_sorted_values(second.table.read()) == [
        (1, "a", None, TODAY.time, 20240601)
    ]


@pytest.mark.parametrize("strategy", Strategy)
def test_composite_keys_support_trailing_columns_and_special_characters(
    lake, frame, strategy
):
    schema = "`Unit Price` double, `zone.no` int, `it``s` int"
    keys = ["zone.no", "it`s"]
    table = load(
        lake.table("silver.t"), frame(schema, [(1.0, 1, 23)]), strategy, keys, EARLIER
    ).table
    result = load(
        table, frame(schema, [(2.0, 1, 23), (3.0, 12, 3)]), strategy, keys, TODAY
    )
    expected_prices = {
        Strategy.SCD2: [1.0, 2.0, 3.0],
        Strategy.UPSERT: [2.0, 3.0],
        Strategy.INSERT_ONLY: [1.0, 3.0],
    }
    assert (
        collect_sorted_values(result.table.read(), "Unit Price")
        == expected_prices[strategy]
    )


@pytest.mark.parametrize("strategy", [Strategy.SCD2, Strategy.UPSERT])
def test_merge_into_key_only_table_inserts_new_keys(lake, frame, strategy):
    table = load(
        lake.table("silver.t"), frame("id int", [(1,)]), strategy, ["id"], EARLIER
    ).table
    assert collect_sorted_values(
        load(
            table, frame("id int", [(1,), (2,)]), strategy, ["id"], TODAY
        ).table.read(),
        "id",
    ) == [1, 2]


def test_merge_preserves_metadata_column_casing(lake, frame):
    mixed_case_schema = (
        f"{SCHEMA}, Start_Date date, End_Date string, IsCurrent int, JobrunID int"
    )
    table = lake.table("silver.t").replace(
        frame(mixed_case_schema, [(1, "a", "b", *OPEN)])
    )
    merged = load(
        table, frame(SCHEMA, [(1, "c", "b")]), Strategy.SCD2, ["ID"], TODAY
    ).table
    assert merged.schema.names == table.schema.names
    assert collect_sorted_values(merged.read(), "a", "IsCurrent") == [
        ("a", 0),
        ("c", 1),
    ]


@pytest.mark.parametrize(
    "strategy, operator", [(Strategy.SCD2, scd2), (Strategy.UPSERT, upsert)]
)
def test_merge_operators_accept_plain_dataframes(frame, strategy, operator):
    target_df = with_insert_metadata(
        frame(SCHEMA, [row[:3] for row in EXISTING_VERSIONS]), strategy, EARLIER
    )
    batch_df = frame(SCHEMA, BATCH)
    expected, _, _ = models.merge(
        collect_rows(target_df),
        collect_rows(batch_df),
        strategy.value,
        ["id"],
        TOMORROW.day,
    )
    assert_rows(operator.merge(target_df, batch_df, ["id"], TOMORROW), expected)


def test_load_with_batch_id_is_idempotent(lake, frame):
    df = frame(SCHEMA, [(None, "no key", "x")])
    batch = Batch("feed", "1")
    for _ in range(2):
        load(
            lake.table("silver.t"), df, Strategy.INSERT_ONLY, ["id"], TODAY, batch=batch
        )
    assert lake.read("silver.t").count() == 1


def test_rejects_incompatible_batch_and_table_schemas(lake, frame):
    table = load(
        lake.table("silver.t"), frame(SCHEMA), Strategy.UPSERT, ["id"], EARLIER
    ).table
    with pytest.raises(SchemaError, match="key"):
        load(table, frame(SCHEMA), Strategy.UPSERT, ["code"], TODAY)
    with pytest.raises(SchemaError, match="business"):
        load(table, frame("id int, a string"), Strategy.UPSERT, ["id"], TODAY)
    with pytest.raises(SchemaError, match="metadata"):
        load(table, frame(SCHEMA), Strategy.SCD2, ["id"], TODAY)
    with pytest.raises(SchemaError, match="reserved"):
        load(
            lake.table("silver.u"),
            frame("id int, End_Date date"),
            Strategy.SCD2,
            ["id"],
            TODAY,
        )


@pytest.mark.parametrize("strategy", [Strategy.SCD2, Strategy.UPSERT])
def test_merging_adjacent_keys_rewrites_few_files_in_large_table(
    spark, lake, as_if_large, settings, strategy
):
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    df = spark.range(3200, numPartitions=4).selectExpr(
        "id * 1201 % 3200 AS id", "'old' AS a"
    )
    after = load(lake.table("silver.t"), df, strategy, ["id"], EARLIER).table
    assert len(after.files()) == 16
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    for changed_ids in (range(590, 610), range(2000, 2020)):
        batch_df = df.selectExpr(
            "id",
            f"IF(id BETWEEN {changed_ids[0]} AND {changed_ids[-1]}, 'new', NULL) AS a",
        )
        before = after
        after = load(after, batch_df.dropna(), strategy, ["id"], TODAY).table
        assert len(before.files() - after.files()) <= 2
        assert after.read().count() == after.n_rows
        assert set(
            collect_sorted_values(compute_change_feed(before, after), "id")
        ) == set(changed_ids)


@pytest.mark.parametrize("strategy", [Strategy.SCD2, Strategy.UPSERT])
def test_full_extract_rewrites_only_changed_file(spark, lake, strategy):
    df = spark.range(40, numPartitions=4).selectExpr("id", "'old' AS a")
    before = cluster_by_keys(
        load(lake.table("silver.t"), df, strategy, ["id"], EARLIER).table,
        ["id"],
        n_files=4,
    )
    after = load(
        before,
        df.selectExpr("id", "IF(id = 15, 'new', a) AS a"),
        strategy,
        ["id"],
        TODAY,
    ).table
    assert len(before.files() & after.files()) == 3
    assert after.read().count() == after.n_rows
    assert set(collect_sorted_values(compute_change_feed(before, after), "id")) == {15}


SMALL_VALUES = st.sampled_from([None, 1, 2])
ROW_STRATEGY = st.fixed_dictionaries(
    dict(k=SMALL_VALUES, j=st.integers(1, 6), a=SMALL_VALUES, b=SMALL_VALUES)
)
TABLE_COUNTER = count()


@pytest.mark.parametrize("strategy", Strategy)
@given(
    batches=st.lists(
        st.lists(ROW_STRATEGY, min_size=12, max_size=20), min_size=3, max_size=3
    )
)
@hypothesis_settings(
    max_examples=3,
    derandomize=True,
    deadline=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
def test_sequential_loads_match_reference_model(lake, frame, strategy, batches):
    table = lake.table(f"silver.t{next(TABLE_COUNTER)}")
    expected = None
    for batch_number, batch in enumerate(batches, 1):
        day = date(2024, 6, batch_number)
        batch_df = frame(
            "k int, j int, a int, b int",
            [models.get_column_values(r, "kjab") for r in batch],
        )
        table = load(table, batch_df, strategy, ["k", "j"], Run.at(day)).table
        expected, _, _ = models.merge(expected, batch, strategy.value, ["k", "j"], day)
    assert_rows(table.read(), expected)
