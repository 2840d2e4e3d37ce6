"""Tests for Pfair interleaving against a sequential reference scheduler."""

import heapq
import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cupel.llm import mixing, queries
from cupel.llm.mixing import OTHERS
from tests.helpers import get_final_plan, collect_rows, collect_sorted_values
from tests.llm.corpus import EDGE_CASE_DOCS


def make_docs(frame, **sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return frame("doc_id long, source string", enumerate(sources))


def earliest_deadline_first(weights, n_blocks):
    """Return the source assigned to each slot, stopping when the next scheduled source is exhausted."""
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    n_scheduled, order = Counter(), []
    while True:
        released = [
            source
            for source in sorted(shares)
            if math.floor(n_scheduled[source] / shares[source]) <= len(order)
        ]
        source = min(
            released,
            key=lambda source: math.ceil((n_scheduled[source] + 1) / shares[source]),
        )
        if n_scheduled[source] == n_blocks[source]:
            return order
        n_scheduled[source] += 1
        order.append(source)


def sequential_slots(weights, sizes, block_rows):
    """Map each (source, block) to its slot. An exhausted source leaves its next slot empty."""
    total_weight = sum(weights.values())
    n_blocks = {source: math.ceil(size / block_rows) for source, size in sizes.items()}
    pending = [
        (
            block * total_weight // weight,
            -(-(block + 1) * total_weight // weight),
            source,
            block,
        )
        for source, weight in weights.items()
        for block in range(n_blocks[source] + 1)
    ]
    heapq.heapify(pending)
    released, slots, slot = [], {}, 0
    while pending or released:
        slot = slot if released else max(slot, pending[0][0])
        while pending and pending[0][0] <= slot:
            heapq.heappush(released, heapq.heappop(pending)[1:])
        _, source, block = heapq.heappop(released)
        if block < n_blocks[source]:
            slots[source, block] = slot
        slot += 1
    return slots


def assert_exact(rows, weights, sizes, block_rows=4):
    total_weight = sum(weights.values())
    assert {row["source"]: row["target_share"] for row in rows} == pytest.approx(
        {source: float(weight / total_weight) for source, weight in weights.items()},
        rel=1e-12,
    )
    assert {
        (row["source"], row["block"]): row["slot"] for row in rows
    } == sequential_slots(weights, sizes, block_rows)
    assert len({row["position"] for row in rows}) == len(rows) == sum(sizes.values())
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)


def assert_fair(slots, shares):
    n_scheduled = Counter()
    for n_slots, source in enumerate(slots, 1):
        n_scheduled[source] += 1
        assert all(
            abs(n_scheduled[name] - share * n_slots) < 1
            for name, share in shares.items()
        )


# With the second set of weights, ordering by deadline alone would put the highest-weight source several blocks ahead.
@pytest.mark.parametrize(
    "weights", [dict(a=5, b=3, c=2, d=7, e=1), dict(a=12, b=1, c=1, d=1, e=1)]
)
def test_slots_match_sequential_scheduler(frame, weights):
    sizes = dict(a=400, b=200, c=101, d=350, e=90)
    rows = collect_rows(
        mixing.build_schedule(make_docs(frame, **sizes), weights, block_rows=3)
    )
    order = earliest_deadline_first(
        weights, {source: math.ceil(size / 3) for source, size in sizes.items()}
    )
    assert {(row["slot"], row["source"]) for row in rows if row["in_mix"]} == set(
        enumerate(order)
    )
    assert_fair(
        order,
        {
            source: Fraction(weight, sum(weights.values()))
            for source, weight in weights.items()
        },
    )
    assert len({row["position"] for row in rows}) == len(rows) == sum(sizes.values())
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)


def test_order_depends_on_seed_not_partitioning(frame, settings):
    docs_df = make_docs(frame, a=60, b=30)
    weights = dict(a=2, b=1)
    mixed = collect_rows(mixing.interleave_sources(docs_df, weights, block_rows=1))
    assert [row["source"] for row in mixed] == ["a", "a", "b"] * 30
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert (
        collect_rows(
            mixing.interleave_sources(docs_df.repartition(5), weights, block_rows=1)
        )
        == mixed
    )
    assert (
        collect_rows(mixing.interleave_sources(docs_df, weights, block_rows=1, seed=1))
        != mixed
    )


def test_caps_dominant_source_and_preserves_small_source_weights(frame):
    small_sizes = dict(a=100, b=100, **{f"tiny{n}": 25 for n in range(4)})
    weights_df = mixing.compute_capped_weights(
        make_docs(frame, hot=700, **small_sizes), cap=1.4
    )
    assert dict(weights_df.collect()) == {"hot": 200, **small_sizes}


@pytest.mark.parametrize(
    "sizes",
    [
        dict(hot=9_001, a=3_000, b=3_000, rare=2),
        dict(hot=5_000, **{f"site{n}": 1 + n % 7 for n in range(3_000)}),
    ],
    ids=["one rare source", "thousands of sources"],
)
def test_shares_are_exact_and_only_large_sources_are_downsampled(spark, frame, sizes):
    docs_df = make_docs(frame, **sizes)
    mean_size = Fraction(sum(sizes.values()), len(sizes))
    weights = {source: min(size, mean_size) for source, size in sizes.items()}
    assert_exact(
        collect_rows(
            mixing.build_schedule(docs_df, mixing.compute_capped_weights(docs_df))
        ),
        weights,
        sizes,
    )
    retained_counts = Counter(
        row["source"]
        for row in collect_rows(corpus_pipeline.mix_sources(spark, docs_df, ""))
    )
    assert all(
        weight <= retained_counts[source] < weight + 8
        for source, weight in weights.items()
    )


def test_large_weights_are_exact_regardless_of_slot_range_partitioning(
    frame, monkeypatch
):
    monkeypatch.setattr(mixing, "RANGE_BLOCKS", 3)
    monkeypatch.setattr(mixing, "RANGES_AT_ONCE", 100)
    weights = {f"s{n}": 10**14 * n**3 + n for n in range(1, 20)}
    sizes = {f"s{n}": 1 + n**3 // 50 + n % 4 * 7 for n in range(1, 20)}
    assert_exact(
        collect_rows(
            mixing.build_schedule(make_docs(frame, **sizes), weights, block_rows=1)
        ),
        weights,
        sizes,
        1,
    )


def test_handles_edge_case_rows_and_column_name_collisions(odd_docs):
    docs_df = odd_docs.withColumns(
        {name: F.lit(name) for name in ("Slot", "row", "stream", "rank", "doc", "a.b")}
    )
    rows = collect_rows(
        mixing.build_schedule(docs_df, {"a": 1, "absent": 5, OTHERS: 1}, block_rows=1)
    )
    assert sorted(row["slot"] for row in rows) == [*range(10), 11]
    assert {row["rank"] for row in rows} == {"rank"}
    unweighted = collect_rows(mixing.build_schedule(docs_df, {"a": 1, "b": 0}))
    assert len(unweighted) == len(EDGE_CASE_DOCS)
    assert {
        (row["source"] == "a", row["slot"] is not None, row["in_mix"])
        for row in unweighted
    } == {
        (True, True, True),
        (False, False, False),
    }
    assert collect_sorted_values(
        mixing.interleave_sources(docs_df, {OTHERS: 1})
    ) == collect_sorted_values(docs_df)
    assert mixing.interleave_sources(docs_df, {}).isEmpty()


def test_empty_input_returns_empty_schedule(no_docs):
    assert mixing.build_schedule(
        no_docs, mixing.compute_capped_weights(no_docs)
    ).isEmpty()


@pytest.mark.parametrize("weights", [{"a": 0.5}, {"a": -1}])
def test_rejects_invalid_weights(no_docs, weights):
    with pytest.raises(ValueError):
        mixing.build_schedule(no_docs, weights)


@pytest.mark.parametrize(
    "rows", [[("a", 0.5)], [("a", None)], [(None, 1.0), (None, 2.0)]]
)
def test_rejects_invalid_weight_tables(frame, no_docs, rows):
    with pytest.raises(ValueError):
        mixing.build_schedule(no_docs, frame("source string, weight double", rows))


def test_source_schedule_is_fair_and_uses_no_python_udfs(spark, corpus_dir):
    schedule_df = queries.source_schedule(spark, corpus_dir)
    slots = collect_sorted_values(
        schedule_df.where("in_mix").select("slot", "source", "target_share").distinct()
    )
    assert [slot for slot, *_ in slots] == list(range(len(slots)))
    assert_fair(
        [source for _, source, _ in slots],
        {source: share for _, source, share in slots},
    )
    assert not any(
        node in get_final_plan(schedule_df) for node in ("Python", "Arrow", "Pandas")
    )
