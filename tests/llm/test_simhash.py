"""Tests for SimHash grouping, vantage-point trees and connected components, checked against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cupel.llm import components, queries, simhash
from cupel.llm.dataflow import salted_lookup
from cupel.llm.vantage_tree import VantageTree
from cupel.storage.scratch import scratch_space
from tests.helpers import assert_rows, read_table_rows, collect_sorted_values
from tests.llm.corpus import EDGE_CASE_DOCS, generate_prose

NORMALIZATION_TABLE = {
    code: code + 32 for code in range(ord("A"), ord("Z") + 1)
} | dict.fromkeys(range(9, 14), " ")


def reference_fingerprint(text):
    words = [
        word for word in (text or "").translate(NORMALIZATION_TABLE).split(" ") if word
    ]
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(edges):
    groups = {}
    for a, b in edges:
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups |= dict.fromkeys(merged, merged)
    return groups


def reference_groups(docs):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in docs]
    values = {value for _, value in fingerprints}
    groups = reference_components(
        (a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 2
    )
    for doc_id, value in fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in groups.get(value, {value})
        ]
        yield doc_id, f"{value:016x}", min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        )


def generate_clustered_fingerprints(seed):
    """Generate random fingerprints, using single-bit random walks to form dense clusters and long chains."""
    rng = random.Random(seed)
    fingerprints = {0, -1, -(2**63)}
    for n_steps in [0] * 200 + [5] * 60 + [300]:
        fingerprint = rng.getrandbits(64) - 2**63
        for _ in range(n_steps + 1):
            fingerprints.add(fingerprint)
            fingerprint ^= 1 << rng.randrange(10 if n_steps > 5 else 63)
    return sorted(fingerprints)


def test_groups_match_brute_force(frame, tiny_batches):
    rng = random.Random(5)
    originals = [generate_prose(rng, 60) for _ in range(6)]
    texts = [text + " ka" * n for text in originals for n in range(8)] + [
        originals[0].upper(),
        "two\x0bwords",
    ]
    docs = [
        *EDGE_CASE_DOCS,
        *((100 + n, text, "a") for n, text in enumerate(texts + originals[:1] * 30)),
    ]
    expected = list(reference_groups(docs))
    assert (
        len({(fingerprint, group_id) for _, fingerprint, group_id in expected})
        > len({group_id for *_, group_id in expected}) + 5
    )
    assert_rows(
        simhash.find_near_duplicate_groups(
            frame("doc_id long, text string, fingerprint string", docs)
        ),
        expected,
    )


def test_query_matches_brute_force(spark, corpus_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(corpus_dir, "documents")
    ]
    assert_rows(
        queries.near_duplicate_groups(spark, corpus_dir), reference_groups(docs)
    )


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_sharded_search_finds_each_pair_exactly_once(frame, tiny_batches, radius):
    fingerprints = generate_clustered_fingerprints(radius)
    pairs_df = simhash.find_similar_pairs(
        frame("fingerprint long", zip(fingerprints)), radius, shard_size=40
    )
    distances = [
        (a, b, ((a ^ b) % 2**64).bit_count()) for a, b in combinations(fingerprints, 2)
    ]
    expected = [(a, b, distance) for a, b, distance in distances if distance <= radius]
    assert_rows(
        pairs_df.select(F.least("a", "b"), F.greatest("a", "b"), "distance"), expected
    )


def test_triangle_inequality_prunes_most_leaves():
    points = np.unique(
        np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    )
    tree = VantageTree(points, leaf_size=32)
    assert sum(len(leaf_queries) for _, leaf_queries in tree.reach(points, 0)) == len(
        points
    )
    assert sum(
        len(leaf_queries) for _, leaf_queries in tree.reach(points, 2)
    ) < 0.05 * len(points) * len(tree.leaves)


@pytest.mark.parametrize("links_per_task", [30, 10_000])
def test_connected_components_of_chain_and_star_graphs(
    spark, frame, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    nodes = random.Random(1).sample(range(-(10**9), 10**9), 700)
    star_edges = [(nodes[400], node) for node in nodes[401:600]]
    edges = [
        *zip(nodes[:300], nodes[1:301]),
        *star_edges,
        *zip(nodes[600::2], nodes[601::2]),
    ]
    with scratch_space(spark, "test") as scratch:
        roots_df = components.connected_components(
            frame("a long, b long", edges), scratch
        )
        actual = [
            sorted(group)
            for group in collect_sorted_values(
                roots_df.groupBy("root").agg(F.collect_list("node")).drop("root")
            )
        ]
    assert sorted(actual) == sorted(
        map(
            sorted, {frozenset(group) for group in reference_components(edges).values()}
        )
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(odd_docs):
    docs_df = odd_docs.withColumns(
        {name: F.lit(name) for name in ("member", "row", "fingerprint", "component_id")}
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_values(deduplicated_df, "doc_id") == [
        None,
        -(2**63),
        1,
        4,
        5,
        6,
        7,
        7,
    ]


def test_empty_input(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs).isEmpty()


def test_salted_lookup_spreads_hot_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(4000).withColumn("key", F.when(F.col("id") > 0, 7))
    joined_df = salted_lookup(
        skewed_df, spark.sql("SELECT 7 AS key, 'hot' AS value"), "key", F.col("id")
    )
    assert collect_sorted_values(joined_df.groupBy("value").count()) == [
        (None, 1),
        ("hot", 3999),
    ]
    assert (
        max(
            collect_sorted_values(
                joined_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        )
        < 2000
    )
