"""Connected components by randomised contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.dataflow import salted_lookup
from cupel.storage.scratch import Scratch

# Once the graph is contracted to at most this many edges, it is solved in a single task.
LINKS_PER_TASK = 250_000


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (node, root) for every node in `edges` (a, b). Nodes in the same component share a root.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours. This removes a constant
    fraction of the nodes regardless of topology, so long chains take a logarithmic number of iterations. High-degree
    nodes only go through partial aggregation and salted joins, which avoids skew. Every iteration is materialized in
    `scratch`, which also backs the result.
    """
    edges = scratch.materialize(edges.select("a", "b"))
    mappings = []
    while edges.count() > LINKS_PER_TASK:
        mappings.append(
            scratch.materialize(_choose_representatives(edges, seed=len(mappings)))
        )
        for endpoint, other in ("ab", "ba"):
            edges = salted_lookup(
                edges,
                mappings[-1].withColumnRenamed("node", endpoint),
                endpoint,
                F.col(other),
            )
            edges = edges.select(F.col("leader").alias(endpoint), other)
        contracted = edges.filter("a != b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = scratch.materialize(contracted.distinct())

    roots = scratch.materialize(
        edges.repartition(1).mapInArrow(_find_roots, "node long, root long")
    )
    for mapping in reversed(mappings):
        joined_df = salted_lookup(
            mapping, roots.withColumnRenamed("node", "leader"), "leader", F.col("node")
        )
        roots = scratch.materialize(
            joined_df.select("node", F.coalesce("root", "leader").alias("root"))
        )
    return roots


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    candidate = F.when(
        F.xxhash64(F.lit(seed), "a") < F.xxhash64(F.lit(seed), "b"), F.col("a")
    ).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), candidate.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", F.xxhash64(F.lit(seed), "offer")).alias("leader")
    )


def _find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorized union-find: attach each edge's larger root to the smaller, compress paths, and repeat."""
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, (a, b) = np.unique(np.hstack(endpoints), return_inverse=True)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "root": nodes[root]})
