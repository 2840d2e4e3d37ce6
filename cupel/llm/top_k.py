"""Exact top-k inner product search over sharded ball trees.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size, and each task searches one shard
for one block. Shards are searched in waves that grow by a factor of eight. Each query's current kth-best score is a
lower bound for every shard in the next wave, so pruning starts at the first ball and only the few hits that meet the
bound are returned.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import column
from cupel.functions.frames import create_dataframe
from cupel.llm.ball_tree import LOWEST, BallTree
from cupel.storage.scratch import materialize, scratch_space

WAVE_GROWTH = 8

_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantize(
    df: DataFrame,
    scale: int = 256,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return (vec_id, vector) with each component x quantized to the integer floor(scale * x), so scores are exact.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Other columns are ignored.
    """
    vector = column(vector_col).cast("array<double>")
    is_valid = column(id_col).isNotNull() & F.forall(
        vector, lambda x: F.abs(x) < math.inf
    )
    quantized = F.transform(vector, lambda x: F.floor(x * scale))
    return df.filter(is_valid).select(
        column(id_col).cast("long").alias("vec_id"), quantized.alias("vector")
    )


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = True,
    shard_rows: int = 2**14,
    block_rows: int = 2**14,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's `k` highest inner products, or all if there are fewer.

    Both inputs must come from `quantize`. Ranks start at 1 and ties go to the smaller vec_id. Duplicate rows count
    once, and if several queries share an id, the lexicographically smallest vector is used. Shorter vectors are
    zero-padded. Scores that overflow are clamped to the 64-bit range.
    """
    spark = vectors.sparkSession
    with scratch_space(spark, "top-k") as scratch:
        vectors = scratch.materialize(vectors.select("vec_id", "vector").distinct())
        queries = queries.groupBy(F.col("vec_id").alias("query_id")).agg(
            F.min("vector").alias("query")
        )
        queries = scratch.materialize(queries)
        n_shards = math.ceil(vectors.count() / shard_rows)
        n_blocks = max(1, math.ceil(queries.count() / block_rows))

        top_hits, n_searched = (
            _select_top_k(create_dataframe(spark, [], _HITS_SCHEMA), k),
            0,
        )
        while n_searched < n_shards:
            wave = range(n_searched, min(n_shards, 1 + WAVE_GROWTH * n_searched))
            min_scores = top_hits.filter(F.col("rank") == k).select(
                "query_id", F.col("score").alias("floor")
            )
            wave_queries = queries.join(min_scores, "query_id", "left")
            wave_queries = wave_queries.select(
                _explode_range(wave).alias("shard"),
                _hash_partition_id("query_id", n_blocks).alias("block"),
                "*",
            )
            wave_vectors = vectors.withColumn(
                "shard", _hash_partition_id("vec_id", n_shards)
            )
            wave_vectors = wave_vectors.filter(
                F.col("shard").between(wave[0], wave[-1])
            )
            wave_vectors = wave_vectors.withColumn(
                "block", _explode_range(range(n_blocks))
            )
            cogrouped = wave_vectors.groupBy("shard", "block").cogroup(
                wave_queries.groupBy("shard", "block")
            )
            hits = cogrouped.applyInArrow(
                lambda shard, block: _search_shard(shard, block, k, exclude_own_id),
                _HITS_SCHEMA,
            )
            n_searched = wave.stop
            materialize_fn = (
                scratch.materialize
                if n_searched < n_shards
                else partial(materialize, purpose="top-k")
            )
            top_hits = materialize_fn(
                _select_top_k(hits.unionByName(top_hits.drop("rank")), k)
            )
    return top_hits


def _hash_partition_id(id_col: str, n_partitions: int) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(n_partitions)).cast("int")


def _explode_range(values: range) -> Column:
    return F.explode(F.sequence(F.lit(values[0]), F.lit(values[-1])))


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    query_ids = vec_ids = scores = np.empty(0, np.int64)
    if len(shard) and len(block):
        n_dims = max(
            pc.max(pc.list_value_length(vectors)).as_py()
            for vectors in (shard["vector"], block["query"])
        )
        tree = BallTree(shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], n_dims))
        block_query_ids = block["query_id"].to_numpy()
        min_scores = block["floor"].fill_null(LOWEST).to_numpy()
        excluded_ids = block_query_ids if exclude_own_id else None
        query_idx, vec_ids, scores = tree.search(
            _to_matrix(block["query"], n_dims), k, min_scores, excluded_ids
        )
        query_ids = block_query_ids[query_idx]
    return pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})
