"""Near-duplicate detection using SimHash fingerprints and vantage-point trees.

Fingerprints are deduplicated first, so exact duplicates add no search cost. A small tree built on a sample partitions
the fingerprints into shards by Hamming distance. Each fingerprint is indexed in one primary shard and replicated as a
query (a `visitor` row) to shards whose boundary lies within the search radius. A tree per shard then finds the similar
pairs. The sample only determines the shard boundaries, so no pair is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import column
from cupel.llm.components import connected_components
from cupel.llm.dataflow import (
    bounded_sample,
    map_texts,
    salted_lookup,
    repartition_small_file,
)
from cupel.llm.vantage_tree import VantageTree
from cupel.storage.scratch import materialize, scratch_space

SEED = 42

# Number of fingerprints sampled per shard to choose the shard boundaries, and the cap on the total sample size.
SAMPLE_PER_SHARD = 32
MAX_SAMPLE = 2**22

_LEAF_SIZE = 128
_SHINGLES_PER_CHUNK = 2**15


def fingerprint(text_col: str = "text", shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    Words are split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, including repeated shingles. A text with fewer than `shingle_words` words is a single
    shingle. A null or blank text hashes to 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(_simhash(text, shingle_words) for text in texts), "<i8"
            )
        )

    return map_texts(text_col, "long", lambda: compute_fingerprints)


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int = 2, shard_size: int = 2**18
) -> DataFrame:
    """Find all pairs within Hamming distance `max_distance` in a `fingerprint` column of distinct values.

    Returns one (a, b, distance) row per pair. Each task holds one shard of about `shard_size` values in memory and
    streams the queries from other shards. The input is scanned three times, so it should be materialized.
    """
    sc = fingerprints.sparkSession.sparkContext
    fingerprints = fingerprints.select("fingerprint")
    n_values = fingerprints.count()
    n_shards = max(sc.defaultParallelism, math.ceil(n_values / shard_size))
    sample = bounded_sample(
        fingerprints,
        n_values,
        min(n_shards * SAMPLE_PER_SHARD, MAX_SAMPLE),
        "fingerprint",
    )
    points = sample.toArrow()["fingerprint"].to_numpy().view(np.uint64)
    shard_tree = VantageTree(points, leaf_size=max(1, len(points) // n_shards))
    return (
        fingerprints.mapInArrow(
            partial(_route_to_shards, shard_tree, max_distance),
            "shard int, visitor boolean, fingerprint long",
        )
        .repartition(len(shard_tree.leaves), "shard")
        .sortWithinPartitions("shard", "visitor")
        .mapInArrow(partial(_search_shards, max_distance), "a long, b long")
        .withColumn("distance", F.bit_count(F.col("a").bitwiseXOR(F.col("b"))))
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` (16 hex digits) and `component_id` (the smallest id in its group).

    A group is a connected component of the graph linking fingerprints that differ in at most `max_distance` bits. Null
    and blank texts have fingerprint 0 and are grouped like any other. Duplicate rows are preserved. Rows with null ids
    are grouped too, but `component_id` is null only if every id in the group is null. Other columns are ignored.
    """
    return _with_group_representative(
        docs, shingle_words, max_distance, id_col, text_col
    ).select(
        F.col("member.id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`: one with the smallest id, with all columns."""
    grouped = _with_group_representative(
        docs, shingle_words, max_distance, id_col, text_col
    )
    representatives = grouped.filter("member = first").select("member")
    keyed_docs = docs.select(
        _document_key(id_col, text_col), F.struct("*").alias("row")
    )
    return (
        keyed_docs.join(representatives, "member", "left_semi")
        .dropDuplicates(["member"])
        .select("row.*")
    )


def _document_key(id_col: str, text_col: str) -> Column:
    """Build a composite key that distinguishes documents with null or duplicate ids and sorts by id, nulls last."""
    doc_id = column(id_col)
    fields = (
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(column(text_col)).alias("text_hash"),
    )
    return F.struct(*fields).alias("member")


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    simhash = fingerprint(text_col, shingle_words).alias("fingerprint")
    members = materialize(
        repartition_small_file(docs).select(_document_key(id_col, text_col), simhash),
        "fingerprints",
    )
    with scratch_space(docs.sparkSession, "near-duplicates") as scratch:
        unique_fingerprints = scratch.materialize(
            members.groupBy("fingerprint").agg(F.min("member").alias("own_first"))
        )
        roots = connected_components(
            find_similar_pairs(unique_fingerprints, max_distance), scratch
        )
        roots = roots.withColumnRenamed("node", "fingerprint")
        min_key_by_root = (
            roots.join(unique_fingerprints, "fingerprint")
            .groupBy("root")
            .agg(F.min("own_first").alias("first"))
        )
        linked = salted_lookup(roots, min_key_by_root, "root", F.col("fingerprint"))
        groups = unique_fingerprints.join(linked, "fingerprint", "left")
        groups = materialize(
            groups.select(
                "fingerprint", F.coalesce("first", "own_first").alias("first")
            ),
            "groups",
        )
    return salted_lookup(members, groups, "fingerprint", F.col("member"))


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _route_to_shards(
    shard_tree: VantageTree, radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to its primary shard and to higher-numbered shards within `radius`.

    Two similar fingerprints are each within range of the other's shard, so replicating in one direction is enough.
    """
    for batch in batches:
        values = batch["fingerprint"].to_numpy()
        primary_shard = np.empty(len(values), np.int32)
        for shard, indices in shard_tree.reach(values.view(np.uint64), 0):
            primary_shard[indices] = shard
        target_shards, indices = zip(*shard_tree.reach(values.view(np.uint64), radius))
        shard = np.repeat(np.int32(target_shards), [*map(len, indices)])
        row_idx = np.concatenate(indices)
        routed = pa.record_batch(
            {
                "shard": shard,
                "visitor": shard != primary_shard[row_idx],
                "fingerprint": values[row_idx],
            }
        )
        yield routed.filter(shard >= primary_shard[row_idx])


def _iter_shard_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], np.ndarray]]:
    for batch in batches:
        shard, is_replica, values = (
            array.to_numpy(zero_copy_only=False) for array in batch.columns
        )
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(2 * shard + is_replica)) + 1),
            len(batch),
        ]
        for start, stop in zip(boundaries, boundaries[1:]):
            yield (shard[start], is_replica[start]), values[start:stop].view(np.uint64)


def _search_shards(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the fingerprint pairs within `radius` for each shard.

    A shard's primary rows must precede its replicas. Every shard has primary rows, since it contains at least the
    sampled fingerprints that defined it.
    """
    for (_, is_replica), chunks in groupby(
        _iter_shard_groups(batches), key=lambda chunk: chunk[0]
    ):
        queries = (values for _, values in chunks)
        if not is_replica:
            tree = VantageTree(np.concatenate(list(queries)), _LEAF_SIZE)
            queries = [tree.points]
        for values in queries:
            for a, b in tree.neighbours(values, radius):
                if (mask := is_replica | (a < b)).any():
                    yield pa.record_batch(
                        {"a": a[mask].view(np.int64), "b": b[mask].view(np.int64)}
                    )
