"""Convert raw documents to training tokens: filter, remove near-duplicates, balance the sources, and tokenize.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. `sf_dir` is the directory containing the `documents` and
`labels` tables. Every stage except the last returns rows of `docs` unmodified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm import mixing, quality, queries, simhash, toxicity
from cupel.storage.scratch import materialize


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose probability of containing a toxic sentence exceeds 0.5. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, docs, sf_dir))


def drop_low_quality_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose probability of having the lowest grade exceeds 0.5. Keep all if there are no ratings."""
    return quality.select(
        docs,
        queries.quality_model(spark, docs, sf_dir),
        min_grade=queries.ABUSIVE_PROSE,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Null and blank texts form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, capping each weight at the average. Excess documents from larger sources are dropped."""
    return mixing.interleave_sources(
        docs, mixing.compute_capped_weights(docs), full_shares=True
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return (doc_id, ids, decoded, n_tokens) for every document. Null text produces no tokens."""
    return queries.encode_and_decode(docs).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("quality", drop_low_quality_documents),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage as Parquet for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
