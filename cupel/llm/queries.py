"""Queries that apply the training-data operators, with production settings, to the tables in a directory.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic), `pages` (page_id, url, html) and
`embeddings` (vec_id, embedding), each stored as `<name>.parquet`. The directory is never modified.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm import bpe, mixing, quality, simhash, token_counts, top_k, toxicity, warc
from cupel.llm.vocabulary import resolve_tokenizer_path
from cupel.storage.scratch import create_scratch_folder

TOKENIZER = "word_bpe_49k.json"

# Ordinal grades derived from the `quality` and `toxic` labels.
JUNK, ABUSIVE_PROSE, CLEAN_PROSE = range(3)

# Equivalent DuckDB SQL for the queries that can be expressed in SQL.
ARCHIVED_PAGES_SQL = """
WITH measured AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), referred AS (
    SELECT *, nullif(max(page_id) FILTER (payload_bytes >= 1000) OVER same_payload, page_id) AS original
    FROM measured
    WINDOW same_payload AS (PARTITION BY payload_digest)
)
SELECT page_id, payload_bytes, payload_digest, if(original IS NULL, 'response', 'revisit') AS record_type,
       original AS refers_to
FROM referred
"""
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate matching the 20% of documents held out from training for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labelled rows of `docs`, excluding the holdout set."""
    return toxicity.fit(docs, read_table(spark, data_dir, "labels").filter(~held_out()))


def quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Fit the quality model on the labelled rows of `docs`, excluding the holdout set."""
    prose_grade = F.when(F.col("toxic") == 1, ABUSIVE_PROSE).otherwise(CLEAN_PROSE)
    grade = F.when(F.col("quality") == 0, JUNK).when(F.col("quality") == 1, prose_grade)
    return quality.fit(
        docs,
        read_table(spark, data_dir, "labels")
        .filter(~held_out())
        .withColumn("grade", grade),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its offending sentences."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, docs, data_dir))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        "predicted",
        "n_sentences",
        "offending",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and near-duplicate group (linked at Hamming distance <= 2)."""
    docs = read_table(spark, data_dir, "documents")
    return simhash.find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a fair interleaving of sources, with source weights capped at the average."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.build_schedule(docs, mixing.compute_capped_weights(docs))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (0 junk, 1 abusive prose, 2 clean prose) and flag likely non-junk."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    graded = quality.grade(
        docs, quality_model(spark, docs, data_dir), min_grade=ABUSIVE_PROSE
    )
    return graded.select(
        "doc_id",
        held_out().alias("held_out"),
        "expected_grade",
        "tail_probability",
        "selected",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back the index entry for each page."""
    archive_dir = f"{create_scratch_folder(spark, 'archives')}/pages"
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    index = warc.read_index(spark, archive_dir)
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2048-token context window."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(
        docs, resolve_tokenizer_path(TOKENIZER), limit=2048
    ).drop("text")


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Encode and then decode each document, returning (doc_id, ids, decoded)."""
    path = resolve_tokenizer_path(TOKENIZER)
    return bpe.decode(bpe.encode(docs, path), path)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return its token count and digests of the ids and the decoded text."""
    return encode_and_decode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 50, return the 5 other vectors with the highest inner product."""
    vectors = top_k.quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k.search(vectors, vectors.filter("vec_id % 50 = 0"), k=5)
