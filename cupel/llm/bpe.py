"""Byte-pair encoding using a lookup table of distinct words, and decoding using a lookup table of tokens.

Spark splits the texts into words, encodes each distinct word once, and joins the token ids back to each occurrence. A
bounded set of frequent words covers nearly all occurrences and is joined by broadcast. Only occurrences of rare words
are shuffled by word. Until those are joined back, each document is stored as indices into the frequent word table, at
about a third of its original size, so its text is split once and never shuffled.

The broadcast joins operate on whole Arrow lists. This preserves token order within each document and avoids exploding
to one Spark row per token, which would require grouping and sorting again.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType
from tokenizers import Tokenizer

from cupel.functions.columns import column
from cupel.llm.dataflow import (
    chunks,
    hash_fraction,
    repartition_small_file,
    text_or_empty,
)
from cupel.llm.vocabulary import BYTE_LEVEL_SPLIT_PATTERN, Vocabulary
from cupel.storage.scratch import materialize, scratch_space

# Approximate number of documents sampled to find frequent words. Only affects performance.
SAMPLE_DOCS = 40_000
MAX_FREQUENT_WORD_BYTES = 32

# Matches text containing only ASCII, Latin letters and common punctuation. For these characters, normalization is just
# lowercasing, and the JVM's Unicode tables agree with the tokenizer's.
_PLAIN_TEXT_PATTERN = r"\A(?:[\x00-\x7F]++|[\xA1-įı-ɏ‐-‧]++)*+\z"

# Word pattern for tokenizers with an end-of-word suffix. Tries the most common case first and avoids backtracking.
_WORD_PATTERN = r"\p{L}++|'(?:[stmd]|re|ve|ll)|\p{N}|[^\s\p{L}\p{N}]++"

_ITEMS_PER_CHUNK = 2**18

# Arrow rebuilds the hash table of frequent words on every lookup.
_WORDS_PER_LOOKUP = 2**19

# A varint stores seven bits per byte. The eighth bit is the continuation flag.
_VARINT_SHIFTS = np.arange(0, 32, 7, dtype=np.uint32)


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    max_frequent_words: int = 2**18,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and the token `ids` of its full text, matching `tokenizers` with no special tokens added.

    At most `max_frequent_words` rows of the word table are broadcast; this limit does not affect the result. Null text
    is treated as empty and has no tokens. Rows with null or duplicate ids each produce their own output row. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(spark, tokenizer_path)
    doc_key = F.struct(
        column(id_col).alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("text_hash"),
    )
    texts = repartition_small_file(docs).select(
        doc_key.alias("doc"), text_or_empty(text_col).alias("text")
    )
    words = _words(F.col("text"), vocabulary)
    token_ids = _word_token_ids(F.col("word"), vocabulary)

    with scratch_space(spark, "words") as scratch, _low_disk_usage(spark):
        sample = texts.filter(hash_fraction("doc") * docs.count() < SAMPLE_DOCS).select(
            F.explode(words).alias("word")
        )
        word_counts = (
            sample.filter(F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
            .groupBy("word")
            .count()
        )
        frequent_words = _select_frequent_words(
            scratch.materialize(word_counts), max_frequent_words
        )
        frequent_words = (
            frequent_words.withColumn("ids", token_ids)
            .toArrow()
            .sort_by([("count", "descending")])
        )
        frequent_bc = spark.sparkContext.broadcast(
            frequent_words.drop_columns("count").combine_chunks()
        )

        schema = (
            texts.select("doc")
            .schema.toNullable()
            .add("numbers", "binary")
            .add("rare", ArrayType(StringType()))
        )
        indexed_df = texts.select("doc", words.alias("words")).mapInArrow(
            partial(_index_words, frequent_bc), schema
        )
        indexed_df = materialize(indexed_df, "word-numbers")

        rare_positions = indexed_df.select(
            "doc", F.posexplode("rare").alias("place", "word")
        )
        rare_lookup = scratch.materialize(
            rare_positions.select("word").distinct().withColumn("ids", token_ids)
        )
        by_doc = scratch.materialize(
            rare_positions.join(rare_lookup, "word").drop("word")
        ).groupBy("doc")
        id_lists = F.sort_array(F.collect_set(F.struct("place", "ids")))["ids"]
        rare_df = by_doc.agg(
            F.flatten(id_lists).alias("rare_ids"),
            F.transform(id_lists, F.size).alias("rare_sizes"),
        )
        rare_df = materialize(rare_df, "rare-words")

    joined_df = indexed_df.join(rare_df, "doc", "left").select(
        "doc.id", "numbers", "rare_ids", "rare_sizes"
    )
    schema = joined_df.select("id", F.col("rare_ids").alias("ids")).schema.toNullable()
    return joined_df.mapInArrow(partial(_assemble_documents, frequent_bc), schema).toDF(
        id_col, "ids"
    )


def decode(
    encoded_df: DataFrame, tokenizer_path: str, *, ids_col: str = "ids"
) -> DataFrame:
    """Decode token ids into a `decoded` column, matching the `tokenizers` library with special tokens included.

    A null or empty list decodes to an empty string; null elements and out-of-vocabulary ids are skipped. All rows are
    kept, including duplicates, and any existing `decoded` column is replaced. No shuffle is required.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    token_to_id = tokenizer.get_vocab()
    decoder = tokenizer.decoder
    vocab_table = pa.record_batch(
        {"id": pa.array(token_to_id.values(), pa.int32()), "piece": list(token_to_id)}
    )
    vocab_bc = encoded_df.sparkSession.sparkContext.broadcast(vocab_table)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_chunks(batches, ids_col):
            indices = pc.index_in(batch[ids_col].flatten(), vocab_bc.value["id"])
            unmatched = pc.indices_nonzero(indices.is_null()).to_numpy()
            offsets = _sizes_to_offsets(pc.list_value_length(batch[ids_col]))
            offsets -= np.searchsorted(unmatched, offsets)
            tokens = pa.ListArray.from_arrays(
                offsets, vocab_bc.value["piece"].take(indices.drop_null())
            )
            texts = (
                [*map(decoder.decode, tokens.to_pylist())]
                if decoder
                else pc.binary_join(tokens, " ")
            )
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    input_df = encoded_df.drop("decoded")
    return input_df.mapInArrow(
        decode_batches, input_df.withColumn("decoded", F.lit("")).schema.toNullable()
    )


def _words(text: Column, vocabulary: Vocabulary) -> Column:
    """Pre-tokenize the text, splitting only where the tokenizer would. Ambiguous splits are left to the tokenizer."""
    if not vocabulary.drops_space:
        return F.split(text, BYTE_LEVEL_SPLIT_PATTERN)
    is_plain = text.rlike(_PLAIN_TEXT_PATTERN)
    for special_token in vocabulary.special_tokens:
        is_plain &= ~text.contains(special_token)
    raw_words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
    return F.when(
        is_plain, F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)
    ).otherwise(raw_words)


def _word_token_ids(word: Column, vocabulary: Vocabulary) -> Column:
    @F.arrow_udf("array<int>")
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = None
        for words in batches:
            tokenizer = tokenizer or vocabulary.tokenizer()
            ids = [
                tokenizer.encode(word, add_special_tokens=False).ids
                for word in words.to_pylist()
            ]
            yield pa.array(ids, pa.list_(pa.int32()))

    return encode_words(word)


def _select_frequent_words(word_counts: DataFrame, max_words: int) -> DataFrame:
    """Select up to `max_words` of the most frequent words, using a histogram of counts to avoid sorting the words."""
    histogram = (
        word_counts.groupBy("count")
        .agg(F.count("*"))
        .orderBy(F.desc("count"))
        .limit(max_words + 1)
    )
    for count, n_words in histogram.collect():
        max_words -= n_words
        if max_words < 0:
            return word_counts.filter(F.col("count") > count)
    return word_counts


@contextmanager
def _low_disk_usage(spark: SparkSession) -> Iterator[None]:
    """Compress intermediate results with zstd and delete each job's shuffle files once its output is written."""
    overrides = {
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _iter_chunks(
    batches: Iterator[pa.RecordBatch],
    col: str,
    n_items: int = _ITEMS_PER_CHUNK,
    size: Callable = pc.list_value_length,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from chunks(batch, size(batch[col]), n_items)
    # Release memory because Python workers are reused across tasks, and encoding and decoding each use their own.
    pa.default_memory_pool().release_unused()


def _sizes_to_offsets(sizes: pa.Array) -> np.ndarray:
    return np.r_[0, np.cumsum(sizes.fill_null(0).to_numpy())]


def _encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Varint-encode each slice between consecutive offsets as one binary value. Smaller integers use fewer bytes."""
    shifted = (
        values[:, None]
        >> _VARINT_SHIFTS[
            : max(1, np.count_nonzero(values.max(initial=0) >> _VARINT_SHIFTS))
        ]
    )
    is_used = shifted > 0
    is_used[:, 0] = True
    shifted = shifted[is_used]
    data = (shifted & 127 | (shifted > 127) * np.uint8(128)).astype(np.uint8)
    byte_offsets = np.r_[0, np.flatnonzero(data < 128) + 1][offsets].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def _decode_varints(encoded: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `_encode_varints` back into values and offsets."""
    data = np.frombuffer(b"".join(encoded.to_pylist()), np.uint8)
    end_indices = np.flatnonzero(data < 128)
    values = data[end_indices].astype(np.int64)
    sizes = np.diff(end_indices, prepend=-1)
    for offset_from_end in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > offset_from_end)
        values[pending] = (
            values[pending] << 7 | data[end_indices[pending] - offset_from_end] & 127
        )
    return values, np.searchsorted(
        end_indices, _sizes_to_offsets(pc.binary_length(encoded))
    )


def _index_words(
    frequent_bc: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map words to 1-based indices in the frequent word table. Other words map to 0 and are kept in order in `rare`."""
    for batch in _iter_chunks(batches, "words", _WORDS_PER_LOOKUP):
        words = batch["words"].flatten()
        offsets = _sizes_to_offsets(pc.list_value_length(batch["words"]))
        indices = (
            pc.index_in(words, frequent_bc.value["word"]).fill_null(-1).to_numpy() + 1
        )
        unmatched = np.flatnonzero(indices == 0)
        rare_words = pa.ListArray.from_arrays(
            np.searchsorted(unmatched, offsets), words.take(unmatched)
        )
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "numbers": _encode_varints(indices.astype(np.uint32), offsets),
                "rare": rare_words,
            }
        )


def _assemble_documents(
    frequent_bc: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build each document's token ids from its word indices, filling unmatched positions with rare words in order."""
    frequent_words = frequent_bc.value
    for batch in _iter_chunks(batches, "numbers", size=pc.binary_length):
        rare_ids = pa.ListArray.from_arrays(
            _sizes_to_offsets(batch["rare_sizes"].flatten()),
            batch["rare_ids"].flatten(),
        )
        lookup = pa.concat_arrays(
            [*frequent_words["ids"].cast(rare_ids.type).chunks, rare_ids]
        )
        word_indices, doc_offsets = _decode_varints(batch["numbers"])
        lookup_indices = word_indices - 1
        lookup_indices[lookup_indices < 0] = np.arange(len(frequent_words), len(lookup))
        ids_by_position = lookup.take(lookup_indices)
        ids = pa.ListArray.from_arrays(
            ids_by_position.offsets.take(doc_offsets), ids_by_position.values
        )
        yield pa.record_batch({"id": batch["id"], "ids": ids})
