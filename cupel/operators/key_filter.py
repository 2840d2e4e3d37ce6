"""A Bloom filter of keys, stored as a DataFrame of 64-bit words so that it scales to any size.

Each key sets seven bits in one word (a blocked Bloom filter: Putze, Sanders and Singler, 2007), so building the
filter takes one aggregation and probing it takes one join. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.errors import SchemaError
from cupel.functions.columns import any_null, column, quoted, row_hash
from cupel.functions.frames import estimate_size_bytes
from cupel.operators.sketches import estimate_distinct_count
from cupel.storage.scratch import materialize

BITS_PER_KEY = 7

# Maximum average number of keys per word for a false positive rate of about 0.2%.
KEYS_PER_WORD = 3

# Persisted filters are sized for a false positive rate of about 0.7% and pack their words into 8 KB rows.
STORED_BITS_PER_KEY = 14
WORDS_PER_BLOCK = 1024

# Maximum number of 16-byte rows in a broadcast filter, regardless of input size.
MAX_BROADCAST_WORDS = 2**21

# Above this many keys, a broadcast filter has too many false positives to be useful.
MAX_BROADCAST_KEYS = 12 * MAX_BROADCAST_WORDS

# Minimum table size that justifies a full-size broadcast filter.
MIN_BYTES_TO_FILTER = 256 * 2**20

# Minimum table size (about a million compressed rows) and table-to-batch size ratio that together justify a filter
# sized for the batch.
MIN_BYTES_TO_NARROW = 16 * 2**20
MIN_SIZE_RATIO = 8


def build_bloom_filter(
    df: DataFrame, keys: Sequence[str], room_to_grow: float = 1.0
) -> DataFrame:
    """Build a Bloom filter (`block_no`, `words`) of the non-null keys, sized for `room_to_grow` times as many.

    The filter size and key types are stored in the schema metadata, so a persisted filter is self-contained.
    """
    non_null_keys = df.select(quoted(keys)).filter(~any_null(keys))
    n_keys = non_null_keys.agg(estimate_distinct_count(row_hash(keys))).first()[0]
    n_words = max(64, int(n_keys * room_to_grow * STORED_BITS_PER_KEY / 64))
    layout = {"n_words": n_words, "key_types": _key_types(non_null_keys, keys)}
    return _build_filter_blocks(non_null_keys, keys, n_words).withMetadata(
        "block_no", layout
    )


def add(bloom_filter: DataFrame, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the keys of a newly loaded batch to the filter without rescanning the table."""
    layout = _get_filter_layout(bloom_filter, df, keys)
    new_blocks = _build_filter_blocks(
        df.filter(~any_null(keys)), keys, layout["n_words"]
    ).withColumnRenamed("words", "added")
    merged = bloom_filter.join(new_blocks, "block_no").selectExpr(
        "block_no", "zip_with(words, added, (a, b) -> a | b) AS words"
    )
    return merged.withMetadata("block_no", layout)


def check_key_membership(
    df: DataFrame, bloom_filter: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each non-null key in `df` with `n_rows` and `maybe_loaded`, which is false only for definitely new keys."""
    key_counts = (
        df.filter(~any_null(keys))
        .groupBy(quoted(keys))
        .agg(F.expr("count(1) AS n_rows"))
    )
    hashed = _with_word_and_mask(
        key_counts, keys, _get_filter_layout(bloom_filter, df, keys)["n_words"]
    )
    blocks = bloom_filter.selectExpr("block_no AS _block", "words AS _words")
    joined = hashed.withColumn("_block", F.expr(f"_word DIV {WORDS_PER_BLOCK}")).join(
        blocks, "_block"
    )
    all_bits_set = f"_words[int(_word % {WORDS_PER_BLOCK})] & _mask = _mask"
    return joined.selectExpr(
        *quoted(key_counts.columns), f"{all_bits_set} AS maybe_loaded"
    )


def flag_candidates(
    table: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a `_candidate` flag that is true for every row whose key is in `lookup_df`, and possibly for others.

    The table is not shuffled. With very many lookup keys the filter saturates, which only adds false positives.
    """
    if estimate_size_bytes(table) < MIN_BYTES_TO_FILTER or _key_types(
        table, keys
    ) != _key_types(lookup_df, keys):
        return table.withColumn("_candidate", F.lit(True))
    words = materialize(_words(lookup_df, keys, MAX_BROADCAST_WORDS), "key-filter")
    return _probe_filter(
        table, F.broadcast(words), keys, MAX_BROADCAST_WORDS, "_candidate"
    )


def prefilter_by_keys(
    table: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the `table` rows whose key is in `lookup_df`.

    This avoids shuffling a large table for a small batch. The range predicate on the first key column is pushed down
    to the Parquet scan to skip entire row groups.
    """
    table_bytes = estimate_size_bytes(table)
    should_filter = (
        table_bytes >= MIN_BYTES_TO_NARROW
        and table_bytes >= MIN_SIZE_RATIO * estimate_size_bytes(lookup_df)
    )
    if not should_filter or _key_types(table, keys) != _key_types(lookup_df, keys):
        return table
    first_key = column(keys[0])
    n_lookup_rows, min_key, max_key = lookup_df.agg(
        F.count("*"), F.min(first_key), F.max(first_key)
    ).first()
    if n_lookup_rows == 0:
        return table.filter(F.lit(False))
    if type(min_key) in (int, str, date):
        table = table.filter(first_key.between(min_key, max_key) | first_key.isNull())
    if n_lookup_rows > MAX_BROADCAST_KEYS:
        return table
    n_words = min(MAX_BROADCAST_WORDS, n_lookup_rows // KEYS_PER_WORD + 1)
    words = F.broadcast(_words(lookup_df, keys, n_words))
    return (
        _probe_filter(table, words, keys, n_words, "_candidate")
        .filter("_candidate")
        .drop("_candidate")
    )


def _with_word_and_mask(df: DataFrame, keys: Sequence[str], n_words: int) -> DataFrame:
    """Add each key's word index (`_word`) and bit mask (`_mask`)."""
    hashed = df.withColumn("_hash", row_hash(keys)).withColumn(
        "_rehash", F.xxhash64("_hash")
    )
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_rehash, {6 * i}) & 63))"
        for i in range(BITS_PER_KEY)
    )
    return hashed.selectExpr(
        *quoted(df.columns), f"pmod(_hash, {n_words}L) AS _word", f"{mask} AS _mask"
    )


def _words(df: DataFrame, keys: Sequence[str], n_words: int) -> DataFrame:
    hashed = _with_word_and_mask(df.select(quoted(keys)), keys, n_words)
    return hashed.groupBy(F.col("_word").alias("word_no")).agg(
        F.bit_or("_mask").alias("bits")
    )


def _build_filter_blocks(df: DataFrame, keys: Sequence[str], n_words: int) -> DataFrame:
    """Pack all words, including empty ones, into ordered blocks so that word indexes need not be stored."""
    empty_words = df.sparkSession.range(n_words).selectExpr(
        "id AS word_no", "0L AS bits"
    )
    words = (
        _words(df, keys, n_words)
        .union(empty_words)
        .withColumn("block_no", F.expr(f"word_no DIV {WORDS_PER_BLOCK}"))
    )
    merged = (
        words.repartition("block_no")
        .groupBy("block_no", "word_no")
        .agg(F.bit_or("bits").alias("bits"))
    )
    return merged.groupBy("block_no").agg(
        F.expr("sort_array(collect_list(struct(word_no, bits))).bits AS words")
    )


def _probe_filter(
    df: DataFrame, words: DataFrame, keys: Sequence[str], n_words: int, flag_column: str
) -> DataFrame:
    joined = _with_word_and_mask(df, keys, n_words).join(
        words.selectExpr("word_no AS _word", "bits AS _bits"), "_word", "left"
    )
    return joined.selectExpr(
        *quoted(df.columns), f"(_bits & _mask) <=> _mask AS {flag_column}"
    )


def _key_types(df: DataFrame, keys: Sequence[str]) -> str:
    return ",".join(data_type for _, data_type in df.select(quoted(keys)).dtypes)


def _get_filter_layout(
    bloom_filter: DataFrame, df: DataFrame, keys: Sequence[str]
) -> dict:
    layout = bloom_filter.schema["block_no"].metadata
    if _key_types(df, keys) != layout["key_types"]:
        raise SchemaError(
            f"the filter holds keys of type {layout['key_types']}, not {_key_types(df, keys)}"
        )
    return layout
