"""Exact BPE token counts using a heap and a linked list, without looking up or storing token ids."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.dataflow import map_texts, repartition_small_file, text_or_empty
from cupel.llm.vocabulary import BYTE_LEVEL_SPLIT_PATTERN, Vocabulary

# Limits on the number of entries and the key length in each task's token count caches.
_MAX_CACHE_ENTRIES = 2**19
_MAX_CACHE_KEY_LENGTH = 48


def count_tokens(
    docs: DataFrame, tokenizer_path: str, *, limit: int = 2048, text_col: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens) to `docs` without a shuffle.

    Counts match the `tokenizers` library on the full text with no special tokens added. A special token that appears
    in the text counts as one token. A null text is treated as empty, with 0 bytes and 0 tokens. All rows are counted,
    including duplicates, and existing columns with the same names are overwritten.
    """
    vocabulary = Vocabulary.load(docs.sparkSession, tokenizer_path)
    n_tokens = map_texts(text_col, "long", lambda: TokenCounter(vocabulary))
    size_cols = {
        "n_bytes": F.octet_length(text_or_empty(text_col)).cast("long"),
        "n_tokens": n_tokens,
    }
    return (
        repartition_small_file(docs)
        .withColumns(size_cols)
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count BPE merges in O(n log n), always merging the lowest-ranked adjacent pair (the leftmost on ties).

    Merging leaves stale entries in the heap. They are detected by a rank mismatch when popped, and skipped.
    """
    get_rank = ranks.get
    heap = [
        (rank, pos)
        for pos, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
        if rank is not None
    ]
    heapify(heap)
    # The trailing None is the sentinel for both ends, since the index before the first node is -1.
    nodes = [*symbols, None]
    prev_idx = list(range(-1, len(symbols)))
    next_idx = list(range(1, len(nodes) + 1))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((nodes[left], nodes[right])) != rank:
            continue
        n_merges += 1
        merged = nodes[left] = nodes[left] + nodes[right]
        nodes[right] = None
        predecessor = prev_idx[left]
        successor = next_idx[right]
        next_idx[left], prev_idx[successor] = successor, left
        if (rank := get_rank((nodes[predecessor], merged))) is not None:
            heappush(heap, (rank, predecessor))
        if (rank := get_rank((merged, nodes[successor]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class _BoundedCache(dict):
    """Memoizes a function for short keys. The cache is cleared when it is full."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


class TokenCounter:
    """Counts tokens one whitespace-delimited segment at a time.

    Uncached segments are split into words by the tokenizer's normalizer and pre-tokenizer, so its Unicode tables apply.
    """

    def __init__(self, vocabulary: Vocabulary):
        model = json.loads(vocabulary.definition.value)["model"]
        tokenizer = vocabulary.tokenizer()
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        special_tokens = sorted(vocabulary.special_tokens, key=len, reverse=True)
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self._word_end = model.get("end_of_word_suffix") or ""
        self._stretches = (
            bytes.split
            if vocabulary.drops_space
            else re.compile(BYTE_LEVEL_SPLIT_PATTERN.encode()).split
        )
        self._between_specials = re.compile(
            "|".join(map(re.escape, special_tokens)) or "(?!)"
        ).split
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._by_stretch, self._by_word = _BoundedCache(
            self._count_stretch
        ), _BoundedCache(self._count_word)

    def __call__(self, texts: list[bytes]) -> pa.Array:
        return pa.array(
            [
                sum(map(self._by_stretch.__getitem__, self._stretches(text)))
                for text in texts
            ],
            pa.int64(),
        )

    def _count_stretch(self, segment: bytes) -> int:
        non_special_parts = self._between_specials(segment.decode(errors="replace"))
        n_tokens = len(non_special_parts) - 1
        for text in non_special_parts:
            for word, _ in self._words(self._normalize(text)):
                n_tokens += self._by_word[word]
        return n_tokens

    def _count_word(self, word: str) -> int:
        return len(word) - count_merges(
            [*word[:-1], word[-1] + self._word_end], self._ranks
        )
