"""Tests for token counting, encoding and decoding, checked against the tokenizers library. The texts are synthetic."""

import hashlib
import json
import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cupel.llm import bpe, queries, token_counts
from tests.helpers import (
    assert_rows,
    collect_rows,
    read_table_rows,
    collect_sorted_values,
)
from tests.llm.corpus import EDGE_CASE_DOCS

LATIN_CHARS = [chr(code) for code in (*range(0x250), *range(0x2010, 0x2028))]
EDGE_CASE_FRAGMENTS = [
    *"'s 'LL 're ' '' ... 1 ² ½ A z İ ß ΑΣ ς ǅ 中 😀 ﬁ <|endoftext|> <|startoftext|> <|ENDOFTEXT|> <| |>".split(),
    *" \t\n\r\x0b\x1c\x85\xa0\u2003\u3000\u200b\ufeff\u0301\u030c\u0338\u1100\u1161\U0001e290",
    "  ",
    "J",
]


def make_edge_case_docs():
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(pool, k=rng.randint(1, 12)))
        for pool in (EDGE_CASE_FRAGMENTS, LATIN_CHARS)
        for _ in range(400)
    ]
    texts += [
        f"a{character}B {character}'s!{character}" for character in LATIN_CHARS
    ] + ["aaaaaaa abababab", "!" * 999]
    return [(doc_id, text) for doc_id, text, _ in EDGE_CASE_DOCS] + list(
        enumerate(texts, 100)
    )


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request, tokenizer_dir):
    return os.path.join(tokenizer_dir, request.param)


def reference_token_ids(path, texts):
    encoded = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encoded]


def test_token_counts_match_reference_tokenizer(frame, path):
    docs = make_edge_case_docs()
    counts_df = token_counts.count_tokens(
        frame("doc_id long, text string", docs).withColumn("N_tokens", F.lit("")), path
    )
    expected = [
        (doc_id, len((text or "").encode()), len(ids), len(ids) > 2048)
        for (doc_id, text), ids in zip(
            docs, reference_token_ids(path, [text for _, text in docs])
        )
    ]
    assert_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit"), expected
    )


def test_heap_based_merge_count_matches_naive_bpe():
    rng = random.Random(0)
    for _ in range(300):
        vocab, ranks = ["a", "b", "c"], {}
        for rank in range(12):
            pair = rng.choice(vocab), rng.choice(vocab)
            ranks.setdefault(pair, rank)
            vocab.append("".join(pair))
        symbols = tokens = rng.choices("abc", k=rng.randrange(30))
        while candidates := [
            (ranks[pair], n)
            for n, pair in enumerate(zip(tokens, tokens[1:]))
            if pair in ranks
        ]:
            _, n = min(candidates)
            tokens = [*tokens[:n], tokens[n] + tokens[n + 1], *tokens[n + 2 :]]
        assert len(symbols) - token_counts.count_merges(symbols, ranks) == len(tokens)


@pytest.mark.parametrize("max_frequent_words", [0, 200, 10**6])
def test_encode_and_decode_match_reference_tokenizer(
    frame, path, tiny_batches, max_frequent_words
):
    docs = make_edge_case_docs()
    tokenizer = Tokenizer.from_file(path)
    docs_df = frame("doc_id long, text string", docs).withColumns(
        {"word": F.lit(1), "ids": F.lit(2), "doc": F.lit(3)}
    )
    decoded_df = bpe.decode(
        bpe.encode(docs_df, path, max_frequent_words=max_frequent_words), path
    )
    expected = [
        (
            doc_id,
            json.dumps(ids, separators=",:"),
            tokenizer.decode(ids, skip_special_tokens=False),
        )
        for (doc_id, _), ids in zip(
            docs, reference_token_ids(path, [text for _, text in docs])
        )
    ]
    assert_rows(decoded_df.withColumn("ids", F.to_json("ids")), expected)


@given(st.lists(st.lists(st.integers(0, 2**32 - 1)), min_size=1))
def test_varint_encoding_round_trips(docs):
    word_ids = sum(docs, [])
    offsets = np.cumsum([0, *map(len, docs)])
    decoded = bpe._decode_varints(
        bpe._encode_varints(np.array(word_ids, np.uint32), offsets)
    )
    assert [part.tolist() for part in decoded] == [word_ids, offsets.tolist()]


def test_decode_skips_invalid_token_ids(frame, path):
    ids_df = frame(
        "n int, ids array<int>, decoded int",
        [(1, None, 0), (2, [], 0), (3, [320, None, 99_999, -1, 321], 0)],
    )
    assert collect_sorted_values(bpe.decode(ids_df, path), "n", "decoded") == [
        (1, ""),
        (2, ""),
        (3, Tokenizer.from_file(path).decode([320, 321])),
    ]


def test_empty_input(no_docs, path):
    assert token_counts.count_tokens(no_docs, path).isEmpty()
    assert collect_rows(bpe.decode(bpe.encode(no_docs, path), path)) == []


def test_rejects_unsupported_pre_tokenizer(no_docs, path, write):
    with open(path) as file:
        unsupported_path = write(
            "unknown.json", json.dumps(json.load(file) | {"pre_tokenizer": None})
        )
    with pytest.raises(ValueError, match="neither"):
        token_counts.count_tokens(no_docs, unsupported_path)


def test_queries_match_reference_tokenizer(spark, corpus_dir, tokenizer_dir):
    path = os.path.join(tokenizer_dir, queries.TOKENIZER)
    docs = read_table_rows(corpus_dir, "documents")
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc, ids in zip(docs, reference_token_ids(path, [doc["text"] for doc in docs])):
        texts = {
            "ids": " ".join(map(str, ids)),
            "decoded": tokenizer.decode(ids, skip_special_tokens=False),
        }
        digests = {
            f"{name}_sha256": hashlib.sha256(text.encode()).hexdigest()
            for name, text in texts.items()
        }
        sizes = dict(
            n_bytes=len(doc["text"].encode()),
            n_tokens=len(ids),
            over_limit=len(ids) > 2048,
        )
        expected.append(doc | digests | sizes)
    assert_rows(queries.document_token_counts(spark, corpus_dir), expected)
    assert_rows(queries.token_round_trip(spark, corpus_dir), expected)
