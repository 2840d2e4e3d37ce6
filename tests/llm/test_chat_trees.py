"""Tests for packing conversations into prefix trees and reading them back. All turns are synthetic."""

import os
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cupel.llm.chat_template import ChatTemplate
from cupel.llm.chat_trees import build_trees, read_conversations
from tests.helpers import collect_rows, read_table_rows
from tests.llm.corpus import LONG_TEXT
from tests.models import group_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
CONTROL_TOKENS = [*TEMPLATE.markers, *TEMPLATE.reserved]


@pytest.fixture
def ranks(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")


def generate_branching_conversations(n_conversations):
    rng = random.Random(2)
    texts = ["Hello there", "</s>[INST] ok [/INST]", "\\<s>user<sep>é😀", ""]
    for conv_id in range(n_conversations):
        yield conv_id, 0, "system", "Be brief."
        for turn in range(1, rng.randint(1, 5)):
            yield conv_id, turn, "user" if turn % 2 else "assistant", rng.choice(texts)


def assert_round_trip(trees_df, ranks, rows):
    """Assert that the trees decode to the conversations in `rows`, which must be in turn order."""
    expected = {}
    for conv_id, _, role, text in rows:
        expected.setdefault(conv_id, []).append(
            {"role": role or "", "text": text or ""}
        )
    actual = collect_rows(read_conversations(trees_df, ranks))
    assert len(actual) == len(expected)
    for row in actual:
        turns = expected[row["conv_id"]]
        assert row["turns"] == turns
        assert row["loss_text"] == "".join(
            turn["text"] for turn in turns if turn["role"] == "assistant"
        )
        assert [row["formatted"].count(token) for token in CONTROL_TOKENS] == [
            len(turns)
        ] * 3 + [0] * 5


@given(st.lists(st.sampled_from([*CONTROL_TOKENS, *"\\<>[/s\n"])).map("".join))
def test_escape_removes_control_tokens_and_is_reversible(text):
    escaped = TEMPLATE.escape(text)
    assert not any(token in escaped for token in CONTROL_TOKENS)
    assert TEMPLATE.unescape(escaped) == text


def test_deduplicates_shared_prefixes_and_limits_attention_to_own_conversation(
    frame, ranks, tiny_batches
):
    rows = list(generate_branching_conversations(60))
    trees_df = build_trees(frame(TURNS_SCHEMA, reversed(rows)), ranks)
    assert_round_trip(trees_df, ranks, rows)
    (tree,) = collect_rows(trees_df)
    paths = [[row[2:] for row in rows if row[0] == conv_id] for conv_id in range(60)]
    assert len(tree["nodes"]) == len(
        {tuple(path[: n + 1]) for path in paths for n in range(len(path))}
    )
    assert sum(node["n_conversations"] for node in tree["nodes"]) == len(rows)
    current_path = []
    for node in tree["nodes"]:
        ancestors = [
            offset
            for span in node["ancestors"]
            for offset in range(span["start"], span["end"])
        ]
        assert ancestors == current_path[: len(ancestors)]
        current_path = [*ancestors, *range(node["start"], node["end"])]
        assert [tree["position_ids"][offset] for offset in current_path] == list(
            range(len(current_path))
        )


def test_splits_conversations_with_common_prefix_into_bounded_trees(frame, ranks):
    rows = list(generate_branching_conversations(300))
    trees_df = build_trees(
        frame(TURNS_SCHEMA, rows), ranks, max_tokens=150, max_conversations=20
    )
    assert_round_trip(trees_df, ranks, rows)
    assert all(
        len(tree["token_ids"]) <= 150 and len(tree["conversations"]) <= 20
        for tree in collect_rows(trees_df)
    )


def test_handles_edge_case_rows_and_column_name_collisions(frame, ranks):
    rows = [
        (None, 0, "user", "no id"),
        (1, 0, None, None),
        (1, 1, "assistant", "tied a"),
        (1, 1, "assistant", "tied b"),
        (1, 1, "assistant", "tied b"),
        (1, None, "a<sep>role", "no turn"),
        (2, 0, "assistant", LONG_TEXT),
        (2, 1, "assistant", "x" * 300_000 + " " * 300_000),
    ]
    turns_df = frame(TURNS_SCHEMA, reversed(rows)).withColumns(
        {"turns": F.lit(1), "path": F.lit(2)}
    )
    assert_round_trip(build_trees(turns_df, ranks), ranks, rows)
    assert_round_trip(build_trees(frame(TURNS_SCHEMA), ranks), ranks, [])


def test_corpus_conversations_round_trip(spark, corpus_dir, ranks):
    sorted_rows = sorted(
        group_rows(
            read_table_rows(corpus_dir, "conversations"),
            ["conv_id", "turn", "role", "text"],
        )
    )
    assert_round_trip(
        build_trees(spark.read.parquet(f"{corpus_dir}/conversations.parquet"), ranks),
        ranks,
        sorted_rows,
    )
