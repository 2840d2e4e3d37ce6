"""Pack conversations into prefix trees so that shared turns are stored and computed once.

Sorting conversations by their turns puts them in the depth-first order of their prefix tree. Each task then scans its
partition with a stack of turns, appending only what follows the prefix a conversation shares with the previous one.
A very common prefix is therefore distributed across many tasks and trees, none larger than a training sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.llm.chat_template import ChatCodec, ChatTemplate
from cupel.llm.dataflow import text_or_empty

_TREE_SCHEMA = """
    tree_id {id}, token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<start:int, end:int, n_conversations:int, ancestors:array<struct<start:int, end:int>>>>,
    conversations array<struct<conv_id:{id}, last_node:int>>
"""
_CONVERSATION_SCHEMA = """
    conv_id {id}, turns array<struct<role:string, text:string>>, formatted string, loss_text string, n_tokens long
"""
_TOKENS_PER_BATCH = 2**18

Turn = tuple[str, str]


def build_trees(
    turns: DataFrame,
    rank_file: str,
    template: ChatTemplate = ChatTemplate(),
    *,
    max_tokens: int = 8192,
    max_conversations: int = 256,
) -> DataFrame:
    """Tokenize (conv_id, turn, role, text) rows with the byte-level vocabulary `rank_file`; return one row per tree.

    - `tree_id`: the id of the tree's first conversation.
    - `token_ids`: the tokens of its turns in depth-first order, with shared turns stored once.
    - `position_ids`: each token's position within the conversations that contain it.
    - `loss_mask`: true for the text tokens of the template's trained roles.
    - `nodes`: per turn, its token span [start, end), the number of conversations that share it (its loss weight), and
      the spans of its `ancestors`. A token attends to those spans and causally to its own turn.
    - `conversations`: each conversation's id and the index of its last node.

    A tree is flushed before it would exceed `max_tokens` or `max_conversations`. An oversized conversation is not
    truncated but gets its own tree, shared with its duplicates; like any training example, it must fit in one task.
    Rows are ordered by turn with nulls last, then by role and text. Duplicate rows become repeated turns, a null role
    or text is treated as empty, and rows with a null conv_id form one conversation. Other columns are ignored.
    """
    turn = F.struct(
        F.isnull("turn"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    conversations = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    path = F.transform("turns", lambda turn: F.xxhash64(turn["role"], turn["text"]))
    sorted_df = (
        conversations.select("conv_id", "turns.role", "turns.text", path.alias("path"))
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )
    schema = _TREE_SCHEMA.format(id=turns.schema["conv_id"].dataType.simpleString())
    pack = partial(
        _pack_conversations, max_tokens=max_tokens, max_conversations=max_conversations
    )
    return _map_rows(sorted_df.drop("path"), pack, schema, rank_file, template)


def read_conversations(
    trees: DataFrame, rank_file: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Reconstruct each conversation's model input using only the tokens that its last turn attends to.

    Returns conv_id, its original `turns` (role, text), the `formatted` text with markers and escapes, the unescaped
    `loss_text` selected by the loss mask, and `n_tokens`.
    """
    schema = _CONVERSATION_SCHEMA.format(
        id=trees.schema["tree_id"].dataType.simpleString()
    )
    projected_df = trees.select("token_ids", "loss_mask", "nodes", "conversations")
    return _map_rows(projected_df, _extract_conversations, schema, rank_file, template)


@dataclass
class _Node:
    number: int
    turn: Turn
    tokens: np.ndarray
    mask: np.ndarray
    start: int
    position: int
    ancestors: list[tuple[int, int]]
    n_conversations: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.tokens)

    def lineage(self) -> list[tuple[int, int]]:
        """Return the token spans of the ancestors and this node, merging adjacent spans."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


class _Tree:
    def __init__(self):
        self.nodes: list[_Node] = []
        self.path: list[_Node] = []
        self.conversations: list[tuple[object, int]] = []

    @property
    def n_tokens(self) -> int:
        return self.nodes[-1].end if self.nodes else 0

    def n_shared(self, turns: list[Turn]) -> int:
        """Return the length of the common prefix of `turns` and the most recently added conversation."""
        mismatches = (
            depth
            for depth, (node, turn) in enumerate(zip(self.path, turns))
            if node.turn != turn
        )
        return next(mismatches, min(len(self.path), len(turns)))

    def add(
        self,
        conv_id: object,
        n_shared: int,
        suffix: Iterable[tuple[Turn, np.ndarray, np.ndarray]],
    ) -> None:
        del self.path[n_shared:]
        for turn, tokens, mask in suffix:
            ancestors = self.path[-1].lineage() if self.path else []
            position = sum(end - start for start, end in ancestors)
            self.path.append(
                _Node(
                    len(self.nodes),
                    turn,
                    tokens,
                    mask,
                    self.n_tokens,
                    position,
                    ancestors,
                )
            )
            self.nodes.append(self.path[-1])
        for node in self.path:
            node.n_conversations += 1
        self.conversations.append((conv_id, self.path[-1].number))

    def as_row(self) -> tuple:
        return (
            self.conversations[0][0],
            np.concatenate([node.tokens for node in self.nodes]),
            np.concatenate(
                [
                    node.position + np.arange(len(node.tokens), dtype=np.int32)
                    for node in self.nodes
                ]
            ),
            np.concatenate([node.mask for node in self.nodes]),
            [
                (node.start, node.end, node.n_conversations, node.ancestors)
                for node in self.nodes
            ],
            self.conversations,
        )


def _pack_conversations(
    conversations: Iterable[tuple],
    codec: ChatCodec,
    max_tokens: int,
    max_conversations: int,
) -> Iterator[tuple[tuple, int]]:
    tree = _Tree()
    for conv_id, roles, texts in conversations:
        turns = list(zip(roles.as_py(), texts.as_py()))
        n_shared = tree.n_shared(turns)
        suffix = [(turn, *codec.encode_turn(*turn)) for turn in turns[n_shared:]]
        overflows = (
            suffix
            and tree.n_tokens + sum(len(tokens) for _, tokens, _ in suffix) > max_tokens
        )
        if tree.nodes and (
            not n_shared or overflows or len(tree.conversations) == max_conversations
        ):
            yield tree.as_row(), tree.n_tokens
            suffix = [
                (node.turn, node.tokens, node.mask) for node in tree.path[:n_shared]
            ] + suffix
            tree, n_shared = _Tree(), 0
        tree.add(conv_id.as_py(), n_shared, suffix)
    if tree.nodes:
        yield tree.as_row(), tree.n_tokens


def _extract_conversations(
    trees: Iterable[tuple], codec: ChatCodec
) -> Iterator[tuple[tuple, int]]:
    for token_ids, loss_mask, nodes, conversations in trees:
        all_tokens = token_ids.values.to_numpy()
        mask = loss_mask.values.to_numpy(zero_copy_only=False)
        for conversation in conversations.as_py():
            node = nodes[conversation["last_node"]].as_py()
            indices = np.concatenate(
                [
                    np.arange(span["start"], span["end"])
                    for span in (*node["ancestors"], node)
                ]
            )
            tokens = all_tokens[indices]
            texts = (
                codec.decode_turns(tokens),
                codec.formatted(tokens),
                codec.content(tokens[mask[indices]]),
            )
            yield (conversation["conv_id"], *texts, len(tokens)), len(tokens)


def _map_rows(
    df: DataFrame,
    convert: Callable,
    schema: str,
    rank_file: str,
    template: ChatTemplate,
) -> DataFrame:
    """Stream each partition's rows through `convert`, which yields (output row, token count) pairs."""
    ranks = df.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in zip(*batch.columns))
        buffer, buffered_tokens = [], 0
        for row, n_tokens in convert(input_rows, ChatCodec(ranks.value, template)):
            buffer.append(row)
            buffered_tokens += n_tokens
            if buffered_tokens >= _TOKENS_PER_BATCH:
                yield pa.record_batch([*zip(*buffer)], schema=arrow_schema)
                buffer, buffered_tokens = [], 0
        if buffer:
            yield pa.record_batch([*zip(*buffer)], schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)
