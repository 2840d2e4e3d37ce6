"""Load BPE tokenizer files in the `tokenizers` JSON format and identify their word-boundary rules."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Pre-tokenizer regex for tokenizers that drop whitespace and use an end-of-word suffix.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Byte-level tokenizers attach whitespace to the following word, so no token spans these split points.
BYTE_LEVEL_SPLIT_PATTERN = r"(?<=[!-~])(?=[ \n])"

_WORD_END_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, broadcast to the executors so that only the driver needs the file.

    Text can only be split safely at guaranteed token boundaries, so just two types are supported: end-of-word
    tokenizers, which lowercase text and drop whitespace (`drops_space`), and plain byte-level tokenizers.
    """

    definition: Broadcast[str]
    drops_space: bool
    special_tokens: tuple[str, ...]

    @staticmethod
    def load(spark: SparkSession, path: str) -> Vocabulary:
        text = Path(path).read_text(encoding="utf-8")
        config = json.loads(text)
        if not (
            _is_plain_bpe(config)
            and (_uses_end_of_word_suffix(config) or _is_byte_level(config))
        ):
            raise ValueError(
                f"{path} is neither a word-end nor a byte-level BPE tokenizer"
            )
        special_tokens = tuple(token["content"] for token in config["added_tokens"])
        return Vocabulary(
            spark.sparkContext.broadcast(text),
            _uses_end_of_word_suffix(config),
            special_tokens,
        )

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_plain_bpe(config: dict) -> bool:
    model = config["model"]
    return (
        model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and all(map(_is_plain_special_token, config["added_tokens"]))
    )


def _is_plain_special_token(token: dict) -> bool:
    """Return whether a token matches literally at any position and is not an ordinary word, e.g. <|endoftext|>."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return not any(token[option] for option in options) and bool(
        re.fullmatch(r"[<\[]\S*[a-zA-Z]\S*", token["content"])
    )


def _uses_end_of_word_suffix(config: dict) -> bool:
    match config["normalizer"], config["pre_tokenizer"]:
        case {"normalizers": normalizers}, {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            return normalizers == _WORD_END_NORMALIZERS and pattern == _WORD_END_PATTERN
    return False


def _is_byte_level(config: dict) -> bool:
    match config["normalizer"], config["pre_tokenizer"]:
        case None, {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}:
            return True
    return False
