"""Chat template formatting, tokenization and decoding."""

from __future__ import annotations

import base64
import re
from dataclasses import dataclass

import numpy as np
import tiktoken

# Pre-tokenization regex used with the public byte-level BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizer can't handle very long words or whitespace runs, so they are split losslessly before encoding.
_LONG_RUN = re.compile(r"\S{500}|\s{500}")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as `turn_start`, role, `text_start`, text, `turn_end`.

    The markers and the `reserved` strings are control strings. Within a role or text, they are escaped by inserting a
    backslash after the first character, and existing backslashes are doubled. This prevents marker injection and is
    fully reversible.
    """

    turn_start: str = "<s>"
    text_start: str = "<sep>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if len(set(self.markers)) < 3 or any(
            len(text) < 2 or "\\" in text for text in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "markers must differ, and control strings need two characters and no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for control in (*self.markers, *self.reserved):
            while control in text:
                text = text.replace(control, f"{control[0]}\\{control[1:]}")
        return text

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)


class ChatCodec:
    """Byte-level BPE codec for chat turns. The three markers are special tokens appended to the vocabulary."""

    def __init__(self, rank_file: bytes, template: ChatTemplate):
        fields = rank_file.split()
        ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        self._marker_ids = range(max(ranks.values()) + 1, max(ranks.values()) + 4)
        self._template = template
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=dict(zip(template.markers, self._marker_ids)),
        )

    def encode_turn(self, role: str, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a turn's token ids and loss mask. The mask is true only for the text of a trained role."""
        turn_start, text_start, turn_end = self._marker_ids
        header = [turn_start, *self._encode(role), text_start]
        tokens = np.array([*header, *self._encode(text), turn_end], np.int32)
        mask = np.zeros(len(tokens), bool)
        mask[len(header) : -1] = role in self._template.trained_roles
        return tokens, mask

    def formatted(self, tokens: np.ndarray) -> str:
        """Decode tokens to the model's input text, including markers and escapes."""
        return self._encoding.decode(tokens.tolist())

    def content(self, tokens: np.ndarray) -> str:
        return self._template.unescape(self.formatted(tokens))

    def decode_turns(self, tokens: np.ndarray) -> list[tuple[str, str]]:
        marker_positions = (
            np.flatnonzero(tokens >= self._marker_ids[0]).reshape(-1, 3).tolist()
        )
        return [
            (self.content(tokens[a + 1 : b]), self.content(tokens[b + 1 : c]))
            for a, b, c in marker_positions
        ]

    def _encode(self, content: str) -> list[int]:
        text, tokens = self._template.escape(content), []
        boundaries = [0, *(run.end() for run in _LONG_RUN.finditer(text)), len(text)]
        for start, stop in zip(boundaries, boundaries[1:]):
            tokens += self._encoding.encode_ordinary(text[start:stop])
        return tokens
