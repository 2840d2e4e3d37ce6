"""Represent a batch of texts as one code point array for vectorized word splitting and hashing."""

from __future__ import annotations

import sys

import numpy as np

SPACE, SYMBOL, DIGIT, LOWER, UPPER = range(5)

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def combine_hashes(*parts: np.ndarray | int) -> np.ndarray:
    """Return an element-wise 64-bit hash of `parts`. The first part must be an array."""
    state = np.uint64(_BASE)
    for part in parts:
        state = (state ^ np.asarray(part).astype(np.uint64, copy=False)) * np.uint64(
            _BASE
        )
        state ^= state >> np.uint64(29)
    return state


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


class CharacterTable:
    """Lazily populated lookup table of each code point's character class and lowercase form."""

    _UNSEEN = 255

    def __init__(self):
        self._kinds = np.full(sys.maxunicode + 1, self._UNSEEN, np.uint8)
        self._lower = np.zeros(sys.maxunicode + 1, np.uint32)

    def describe(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for code in np.unique(codes[self._kinds[codes] == self._UNSEEN]).tolist():
            self._kinds[code] = self._kind(chr(code))
            self._lower[code] = ord(chr(code).lower()[0])
        return self._kinds[codes], self._lower[codes]

    @staticmethod
    def _kind(character: str) -> int:
        if character.isalpha():
            return UPPER if character.isupper() else LOWER
        return (
            SPACE if character.isspace() else DIGIT if character.isalnum() else SYMBOL
        )


class CodePoints:
    """Concatenated UTF-8 texts, each followed by a newline. `codes` are lowercased; `kinds` preserve the case."""

    def __init__(self, texts: list[bytes], alphabet: CharacterTable):
        lines = [text.decode(errors="replace") + "\n" for text in texts]
        self.n_texts = len(texts)
        self.text_starts = np.cumsum([0, *map(len, lines)])
        codes = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self.kinds, self.codes = alphabet.describe(codes)
        powers = np.cumprod(np.full(len(codes), _BASE, np.uint64))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(powers * self.codes)]
        )
        self._inverse_powers = np.cumprod(np.full(len(codes), _INVERSE_BASE, np.uint64))

    def text_at(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each offset. `offsets` must be in ascending order."""
        return np.repeat(
            np.arange(self.n_texts), np.diff(np.searchsorted(offsets, self.text_starts))
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a case-insensitive, position-independent polynomial hash of each span."""
        return combine_hashes(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )
