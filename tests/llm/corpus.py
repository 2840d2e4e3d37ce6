"""Small test corpora. All text, including the insults and junk content, is synthetic."""

import random

SYLLABLES = "ka lo mi ren tu sha vo né ül an or is".split()
INSULTS = ["dolt", "numbskull", "nincompoop"]


def word(rng):
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))


def sentence(rng, *extra_words):
    words = [word(rng) for _ in range(rng.randint(4, 12))]
    words[2:2] = extra_words
    return " ".join(words).capitalize() + "."


def generate_prose(rng, n_sentences):
    return "".join(
        sentence(rng) + rng.choice("  \n") for _ in range(n_sentences)
    ).strip()


LONG_TEXT = generate_prose(random.Random(0), 20_000)

# Covers nulls in every column; empty, blank and very long texts; a duplicate row; and a duplicate ID.
EDGE_CASE_SCHEMA = "doc_id long, text string, source string"
EDGE_CASE_DOCS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n", "a"),
    (4, "one", "b"),
    (5, LONG_TEXT, "b"),
    (6, "Twice the very same row.", "a"),
    (6, "Twice the very same row.", "a"),
    (7, "One id, first text of two", "b"),
    (7, "\x00 \N{MUSICAL SYMBOL G CLEF} İß…。中文", "b"),
    (None, "A text without an id", None),
    (-(2**63), "x" * 30_000, "a"),
]
