"""Tests for invertible paragraph sketches, checked against exact set differences."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from cupel.llm import paragraph_sketch
from cupel.llm.paragraph_sketch import FINGERPRINT_WIDTH, compare_versions
from tests.helpers import get_final_plan, collect_rows, collect_sorted_values
from tests.llm.corpus import LONG_TEXT

VERSIONS_SCHEMA = "old string, new string"


def digests(text):
    lines = {line.strip(" \t\x0b\x0c") for line in re.split("[\r\n]", text or "")} - {
        ""
    }
    return {
        int.from_bytes(xxhash.xxh64(line.encode(), seed=42).digest(), signed=True)
        for line in lines
    }


def make_numbered_paragraphs(start, stop):
    return "".join(f"Paragraph {number}.\n" for number in range(start, stop))


def test_peeling_recovers_exact_paragraph_diff(frame):
    randrange = random.Random(0).randrange
    pairs = [
        (
            make_numbered_paragraphs(0, randrange(60)),
            make_numbered_paragraphs(randrange(30), randrange(90)),
        )
        for _ in range(150)
    ]
    pairs += [
        (None, ""),
        (" \n\r\n", "a"),
        ("a\nb\na", " b \r\na"),
        ("a\nb\na", " b \r\na"),
        (LONG_TEXT, "other"),
    ]
    result_df = compare_versions(
        frame(VERSIONS_SCHEMA, pairs).withColumn("Likeness", F.lit("old")), "old", "new"
    )
    rows = collect_rows(result_df)
    assert len(rows) == len(pairs)
    for row in rows:
        old = digests(row["old"])
        new = digests(row["new"])
        assert (row["removed"], row["added"], row["complete"]) == (
            sorted(old - new),
            sorted(new - old),
            True,
        )
        assert row["likeness"] == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row["old_fingerprint"] == row["new_fingerprint"]) == (old == new)
        assert len(row["old_fingerprint"]) < 1600
    assert not any(
        node in get_final_plan(result_df)
        for node in ("Python", "Arrow", "Pandas", "Exchange")
    )


def test_sketch_width_scales_with_diff_size_not_text_size(frame):
    pairs = [
        (make_numbered_paragraphs(0, 3000), make_numbered_paragraphs(shift, 3000))
        for shift in (3, 100, 1000)
    ]
    widths = collect_sorted_values(
        compare_versions(frame(VERSIONS_SCHEMA, pairs), "old", "new"), "width"
    )
    assert widths == [FINGERPRINT_WIDTH, 8 * FINGERPRINT_WIDTH, 64 * FINGERPRINT_WIDTH]


def test_stored_fingerprints_recover_small_diff_and_flag_large_diff_as_incomplete(
    frame,
):
    pairs = [
        (make_numbered_paragraphs(0, 500), make_numbered_paragraphs(2, 501)),
        (make_numbered_paragraphs(0, 500), None),
        (None, None),
    ]
    stored_df = compare_versions(frame(VERSIONS_SCHEMA, pairs), "old", "new").select(
        "old_fingerprint", "new_fingerprint"
    )
    diff_col = paragraph_sketch.diff_sketches(
        *[
            paragraph_sketch.deserialize_sketch(stored_df[name])
            for name in stored_df.columns
        ]
    )
    small, large, empty = collect_rows(
        stored_df.select(diff_col.alias("found")).select("found.*")
    )
    assert (set(small["removed"]), set(small["added"])) == (
        digests(make_numbered_paragraphs(0, 2)),
        digests(make_numbered_paragraphs(500, 501)),
    )
    assert (small["complete"], large["complete"], empty["complete"]) == (
        True,
        False,
        True,
    )


def test_empty_input(frame):
    assert compare_versions(frame(VERSIONS_SCHEMA), "old", "new").isEmpty()
