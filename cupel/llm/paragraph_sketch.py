"""Fingerprint documents with invertible Bloom lookup table (IBLT) paragraph sketches, using only DataFrame functions.

Each paragraph digest is inserted into three cells, each storing a count, the XOR of its digests and the XOR of their
checksums. Subtracting two sketches cancels out all shared paragraphs. A pure cell, which holds exactly one digest, can
be decoded; removing that digest from its other cells can make them pure too (peeling). If any cells remain, the
sketches were too small for the difference and the comparison is retried with larger ones.

Sketches are sparse, sorted arrays of non-empty cells. Aggregation is sort-based, so n paragraphs take O(n log n) time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.llm.dataflow import let, text_or_empty, with_struct_fields

N_TABLES = 3

# Cells per table in a fingerprint, enough to decode about 30 differing paragraphs.
FINGERPRINT_WIDTH = 16
RETRY_WIDTHS = [FINGERPRINT_WIDTH * 8**step for step in range(1, 10)]

_MAX_PEELING_PASSES = 24
_CELL_TYPE = "struct<cell:long,count:int,digests:long,checks:int>"


def split_paragraphs(text: Column) -> Column:
    """Split a text into trimmed, non-blank lines. Null yields an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(r"\S(?:[^\r\n]*\S)?"), 0
    )


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs."""
    return F.array_distinct(
        F.transform(split_paragraphs(text), lambda paragraph: F.xxhash64(paragraph))
    )


def sketch(digests: Column, width: Column | int = FINGERPRINT_WIDTH) -> Column:
    """Build a sketch from distinct digests, with `width` cells per table."""
    return _sum_cell_entries(_build_cell_entries(digests, 1, F.lit(width)))


def serialize_sketch(cells: Column) -> Column:
    """Serialize a sketch to a bounded-length string: "iblt", then hex " cell:count:digests:checks" per non-empty cell."""
    fields = ("cell", "count", "digests", "checks")
    encoded_cells = F.transform(
        cells, lambda cell: F.concat_ws(":", *[F.hex(cell[name]) for name in fields])
    )
    return F.lower(F.concat_ws(" ", F.lit("iblt"), encoded_cells))


def deserialize_sketch(fingerprint: Column) -> Column:
    """Parse the output of `serialize_sketch`, so that stored versions can be compared without their texts."""

    def parse_cell(fields: Column) -> Column:
        return F.struct(*[F.conv(fields[i], 16, -10) for i in range(4)]).cast(
            _CELL_TYPE
        )

    encoded_cells = F.regexp_extract_all(fingerprint, F.lit(r" (\S+)"))
    return F.transform(encoded_cells, lambda cell: let(F.split(cell, ":"), parse_cell))


def diff_sketches(
    old: Column, new: Column, width: Column | int = FINGERPRINT_WIDTH
) -> Column:
    """Decode the difference between two sketches of the same `width` as (removed, added, complete, width).

    `removed` and `added` hold digests unique to the old and new version respectively, and are exhaustive if `complete`.
    """
    width = F.lit(width).cast("long")
    negated = F.transform(
        new,
        lambda cell: _cell(
            cell["cell"], -cell["count"], cell["digests"], cell["checks"]
        ),
    )
    empty_digests = F.array().cast("array<long>")

    def build_state(
        cells: Column, removed: Column, added: Column, stalled: Column
    ) -> Column:
        return F.struct(
            cells.alias("cells"),
            removed.alias("removed"),
            added.alias("added"),
            stalled.alias("stuck"),
        )

    def peel(state: Column, _: Column) -> Column:
        def remove_digests(pure_digests: Column) -> Column:
            removed, added = pure_digests[0], pure_digests[1]
            cells = _sum_cell_entries(
                F.concat(
                    state["cells"],
                    _build_cell_entries(removed, -1, width),
                    _build_cell_entries(added, 1, width),
                )
            )
            stalled = F.size(removed) + F.size(added) == 0
            return build_state(
                cells,
                F.concat(state["removed"], removed),
                F.concat(state["added"], added),
                stalled,
            )

        pure_digests = F.array(
            _pure_cell_digests(state["cells"], 1),
            _pure_cell_digests(state["cells"], -1),
        )
        return F.when(state["stuck"] | (F.size(state["cells"]) == 0), state).otherwise(
            let(pure_digests, remove_digests)
        )

    def build_result(final_state: Column) -> Column:
        diff_cols = [
            F.sort_array(final_state[name]).alias(name) for name in ("removed", "added")
        ]
        return F.struct(
            *diff_cols,
            (F.size(final_state["cells"]) == 0).alias("complete"),
            width.alias("width"),
        )

    initial_state = build_state(
        _sum_cell_entries(F.concat(old, negated)),
        empty_digests,
        empty_digests,
        F.lit(False),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_PEELING_PASSES)),
        initial_state,
        peel,
        build_result,
    )


def version(text: Column) -> Column:
    """Build a text's input to `reconcile_versions`: its fingerprint `cells`, and its `digests` for larger sketches."""
    return let(
        paragraph_digests(text),
        lambda digests: F.struct(
            sketch(digests).alias("cells"), digests.alias("digests")
        ),
    )


def reconcile_versions(old: Column, new: Column) -> Column:
    """Run `diff_sketches` on two `version` structs, retrying at eight times the width until decoding is complete.

    Also adds `likeness`, the Jaccard similarity of the two paragraph sets (1 if both are empty).
    """

    def retry(previous_diff: Column, width: Column) -> Column:
        retried_diff = diff_sketches(
            sketch(old["digests"], width), sketch(new["digests"], width), width
        )
        return F.when(previous_diff["complete"], previous_diff).otherwise(retried_diff)

    def with_similarity(diff: Column) -> Column:
        n_old = F.size(old["digests"])
        similarity = F.try_divide(
            n_old - F.size(diff["removed"]), n_old + F.size(diff["added"])
        )
        return diff.withField("likeness", F.coalesce(similarity, F.lit(1.0)))

    return F.aggregate(
        F.lit(RETRY_WIDTHS),
        diff_sketches(old["cells"], new["cells"]),
        retry,
        with_similarity,
    )


def compare_versions(df: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Compare two full-text columns, adding old_fingerprint, new_fingerprint and the `reconcile_versions` fields.

    Null, empty and blank texts produce an empty sketch. Paragraph order and duplicate paragraphs are ignored. Every row
    gets a result, including duplicate rows, and the new columns replace any of the same name. Requires no shuffle.
    """

    def compare(versions: Column) -> Column:
        diff = reconcile_versions(versions[0], versions[1])
        diff = diff.withField("old_fingerprint", serialize_sketch(versions[0]["cells"]))
        return diff.withField("new_fingerprint", serialize_sketch(versions[1]["cells"]))

    return with_struct_fields(
        df,
        let(
            F.transform(
                F.array(text_or_empty(old_col), text_or_empty(new_col)), version
            ),
            compare,
        ),
    )


def _cell(index: Column, count: Column, digests: Column, checksums: Column) -> Column:
    return F.struct(
        index.alias("cell"),
        count.alias("count"),
        digests.alias("digests"),
        checksums.alias("checks"),
    )


def _checksum(digest: Column) -> Column:
    return F.shiftrightunsigned(F.hash(digest), 1)


def _build_cell_entries(digests: Column, count: int, width: Column) -> Column:
    """Build one cell entry per table for each digest."""

    def hash_to_cells(digest: Column) -> Column:
        indices = [
            width * table + F.pmod(F.xxhash64(F.lit(table), digest), width)
            for table in range(N_TABLES)
        ]
        return F.array(
            *[
                _cell(index, F.lit(count), digest, _checksum(digest))
                for index in indices
            ]
        )

    return F.flatten(F.transform(digests, hash_to_cells))


def _sum_cell_entries(entries: Column) -> Column:
    """Aggregate entries by cell index, dropping cells that cancel out."""

    def aggregate_sorted(sorted_entries: Column) -> Column:
        def merge_entry(acc: Column, index: Column) -> Column:
            entry = sorted_entries[index]
            xor_sums = [
                acc[name].bitwiseXOR(entry[name]) for name in ("digests", "checks")
            ]
            return _cell(entry["cell"], acc["count"] + entry["count"], *xor_sums)

        def sum_run(start: Column, end: Column) -> Column:
            first = sorted_entries[start]
            return F.when(start == end, first).otherwise(
                F.aggregate(F.sequence(start + 1, end), first, merge_entry)
            )

        def mark_run_end(entry: Column, index: Column) -> Column:
            return F.when(
                ~entry["cell"].eqNullSafe(F.get(sorted_entries, index + 1)["cell"]),
                index,
            )

        def sum_runs(run_ends: Column) -> Column:
            return F.transform(
                run_ends,
                lambda end, i: sum_run(
                    F.coalesce(F.get(run_ends, i - 1) + 1, F.lit(0)), end
                ),
            )

        return let(F.array_compact(F.transform(sorted_entries, mark_run_end)), sum_runs)

    cells = let(F.sort_array(entries), aggregate_sorted)
    return F.filter(
        cells,
        lambda cell: (cell["count"] != 0)
        | (cell["digests"] != 0)
        | (cell["checks"] != 0),
    )


def _pure_cell_digests(cells: Column, count: int) -> Column:
    """Return the digests of pure cells with `count`, verifying checksums since several digests can net to 1 or -1."""
    pure_cells = F.filter(
        cells,
        lambda cell: (cell["count"] == count)
        & (cell["checks"] == _checksum(cell["digests"])),
    )
    return F.array_distinct(pure_cells["digests"])
