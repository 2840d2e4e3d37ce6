"""Record boundary detection for CSV files that are too large for one task.

A task that starts mid-file does not know whether it starts inside a quoted cell. There are only two possible states,
so it speculatively parses each segment of consecutive lines (`_stretch`) under both. Chaining the segments' end states
then determines the actual start state of each. Only the lines of multiline records are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.functions.columns import quoted, exclude_names
from cupel.sources import csv_text
from cupel.storage.scratch import Scratch

# Files up to this size are read whole by a single task. The threshold does not affect the parsed records.
LARGE_FILE_BYTES = 2**24

# Files with these suffixes are assumed to expand by this ratio when decompressed.
_COMPRESSED_SUFFIXES = (
    ".gz",
    ".gzip",
    ".bz2",
    ".zst",
    ".zstd",
    ".snappy",
    ".lz4",
    ".deflate",
)
_COMPRESSION_RATIO = 8

# For each segment start state (outside or inside quotes): the first line of the current record, if it is within the
# segment, and whether the current line ends inside a quoted cell.
_PARSE_STATE_SCHEMA = (
    "_first_if_out long, _open_if_out boolean, _first_if_in long, _open_if_in boolean"
)


def is_large_file() -> Column:
    """Return a large-file predicate for any file scan. Spark applies it during file listing."""
    is_compressed = " OR ".join(
        f"endswith(_metadata.file_name, '{suffix}')" for suffix in _COMPRESSED_SUFFIXES
    )
    return F.expr(
        f"_metadata.file_size * IF({is_compressed}, {_COMPRESSION_RATIO}, 1) > {LARGE_FILE_BYTES}"
    )


def split_pieces_into_lines(chunks: DataFrame, scratch: Scratch) -> DataFrame:
    """Split a text stored as `piece_text` chunks, ordered by `piece_no`, into lines (`_split`, `_line_no`, `value`).

    Chunks may end mid-line. Each task processes a range of chunks; lines that span partitions are merged afterwards.
    """

    def split_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_batch(texts: list[str], role: str) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "value": pa.array(texts, pa.string()),
                    "role": pa.repeat(role, len(texts)),
                }
            )

        remainder, role = "", "head"
        for batch in batches:
            *terminated_lines, remainder = "".join(
                [remainder, *batch["piece_text"].to_pylist()]
            ).split("\n")
            if terminated_lines:
                yield pa.concat_batches(
                    [
                        build_batch(terminated_lines[:1], role),
                        build_batch(terminated_lines[1:], "line"),
                    ]
                )
                role = "line"
        yield build_batch([remainder], "tail")

    n_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        chunks.repartitionByRange(n_partitions, "piece_no")
        .sortWithinPartitions("piece_no")
        .select("piece_text")
    )
    raw_lines = ordered.mapInArrow(split_lines, "value string, role string")
    raw_lines = raw_lines.selectExpr(
        "*",
        "2L * spark_partition_id() AS _split",
        "monotonically_increasing_id() AS _line_no",
    )
    raw_lines = scratch.materialize(raw_lines)

    # Each task produces at most two fragments, so the unpartitioned window stays small.
    heads_after = F.count_if(F.col("role") == "head").over(
        Window.orderBy(F.desc("_line_no"))
    )
    fragments = raw_lines.filter("role <> 'line'").withColumn(
        "_heads_after", heads_after
    )
    merged_lines = fragments.groupBy("_heads_after").agg(
        F.expr("min(_split + IF(role = 'head', -1, 1)) AS _split"),
        F.expr("min(_line_no) AS _line_no"),
        F.expr(
            "array_join(sort_array(collect_list(struct(_line_no, value))).value, '') AS value"
        ),
    )
    merged_lines = merged_lines.withColumn(
        "value",
        F.expr(r"IF(_line_no = 0, regexp_replace(value, r'\A\x{FEFF}', ''), value)"),
    )
    return (
        raw_lines.filter("role = 'line'")
        .drop("role")
        .unionByName(merged_lines.drop("_heads_after"))
    )


def assemble_records(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Assemble the lines (`_file`, `_split`, `_line_no`, `value`) of large files into `csv_text.split_records` output.

    Line numbers must be unique, and consecutive within a split. Any other columns must be constant within a file.
    """
    lineage_columns = quoted(
        exclude_names(lines.columns, ["_split", "_line_no", "value"])
    )
    lines = scratch.materialize(_add_parse_states(lines))
    resolved = lines.join(
        scratch.materialize(_resolve_segment_states(lines)), "_stretch"
    ).selectExpr(
        *lineage_columns,
        "_split",
        "_line_no",
        "value",
        "_header_id",
        "IF(_starts_in, coalesce(_first_if_in, _carried), _first_if_out) AS _first",
        "IF(_starts_in, _open_if_in, _open_if_out) AS _open",
        "_first <=> _header_no AS _is_header",
        "_first <=> _unclosed_no AS _is_unclosed",
    )
    metadata_columns = [*lineage_columns, "_header_id", "_is_header", "_is_unclosed"]
    is_single_line = F.expr("_first = _line_no AND (_is_unclosed OR NOT _open)")
    single_line = resolved.filter(
        is_single_line & F.expr(csv_text.HAS_TEXT)
    ).selectExpr(*metadata_columns, "value AS _record")
    concat_sql = r"array_join(sort_array(collect_list(struct(_split, _line_no, value))).value, '\n') AS _record"
    multiline = (
        resolved.filter(~is_single_line & ~F.col("_is_unclosed"))
        .groupBy(*metadata_columns, "_first")
        .agg(F.expr(concat_sql))
    )
    return single_line.unionByName(multiline.drop("_first"))


def _add_parse_states(lines: DataFrame) -> DataFrame:
    """Add the segment ID (`_stretch`) and the `_PARSE_STATE_SCHEMA` columns to each line.

    Uses `mapInArrow` because tasks already see their lines in order, whereas a window would shuffle them.
    """
    input_columns = lines.columns
    state_schema = StructType.fromDDL(
        f"_stretch long, _leads boolean, {_PARSE_STATE_SCHEMA}"
    )

    def compute_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [batch["_line_no"], *batch.columns[len(input_columns) :]]
            line_no, split_id, has_text, opens, stays_open = (
                values.to_numpy(zero_copy_only=False) for values in arrays
            )

            def find_last_true_indices(flags: np.ndarray) -> np.ndarray:
                return np.maximum.accumulate(np.where(flags, np.arange(len(flags)), 0))

            is_segment_start = np.r_[
                True, (np.diff(line_no) != 1) | (np.diff(split_id) != 0)
            ]
            segment_start = find_last_true_indices(is_segment_start)
            n_text_lines = np.cumsum(has_text) - has_text
            n_flips = np.cumsum(opens & ~stays_open)
            state_arrays = [
                line_no[segment_start],
                has_text & (n_text_lines == n_text_lines[segment_start]),
            ]
            for starts_in_quotes, end_state in ((False, opens), (True, stays_open)):
                # A line that ends in the same state in both cases resets the state. Other lines keep or flip it.
                last_reset = find_last_true_indices(
                    is_segment_start | (opens == stays_open)
                )
                is_open = end_state[last_reset] ^ (
                    (n_flips - n_flips[last_reset]) % 2 == 1
                )
                is_continuation = np.where(
                    is_segment_start, starts_in_quotes, np.roll(is_open, 1)
                )
                record_start = find_last_true_indices(
                    is_segment_start | ~is_continuation
                )
                state_arrays += [
                    pa.array(line_no[record_start], mask=is_continuation[record_start]),
                    is_open,
                ]
            yield pa.record_batch(
                [*batch.columns[: len(input_columns)], *state_arrays],
                [*input_columns, *state_schema.names],
            )

    annotated = lines.select(
        "*",
        F.xxhash64("_file", "_split").alias("_place"),
        F.expr(f"{csv_text.HAS_TEXT} AS _has_text"),
        csv_text.leaves_cell_open("value").alias("_opens"),
        (
            ~F.col("value").contains('"')
            | csv_text.leaves_cell_open("""('"' || value)""")
        ).alias("_stays_open"),
    )
    return annotated.mapInArrow(
        compute_states, StructType([*lines.schema, *state_schema])
    )


def _resolve_segment_states(lines: DataFrame) -> DataFrame:
    """Resolve the actual parse state of each segment (`_stretch`).

    Returns whether it starts inside a quoted cell (`_starts_in`), the first line of the record that continues into it
    (`_carried`), its file's `_header_id`, and the first lines of the file's header and of any unclosed record.
    """
    # Only a segment's first non-blank line can be the file's first non-blank line.
    first_line = F.expr("min(struct(_split, _line_no, value)) AS line")
    header_lines = lines.filter("_leads").groupBy("_file").agg(first_line)
    # A multiline header has not been assembled yet, so give it a file-specific ID.
    header_id = F.when(csv_text.leaves_cell_open("line.value"), F.xxhash64("_file"))
    header_id = header_id.otherwise(csv_text.header_id("line.value"))
    headers = header_lines.select(
        "_file",
        F.col("line._line_no").alias("_header_no"),
        header_id.alias("_header_id"),
    )

    state_columns = StructType.fromDDL(_PARSE_STATE_SCHEMA).names
    segments = lines.groupBy("_file", "_split", "_stretch").agg(
        *[F.max_by(c, "_line_no").alias(c) for c in state_columns]
    )
    running_window = Window.partitionBy("_file").orderBy("_split", "_stretch")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reset_offset = F.expr(
        "IF(_open_if_out = _open_if_in, int(_open_if_out) + _n_flips, NULL)"
    )
    state_exprs = {
        "_n_flips": F.count_if(F.expr("_open_if_out AND NOT _open_if_in")).over(
            running_window
        ),
        "_ends_in": (
            F.coalesce(F.last(reset_offset, True).over(running_window), F.lit(0))
            + F.col("_n_flips")
        )
        % 2
        == 1,
        "_starts_in": F.lag("_ends_in", 1, False).over(running_window),
        "_last_record": F.last(
            F.expr("IF(_starts_in, _first_if_in, _first_if_out)"), True
        ).over(running_window),
        "_carried": F.lag("_last_record").over(running_window),
        "_unclosed_no": F.last(F.expr("IF(_ends_in, _last_record, NULL)")).over(
            file_window
        ),
    }
    for name, expr in state_exprs.items():
        segments = segments.withColumn(name, expr)
    resolved = segments.select(
        "_file", "_stretch", "_starts_in", "_carried", "_unclosed_no"
    )
    return resolved.join(headers, "_file").drop("_file")
