"""Interleave sources at target weights with proportionate-fair (Pfair) scheduling, using only DataFrame functions.

For a source of weight w, block j (zero-based) must be scheduled no earlier than slot floor(j / w) and before slot
ceil((j + 1) / w). Each slot is assigned to the released block with the earliest deadline. After any number of slots,
every source is less than one block from its target share, so a training run can stop at any point.

Weights are exact and stay in a DataFrame regardless of the number of sources. Slot ranges are scheduled in parallel;
only blocks that can be deferred past the end of their range are carried over to the next one.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.functions.columns import column, exclude_names
from cupel.functions.frames import create_dataframe, union_all
from cupel.llm.dataflow import let, get_shuffle_partitions
from cupel.storage.scratch import Scratch, materialize, scratch_space

# Catch-all weight key for unlisted sources, including the null source. They are mixed as a single stream.
OTHERS = None

# Blocks released per slot range, and ranges processed per carry-over step. Neither affects slot assignment.
RANGE_BLOCKS = 256
RANGES_AT_ONCE = 2_048

# The field order makes blocks sort by scheduling priority.
_BLOCK_FIELDS = ("deadline", "stream", "block", "release")
_BLOCK_TYPE = "struct<deadline:long,stream:long,block:long,release:long>"

# Sentinel that sorts after every other stream id and slot.
_OTHERS_STREAM = _NEVER = 2**63 - 1

# Products of weights and counts can overflow a long.
_WIDE_DECIMAL_TYPE = "decimal(38,0)"

Weights = Mapping[str | None, int] | DataFrame


def compute_capped_weights(
    docs: DataFrame, *, cap: float = 1.0, source_col: str = "source"
) -> DataFrame:
    """Return (source, weight), where weight is the source's row count capped at `cap` times the average count.

    If that limit is fractional, all weights are multiplied by its denominator to avoid rounding.
    """
    if cap <= 0:
        raise ValueError("cap must be positive")
    sizes = materialize(
        docs.groupBy(column(source_col).cast("string").alias("source")).count(),
        "source-sizes",
    )
    n_rows, n_sources = sizes.agg(F.sum("count"), F.count("*")).first()
    limit = (
        min(Fraction(str(cap)) / n_sources, 1) * n_rows if n_sources else Fraction(0)
    )
    scaled = F.col("count") * _decimal_literal(limit.denominator)
    return sizes.select(
        "source", F.least(scaled, _decimal_literal(limit.numerator)).alias("weight")
    )


def build_schedule(
    docs: DataFrame,
    weights: Weights,
    *,
    block_rows: int = 4,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Annotate every row of `docs` with its mix position. `weights` are integers: {"web": 6, "books": 3, OTHERS: 1}.

    `weights` can also be a DataFrame with one (source, weight) row per source, where a null source means OTHERS.

    Each source's rows are shuffled by `seed` and id, then split into blocks of `block_rows`; the last may be shorter.
    These columns are added, replacing any of the same name:
    - `target_share`, `block`, `release`, `deadline` and `slot`, with release <= slot < deadline;
    - `position`, the row's position in read order;
    - `in_mix`, which is true up to the first slot whose source is exhausted. Later slots have gaps.

    Rows of a source with no weight get null scheduling columns and are excluded from the mix. Weights of sources with
    no rows are ignored. Deadline ties are broken by source name, with OTHERS last. Rows with duplicate or null ids are
    ranked consecutively.
    """
    scheduled_df, _ = _assign_positions(
        docs, weights, block_rows, seed, id_col, source_col
    )
    new_cols = [
        "target_share",
        "block",
        "release",
        "deadline",
        "slot",
        "position",
        "in_mix",
    ]
    return scheduled_df.select(
        *[
            F.col("row")[name].alias(name)
            for name in exclude_names(docs.columns, new_cols)
        ],
        *new_cols,
    )


def interleave_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    block_rows: int = 4,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    full_shares: bool = False,
) -> DataFrame:
    """Return the rows that `build_schedule` includes in the mix, unchanged and in read order. No row is repeated.

    The mix may end before a source's last block is due, which can exclude a single-block source entirely. With
    `full_shares`, rows are appended until each source is in proportion to the one with the lowest size-to-weight
    ratio. With weights from `compute_capped_weights`, every uncapped source is then included in full.
    """
    df = docs.select(
        column(id_col).alias("doc_id"),
        column(source_col).alias("source"),
        F.struct("*").alias("doc"),
    )
    scheduled_df, streams = _assign_positions(
        df, weights, block_rows, seed, "doc_id", "source"
    )
    is_selected = F.col("in_mix")
    if full_shares and (
        bottleneck := streams.orderBy(
            F.col("size") / F.col("weight").cast("double"), "stream"
        ).first()
    ):
        is_selected |= (
            F.col("rank") * _decimal_literal(bottleneck["weight"])
            < F.col("weight") * bottleneck["size"]
        )
    return scheduled_df.filter(is_selected).orderBy("position").select("row.doc.*")


def _decimal_literal(number: int) -> Column:
    return F.lit(str(number)).cast(_WIDE_DECIMAL_TYPE)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _assign_positions(
    docs: DataFrame,
    weights: Weights,
    block_rows: int,
    seed: int,
    id_col: str,
    source_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Return (row, rank, weight) plus the `build_schedule` columns, and (stream, size, weight) per mixed stream."""
    stream_weights = _assign_stream_ids(docs.sparkSession, weights)
    ranked_df, sizes = _rank_within_streams(
        docs, stream_weights, seed, id_col, source_col
    )
    streams = materialize(
        sizes.join(stream_weights.filter("weight > 0").drop("source"), "stream"),
        "streams",
    )
    total_weight = _decimal_literal(streams.agg(F.sum("weight")).first()[0] or 0)

    # Each stream ends with an empty sentinel block, whose slot marks where the stream is exhausted.
    n_blocks = _integer_divide(F.col("size") + block_rows - 1, F.lit(block_rows))
    weight = F.col("weight")
    first_block = F.col("first")
    block = F.col("block")
    chunk_starts = streams.withColumn(
        "first", F.explode(F.sequence(F.lit(0), n_blocks, F.lit(RANGE_BLOCKS)))
    )
    blocks = (
        chunk_starts.repartition(docs.sparkSession.sparkContext.defaultParallelism)
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    first_block, F.least(first_block + RANGE_BLOCKS - 1, n_blocks)
                )
            ),
        )
        .withColumn("release", _integer_divide(block * total_weight, weight))
        .withColumn(
            "deadline", _integer_divide((block + 1) * total_weight + weight - 1, weight)
        )
    )
    with scratch_space(docs.sparkSession, "slot-ranges") as scratch:
        slots = materialize(
            _assign_slots(blocks.select(*_BLOCK_FIELDS), scratch).join(
                streams, "stream"
            ),
            "slots",
        )
    end_slot = slots.filter(block == n_blocks).agg(F.min("slot")).first()[0]

    with_block_df = ranked_df.withColumn(
        "block", _integer_divide(F.col("rank"), F.lit(block_rows))
    )
    scheduled_df = with_block_df.join(slots, ["stream", "block"], "left")
    new_cols = {
        "target_share": F.try_divide(
            weight.cast("double"), total_weight.cast("double")
        ),
        "block": F.when(weight.isNotNull(), block),
        "position": F.col("slot") * block_rows + F.col("rank") % block_rows,
        "in_mix": F.coalesce(F.col("slot") < F.lit(end_slot), F.lit(False)),
    }
    return scheduled_df.withColumns(new_cols), streams


def _assign_stream_ids(spark: SparkSession, weights: Weights) -> DataFrame:
    """Validate the weights and return (source, weight, stream). Stream ids follow source name order, OTHERS last."""
    if isinstance(weights, Mapping):
        if any(weight != int(weight) for weight in weights.values()):
            raise ValueError("weights must be whole numbers")
        pairs = [(source, int(weight)) for source, weight in weights.items()]
        weights = create_dataframe(spark, pairs, "source string, weight long")
    source = F.col("source").cast("string")
    weight = F.col("weight")
    valid_weight = F.when(
        (weight >= 0) & (weight % 1 == 0), weight.cast(_WIDE_DECIMAL_TYPE)
    )
    sorted_df = weights.select(
        source.alias("source"), valid_weight.alias("weight")
    ).orderBy("source")
    stream = F.when(source.isNull(), _OTHERS_STREAM).otherwise(
        F.monotonically_increasing_id()
    )
    stream_weights = materialize(sorted_df.withColumn("stream", stream), "weights")
    n_rows, n_valid, n_sources = stream_weights.agg(
        F.count("*"), F.count("weight"), F.count_distinct(F.array(source))
    ).first()
    if not n_rows == n_valid == n_sources:
        raise ValueError(
            "weights must be whole numbers, none negative, and one to a source"
        )
    return stream_weights


def _rank_within_streams(
    docs: DataFrame, stream_weights: DataFrame, seed: int, id_col: str, source_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return (row, stream, rank) and (stream, size). Each listed source is a stream; all others share the last one.

    To avoid skew from large sources, rows are ranked within hash-range buckets and offset by the row count of the
    preceding buckets. The ranks don't depend on the number of buckets.
    """
    row_hash = F.xxhash64(F.lit(seed), column(id_col))
    bucket_bits = (4 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    hashed_df = docs.select(
        F.struct("*").alias("row"),
        column(source_col).cast("string").alias("source"),
        F.shiftright(row_hash, 64 - bucket_bits).alias("slice"),
        row_hash.alias("draw"),
    )
    stream = F.coalesce("stream", F.lit(_OTHERS_STREAM))
    df = hashed_df.join(stream_weights.drop("weight"), "source", "left").withColumn(
        "stream", stream
    )
    counts = materialize(df.groupBy("stream", "slice").count(), "slice-sizes")
    offset = F.sum("count").over(Window.partitionBy("stream").orderBy("slice")) - F.col(
        "count"
    )
    local_rank = (
        F.row_number().over(
            Window.partitionBy("stream", "slice").orderBy("draw", F.col("row")[id_col])
        )
        - 1
    )
    joined_df = df.join(
        counts.select("stream", "slice", offset.alias("before")), ["stream", "slice"]
    )
    sizes = counts.groupBy("stream").agg(F.sum("count").alias("size"))
    return (
        joined_df.select("row", "stream", (F.col("before") + local_rank).alias("rank")),
        sizes,
    )


def _assign_slots(blocks: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each block a slot using earliest-deadline-first scheduling.

    Each range is first scheduled with only its own blocks. Blocks left waiting would also wait under more contention,
    and blocks due within the range always stay in it. The rest compete with blocks carried over from earlier ranges.
    Once the carry-over is resolved, each range is rescheduled with its final set of blocks.
    """
    range_id = _integer_divide(F.monotonically_increasing_id(), F.lit(RANGE_BLOCKS))
    sorted_df = scratch.materialize(
        blocks.orderBy("release", "stream").withColumn("range", range_id)
    )
    range_window = Window.orderBy("range")
    bounds = (
        sorted_df.groupBy("range")
        .agg(F.min("release").alias("start"))
        .withColumn("stop", F.lead("start", default=_NEVER).over(range_window))
        .withColumn(
            "step",
            _integer_divide(
                F.row_number().over(range_window) - 1, F.lit(RANGES_AT_ONCE)
            ),
        )
    )
    range_blocks = sorted_df.groupBy("range").agg(
        F.collect_list(F.struct(*_BLOCK_FIELDS)).alias("blocks")
    )
    n_tasks = blocks.sparkSession.sparkContext.defaultParallelism
    local_schedules = (
        range_blocks.join(bounds, "range")
        .repartition(n_tasks)
        .withColumn("alone", _schedule_by_deadline(F.col("blocks")))
    )
    ranges = scratch.materialize(
        local_schedules.select(
            *bounds.columns,
            F.filter(
                "alone.turns.block", lambda block: block["deadline"] <= F.col("stop")
            ).alias("due"),
            F.filter(
                "alone.turns.block", lambda block: block["deadline"] > F.col("stop")
            ).alias("movable"),
            "alone.waiting",
        )
    )
    assignments = _schedule_by_deadline(F.concat("due", "admitted"))["turns"]
    resolved_ranges = ranges.join(_admit_blocks(ranges, scratch), "range").repartition(
        n_tasks
    )
    return resolved_ranges.select(F.inline(assignments)).select("block.*", "slot")


def _admit_blocks(ranges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (range, admitted): the deferrable and carried-over blocks that fill the slots not used by due blocks."""

    def carry_over(state: Column, slot_range: Column) -> Column:
        def admit(candidates: Column) -> Column:
            admitted, deferred = _split(candidates, slot_range["room"])
            done = F.array_append(
                state["done"],
                F.struct(
                    slot_range["range"].alias("range"), admitted.alias("admitted")
                ),
            )
            return F.struct(
                F.concat(deferred, slot_range["waiting"]).alias("waiting"),
                done.alias("done"),
            )

        return let(
            F.sort_array(F.concat(state["waiting"], slot_range["movable"])), admit
        )

    free_slots = F.col("stop") - F.col("start") - F.size("due")
    sorted_ranges = F.sort_array(
        F.collect_list(
            F.struct("range", free_slots.alias("room"), "movable", "waiting")
        )
    )
    empty_results = _no(f"struct<range:long,admitted:array<{_BLOCK_TYPE}>>").alias(
        "done"
    )
    states = [
        ranges.sparkSession.range(0, 1, 1, 1).select(
            _no(_BLOCK_TYPE).alias("waiting"), empty_results
        )
    ]
    for step in range((ranges.agg(F.max("step")).first()[0] or 0) + 1):
        batch = (
            ranges.filter(F.col("step") == step)
            .agg(sorted_ranges.alias("ranges"))
            .crossJoin(states[-1].drop("done"))
        )
        state = F.aggregate("ranges", F.struct("waiting", empty_results), carry_over)
        states.append(scratch.materialize(batch.select(F.inline(F.array(state)))))
    return union_all(state.select(F.inline("done")) for state in states[1:])


def _schedule_by_deadline(blocks: Column) -> Column:
    """Schedule slots [`start`, `stop`) earliest-deadline-first; return `turns` (slot, block) and `waiting` blocks."""

    def advance(state: Column, until: Column, released: Column) -> Column:
        now = F.greatest(state["now"], until)
        scheduled, remaining = _split(state["waiting"], now - state["now"])
        assignments = F.transform(
            scheduled,
            lambda block, i: F.struct(
                (state["now"] + i).alias("slot"), block.alias("block")
            ),
        )
        waiting = F.sort_array(F.concat(remaining, released))
        return F.struct(
            now.alias("now"),
            waiting.alias("waiting"),
            F.concat(state["turns"], assignments).alias("turns"),
        )

    arrivals = F.transform(
        blocks,
        lambda block: F.struct(block["release"].alias("at"), block.alias("block")),
    )
    empty_assignments = _no(f"struct<slot:long,block:{_BLOCK_TYPE}>")
    return F.aggregate(
        F.sort_array(arrivals),
        F.struct(
            F.col("start").alias("now"),
            _no(_BLOCK_TYPE).alias("waiting"),
            empty_assignments.alias("turns"),
        ),
        lambda state, arrival: advance(state, arrival["at"], F.array(arrival["block"])),
        lambda state: advance(state, F.col("stop"), _no(_BLOCK_TYPE)),
    )


def _split(items: Column, head_size: Column) -> tuple[Column, Column]:
    head_size = F.least(head_size, F.size(items)).cast("int")
    return F.slice(items, 1, head_size), F.slice(
        items, head_size + 1, F.size(items) - head_size
    )


def _no(element_type: str) -> Column:
    return F.array().cast(f"array<{element_type}>")
