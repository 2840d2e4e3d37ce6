"""Candidate key discovery: find the minimal column sets that are nearly unique across a table's rows.

Computing a set's exact cardinality takes one shuffle of the table, and there are many sets. A cheap first pass
therefore estimates them all, and only sets on the boundary between non-unique and unique are counted exactly. A set
below the threshold prunes all its subsets, and a key prunes all its supersets. Estimates never affect the result: an
inaccurate one only costs an extra count.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import quoted
from cupel.functions.frames import create_dataframe
from cupel.storage.scratch import materialize

ColumnSet = frozenset[int]
"""A set of column indexes in the table."""

_SETS_PER_ESTIMATE = 256
_SETS_PER_COUNT = 24

# Approximate number of value combinations sampled per key, which keeps the estimation error to a few percent.
_SAMPLED_COMBINATIONS = 1500


class _CardinalityStats(NamedTuple):
    """Counts for a column set: distinct value combinations, those without nulls, and rows without nulls in the set."""

    combinations: int = 0
    complete: int = 0
    filled_rows: int = 0


def find_candidate_keys(table: DataFrame, *, min_percent: int = 90) -> DataFrame:
    """Find the minimal column sets whose non-null cardinality is at least `min_percent` of the distinct row count.

    The search is level-wise and only extends sets that are not keys but could still become one. It stops when the
    cardinality of all their columns combined is below the threshold.
    """
    distinct_df = materialize(table.distinct(), "distinct-rows")
    n_rows = distinct_df.count()
    threshold = max(1, -(-min_percent * n_rows // 100))
    stats_by_set: dict[ColumnSet, _CardinalityStats] = {}

    def is_pruned(columns: ColumnSet) -> bool:
        """Return whether the set contains a known key or a subset with too many nulls."""
        return any(
            columns >= other
            and (stats.complete >= threshold or stats.filled_rows < threshold)
            for other, stats in stats_by_set.items()
        )

    def is_below_threshold(columns: ColumnSet) -> bool:
        return any(
            columns <= other and stats.combinations < threshold
            for other, stats in stats_by_set.items()
        )

    def needs_evaluation(columns: ColumnSet) -> bool:
        return not (
            columns in stats_by_set or is_below_threshold(columns) or is_pruned(columns)
        )

    level = (
        [frozenset([index]) for index in range(len(distinct_df.columns))]
        if n_rows
        else []
    )
    while level and not is_below_threshold(level_columns := frozenset().union(*level)):
        # Combine several levels into one estimation pass while they fit within the limit.
        column_sets = [*level, level_columns]
        while (
            0
            < len(next_level := _next_level(level))
            <= _SETS_PER_ESTIMATE - len(column_sets)
        ):
            column_sets, level = column_sets + next_level, next_level
        pending = filter(needs_evaluation, dict.fromkeys(column_sets))
        while chunk := list(islice(pending, _SETS_PER_ESTIMATE)):
            likely_keys = {
                columns
                for columns, estimate in zip(
                    chunk, _estimate(distinct_df, chunk, n_rows)
                )
                if estimate >= threshold
            }
            while unresolved := set(filter(needs_evaluation, chunk)):
                boundary = sorted(
                    _minimal_sets(unresolved & likely_keys)
                    + _maximal_sets(unresolved - likely_keys),
                    key=sorted,
                )
                stats_by_set |= _compute_cardinalities(
                    distinct_df, boundary[:_SETS_PER_COUNT]
                )
        level = _next_level([columns for columns in level if not is_pruned(columns)])

    candidate_keys = [
        (
            ",".join(distinct_df.columns[index] for index in sorted(key)),
            len(key),
            stats_by_set[key].complete,
            n_rows,
        )
        for key in _minimal_sets(
            [
                columns
                for columns, stats in stats_by_set.items()
                if stats.complete >= threshold
            ]
        )
    ]
    return create_dataframe(
        table.sparkSession,
        candidate_keys,
        "key_columns string, n_columns int, n_distinct bigint, n_rows bigint",
    )


def _next_level(level: Collection[ColumnSet]) -> list[ColumnSet]:
    """Generate the sets of size k + 1 whose subsets of size k are all in `level` (Apriori candidate generation)."""
    current_sets = set(level)
    indexes = frozenset().union(*level)
    candidates = (
        columns | {index}
        for columns in level
        for index in sorted(indexes)
        if index > max(columns)
    )
    return [
        columns
        for columns in candidates
        if all(columns - {index} in current_sets for index in columns)
    ]


def _minimal_sets(column_sets: Collection[ColumnSet]) -> list[ColumnSet]:
    return [
        columns
        for columns in column_sets
        if not any(other < columns for other in column_sets)
    ]


def _maximal_sets(column_sets: Collection[ColumnSet]) -> list[ColumnSet]:
    return [
        columns
        for columns in column_sets
        if not any(other > columns for other in column_sets)
    ]


def _explode_column_sets(df: DataFrame, column_sets: Sequence[ColumnSet]) -> DataFrame:
    """Repeat each row once per column set, adding the set's index (`_set`) and column membership array (`_has`)."""
    indexes = range(len(df.columns))
    masks_sql = ", ".join(
        f"array({', '.join(str(index in columns) for index in indexes)})"
        for columns in column_sets
    )
    return df.selectExpr("*", f"posexplode(array({masks_sql})) AS (_set, _has)")


def _estimate(
    df: DataFrame, column_sets: Sequence[ColumnSet], n_rows: int
) -> list[int]:
    """Estimate each set's cardinality by counting the distinct hashes below a cutoff and scaling up."""
    scale = max(1, n_rows // _SAMPLED_COMBINATIONS)
    hashes = df.selectExpr(
        *[
            f"xxhash64({name}, {i}) AS _h{i}"
            for i, name in enumerate(quoted(df.columns))
        ]
    )
    combined_hash = " ^ ".join(
        f"IF(_has[{i}], {name}, 0L)" for i, name in enumerate(hashes.columns)
    )
    combinations = _explode_column_sets(hashes, column_sets).selectExpr(
        "_set", f"xxhash64({combined_hash}) AS _hash"
    )
    sampled = combinations.filter(f"_hash <= {2**64 // scale - 2**63 - 1}L")
    sample_counts = dict(
        sampled.groupBy("_set").agg(F.count_distinct("_hash")).collect()
    )
    return [
        scale * sample_counts.get(set_index, 0) for set_index in range(len(column_sets))
    ]


def _compute_cardinalities(
    df: DataFrame, column_sets: Sequence[ColumnSet]
) -> dict[ColumnSet, _CardinalityStats]:
    """Compute exact cardinality statistics for several column sets in one pass."""
    names = quoted(df.columns)
    is_complete = " AND ".join(
        f"(NOT _has[{i}] OR {name} IS NOT NULL)" for i, name in enumerate(names)
    )
    value_exprs = [
        f"IF(_has[{i}], {name}, NULL) AS _v{i}" for i, name in enumerate(names)
    ]
    masked = _explode_column_sets(df, column_sets).selectExpr(
        "_set", f"{is_complete} AS _complete", *value_exprs
    )
    grouped_by_set = masked.groupBy(masked.columns).count().groupBy("_set")
    totals = grouped_by_set.agg(
        F.expr("count(1)"),
        F.expr("count_if(_complete)"),
        F.expr("sum(IF(_complete, count, 0))"),
    )
    return dict.fromkeys(column_sets, _CardinalityStats()) | {
        column_sets[set_index]: _CardinalityStats(*counts)
        for set_index, *counts in totals.collect()
    }
