"""Job reporting: audit tables of job outcomes, and row-level change feeds."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date
from typing import get_type_hints

from pyspark.sql import DataFrame

from cupel.functions.columns import quoted
from cupel.functions.frames import create_dataframe, labelled, union_all
from cupel.functions.metadata import Strategy, business_schema
from cupel.operators.profiling import count_first_seen_values
from cupel.operators.reconciliation import diff_rows
from cupel.storage.lake import Lake, Table

_COLUMN_TYPES = {str: "string", int: "bigint", bool: "boolean", date: "date"}


def append_audit_report(
    lake: Lake, job: str, outcomes: Sequence[tuple], outcome_type: type
) -> DataFrame:
    """Append a job's outcomes (named tuples of `outcome_type`) to `audit.<job>` and return the appended rows."""
    schema = ", ".join(
        f"{name} {_COLUMN_TYPES[field_type]}"
        for name, field_type in get_type_hints(outcome_type).items()
    )
    before = lake.table(f"audit.{job}")
    after, _ = before.append(create_dataframe(lake.spark, outcomes, schema))
    return after.read_since(before)


def compute_change_feed(before: Table, after: Table) -> DataFrame:
    """Return the rows added and removed between two versions of a table, for use by downstream jobs.

    An update appears as the old row removed and the new row added. Files shared by both versions are not read.
    """
    return diff_rows(before.read_since(after), after.read_since(before))


def count_distinct_by_version(
    versions: Sequence[Table], strategy: Strategy
) -> list[dict[str, int]]:
    """Count the distinct non-null values per business column for each given version of a table.

    Consecutive versions that only append parts are counted in a single pass that reads each part once.
    """
    version_groups: list[list[Table]] = []
    for previous, table in zip([None, *versions], versions):
        if (
            previous
            and previous.schema.names == table.schema.names
            and previous.parts.keys() <= table.parts.keys()
        ):
            version_groups[-1].append(table)
        else:
            version_groups.append([table])
    return [
        counts
        for group in version_groups
        for counts in _cumulative_distinct_counts(group, strategy)
    ]


def _cumulative_distinct_counts(
    versions: Sequence[Table], strategy: Strategy
) -> Iterator[dict[str, int]]:
    """Yield distinct counts per version. All parts are read with the latest schema, as widening keeps values distinct."""
    latest, increment_dfs, seen_parts = versions[-1], [], {}
    column_names = business_schema(latest.schema, strategy).names
    for step, table in enumerate(versions):
        if new_parts := [part for part in table.parts if part not in seen_parts]:
            increment_dfs.append(
                labelled(
                    latest.read(new_parts).select(quoted(column_names)), _step=step
                )
            )
        seen_parts = table.parts
    count_rows = (
        count_first_seen_values(union_all(increment_dfs), "_step").collect()
        if increment_dfs
        else []
    )
    new_value_counts = {
        (step, column_names[column_index]): n_values
        for step, column_index, n_values in count_rows
    }
    counts = dict.fromkeys(column_names, 0)
    for step in range(len(versions)):
        counts = {
            name: n_values + new_value_counts.get((step, name), 0)
            for name, n_values in counts.items()
        }
        yield counts
