"""Upserts: update changed rows in place and insert new keys. Rows are never deleted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import differs, quote, quoted, exclude_names
from cupel.functions.frames import update_where, with_expressions
from cupel.functions.metadata import Strategy, business_columns, insert_metadata_sql
from cupel.operators import matching
from cupel.operators.matching import CHANGED, INSERT, INSERTED, KEPT, UPDATE
from cupel.run import Run


def merge(
    table: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    run: Run,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return `table` with `batch` upserted. Use `cupel.load` to write the result and the rejected rows."""
    changes = classify(batch, table, keys, strict=strict)
    updates = matching.filter_by_action(changes, UPDATE)
    inserts = matching.filter_by_action(changes, INSERT)
    return apply(table, updates, inserts, keys, run, strict=strict).drop("_effect")


def classify(
    batch: DataFrame, table: DataFrame, keys: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Build the change set for an upsert. `strict` rejects null keys and keys with conflicting rows."""
    if strict:
        return matching.build_strict_change_set(
            batch, table, keys, is_new="_stored = 0"
        )
    return matching.build_lenient_change_set(batch, table, keys)


def apply(
    table: DataFrame,
    updates: DataFrame,
    inserts: DataFrame,
    keys: Sequence[str],
    run: Run,
    *,
    strict: bool = False,
) -> DataFrame:
    """Apply updates and inserts to `table`. Changed rows get all batch values, including nulls, and a new updated_date.

    By default, only differing non-null values count as a change; `strict` also detects changes to or from null.
    Columns missing from the batch are unchanged in existing rows and null in inserted rows.
    """
    value_cols = exclude_names(updates.columns, keys)
    joined = matching.join_incoming(table, updates, keys)
    effect = F.when(
        differs(value_cols, "_incoming", see_nulls=strict), CHANGED
    ).otherwise(KEPT)
    metadata = insert_metadata_sql(Strategy.UPSERT, run)
    new_values = {name: f"_incoming.{quote(name)}" for name in value_cols} | {
        "updated_date": metadata["updated_date"]
    }
    updated = update_where(
        joined.withColumn("_effect", effect), f"_effect = '{CHANGED}'", new_values
    )
    inserted = with_expressions(inserts, metadata | {"_effect": f"'{INSERTED}'"})
    return updated.drop("_incoming").unionByName(inserted, allowMissingColumns=True)


def add_missing_columns(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Add the batch's new columns to `table`, filled with nulls and placed before the metadata columns."""
    business_cols = business_columns(table, Strategy.UPSERT)
    new_fields = [
        batch.schema[name] for name in exclude_names(batch.columns, business_cols)
    ]
    new_cols = [
        F.lit(None).cast(field.dataType).alias(field.name, metadata=field.metadata)
        for field in new_fields
    ]
    return (
        table.select(
            *quoted(business_cols),
            *new_cols,
            *quoted(exclude_names(table.columns, business_cols)),
        )
        if new_cols
        else table
    )
