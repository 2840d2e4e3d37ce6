"""Slowly changing dimension (SCD) Type 2: a change closes the key's current version and inserts a new one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import any_null, differs, quote, quoted, exclude_names
from cupel.functions.frames import update_where, with_expressions
from cupel.functions.metadata import (
    IS_CURRENT,
    Strategy,
    has_typed_end_dates,
    insert_metadata_sql,
)
from cupel.operators import matching
from cupel.operators.matching import AMENDED, CHANGED, INSERT, INSERTED, KEPT, UPDATE
from cupel.operators.skew import salted_join
from cupel.run import Run


def merge(
    history: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    run: Run,
    *,
    strict: bool = False,
) -> DataFrame:
    """Return `history` with `batch` merged in. Use `cupel.load` to write the result and the rejected rows."""
    changes = classify(batch, history, keys, strict=strict)
    updates = matching.filter_by_action(changes, UPDATE)
    inserts = matching.filter_by_action(changes, INSERT)
    return apply_changes(history, updates, inserts, keys, run, strict=strict).drop(
        "_effect"
    )


def classify(
    batch: DataFrame, history: DataFrame, keys: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Build the change set for an SCD Type 2 merge.

    By default, a row matching any version, even a closed one, is dropped, so a key cannot revert to an earlier
    state. `strict` compares against current versions only and rejects null keys and keys with conflicting rows.
    """
    if strict:
        return matching.build_strict_change_set(
            batch, history.filter(IS_CURRENT), keys, is_new="_rank IS NULL"
        )
    return matching.build_lenient_change_set(batch, history, keys)


def get_closing_rows(
    updates: DataFrame, inserts: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Return the incoming rows that close a current version when its key matches and its values differ."""
    return updates.union(inserts) if strict else updates


def apply_changes(
    history: DataFrame,
    updates: DataFrame,
    inserts: DataFrame,
    keys: Sequence[str],
    run: Run,
    *,
    strict: bool = False,
    untracked: Sequence[str] = (),
) -> DataFrame:
    """Apply updates and inserts to `history`. Only current versions are required; others pass through unchanged.

    By default, a row is inserted once for each version it closes. `strict` inserts it once, unless it matches a
    current version, and also detects changes to or from null. A version that differs only in `untracked` columns
    is updated in place and remains current.
    """
    current = matching.join_incoming(
        history.filter(IS_CURRENT),
        get_closing_rows(updates, inserts, strict=strict),
        keys,
    )
    is_changed = differs(
        exclude_names(updates.columns, [*keys, *untracked]),
        "_incoming",
        see_nulls=strict,
    )

    # Emit both the closed version and its replacement in a single pass over the current versions.
    effects = F.when(is_changed, F.lit([CHANGED] if strict else [CHANGED, INSERTED]))
    effects = effects.when(
        differs(untracked, "_incoming", see_nulls=strict), F.lit([AMENDED])
    ).otherwise(F.lit([KEPT]))
    insert_metadata = insert_metadata_sql(
        Strategy.SCD2, run, real_end_dates=has_typed_end_dates(history)
    )
    new_version_exprs = {
        name: f"_incoming.{quote(name)}" for name in updates.columns
    } | insert_metadata
    versions = _close_changed_versions(
        current.withColumn("_effect", F.explode(effects)), run
    )
    versions = update_where(versions, f"_effect = '{INSERTED}'", new_version_exprs)
    untracked_exprs = {name: f"_incoming.{quote(name)}" for name in untracked}
    versions = update_where(versions, f"_effect = '{AMENDED}'", untracked_exprs).drop(
        "_incoming"
    )

    inserted = with_expressions(inserts, insert_metadata | {"_effect": f"'{INSERTED}'"})
    return _non_current_versions(history).unionByName(versions).unionByName(inserted)


def missing_keys(
    history: DataFrame, extract: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return non-null keys with a current version but no row in a full extract. Only key columns are shuffled.

    An extract with no non-null keys is treated as a failed export rather than a deletion of every key.
    """
    extract_keys = extract.filter(~any_null(keys)).selectExpr(
        *quoted(keys), "true AS _present"
    )
    current_keys = (
        history.filter(IS_CURRENT)
        .filter(~any_null(keys))
        .selectExpr(*quoted(keys), "false")
    )
    all_keys = (
        extract_keys if extract_keys.isEmpty() else extract_keys.union(current_keys)
    )
    return (
        all_keys.groupBy(quoted(keys))
        .agg(F.expr("max(_present) AS _present"))
        .filter("NOT _present")
        .drop("_present")
    )


def close_keys(
    history: DataFrame, deletes: DataFrame, keys: Sequence[str], run: Run
) -> DataFrame:
    """Close the current versions in `history` of the keys in `deletes`, which must be unique by key."""
    flagged = salted_join(
        history.filter(IS_CURRENT),
        deletes.withColumn("_effect", F.lit(CHANGED)),
        keys,
        "left",
    )
    return _non_current_versions(history).unionByName(
        _close_changed_versions(flagged.fillna({"_effect": KEPT}), run)
    )


def _close_changed_versions(versions: DataFrame, run: Run) -> DataFrame:
    """Close the versions whose `_effect` is `CHANGED`, using the run's date and job ID."""
    end_date_sql = (
        f"DATE '{run.day}'" if has_typed_end_dates(versions) else f"'{run.day}'"
    )
    close_metadata = {
        "end_date": end_date_sql,
        "iscurrent": "0",
        "jobrunid": str(run.job_id),
    }
    return update_where(versions, f"_effect = '{CHANGED}'", close_metadata)


def _non_current_versions(history: DataFrame) -> DataFrame:
    return history.filter(f"NOT {IS_CURRENT}").withColumn("_effect", F.lit(KEPT))
