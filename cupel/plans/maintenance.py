"""Table repair and maintenance jobs. Each publishes one new version, and the previous version stays readable."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import chain
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.casts import conform_to_schema
from cupel.functions.columns import quoted
from cupel.functions.metadata import (
    Strategy,
    business_schema,
    version_end_date,
    has_typed_end_dates,
)
from cupel.operators import gates, history_edits, insert_only, matching, scd2
from cupel.operators.skew import lookup_join, repeat_rows, salted_join
from cupel.plans.bronze import get_loaded_days
from cupel.plans.loads import load, filter_by_action, stage_changes
from cupel.plans.quarantine import get_quarantine_table, append_to_quarantine
from cupel.plans.rewrites import (
    BY_KEY,
    CLOSED,
    cluster_rows,
    get_mutable_parts,
    find_paths_with_keys,
    find_paths_with_rows,
    publish_history,
    stage_history,
    overwrite_history,
)
from cupel.run import Run
from cupel.sources.manifest import MergeMode
from cupel.storage.backups import Backups
from cupel.storage.lake import Batch, Lake, Table
from cupel.storage.scratch import materialize

log = logging.getLogger(__name__)

# Compaction merges parts whose average file size is below this threshold.
SMALL_FILE_BYTES = 16 * 2**20


def close_missing_keys(
    table: Table, extract_df: DataFrame, keys: Sequence[str], run: Run
) -> DataFrame:
    """Close the current versions of keys missing from a full extract, and return the newly closed versions."""
    missing_keys_df = materialize(
        scd2.missing_keys(table.read(get_mutable_parts(table)), extract_df, keys),
        "missing-keys",
    )
    rewrite_paths = find_paths_with_keys(
        table, get_mutable_parts(table), missing_keys_df, keys
    )
    staged = stage_history(
        table, scd2.close_keys(table.read(rewrite_paths), missing_keys_df, keys, run)
    )
    return publish_history(table, staged, rewrite_paths, n_added=0).read(
        staged.parts("just_closed")
    )


def roll_back(table: Table, day: date) -> Table:
    """Undo any SCD2 loads after `day`. A rollback clears the applied batches, so the last one can be merged again."""

    def filter_changed_after_day(history_df: DataFrame) -> DataFrame:
        return history_df.filter(
            F.greatest("start_date", version_end_date(history_df)) > day
        )

    if filter_changed_after_day(table.read()).isEmpty():
        return table
    rewrite_paths = find_paths_with_rows(table, table.parts, filter_changed_after_day)
    staged = stage_history(
        table, history_edits.roll_back(table.read(rewrite_paths), day)
    )
    return publish_history(replace(table, applied={}), staged, rewrite_paths)


def repair_history(table: Table, keys: Sequence[str]) -> Table:
    """Rewrite an inconsistent SCD2 table so that each key has one contiguous version history."""
    return overwrite_history(table, history_edits.repair(table.read(), keys))


def splice_late_batch(
    table: Table, source_df: DataFrame, keys: Sequence[str], day: date, run: Run
) -> Table:
    """Merge a late-arriving batch into an SCD2 table as of `day`. Null and conflicting keys are quarantined."""
    source_df = conform_to_schema(
        source_df, business_schema(table.schema, Strategy.SCD2)
    )
    changes_df = matching.change_set(
        gates.flag_invalid_keys(source_df, keys),
        source_df.columns,
        F.col("_reason"),
        F.lit(False),
    )
    valid_df = filter_by_action(matching.UPDATE, stage_changes(table, changes_df, run))
    # Converting string end dates to typed dates requires a full table rewrite.
    rewrite_paths = (
        find_paths_with_keys(table, table.parts, valid_df, keys)
        if has_typed_end_dates(table.read())
        else table.parts
    )
    merged_df = history_edits.merge_late_batch(
        table.read(rewrite_paths), valid_df, keys, day, run
    )
    return publish_history(table, stage_history(table, merged_df), rewrite_paths)


def deduplicate_table(table: Table, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key in an insert-only table. Return every removed row with its `reason`."""
    rewrite_paths = find_paths_with_keys(
        table, table.parts, gates.find_duplicate_keys(table.read(), keys), keys
    )
    flagged_df = insert_only.flag_surplus_rows(table.read(rewrite_paths), keys)
    flagged_df = flagged_df.withColumn(
        "_part", F.expr("IF(_reason IS NULL, 'kept', 'surplus')")
    )
    staged = table.stage(flagged_df, "_part", n_surplus=F.count("_reason"))
    append_to_quarantine(table, staged, "surplus", staged.metrics["n_surplus"])
    table.swap(rewrite_paths, staged.parts("kept"), table.schema)
    removed_df = repeat_rows(staged.read_split("surplus"), "_copies")
    return removed_df.selectExpr(*quoted(table.schema.names), "_reason AS reason")


def release(
    table: Table, corrections_df: DataFrame, keys: Sequence[str], run: Run
) -> DataFrame:
    """Upsert corrections for quarantined rows, then remove their keys from the quarantine table.

    A key is released if it is quarantined and has exactly one distinct correction. All other corrections are returned
    without being applied. If the job fails between the two writes, rerun it with the same corrections to recover.
    """
    quarantine = get_quarantine_table(table)
    corrections_df = conform_to_schema(
        corrections_df, business_schema(table.schema, Strategy.UPSERT)
    )
    if not quarantine.exists:
        return corrections_df.distinct()
    quarantined_keys_df = (
        quarantine.read()
        .select(*quoted(keys), F.lit(True).alias("_is_waiting"))
        .distinct()
    )
    flagged_df = lookup_join(
        gates.flag_invalid_keys(corrections_df, keys), quarantined_keys_df, keys
    )
    flagged_df = materialize(
        flagged_df.withColumn(
            "_released", F.expr("_reason IS NULL AND _is_waiting IS TRUE")
        ),
        "release",
    )
    released_df = flagged_df.filter("_released").select(quoted(corrections_df.columns))
    if not released_df.isEmpty():
        load(table, released_df, Strategy.UPSERT, keys, run, MergeMode.STRICT)
        quarantine.replace(
            salted_join(
                quarantine.read(), released_df.select(quoted(keys)), keys, "left_anti"
            )
        )
    return flagged_df.filter("NOT _released").select(quoted(corrections_df.columns))


def restore_bronze(lake: Lake, backups: Backups, name: str, day: date) -> str | None:
    """Restore `bronze.<name>` from its latest backup on or before `day`. Return the backup folder, if any.

    A backup is taken before its day's load, so deliveries from that day onward become pending again.
    """
    folder = backups.newest(name, day)
    if folder:
        bronze = lake.table(f"bronze.{name}")
        backup_day = date.fromisoformat(basename(folder))
        earlier_batches = {
            source: bronze.applied[source]
            for day, source in get_loaded_days(bronze).items()
            if day < backup_day
        }
        replace(bronze, applied=earlier_batches).replace(
            backups.read(folder), Batch("backup", folder)
        )
    return folder


def cluster_by_keys(table: Table, keys: Sequence[str], n_files: int = 16) -> Table:
    """Rewrite a table range-partitioned by key, so that merges of adjacent keys touch few files.

    Loads cluster large tables automatically. Use this for adopted data and for small tables, which get `n_files` files.
    """
    clustered_df = cluster_rows(table.read(), keys, table.read(), n_files=n_files)
    if CLOSED in table.parts.values():
        return overwrite_history(table, clustered_df, BY_KEY)
    staged = table.stage(clustered_df)
    return table.publish(table.schema, {staged.folder: BY_KEY}, staged.n_rows)


def compact(table: Table) -> Table:
    """Compact the small files produced by frequent loads, without rewriting large files or changing any rows."""
    fragmented_parts = defaultdict(list)
    n_files = Counter()
    for part, label in table.parts.items():
        file_sizes = table.lake.files.data_file_sizes(part)
        if label != BY_KEY and sum(file_sizes) < SMALL_FILE_BYTES * len(file_sizes):
            fragmented_parts[label].append(part)
            n_files[label] += len(file_sizes)
    compaction_groups = {
        label: parts for label, parts in fragmented_parts.items() if n_files[label] > 1
    }
    new_parts = {
        table.stage(table.read(parts).hint("rebalance")).folder: label
        for label, parts in compaction_groups.items()
    }
    return (
        table.swap(
            chain(*compaction_groups.values()), new_parts, table.schema, n_added=0
        )
        if new_parts
        else table
    )


def find_unused_files(lake: Lake, keep_versions: int = 1) -> list[str]:
    """Return the lake's data files that are not referenced by the latest `keep_versions` versions of any table.

    Nothing is deleted. An operator should delete the files only while no job is staging rows.
    """
    all_files, referenced_files = set(), set()
    for name in lake.table_names():
        all_files.update(
            *(
                lake.files.glob(f"{lake.home(name)}/load-*/{pattern}")
                for pattern in ("part-*", "*/part-*")
            )
        )
        latest_version = lake.table(name).version
        for version in range(
            latest_version, max(0, latest_version - max(1, keep_versions)), -1
        ):
            referenced_files |= lake.table(name, version).files()
    return sorted(all_files - referenced_files)


def delete_own_unused_files(lake: Lake) -> list[str]:
    """Delete the unused files that this run wrote through `lake`. Earlier versions that need them become unreadable.

    Return the remaining unused files, which only an operator may delete.
    """
    if remaining_files := [
        file for file in find_unused_files(lake) if not lake.files.remove_if_own(file)
    ]:
        log.warning(
            "%d unused files of earlier runs remain; `cupel tidy` lists them",
            len(remaining_files),
        )
    return remaining_files
