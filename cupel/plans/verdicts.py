"""Validate deliveries against data quality gates. Nothing is written to the lake."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from enum import Flag, auto
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from cupel.functions.casts import wider_types
from cupel.functions.columns import any_null, get_header_name, quoted, exclude_names
from cupel.functions.frames import update_where
from cupel.functions.metadata import IS_CURRENT, Strategy, business_schema
from cupel.operators.gates import has_new_row, build_schema_report
from cupel.parallel import parallel_map
from cupel.plans.loads import align_to_table_schema, widen_table_schema
from cupel.sources.delivery import Delivery, parse_deliveries
from cupel.sources.manifest import LoadSpec, MergeMode
from cupel.storage.lake import Table

OK = "ok"


class Gates(Flag):
    """The data quality checks that a delivery must pass."""

    NONE = 0
    FILES = auto()
    """Every file is readable, and the headers include the key columns."""
    KEY_VALUES = auto()
    """The key columns are non-null and uniquely identify each record."""
    SCHEMA = auto()
    """Every column exists in the silver table with the same type."""
    NOVELTY = auto()
    """At least one record is not yet in the silver table."""
    KEYS = FILES | KEY_VALUES
    DEFAULT = KEYS | NOVELTY


class ColumnCompatibility(NamedTuple):
    """A stored column's cast failure count and the type that fits all delivered values (None if no type does)."""

    name: str
    n_misfits: int
    data_type: DataType | None


class ValidationResult(NamedTuple):
    """A delivery's verdict and records, plus their compatibility with silver's columns if the spec declares none."""

    verdict: str
    records: DataFrame
    n_records: int
    fits: Sequence[ColumnCompatibility]


class _KeyStats(NamedTuple):
    n_records: int = 0
    has_null: bool = False
    has_null_key: bool = False
    has_repeated_key: bool = False


class _TypeCheckResult(NamedTuple):
    """Key statistics and cast failure counts per candidate type for a delivery read with the `stored` schema."""

    stored: StructType
    census: _KeyStats
    n_misfits: Mapping[tuple[str, DataType], int]

    def covers(self, schema: StructType) -> bool:
        """Return whether this result also applies to `schema`, as it does if columns have only been widened since."""
        return schema.names == self.stored.names and set(
            _get_candidate_types(schema)
        ) <= set(self.n_misfits)

    def census_of(self, schema: StructType, keys: Sequence[str]) -> _KeyStats | None:
        """Return the key statistics if `schema` has every checked column and the same key types, otherwise None."""
        has_columns = {(c.name, get_header_name(c)) for c in self.stored} <= {
            (c.name, get_header_name(c)) for c in schema
        }
        if not (has_columns and set(keys) <= set(self.stored.names)):
            return None
        return (
            self.census
            if all(schema[key].dataType == self.stored[key].dataType for key in keys)
            else None
        )


class DeliveryValidator:
    """Validates each of the `deliveries` against the state of silver at the time of the call.

    Work that doesn't depend on silver is batched up front: one job parses all files, and one job per spec with a
    declared schema checks the keys for all its dates. For a spec that takes its schema from silver, one job checks
    types and keys for all its dates. A delivery is re-read if silver's columns or a key's type change.
    """

    def __init__(
        self,
        spark: SparkSession,
        gates: Gates,
        deliveries: Sequence[Delivery[LoadSpec]],
    ):
        self.gates = gates
        self._expected = deliveries
        self._trials: dict[LoadSpec, dict[date, _TypeCheckResult]] = {}
        parse_deliveries(deliveries)

        def compute_daily_key_stats(spec: LoadSpec) -> dict[date, _KeyStats]:
            spec_deliveries = [
                delivery for delivery in deliveries if delivery.spec == spec
            ]
            stats = _compute_key_stats_by_group(
                spec_deliveries[0].read_together(spec_deliveries, spec.columns),
                spec.keys,
                spec.columns.names,
                gates,
            )
            return {
                delivery.day: stats.get((delivery.day,), _KeyStats())
                for delivery in spec_deliveries
            }

        specs_with_schema = list(
            {delivery.spec for delivery in deliveries if delivery.spec.columns}
        )
        self._censuses = dict(
            zip(
                specs_with_schema,
                parallel_map(spark, compute_daily_key_stats, specs_with_schema),
            )
        )

    def __call__(self, delivery: Delivery[LoadSpec], silver: Table) -> ValidationResult:
        spec = delivery.spec
        target_schema = business_schema(silver.schema, spec.strategy)
        type_check = (
            self._trial(delivery, target_schema)
            if target_schema and not spec.columns
            else None
        )
        column_checks = (
            check_column_compatibility(target_schema, type_check.n_misfits)
            if type_check
            else []
        )
        records = delivery.records(
            StructType(
                [
                    StructField(check.name, check.data_type or StringType())
                    for check in column_checks
                ]
            )
        )
        compare_columns = (
            spec.columns.names
            if spec.columns
            else [name for name in records.columns if name in target_schema.names]
        )
        cached_stats = (
            type_check.census_of(records.schema, spec.keys)
            if type_check
            else self._censuses.get(spec, {}).get(delivery.day)
        )
        key_stats = cached_stats or _compute_key_stats(
            records, spec.keys, compare_columns, self.gates
        )
        # A record with a null in any silver column never matches a stored row, so it counts as new.
        is_known_new = key_stats.has_null and set(compare_columns) <= set(
            target_schema.names
        ) & set(records.columns)
        verdict = (
            self._file_fault(delivery)
            or (
                "type_conflict"
                if any(check.data_type is None for check in column_checks)
                else None
            )
            or self._key_fault(key_stats)
            or self._silver_fault(
                delivery, records, key_stats.n_records, silver, is_known_new
            )
        )
        return ValidationResult(
            verdict or OK, records, key_stats.n_records, column_checks
        )

    def _trial(
        self, delivery: Delivery[LoadSpec], schema: StructType
    ) -> _TypeCheckResult:
        spec = delivery.spec
        if spec not in self._trials:
            later_deliveries = [
                other
                for other in self._expected
                if other.spec == spec and other.day > delivery.day
            ]
            self._trials[spec] = _check_candidate_types(
                [delivery, *later_deliveries], schema, self.gates
            )
        cached = self._trials[spec].get(delivery.day)
        return (
            cached
            if cached and cached.covers(schema)
            else _check_candidate_types([delivery], schema, self.gates)[delivery.day]
        )

    def _file_fault(self, delivery: Delivery[LoadSpec]) -> str | None:
        if Gates.FILES not in self.gates:
            return None
        if delivery.skipped_files() is not None:
            return "unusable_file"
        return (
            None
            if set(delivery.spec.keys) <= set(delivery.column_names)
            else "missing_key_column"
        )

    def _key_fault(self, key_stats: _KeyStats) -> str | None:
        if Gates.KEY_VALUES not in self.gates:
            return None
        return (
            "null_key"
            if key_stats.has_null_key
            else "duplicate_key" if key_stats.has_repeated_key else None
        )

    def _silver_fault(
        self,
        delivery: Delivery[LoadSpec],
        records: DataFrame,
        n_records: int,
        silver: Table,
        is_known_new: bool,
    ) -> str | None:
        spec = delivery.spec
        if not silver.exists:
            return None
        target_schema = business_schema(silver.schema, spec.strategy)
        if (
            Gates.SCHEMA in self.gates
            and not build_schema_report(delivery.records(), target_schema)
            .filter("NOT passed")
            .isEmpty()
        ):
            return "schema_mismatch"
        if Gates.NOVELTY not in self.gates:
            return None
        if spec.columns:
            missing_columns = exclude_names(target_schema.names, records.columns)
        elif delivery.column_names:
            missing_columns = set(map(get_header_name, target_schema)) - set(
                delivery.column_names
            )
        else:
            return "nothing_new"
        if missing_columns and not spec.may_omit_columns:
            return "missing_column"
        return (
            None
            if is_known_new or _has_new_records(records, n_records, silver, spec)
            else "nothing_new"
        )


def check_column_compatibility(
    schema: StructType, cast_failure_counts: Mapping[tuple[str, DataType], int]
) -> list[ColumnCompatibility]:
    """Return the compatibility of each column in `schema`, given cast failure counts by header name and type."""
    results = []
    for field in schema:
        name, candidate_types = get_header_name(field), [
            field.dataType,
            *wider_types(field.dataType),
        ]
        compatible_type = next(
            (
                dtype
                for dtype in candidate_types
                if not cast_failure_counts[name, dtype]
            ),
            None,
        )
        results.append(
            ColumnCompatibility(
                name, cast_failure_counts[name, field.dataType], compatible_type
            )
        )
    return results


def _get_candidate_types(schema: StructType) -> list[tuple[str, DataType]]:
    """Return (header name, type) pairs for each column's current type and every type it can be widened to."""
    return [
        (get_header_name(c), dtype)
        for c in schema
        for dtype in (c.dataType, *wider_types(c.dataType))
    ]


def _check_candidate_types(
    deliveries: Sequence[Delivery[LoadSpec]], schema: StructType, gates: Gates
) -> dict[date, _TypeCheckResult]:
    """Compute key statistics and cast failure counts for one spec's deliveries in a single pass.

    Every record is counted by key in `_tally` group 0, and again with a null key in the group of each candidate type
    it fails to cast to. This keeps the aggregation state per key the same as for key statistics alone, regardless of
    the number of columns.
    """
    candidates = _get_candidate_types(schema)
    spec = deliveries[0].spec
    read_fields = dict.fromkeys(
        [*candidates, *((name, StringType()) for name, _ in candidates)]
    )
    aliases = {field: f"_cell{index}" for index, field in enumerate(read_fields)}
    raw_aliases = {name: aliases[name, StringType()] for name, _ in candidates}
    keys = [
        aliases[get_header_name(field), field.dataType]
        for field in schema
        if field.name in spec.keys
    ]
    records = deliveries[0].read_together(
        deliveries, StructType([StructField(*field) for field in read_fields])
    )
    records = records.toDF("_day", *aliases.values())

    cast_failure_sql = ", ".join(
        f"{raw_aliases[name]} IS NOT NULL AND {aliases[name, dtype]} IS NULL"
        for name, dtype in candidates
    )
    exploded = records.selectExpr(
        "*", f"posexplode(array(true, {cast_failure_sql})) AS (_tally, _counts)"
    ).filter("_counts")
    exploded = update_where(exploded, "_tally > 0", dict.fromkeys(keys, "NULL"))
    stats_by_group = _compute_key_stats_by_group(
        exploded, keys, list(raw_aliases.values()), gates, by=("_day", "_tally")
    )

    def build_result(day: date) -> _TypeCheckResult:
        key_stats, *failure_stats = (
            stats_by_group.get((day, index), _KeyStats())
            for index in range(len(candidates) + 1)
        )
        return _TypeCheckResult(
            schema,
            key_stats,
            {
                candidate: stats.n_records
                for candidate, stats in zip(candidates, failure_stats)
            },
        )

    return {delivery.day: build_result(delivery.day) for delivery in deliveries}


def _compute_key_stats_by_group(
    records: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
    gates: Gates,
    by: Sequence[str] = ("_day",),
) -> dict[tuple, _KeyStats]:
    """Compute the key statistics required by `gates` for each `by` group. Only the keys and one flag are shuffled."""
    keys = keys if Gates.KEY_VALUES in gates else []
    has_null = F.max(any_null(compare_columns if Gates.NOVELTY in gates else [])).alias(
        "_null"
    )
    per_key = records.groupBy(*by, *quoted(keys)).agg(
        F.count("*").alias("_n"), has_null
    )
    per_group = per_key.groupBy(*by).agg(
        F.sum("_n"), F.max("_null"), F.max(any_null(keys)), F.max("_n") > 1
    )
    return {row[: len(by)]: _KeyStats(*row[len(by) :]) for row in per_group.collect()}


def _compute_key_stats(
    records: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
    gates: Gates,
) -> _KeyStats:
    null_columns = dict.fromkeys(
        ["_day", *exclude_names(keys, records.columns)], F.lit(None)
    )
    return _compute_key_stats_by_group(
        records.withColumns(null_columns), keys, compare_columns, gates
    ).get((None,), _KeyStats())


def _has_new_records(
    records: DataFrame, n_records: int, silver: Table, spec: LoadSpec
) -> bool:
    silver = widen_table_schema(silver, records.schema, spec)
    aligned = align_to_table_schema(records, silver, spec.strategy, spec.mode)
    if exclude_names(aligned.columns, silver.schema.names):
        return True
    if not n_records:
        return False
    # In strict SCD2 mode a key can revert to a closed version's values, so only current versions count as loaded.
    current_only = spec.strategy is Strategy.SCD2 and spec.mode is MergeMode.STRICT
    return has_new_row(
        aligned,
        silver.read().filter(IS_CURRENT) if current_only else silver.read(),
        spec.keys,
    )
