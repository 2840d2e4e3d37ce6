"""Validate pending deliveries without loading them or writing any table.

Each gate reports on every delivery, even if one fails. If `fail` is set, any failure then raises `GateError`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cupel.functions.casts import narrowest_type_name
from cupel.functions.frames import create_dataframe, labelled, total, union_all
from cupel.functions.metadata import business_schema
from cupel.operators import gates
from cupel.parallel import parallel_map
from cupel.sources import workbooks
from cupel.sources.delivery import Delivery
from cupel.sources.manifest import LoadSpec
from cupel.storage.lake import Lake, Table

_DELIVERY_KEYS = ["bronze_table", "delivery_date"]
_DELIVERY_SCHEMA = "bronze_table string, delivery_date date"


def key_gate(
    spark: SparkSession, deliveries: Sequence[Delivery], *, fail: bool = False
) -> DataFrame:
    """Check that each delivery's key columns are `present` and `not_null`, and that their combination is `unique`."""
    counts = [
        create_dataframe(
            spark,
            [],
            f"{_DELIVERY_SCHEMA}, n_rows long, n_nulls array<long>, n_duplicates long",
        )
    ]
    for (spec, schema), group in _group_deliveries(
        deliveries, lambda delivery: (delivery.spec, _key_schema(delivery))
    ).items():
        daily_counts = gates.compute_key_counts(
            group[0].read_together(group, schema), spec.keys, by=["_day"]
        )
        counts.append(_add_delivery_keys(daily_counts, spec))

    checks = []
    for delivery in deliveries:
        checks.append(
            (
                delivery.spec.name,
                delivery.day,
                "unique",
                ",".join(delivery.spec.keys),
                None,
                None,
            )
        )
        for key_index, key in enumerate(delivery.spec.keys):
            checks.append(
                (
                    delivery.spec.name,
                    delivery.day,
                    "present",
                    key,
                    None,
                    int(key not in delivery.column_names),
                )
            )
            checks.append(
                (delivery.spec.name, delivery.day, "not_null", key, key_index, None)
            )
    checks = create_dataframe(
        spark,
        checks,
        f"{_DELIVERY_SCHEMA}, check_name string, column_name string, place int, absent int",
    )

    violations = "CASE check_name WHEN 'present' THEN absent WHEN 'unique' THEN n_duplicates ELSE n_nulls[place] END"
    report = checks.join(union_all(counts), _DELIVERY_KEYS, "left").selectExpr(
        *_DELIVERY_KEYS,
        "check_name",
        "column_name",
        "coalesce(n_rows, 0) AS n_records",
        f"coalesce({violations}, 0) AS n_violations",
    )
    return _finish(
        report.withColumn("passed", F.expr("n_violations = 0")), "passed", fail
    )


def duplicate_gate(
    lake: Lake, deliveries: Sequence[Delivery], *, fail: bool = False
) -> DataFrame:
    """For each delivery whose silver table exists, count the rows already loaded and check that some are new."""

    def compare_with_silver(
        table_deliveries: tuple[Table, list[Delivery]],
    ) -> tuple[list[tuple], DataFrame]:
        silver, group = table_deliveries
        spec, n_target = group[0].spec, silver.count()
        schema = business_schema(silver.schema, spec.strategy)
        daily_counts = gates.measure_overlap(
            group[0].read_together(group, schema),
            silver.read(),
            schema.names,
            by=["_day"],
        )
        return [
            (spec.name, delivery.day, n_target) for delivery in group
        ], _add_delivery_keys(daily_counts, spec)

    results = parallel_map(
        lake.spark, compare_with_silver, _group_by_silver_table(lake, deliveries)
    )
    target_counts = create_dataframe(
        lake.spark,
        chain(*(rows for rows, _ in results)),
        f"{_DELIVERY_SCHEMA}, n_target long",
    )
    empty_counts = create_dataframe(
        lake.spark, [], f"{_DELIVERY_SCHEMA}, n_batch long, n_overlap long, n_new long"
    )
    # Empty deliveries have no counts, so use a left join to keep them in the report.
    report = target_counts.join(
        union_all([empty_counts, *(counts for _, counts in results)]),
        _DELIVERY_KEYS,
        "left",
    ).fillna(0)
    report = report.selectExpr(
        *_DELIVERY_KEYS,
        "n_batch",
        "n_target",
        "n_overlap",
        "n_new",
        "n_new > 0 AS passed",
    )
    return _finish(report, "passed", fail)


def schema_gate(
    lake: Lake, deliveries: Sequence[Delivery], *, fail: bool = False
) -> DataFrame:
    """For each delivery whose silver table exists, compare each header column's inferred type with the table schema."""
    inferred_types = [
        create_dataframe(
            lake.spark, [], f"{_DELIVERY_SCHEMA}, column_name string, type_bits int"
        )
    ]
    columns = []
    for silver, group in _group_by_silver_table(lake, deliveries):
        name, table_types = group[0].spec.name, gates.type_names(silver.schema)
        inferred_types.append(
            labelled(group[0].types_together(group), bronze_table=name)
        )
        for delivery in group:
            columns += [
                (name, delivery.day, column, table_types.get(column))
                for column in delivery.column_names
            ]
    columns = create_dataframe(
        lake.spark,
        columns,
        f"{_DELIVERY_SCHEMA}, column_name string, table_type string",
    )
    report = columns.join(
        union_all(inferred_types), [*_DELIVERY_KEYS, "column_name"], "left"
    ).select(
        *_DELIVERY_KEYS,
        "column_name",
        narrowest_type_name("type_bits").alias("delivery_type"),
        "table_type",
    )
    all_ok = F.bool_and(F.expr("verdict = 'ok'")).over(
        Window.partitionBy(_DELIVERY_KEYS)
    )
    report = report.withColumn("verdict", gates.type_check_result()).withColumn(
        "delivery_passed", all_ok
    )
    return _finish(report, "delivery_passed", fail)


def workbook_key_gate(
    uploads: DataFrame, specs: Sequence[LoadSpec], *, fail: bool = False
) -> DataFrame:
    """Check per spec and date that every workbook is readable and has the expected sheet with non-null, unique keys.

    The same two aggregations count files and records for all specs, so each workbook is opened only once.
    """
    key, is_key_missing = F.lit(None), F.lit(None)
    for spec in specs:
        key_values = [
            workbooks.cell_value(
                name, spec.columns[name].dataType if spec.columns else None
            ).cast("string")
            for name in spec.keys
        ]
        matches_spec = F.col("bronze_table") == spec.name
        key = F.when(matches_spec, F.array(*key_values)).otherwise(key)
        is_key_missing = F.when(
            matches_spec, F.size(F.array_except(F.lit(list(spec.keys)), "header")) > 0
        ).otherwise(is_key_missing)
    scanned = workbooks.scan_sheets(uploads, workbooks.manifest_sheets(specs))
    counts = scanned.groupBy(
        *_DELIVERY_KEYS, "status", is_key_missing.alias("lacks_key"), key.alias("key")
    ).count()

    metrics = {
        "n_workbooks": "IF(status IS NOT NULL, count, 0)",
        "n_unreadable": "IF(status = 'unreadable', count, 0)",
        "n_without_sheet": "IF(status = 'no_sheet', count, 0)",
        "n_without_key": "IF(status = 'ok' AND lacks_key, count, 0)",
        "n_records": "IF(status IS NULL, count, 0)",
        "n_null_keys": "IF(status IS NULL AND exists(key, part -> part IS NULL), count, 0)",
        "n_duplicates": "IF(status IS NULL, count - 1, 0)",
    }
    report = counts.groupBy(_DELIVERY_KEYS).agg(
        *[total(F.expr(expr)).alias(name) for name, expr in metrics.items()]
    )
    violations = (
        "n_unreadable + n_without_sheet + n_without_key + n_null_keys + n_duplicates"
    )
    return _finish(
        report.withColumn("passed", F.expr(f"{violations} = 0")), "passed", fail
    )


def _add_delivery_keys(daily_counts: DataFrame, spec: LoadSpec) -> DataFrame:
    return labelled(
        daily_counts.withColumnRenamed("_day", "delivery_date"), bronze_table=spec.name
    )


def _group_deliveries(
    deliveries: Sequence[Delivery], key_func: Callable[[Delivery], Hashable]
) -> dict:
    groups = defaultdict(list)
    for delivery in deliveries:
        groups[key_func(delivery)].append(delivery)
    return groups


def _group_by_silver_table(
    lake: Lake, deliveries: Sequence[Delivery]
) -> list[tuple[Table, list[Delivery]]]:
    """Group deliveries by target silver table, skipping tables that do not exist."""
    groups = _group_deliveries(deliveries, lambda delivery: delivery.spec.silver_name)
    return [
        (silver, group)
        for name, group in groups.items()
        if (silver := lake.table(name)).exists
    ]


def _key_schema(delivery: Delivery) -> StructType:
    schema = delivery.spec.columns or delivery.inferred_schema()
    return StructType(
        [
            schema[k] if k in schema.names else StructField(k, StringType())
            for k in delivery.spec.keys
        ]
    )


def _finish(report: DataFrame, passed_col: str, fail: bool) -> DataFrame:
    return gates.require_passed(report, passed_col) if fail else report
