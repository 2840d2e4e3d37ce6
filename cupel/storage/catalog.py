"""Register lake tables in the session catalog so that analysts can query them by name."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cupel.functions.columns import quote, quoted


def sql_name(name: str) -> str:
    """Return a table's quoted SQL identifier, replacing unsupported characters such as spaces with underscores."""
    return ".".join(
        quoted(re.sub(r"\W", "_", part, flags=re.ASCII) for part in name.split("."))
    )


def ensure_parent_schema(spark: SparkSession, table_identifier: str) -> None:
    if schema := table_identifier.rpartition(".")[0]:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")


def is_catalog_table(spark: SparkSession, name: str) -> bool:
    """Return whether `name` exists in the catalog and is not a view."""
    return (
        spark.catalog.tableExists(sql_name(name))
        and spark.catalog.getTable(sql_name(name)).tableType != "VIEW"
    )


def create_parquet_view(
    spark: SparkSession, name: str, schema: StructType, paths: Iterable[str]
) -> None:
    """Create or replace the view `name` over Parquet folders and files. Paths with the same parent share a scan."""
    children_by_parent = defaultdict(list)
    for path in paths:
        parent, _, child = path.rpartition("/")
        children_by_parent[parent].append(child)
    patterns = [
        f"{parent}/{{{','.join(children)}}}"
        for parent, children in children_by_parent.items()
    ]

    columns = ", ".join(quoted(schema.names))
    nulls = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote(field.name)}"
        for field in schema
    )
    selects = [
        f"SELECT {nulls} WHERE false",
        *(f"SELECT {columns} FROM parquet.{quote(path)}" for path in patterns),
    ]
    ensure_parent_schema(spark, sql_name(name))
    spark.sql(
        f"CREATE OR REPLACE VIEW {sql_name(name)} AS {' UNION ALL '.join(selects)}"
    )
