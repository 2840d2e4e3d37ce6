"""Expression builders for lists of column names.

Names come from file headers and may contain spaces, dots or backticks, so they are always quoted. Each
expression is passed to Spark as a single SQL string, which keeps planning fast for wide tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from cupel.errors import SchemaError


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quoted(names: Iterable[str]) -> list[str]:
    return [quote(name) for name in names]


def to_sql_literal(text: str) -> str:
    """Convert a string to a SQL literal. Hex encoding avoids escaping and is unaffected by parser settings."""
    return f"string(X'{text.encode().hex()}')"


def column(name: str) -> Column:
    return F.col(quote(name))


def exclude_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the names that are not in `excluded`, comparing case-insensitively as Spark does."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def require_columns(
    available: Sequence[str], required: Iterable[str], role: str
) -> None:
    if missing := exclude_names(required, available):
        raise SchemaError(f"missing {role} column(s) {missing}; found {available}")


def resolve_column_names(
    names: Sequence[str], existing: Sequence[str] = (), reserved: Sequence[str] = ()
) -> list[str]:
    """Map header names to stored column names, avoiding collisions with `existing` and `reserved` names.

    Headers are case-sensitive and Spark tables are not, so a colliding name gets a numeric suffix.
    A name that exactly matches an existing column resolves to that column.
    """
    used_names = {name.lower() for name in (*existing, *reserved)}
    resolved: list[str] = []
    for name in names:
        candidate, suffix = name, 1
        while candidate in resolved or (
            candidate not in existing and candidate.lower() in used_names
        ):
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names.add(candidate.lower())
        resolved.append(candidate)
    return resolved


def get_header_name(field: StructField) -> str:
    """Return a stored column's original header name from the source files."""
    return field.metadata.get("header", field.name)


def rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename columns by position, preserving the header name returned by `get_header_name`."""
    if list(names) == df.columns:
        return df
    headers, df = [get_header_name(field) for field in df.schema], df.toDF(*names)
    for name, header in zip(names, headers):
        df = (
            df
            if name == header
            else df.withColumn(
                name, column(name).alias(name, metadata={"header": header})
            )
        )
    return df


def any_null(names: Iterable[str]) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in quoted(names)) or "false")


def pack_struct(names: Iterable[str]) -> Column:
    """Pack the columns into a struct. Structs sort field by field, with nulls first and strings by code point."""
    return F.expr(f"struct({', '.join(quoted(names))})")


def unpack_struct(struct_col: str, names: Iterable[str]) -> list[str]:
    """Return select expressions for the named fields of a struct column."""
    return [f"{quote(struct_col)}.{name}" for name in quoted(names)]


def differs(names: Iterable[str], struct_col: str, *, see_nulls: bool) -> Column:
    """Return a predicate that is true if any column differs from the field of the same name in `struct_col`.

    With `see_nulls`, the comparison is null-safe; otherwise only unequal non-null values count as a difference.
    The predicate is false if `struct_col` is null.
    """
    template = (
        "{0} IS DISTINCT FROM {1}.{0}" if see_nulls else "({0} <> {1}.{0}) IS TRUE"
    )
    condition = (
        " OR ".join(template.format(name, quote(struct_col)) for name in quoted(names))
        or "false"
    )
    return F.expr(f"{quote(struct_col)} IS NOT NULL AND ({condition})")


def row_hash_sql(names: Iterable[str]) -> str:
    """Return SQL for a 64-bit hash of the columns. Spark's hash functions skip nulls, so null flags are hashed too."""
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in quoted(names))})"


def row_hash(names: Iterable[str]) -> Column:
    return F.expr(row_hash_sql(names))


def format_key(key_cols: Iterable[str]) -> Column:
    """Concatenate the key values with '|' for reports, rendering nulls as empty strings."""
    return F.concat_ws(
        "|", *[F.coalesce(column(key).cast("string"), F.lit("")) for key in key_cols]
    )
