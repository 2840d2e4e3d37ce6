"""Strict casting of source strings and column type inference.

Spark's built-in casts are too lenient for source data: they accept 'yes' as a boolean and '2024' as a date.
Here a value must match the format of its target type. Results are independent of ANSI mode and the time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cupel.functions.columns import column, quote, quoted, require_columns
from cupel.functions.dates import utc_day, utc_midnight

# Candidate types for inference, narrowest first.
INFERRED_TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "decimal": DecimalType(38, 0),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
}

# Accepted value formats, as Java regular expressions.
_INTEGER_PATTERN = r"[+-]?\d++"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_BOOLEAN_PATTERN = r"(?i:true|false)"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"(?: \d\d:\d\d:\d\d)?"
_ISO_LOCAL_PATTERN = (
    _DATE_PATTERN + r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
)
_ISO_ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_LENIENT_ISO_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Every value in an accepted format starts with one of these characters.
_CASTABLE_FIRST_CHARS = "+-.0123456789tTfF"


def type_name(data_type: DataType) -> str:
    """Return the type name used in reports. Decimals omit their precision and scale."""
    return "decimal" if isinstance(data_type, DecimalType) else data_type.simpleString()


def _full_match_sql(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A{pattern}\z'"


def try_cast_sql(expr: str, data_type: DataType, iso_times: bool = False) -> str:
    """Return SQL that casts the SQL expression `expr` to `data_type`, yielding null for invalid values."""
    cast_sql = f"try_cast({expr} AS {data_type.simpleString()})"
    match data_type:
        case StringType():
            return expr
        case IntegralType() | DecimalType(scale=0):
            is_valid = _full_match_sql(expr, _INTEGER_PATTERN)
        case DecimalType():
            is_valid = _full_match_sql(expr, _NUMBER_PATTERN)
        case FractionalType():
            is_valid = f"{_full_match_sql(expr, _NUMBER_PATTERN)} AND abs({cast_sql}) < double('Infinity')"
        case BooleanType():
            is_valid = _full_match_sql(expr, _BOOLEAN_PATTERN)
        case DateType():
            is_valid = _full_match_sql(expr, _DATE_PATTERN)
        case TimestampNTZType():
            is_valid = _full_match_sql(expr, _TIMESTAMP_PATTERN)
        case TimestampType() if iso_times:
            return _iso_time_sql(expr, _ISO_ZONE_PATTERN)
        case TimestampType():
            is_valid = _full_match_sql(expr, _TIMESTAMP_PATTERN)
            cast_sql = f"timestamp_seconds(bigint(try_cast({expr} AS timestamp_ntz) - TIMESTAMP_NTZ '1970-01-01'))"
        case _:
            return cast_sql
    return f"CASE WHEN {is_valid} THEN {cast_sql} END"


def parse(col_name: str, data_type: DataType) -> Column:
    """Parse the string column `col_name` as `data_type`. Invalid values become null."""
    return F.expr(try_cast_sql(quote(col_name), data_type))


def type_bits(*type_names: str) -> int:
    """Encode a set of inferred types as a bitmask. A column's mask is the `bit_and` of its values' masks."""
    return sum(
        1 << index for index, name in enumerate(INFERRED_TYPES) if name in type_names
    )


def compatible_type_mask(col_name: str, iso_times: bool = False) -> Column:
    """Return the `type_bits` mask of the types each string in `col_name` can be cast to, or null for null values.

    This runs on every value in a delivery, so common cases are checked first and avoid expensive casts.
    """
    expr = quote(col_name)
    decimal_mask = type_bits("decimal", "double")
    bigint_mask = decimal_mask | type_bits("bigint")
    int_mask = bigint_mask | type_bits("int")

    def can_cast_sql(data_type: DataType) -> str:
        return f"({try_cast_sql(expr, data_type, iso_times)}) IS NOT NULL"

    return F.expr(f"""CASE
            WHEN {expr} IS NULL THEN NULL
            WHEN NOT contains('{_CASTABLE_FIRST_CHARS}', left({expr}, 1)) THEN 0
            WHEN {_full_match_sql(expr, _INTEGER_PATTERN)} THEN CASE
                WHEN length({expr}) <= 18
                    THEN IF(bigint({expr}) BETWEEN {-(2**31)} AND {2**31 - 1}, {int_mask}, {bigint_mask})
                WHEN {can_cast_sql(IntegerType())} THEN {int_mask}
                WHEN {can_cast_sql(LongType())} THEN {bigint_mask}
                WHEN {can_cast_sql(INFERRED_TYPES["decimal"])} THEN {decimal_mask}
                ELSE IF({can_cast_sql(DoubleType())}, {type_bits("double")}, 0) END
            WHEN {can_cast_sql(DoubleType())} THEN {type_bits("double")}
            WHEN {can_cast_sql(DateType())} THEN {type_bits("date", "timestamp")}
            WHEN {can_cast_sql(TimestampType())} THEN {type_bits("timestamp")}
            WHEN {_full_match_sql(expr, _BOOLEAN_PATTERN)} THEN {type_bits("boolean")}
            ELSE 0 END""")


def narrowest_type(mask: int | None) -> DataType:
    """Return the narrowest type in the mask, falling back to string if there is none or the column had no values."""
    for name, data_type in INFERRED_TYPES.items():
        if (mask or 0) & type_bits(name):
            return data_type
    return StringType()


def narrowest_type_name(mask_col: str) -> Column:
    """Return the name of the `narrowest_type` for each bitmask in `mask_col`."""
    cases = " ".join(
        f"WHEN {quote(mask_col)} & {type_bits(name)} <> 0 THEN '{name}'"
        for name in INFERRED_TYPES
    )
    return F.expr(f"CASE {cases} ELSE 'string' END")


def wider_types(data_type: DataType) -> list[DataType]:
    """Return the types that a stored column can be losslessly widened to, narrowest first."""
    return [LongType(), DoubleType()] if data_type == IntegerType() else []


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of `df` to match `schema` exactly.

    Extra columns are dropped and missing columns raise an error. Inferred types drift between deliveries, so
    mismatched types are cast, but the job fails if a cast would truncate a value or turn it into null.
    """
    require_columns(df.columns, schema.names, "business")
    if df.columns != schema.names:
        df = df.select(quoted(schema.names)).toDF(*schema.names)
    casts = {
        target_field.name: _checked_cast(source_field, target_field.dataType)
        for source_field, target_field in zip(df.schema, schema)
        if source_field.dataType != target_field.dataType
    }
    return df.withColumns(casts) if casts else df


def _checked_cast(field: StructField, data_type: DataType) -> Column:
    value = column(field.name)
    if isinstance(field.dataType, StringType) and isinstance(data_type, TimestampType):
        converted = F.expr(_iso_time_sql(quote(field.name), _LENIENT_ISO_ZONE_PATTERN))
    elif isinstance(field.dataType, StringType):
        converted = parse(field.name, data_type)
    elif {type(field.dataType), type(data_type)} == {DateType, TimestampType}:
        converted = (
            utc_day(value) if isinstance(data_type, DateType) else utc_midnight(value)
        )
    else:
        converted = value.try_cast(data_type)
    is_numeric = isinstance(field.dataType, NumericType) and isinstance(
        data_type, NumericType
    )
    is_valid = (
        converted.try_cast(field.dataType) == value
        if is_numeric
        else converted.isNotNull()
    )
    error_prefix = F.lit(
        f"column {field.name!r} holds a value that does not fit {data_type.simpleString()}: "
    )
    return F.when(value.isNull() | is_valid, converted).otherwise(
        F.raise_error(F.concat(error_prefix, value.cast("string")))
    )


def _iso_time_sql(expr: str, zone_pattern: str) -> str:
    """Return SQL that parses an ISO 8601 date or datetime as a timestamp, yielding null for invalid values.

    UTC is assumed unless the value ends in a time zone matching `zone_pattern`.
    """
    zoned_sql = f"""CASE
        WHEN {_full_match_sql(expr, _DATE_PATTERN)} THEN {expr} || ' 00:00:00Z'
        WHEN {_full_match_sql(expr, _ISO_LOCAL_PATTERN)} THEN {expr} || 'Z'
        WHEN {_full_match_sql(expr, _ISO_LOCAL_PATTERN + zone_pattern)} THEN {expr} END"""
    return f"try_cast({zoned_sql} AS timestamp_ltz)"
