"""Spark expressions for parsing the CSV dialect of deliveries, shared by all CSV read paths.

The first record is the header. Cells are comma-delimited and records end with LF or CRLF. A cell that starts with a
quote preserves commas, line breaks and spaces up to the closing quote, and a doubled quote inside it is an escaped
quote. Any other quote is a literal character. Spaces and tabs around a cell, blank lines and a byte order mark are
ignored. An empty cell is null.

Spark's built-in CSV reader is not used for deliveries: it trims control characters, ends a record at U+FFFF, limits
the number of cells and does not report the cell count of a record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.functions.casts import try_cast_sql
from cupel.functions.columns import quote, quoted, to_sql_literal
from cupel.functions.frames import repartition_if_small

# The dialect as Java regular expressions. Possessive quantifiers ensure linear time and no recursion on long cells.
_OPEN_QUOTED_CELL = r'[ \t]*+"(?:[^"]++|"")*+'
_CELL = rf'(?:{_OPEN_QUOTED_CELL}"?+)?+[^,\n]*+'
_BLANK_LINES = r"(?:\A\x{FEFF})?+(?:[ \t]*+\r?+(?:\n|\z))*+"
_RECORD = rf'\G{_BLANK_LINES}(?!\z)([^"\n]*+(?!")|{_CELL}(?:,{_CELL})*+)'
_THROUGH_HEADER = rf"\A{_BLANK_LINES}{_CELL}(?:,{_CELL})*+"
_LEAVES_CELL_OPEN = rf"\A(?:{_CELL},)*+{_OPEN_QUOTED_CELL}\z"
_ENDS_INSIDE_CELL = rf'\A\x{{FEFF}}?+(?:[^"\n]*+\n|{_CELL}(?:,{_CELL})*+\n)*+(?:{_CELL},)*+{_OPEN_QUOTED_CELL}\z'

# SQL predicate that is true if the line `value` is not blank. The comma check lets most lines skip the regex.
HAS_TEXT = r"(contains(value, ',') OR NOT value RLIKE r'\A[ \t]*+\r?+\z')"

_RECORDS_PER_RUN = 2_000


def first_record(text: Column | str) -> Column:
    """Extract the first record without splitting it into cells, or an empty string if there is none."""
    return F.regexp_extract(text, _RECORD, 1)


def text_through_header(text: Column | str) -> Column:
    """Extract the text up to the LF that ends the first record, or the whole text if there is no such LF."""
    return F.regexp_extract(text, _THROUGH_HEADER, 0)


def ends_inside_cell(text: str) -> Column:
    """Check whether the SQL expression `text`, a whole file, ends inside an unclosed quoted cell."""
    return F.expr(f"""contains({text}, '"') AND {text} RLIKE r'{_ENDS_INSIDE_CELL}'""")


def split_records(files_df: DataFrame, text_col: str) -> DataFrame:
    """Explode each file into one row per `_record`, dropping `text_col`.

    Each row has its file's `_header_id` and the flags `_is_header` and `_is_unclosed`. An unclosed record extends to
    the end of the file because one of its cells is missing the closing quote.
    """
    passthrough_cols = quoted(files_df.drop(text_col).columns)
    split_df = files_df.select(
        *passthrough_cols,
        F.regexp_extract_all(text_col, F.lit(_RECORD), 1).alias("_records"),
    )
    last_index = "size(_records) - 1"
    unclosed_no = F.when(
        leaves_cell_open(f"get(_records, {last_index})"), F.expr(last_index)
    ).alias("_unclosed_no")
    annotated_df = split_df.select(
        "*", header_id("get(_records, 0)").alias("_header_id"), unclosed_no
    )
    records_df = annotated_df.selectExpr(
        "*", "posexplode_outer(_records) AS (_no, _record)"
    ).filter("_no >= 0")
    return records_df.selectExpr(
        *passthrough_cols,
        "_header_id",
        "_no = 0 AS _is_header",
        "_no <=> _unclosed_no AS _is_unclosed",
        "_record",
    )


def leaves_cell_open(record: str) -> Column:
    """Check whether the SQL expression `record` ends inside an unclosed quoted cell."""
    return F.expr(
        f"""contains({record}, '"') AND {record} RLIKE r'{_LEAVES_CELL_OPEN}'"""
    )


def raw_cells(record: str) -> str:
    """Build SQL that splits a record into raw cells, keeping quotes and padding but dropping a trailing CR."""
    line = (
        rf"IF(endswith({record}, '\r'), left({record}, length({record}) - 1), {record})"
    )
    quote_aware_split = rf"regexp_extract_all(',' || {line}, r'\G,({_CELL})', 1)"
    return f"""IF(contains({record}, '"'), {quote_aware_split}, split({line}, ','))"""


def cell_text(raw_cell: str) -> str:
    """Build SQL that trims and unquotes one element of `raw_cells`. An empty cell becomes null."""
    trimmed = rf"btrim({raw_cell}, ' \t')"
    unquoted = f"""replace(substring({trimmed}, 2, length({trimmed}) - 2), '""', '"')"""
    # Fast path, since most cells need no trimming or unquoting: space, tab and quote all sort before '#'.
    return rf"""CASE
        WHEN {raw_cell} >= '#' AND NOT (endswith({raw_cell}, ' ') OR endswith({raw_cell}, '\t')) THEN {raw_cell}
        WHEN {trimmed} IN ('', '""') THEN NULL
        WHEN {trimmed} LIKE '"%"' THEN {unquoted}
        ELSE {trimmed} END"""


def split_cells(record: str) -> Column:
    """Parse the SQL expression `record` into an array of cells, with nulls for empty cells."""
    return F.expr(f"transform({raw_cells(record)}, cell -> {cell_text('cell')})")


def header_id(record: str) -> Column:
    """Hash the column names in the SQL expression `record`, ignoring quoting and padding."""
    return F.xxhash64(F.to_json(split_cells(record)))


def headers(files_df: DataFrame, text_col: str = "csv_text") -> DataFrame:
    """Replace `text_col` with a `header` array of column names, dropping files that have no header."""
    headers_df = files_df.withColumn(text_col, first_record(text_col)).filter(
        F.col(text_col) != ""
    )
    return headers_df.withColumn("header", split_cells(quote(text_col))).drop(text_col)


def parse_typed_records(
    files_df: DataFrame, schema: StructType, text_col: str = "csv_text"
) -> DataFrame:
    """Parse files into one row per record, with the other columns of `files_df` followed by those of `schema`.

    Columns are matched by exact name against each file's own header. Missing columns, missing cells and values
    that cannot be cast become null. Extra cells are dropped.
    """
    return _records(files_df, schema, text_col).selectExpr(
        *quoted(files_df.drop(text_col).columns), *_alias_value_columns(schema)
    )


def parse_checked_records(
    files_df: DataFrame, schema: StructType, text_col: str = "csv_text"
) -> DataFrame:
    """Parse like `parse_typed_records`, adding `cells` and `faults` for malformed records; both are null otherwise.

    Each fault is a struct of `fault` (too_few_cells, too_many_cells or bad_value) and `column_name`.
    """
    checks = [
        ("too_few_cells", "*", "size(_raw) < _width"),
        ("too_many_cells", "*", "size(_raw) > _width"),
    ]
    checks += [
        ("bad_value", name, f"_text{n} IS NOT NULL AND _value{n} IS NULL")
        for n, name in enumerate(schema.names)
    ]
    faults_sql = ", ".join(
        f"IF({condition}, struct('{fault}' AS fault, {to_sql_literal(name)} AS column_name), NULL)"
        for fault, name, condition in checks
    )
    is_malformed = F.expr(" OR ".join(condition for *_, condition in checks))
    return _records(files_df, schema, text_col).select(
        *quoted(files_df.drop(text_col).columns),
        *map(F.expr, _alias_value_columns(schema)),
        F.when(is_malformed, split_cells("_record")).alias("cells"),
        F.when(is_malformed, F.expr(f"array_compact(array({faults_sql}))")).alias(
            "faults"
        ),
    )


def _records(files_df: DataFrame, schema: StructType, text_col: str) -> DataFrame:
    """Return one row per `_record`, with its `_raw` cells and the header's column count as `_width`.

    For the n-th column of `schema`, `_text<n>` holds the cell text and `_value<n>` its typed value.
    """
    passthrough_cols = quoted(files_df.drop(text_col).columns)
    split_df = files_df.select(
        *passthrough_cols,
        F.regexp_extract_all(text_col, F.lit(_RECORD), 1).alias("_records"),
    )
    with_header_df = split_df.withColumn("_header", split_cells("get(_records, 0)"))
    positions = ", ".join(
        f"int(array_position(_header, {to_sql_literal(name)}))" for name in schema.names
    )
    indexed_df = with_header_df.selectExpr(
        *passthrough_cols,
        "_records",
        f"array({positions}) AS _places",
        "size(_header) AS _width",
    )
    body = "slice(_records, 2, greatest(size(_records), 0))"
    records_df = indexed_df.selectExpr(
        *passthrough_cols,
        "_places",
        "_width",
        f"posexplode({body}) AS (_record_no, _record)",
    )
    # Splitting and casting cells dominates the cost, so first repartition long files in chunks of records.
    records_df = repartition_if_small(
        records_df, *passthrough_cols, F.expr(f"_record_no DIV {_RECORDS_PER_RUN}")
    )

    text_exprs = [
        f"{cell_text(f'get(_raw, _places[{n}] - 1)')} AS _text{n}"
        for n in range(len(schema))
    ]
    value_exprs = [
        f"{try_cast_sql(f'_text{n}', field.dataType)} AS _value{n}"
        for n, field in enumerate(schema)
    ]
    return (
        records_df.selectExpr("*", f"{raw_cells('_record')} AS _raw")
        .selectExpr("*", *text_exprs)
        .selectExpr("*", *value_exprs)
    )


def _alias_value_columns(schema: StructType) -> list[str]:
    return [f"_value{n} AS {quote(name)}" for n, name in enumerate(schema.names)]
