"""Tests for string parsing, type inference and conforming a batch to a table schema."""

from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from cupel import SchemaError
from cupel.functions.casts import (
    INFERRED_TYPES,
    conform_to_schema,
    compatible_type_mask,
    narrowest_type_name,
    parse,
)
from cupel.functions.columns import resolve_column_names
from tests import models
from tests.helpers import assert_rows, collect_sorted_values

CAST_INPUTS = [
    *"0 -0 +7 007 2147483647 2147483648 -2147483648 -2147483649 1.0 1. .5 -1e3 1E+2 1e 1d 0x1F 1_000 1,5 - .".split(),
    *"true FALSE True t yes NaN Infinity n/a null 2024 2024-02-29 2023-02-29 2024-2-9 2024-02-29T10:00:00".split(),
    *[
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "0" * 25 + "1",
        "9" * 38,
        "9" * 39,
        " 1",
        "1\n",
        "١",
    ],
    *[
        "2024-03-10 02:30:00",
        "2024-03-10 24:00:00",
        "2024-03-10 02:30",
        "1500-01-01 00:00:01",
        None,
    ],
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_enforces_strict_format_for_each_type(frame, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    texts_df = frame("text string", [(text,) for text in CAST_INPUTS])
    parsed_df = texts_df.select(
        "text",
        *[
            parse("text", data_type).alias(name)
            for name, data_type in INFERRED_TYPES.items()
        ]
    )
    assert_rows(
        parsed_df,
        [
            (text, *[models.parse_value(text, name) for name in INFERRED_TYPES])
            for text in CAST_INPUTS
        ],
    )


def test_infers_narrowest_compatible_type(frame):
    texts_df = frame("text string", [(text,) for text in CAST_INPUTS]).withColumn(
        "bits", compatible_type_mask("text")
    )
    expected = [(text, models.infer_type([text])) for text in CAST_INPUTS]
    assert_rows(texts_df.select("text", narrowest_type_name("bits")), expected)


def test_conform_reorders_widens_and_drops_columns(frame):
    batch_df = frame(
        "extra int, DAY string, id int, price int",
        [(9, "2024-06-01", 1, 5), (9, None, 2, None)],
    )
    conformed_df = conform_to_schema(
        batch_df, StructType.fromDDL("id bigint, price double, day date")
    )
    assert conformed_df.dtypes == [
        ("id", "bigint"),
        ("price", "double"),
        ("day", "date"),
    ]
    assert collect_sorted_values(conformed_df) == [
        (1, 5.0, date(2024, 6, 1)),
        (2, None, None),
    ]


def test_conform_parses_iso_timestamp_strings(frame):
    texts = [
        "2024-06-01",
        "2024-06-01T00:00:00",
        "2024-06-01 00:00:00.000Z",
        "2024-06-01T02:00:00+02:00",
    ]
    conformed_df = conform_to_schema(
        frame("at string", zip(texts)), StructType.fromDDL("at timestamp")
    )
    assert collect_sorted_values(conformed_df) == [
        models.to_utc_midnight(date(2024, 6, 1))
    ] * len(texts)


@pytest.mark.parametrize(
    "schema, value", [("n double", 1.5), ("n bigint", 2**40), ("n string", "n/a")]
)
def test_conform_raises_on_lossy_cast(frame, schema, value):
    with pytest.raises(PySparkException, match="does not fit int"):
        conform_to_schema(
            frame(schema, [(value,)]), StructType.fromDDL("n int")
        ).collect()


def test_conform_raises_on_missing_column(frame):
    with pytest.raises(SchemaError, match="price"):
        conform_to_schema(frame("id int"), StructType.fromDDL("id int, price double"))


def test_resolves_case_insensitive_column_name_collisions():
    assert resolve_column_names(["id", "ID", "Id"]) == ["id", "ID_2", "Id_3"]
    assert resolve_column_names(
        ["Name", "name", "jobrunid"], ["name"], ["jobrunid"]
    ) == ["Name_2", "name", "jobrunid_2"]
