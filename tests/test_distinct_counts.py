"""Tests for distinct value counts across table versions."""

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel import Strategy
from cupel.plans.reports import count_distinct_by_version
from tests.helpers import measure_rows_read

SCHEMA = "id int, place string, `Unit Price` double, memo string"
NAN = float("nan")


def test_parts_shared_across_versions_are_read_once(spark, lake):
    versions = [lake.table("silver.t").replace(spark.range(1000))]
    for start, end in [(990, 1010), (0, 0), (1005, 1025)]:
        versions.append(versions[-1].append(spark.range(start, end))[0])
    counts, n_read = measure_rows_read(
        spark, lambda: count_distinct_by_version(versions, Strategy.INSERT_ONLY)
    )
    assert counts == [{"id": 1000}, {"id": 1010}, {"id": 1010}, {"id": 1025}]
    assert n_read == 1040


def test_edge_case_counts_match_per_version_count_distinct(lake, frame):
    empty, _ = lake.table("silver.t").append(frame(SCHEMA))
    first, _ = empty.append(
        frame(
            SCHEMA,
            [(None,) * 4, (1, "", 0.0, None), (1, "", 0.0, None), (2, "a", NAN, None)],
        )
    )
    second, _ = first.append(
        frame(SCHEMA, [(1, "A", -0.0, "a"), (None, "a ", NAN, "a")])
    )
    widened = second.publish(
        StructType.fromDDL(SCHEMA.replace("id int", "id double")), second.parts
    )
    third, _ = widened.append(
        frame(widened.schema, [(1.0, "007", 1.0, None), (1.5, "7", None, "")])
    )
    rewritten = third.replace(frame(widened.schema, [(1.5, None, None, "b")]))
    versions = [
        empty,
        first,
        first,
        second,
        widened,
        third,
        rewritten,
        rewritten.publish(widened.schema, {}),
    ]
    count_exprs = [F.count_distinct(name).alias(name) for name in widened.schema.names]
    expected = [table.read().agg(*count_exprs).first().asDict() for table in versions]
    assert count_distinct_by_version(versions, Strategy.UPSERT) == expected
    assert count_distinct_by_version([], Strategy.UPSERT) == []
