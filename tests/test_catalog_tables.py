"""Tests for loading into existing catalog tables created outside the loader."""

from itertools import count

import pytest
from pyspark.sql import DataFrameWriter

from cupel import CatalogLake, Lake, LoadSpec, Run, SchemaError, Strategy, run_silver
from cupel.functions.metadata import with_insert_metadata
from cupel.storage.catalog_lake import CatalogTable
from cupel.storage.files import Files
from tests.helpers import collect_sorted_values

SCHEMA = "id int, name string"
MAY = Run.at("2024-05-01")
JUNE = Run.at("2024-06-01")
TABLE_COUNTER = count()


@pytest.fixture
def lake(spark, tmp_path):
    schemas = {
        layer: f"{layer}_{next(TABLE_COUNTER)}" for layer in ("bronze", "silver")
    }
    for schema in schemas.values():
        spark.sql(f"CREATE SCHEMA {schema}")
    return CatalogLake(spark, str(tmp_path), schemas)


def set_up_existing_table(lake, frame, strategy, partition_by=()):
    existing_df = with_insert_metadata(
        frame(SCHEMA, [(1, "Ash"), (2, "Elm")]), strategy, MAY
    )
    existing_df.write.saveAsTable(
        lake.catalog_name("silver.trees"), partitionBy=list(partition_by)
    )
    frame(SCHEMA, [(2, "Oak"), (None, "Yew")]).write.saveAsTable(
        lake.catalog_name("bronze.trees")
    )
    return LoadSpec("trees", "trees.csv", "csv", strategy, ("id",))


@pytest.mark.parametrize(
    "strategy, names",
    [
        (Strategy.SCD2, "Ash Elm Oak Yew"),
        (Strategy.UPSERT, "Ash Oak Yew"),
        (Strategy.INSERT_ONLY, "Ash Elm Yew"),
    ],
)
def test_load_is_idempotent_and_preserves_table_type_and_partitioning(
    spark, lake, frame, strategy, names
):
    spec = set_up_existing_table(lake, frame, strategy, ["name"])
    table_name = lake.catalog_name("silver.trees")
    for _ in range(2):
        run_silver(lake, [spec], JUNE)
        assert collect_sorted_values(spark.table(table_name), "name") == names.split()
    assert spark.catalog.getTable(table_name).tableType == "MANAGED"
    assert [
        column.name
        for column in spark.catalog.listColumns(table_name)
        if column.isPartition
    ] == ["name"]


def test_externally_written_batch_is_merged_and_widens_column_types(spark, lake, frame):
    spec = set_up_existing_table(lake, frame, Strategy.INSERT_ONLY)
    run_silver(lake, [spec], JUNE)
    batch_df = frame("id bigint, name string", [(2**40, "Fir")])
    batch_df.write.saveAsTable(lake.catalog_name("bronze.trees"), mode="overwrite")
    run_silver(lake, [spec], JUNE)
    assert collect_sorted_values(
        spark.table(lake.catalog_name("silver.trees")), "id"
    ) == [None, 1, 2, 2**40]


@pytest.mark.parametrize("strategy", [Strategy.UPSERT, Strategy.INSERT_ONLY])
@pytest.mark.parametrize("has_written", [False, True])
def test_interrupted_write_is_applied_exactly_once(
    spark, lake, frame, monkeypatch, strategy, has_written
):
    spec = set_up_existing_table(lake, frame, strategy)
    insert_into = DataFrameWriter.insertInto

    def interrupt_write(*args, **kwargs):
        if has_written:
            insert_into(*args, **kwargs)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DataFrameWriter, "insertInto", interrupt_write)
        run_silver(lake, [spec], JUNE)
    run_silver(lake, [spec], JUNE)
    assert collect_sorted_values(
        spark.table(lake.catalog_name("silver.trees")), "id"
    ) == [None, 1, 2]


def test_view_based_lake_rejects_existing_table_name_before_writing(
    spark, lake, frame, tmp_path
):
    set_up_existing_table(lake, frame, Strategy.UPSERT)
    with pytest.raises(SchemaError, match="CatalogLake"):
        Lake(spark, str(tmp_path), catalog=True).table(
            f"{lake.schemas['silver']}.trees"
        )
    assert Files(spark).glob(f"{tmp_path}/*") == []


@pytest.mark.parametrize("before, after", [("orc", "orc"), ("csv", "parquet")])
def test_schema_change_preserves_file_format_unless_it_requires_options(
    spark, frame, tmp_path, before, after
):
    table_name = f"default.kept_as_{before}"
    rows = [(2**40, "two\nlines")]
    frame("id int, Provider string", [(1, "a")]).write.saveAsTable(table_name, before)
    CatalogLake(spark, str(tmp_path)).table(table_name).replace(
        frame("id bigint, Provider string", rows)
    )
    assert [tuple(row) for row in spark.table(table_name).collect()] == rows
    assert {
        path.rpartition(".")[2] for path in spark.table(table_name).inputFiles()
    } == {after}


@pytest.mark.parametrize(
    "strategy, names",
    [(Strategy.SCD2, "Ash Elm Oak Yew"), (Strategy.UPSERT, "Ash Oak Yew")],
)
def test_full_overwrite_is_not_range_partitioned_or_split_into_parts(
    spark, lake, frame, as_if_large, monkeypatch, strategy, names
):
    spec = set_up_existing_table(lake, frame, strategy)
    monkeypatch.setattr(
        type(spark.range(0)),
        "repartitionByRange",
        lambda *_: pytest.fail("the table is ordered"),
    )
    run_silver(lake, [spec], JUNE)
    assert (
        collect_sorted_values(spark.table(lake.catalog_name("silver.trees")), "name")
        == names.split()
    )
    assert lake.files.glob(f"{lake.home('silver.trees')}/*/_part=*") == []


@pytest.mark.parametrize("strategy", Strategy)
def test_row_count_needs_no_scan_after_null_keys_duplicates_or_empty_batch(
    spark, lake, frame, monkeypatch, strategy
):
    spec = set_up_existing_table(lake, frame, strategy)
    table_name = lake.catalog_name("silver.trees")
    run_silver(lake, [spec], JUNE)
    monkeypatch.setattr(
        type(spark.range(0)),
        "count",
        lambda _: pytest.fail("a table is scanned for its count"),
    )
    for rows in ([(None, None), (1, "Fir"), (3, "Box"), (3, "Box"), (3, None)], []):
        n_before = len(spark.table(table_name).collect())
        lake.table("bronze.trees").replace(frame(SCHEMA, rows))
        (outcome,) = run_silver(lake, [spec], JUNE)
        assert (outcome.n_batch, outcome.n_before) == (len(rows), n_before)
        assert (
            outcome.n_after
            == lake.table("silver.trees").count()
            == len(spark.table(table_name).collect())
        )


@pytest.mark.parametrize("shows_files", [True, False])
def test_row_count_is_recomputed_after_external_write(
    lake, frame, monkeypatch, shows_files
):
    if not shows_files:
        monkeypatch.setattr(CatalogTable, "files", lambda _: set())
    assert lake.table("bronze.trees").replace(frame(SCHEMA, [(1, "Ash")])).count() == 1
    for overwrite, n_rows in [(False, 3), (True, 2)]:
        frame(SCHEMA, [(2, "Elm")] * 2).write.insertInto(
            lake.catalog_name("bronze.trees"), overwrite
        )
        assert lake.table("bronze.trees").count() == n_rows
