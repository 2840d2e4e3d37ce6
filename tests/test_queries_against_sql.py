"""Tests that each query with a SQL equivalent returns the same rows as that SQL in DuckDB."""

import importlib
import pkgutil
from pathlib import Path

import duckdb
import pytest

from cupel import queries
from tests.helpers import assert_rows

SQL_STATEMENTS = queries.equivalent_sql()
QUERY_MODULES = [
    importlib.import_module(f"cupel.queries.{module_info.name}")
    for module_info in pkgutil.iter_modules(queries.__path__)
]


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_equivalent_sql(spark, data_dir, name):
    (query,) = [
        getattr(module, name) for module in QUERY_MODULES if hasattr(module, name)
    ]
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = conn.sql(SQL_STATEMENTS[name]).to_arrow_table()
    result_df = query(spark, data_dir)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, expected.to_pylist())
