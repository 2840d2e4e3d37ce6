"""Prebuilt jobs and reports for a subscription business's data lake.

Every public function takes a SparkSession and the directory containing the input Parquet tables, and returns a
DataFrame. That directory is never modified: jobs that write tables use a new lake in scratch space.
"""

from importlib.resources import files


def equivalent_sql() -> dict[str, str]:
    """Return the equivalent DuckDB SQL for each query that can be expressed in SQL, keyed by query name."""
    sql_files = (
        file
        for file in files(__name__).joinpath("sql").iterdir()
        if file.name.endswith(".sql")
    )
    return dict(
        sorted((file.name.removesuffix(".sql"), file.read_text()) for file in sql_files)
    )
