"""Helpers for comparing results as multisets of rows."""

from collections import Counter
from uuid import uuid4

import pyarrow.parquet as pq


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_sorted_values(df, *columns):
    """Collect the rows as a sorted list of tuples, or of scalars if there is only one column."""
    rows = [
        tuple(row.values())
        for row in collect_rows(df.select(*columns) if columns else df)
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


def assert_rows(df, expected):
    """Assert that `df` has exactly the expected rows (tuples, or dicts with at least its columns), in any order."""

    def normalize_row(row):
        values = [row[name] for name in df.columns] if isinstance(row, dict) else row
        return tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in values
        )

    actual_counts = Counter(map(normalize_row, collect_rows(df)))
    expected_counts = Counter(map(normalize_row, expected))
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert not (
        unexpected or missing
    ), f"{df.columns}\nsurplus: {unexpected[:5]}\nmissing: {missing[:5]}"


def get_final_plan(df):
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_rows_read(spark, action):
    """Return the result of `action()` and the number of input records its Spark jobs read."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return result, sum(
        store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )
