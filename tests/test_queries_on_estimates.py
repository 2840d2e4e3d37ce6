"""Tests that approximate queries stay within their error bounds and key discovery matches an exhaustive search."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from cupel.queries import estimates, quality
from tests import models
from tests.helpers import assert_rows, collect_rows, read_table_rows
from tests.models import DECLARED_COLUMNS, complete, group_rows, get_column_values


def test_approx_key_counts(spark, data_dir):
    actual = {
        row["silver_table"]: row
        for row in collect_rows(estimates.approx_key_counts(spark, data_dir))
    }
    for name, rows in models.layer(data_dir, "silver").items():
        keys = models.read_load_specs(data_dir)[name]["keys"]
        assert actual[name]["n_rows"] == len(rows)
        assert actual[name]["n_null_keys"] == sum(
            None in get_column_values(row, keys) for row in rows
        )
        assert actual[name]["est_keys"] == pytest.approx(
            len(complete(rows, keys)), rel=0.05
        )
        assert actual[name]["est_business_rows"] == pytest.approx(
            len(group_rows(rows, DECLARED_COLUMNS[name])), rel=0.05
        )


def test_approx_extract_overlap(spark, data_dir):
    columns = ["depot_id", "product_id", "bin_code", "on_hand", "unit_cost"]
    rows_by_date = group_rows(
        read_table_rows(data_dir, "stock_extracts"), ["extract_date"]
    )
    row_sets = {
        day: set(group_rows(rows, columns)) for (day,), rows in rows_by_date.items()
    }
    exact_jaccard = {
        (a, b): len(row_sets[a] & row_sets[b]) / len(row_sets[a] | row_sets[b])
        for a, b in combinations(sorted(row_sets), 2)
    }
    actual = {
        (a, b): similarity
        for a, b, similarity in estimates.approx_extract_overlap(
            spark, data_dir
        ).collect()
    }
    assert actual == pytest.approx(exact_jaccard, abs=0.05)


def test_approx_loaded_key_screen(spark, data_dir):
    loaded_keys = {
        row["payment_id"] for row in read_table_rows(data_dir, "silver_payments")
    }
    batch_by_key = group_rows(
        read_table_rows(data_dir, "bronze_payments"), ["payment_id"]
    )
    result_df = estimates.approx_loaded_key_screen(spark, data_dir)
    assert_rows(
        result_df.drop("maybe_loaded"),
        [(key, len(rows)) for (key,), rows in batch_by_key.items() if key is not None],
    )
    rows = collect_rows(result_df)
    assert all(row["maybe_loaded"] for row in rows if row["payment_id"] in loaded_keys)
    false_positive_flags = [
        row["maybe_loaded"] for row in rows if row["payment_id"] not in loaded_keys
    ]
    assert sum(false_positive_flags) <= max(5, 0.02 * len(false_positive_flags))


def test_approx_amount_drift(spark, data_dir):
    layers = ("bronze", "silver")
    rows = [
        row | {"layer": layer}
        for layer in layers
        for row in read_table_rows(data_dir, f"{layer}_payments")
    ]
    groups = group_rows(
        [row for row in rows if row["amount"] is not None], ["layer", "currency"]
    )
    actual = group_rows(
        collect_rows(estimates.approx_amount_drift(spark, data_dir)),
        ["layer", "currency"],
    )
    assert actual.keys() == groups.keys()
    for group_key, (row,) in actual.items():
        amounts = sorted(payment["amount"] for payment in groups[group_key])
        assert row["n_amounts"] == len(amounts)
        for name, quantile in dict(p05=0.05, p50=0.5, p95=0.95).items():
            ranks = range(
                bisect_left(amounts, row[name]) + 1,
                bisect_right(amounts, row[name]) + 1,
            )
            assert any(
                abs(rank - quantile * len(amounts)) <= 0.01 * len(amounts) + 1
                for rank in ranks
            )


def test_key_discovery(spark, data_dir):
    columns = list(DECLARED_COLUMNS["subscriptions"])
    rows = [
        duplicates[0]
        for duplicates in group_rows(
            read_table_rows(data_dir, "bronze_subscriptions"), columns
        ).values()
    ]
    column_subsets = [
        subset
        for size in range(1, len(columns) + 1)
        for subset in combinations(columns, size)
    ]
    candidate_keys = {
        subset: n
        for subset in column_subsets
        if (n := len(complete(rows, subset))) and 10 * n >= 9 * len(rows)
    }
    minimal_keys = [
        subset
        for subset in candidate_keys
        if not any(set(other) < set(subset) for other in candidate_keys)
    ]
    expected = [
        (",".join(subset), len(subset), candidate_keys[subset], len(rows))
        for subset in minimal_keys
    ]
    assert_rows(quality.key_discovery(spark, data_dir), expected)
