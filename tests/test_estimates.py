"""Approximate jobs stay within their error bounds relative to the exact results."""

import math

import pytest

from lapsewise.plans import analysis, features, quality
from lapsewise.plans.sql import load_statement
from tests.helpers import assert_rows, run_sql


def exact_result(data_dir, name):
    return run_sql(data_dir, load_statement(name)).df()


def assert_near_quantile(estimate, values, p):
    """Assert that the estimate of quantile p has a relative rank error of at most 0.001."""
    sorted_values, n = sorted(values), len(values)
    if not sorted_values:
        assert estimate is None
        return
    min_rank = max(math.floor((p - 0.001) * n), 1)
    max_rank = min(math.ceil((p + 0.001) * n) + 1, n)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_outlier_fences(spark, data_dir):
    cells = exact_result(data_dir, "numeric_cells")
    rows = quality.approx_outlier_fences(spark, data_dir).collect()
    assert len(rows) == 19
    for row in rows:
        values = cells.value[
            (cells.table_name == row.table_name)
            & (cells.column_name == row.column_name)
        ]
        assert row.value_count == len(values)
        assert_near_quantile(row.q1, values, 0.25)
        assert_near_quantile(row.q3, values, 0.75)
        outliers = [
            value
            for value in values
            if not row.lower_fence - 1e-9 <= value <= row.upper_fence + 1e-9
        ]
        assert row.outlier_count == len(outliers)


def test_approx_status_medians(spark, data_dir):
    orders = exact_result(data_dir, "kept_orders")
    rows = quality.approx_status_medians(spark, data_dir).collect()
    assert len(rows) == 2 * orders.order_status.nunique()
    for row in rows:
        timestamps = orders[row.column_name][orders.order_status == row.order_status]
        assert (row.value_count, row.missing_count) == (
            timestamps.count(),
            timestamps.isna().sum(),
        )
        assert_near_quantile(row.median_time, timestamps.dropna(), 0.5)


def test_approx_duplicate_audit(spark, data_dir):
    deduped = (
        exact_result(data_dir, "duplicate_audit").set_index("table_name").rows_after
    )
    row_counts = (
        exact_result(data_dir, "export_sizes").set_index("table_name").row_count
    )
    rows = quality.approx_duplicate_audit(spark, data_dir).collect()
    assert sorted(row.table_name for row in rows) == sorted(deduped.index)
    for row in rows:
        assert row.distinct_estimate == pytest.approx(
            deduped[row.table_name], rel=0.02, abs=2
        )
        assert (
            row.distinct_estimate + row.removed_estimate
            == row.row_count
            == row_counts[row.table_name]
        )


def test_approx_high_spenders(spark, data_dir):
    joined = exact_result(data_dir, "merge_order_rows")
    rows = features.approx_high_spenders(spark, data_dir).collect()
    (threshold,) = {row.spend_threshold for row in rows}
    assert_near_quantile(threshold, joined.payment_value.dropna(), 0.9)
    max_payments = joined.groupby("customer_unique_id").payment_value.max()
    assert_rows(
        rows,
        [
            (
                customer,
                None if math.isnan(value) else value,
                threshold,
                int(value > threshold),
            )
            for customer, value in max_payments.items()
        ],
    )


def test_approx_active_customers(spark, data_dir):
    expected = sorted(
        run_sql(data_dir, load_statement("active_people_by_day")).fetchall()
    )
    actual = sorted(analysis.approx_active_customers(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=0.05, abs=2
    )
