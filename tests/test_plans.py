"""Tests for the built-in jobs against reference SQL queries."""

import inspect

import pytest

from lapsewise.plans import analysis, cleaning, features, quality, sql
from lapsewise.plans.sql import load_statement
from lapsewise.sources.scratch import materialize
from tests.events import recorded_events, find_unscalable_operators
from tests.helpers import assert_matches_sql
from tests.marketplace import write_exports

JOBS = {
    name: job
    for module in (cleaning, quality, features, analysis)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and (sql.FOLDER / f"{name}.sql").exists()
}
EXPORT_JOBS = [name for name in JOBS if name != "order_ledger_churn"]


def test_unpartitioned_window_is_detected_upstream_of_a_write(spark, tmp_path):
    with recorded_events(spark, tmp_path) as events:
        materialize(
            spark.range(9).selectExpr("row_number() OVER (ORDER BY id) AS place")
        ).collect()
    assert find_unscalable_operators(events)


def test_order_ledger_churn_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        features.order_ledger_churn(spark, sample_dir),
        sample_dir,
        load_statement("order_ledger_churn"),
    )


@pytest.mark.parametrize(
    ("job", "row_count"),
    [
        (quality.duplicate_audit, 8),
        (quality.fill_effect_report, 6),
        (quality.outlier_summary, 19),
        (quality.join_coverage_audit, 6),
        (cleaning.trim_payment_outliers, 0),
        (cleaning.dedup_keep_none, 0),
        (features.churn_feature_rows, 0),
        (features.training_set_funnel, 5),
        (analysis.churn_by_place, 0),
        (analysis.churn_window_sweep, 6),
        (analysis.monthly_churn_history, 0),
        (analysis.approx_active_customers, 0),
        (analysis.feature_contrast, 6),
        (analysis.rule_class_report, 0),
        (analysis.repurchase_curve, 0),
        (analysis.feature_drift, 0),
        (cleaning.clean_orders, 0),
        (cleaning.clean_products, 0),
    ],
)
def test_jobs_return_expected_row_count_for_empty_exports(
    spark, tmp_path, job, row_count
):
    assert len(job(spark, write_exports(tmp_path, {})).collect()) == row_count
