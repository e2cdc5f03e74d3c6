"""Tests for retention, drift and reconciliation on datasets small enough to verify by hand."""

import math
from datetime import date

from lapsewise.analysis.drift import population_stability
from lapsewise.analysis.retention import cohort_retention, repurchase_curve
from lapsewise.cleaning.consistency import find_unreconciled_orders
from lapsewise.features.history import ExportHistory
from lapsewise.sources.literals import literal_table
from tests.helpers import assert_rows
from tests.marketplace import make_customer, exports, make_order


def make_history(spark, **purchase_dates: list[str]) -> ExportHistory:
    purchases = [
        (customer, day) for customer, days in purchase_dates.items() for day in days
    ]
    orders = [
        make_order(f"o{n}", customer, f"{day} 12:00:00")
        for n, (customer, day) in enumerate(purchases)
    ]
    customers = [make_customer(customer, customer) for customer in purchase_dates]
    return ExportHistory(exports(spark, raw_orders=orders, raw_customers=customers))


def test_customer_counts_once_per_month_in_first_purchase_cohort(spark):
    history = make_history(
        spark,
        a=["2023-12-31", "2024-02-01", "2024-02-09"],
        b=["2023-12-01"],
        c=["2024-03-05"],
    )
    december = date(2023, 12, 1)
    expected = [
        (december, 0, 2, 2, 2, 1.0),
        (december, 1, 0, 0, 2, 0.0),
        (december, 2, 2, 1, 2, 0.5),
        (december, 3, 0, 0, 2, 0.0),
        (date(2024, 3, 1), 0, 1, 1, 1, 1.0),
    ]
    assert_rows(cohort_retention(history), expected)


def test_repurchase_curve_right_censors_open_intervals(spark):
    history = make_history(
        spark,
        quick=["2024-01-01", "2024-01-01", "2024-01-03"],
        slow=["2024-01-01", "2024-01-11"],
        gone=["2024-01-01"],
        new=["2024-01-08"],
    )
    assert_rows(
        repurchase_curve(history),
        [("first", 2, 4, 1, 0.25), ("first", 10, 2, 1, 0.625)],
    )


def test_psi_is_zero_for_equal_distributions_and_detects_null_rate_drift(spark):
    schema = "same double, gappy double"
    baseline_df = literal_table(
        spark, [(1.0, 5.0), (1.0, 5.0), (2.0, 5.0), (2.0, None)], schema
    )
    current_df = literal_table(spark, [(1.0, 5.0), (2.0, None)], schema)
    assert_rows(
        population_stability(baseline_df, current_df, baseline_df.columns),
        [("same", 4, 2, 1.5, 1.5, 0.0), ("gappy", 4, 2, 5.0, 5.0, 0.25 * math.log(3))],
    )
    assert_rows(
        population_stability(baseline_df.where("false"), current_df, ["same"]),
        [("same", 0, 2, None, 1.5, None)],
    )


def test_reconciliation_flags_differences_above_one_cent(spark):
    order_ids = ["cent off", "typo", "short", "unpaid", "bare", "empty"]
    orders_df = literal_table(spark, zip(order_ids), "order_id string")
    items = [(order_id, 0.1, 0.2) for order_id in [*order_ids[:4], "short", "unknown"]]
    payments = [
        ("cent off", 0.31),
        ("typo", 30.0),
        ("short", 0.3),
        ("bare", 1.0),
        (None, 2.0),
    ]
    items_df = literal_table(
        spark, items, "order_id string, price double, freight_value double"
    )
    payments_df = literal_table(
        spark, payments, "order_id string, payment_value double"
    )
    assert_rows(
        find_unreconciled_orders(orders_df, items_df, payments_df),
        [
            ("typo", 0.3, 30.0, "overpaid"),
            ("short", 0.6, 0.3, "underpaid"),
            ("unpaid", 0.3, 0.0, "no_payment"),
            ("bare", 0.0, 1.0, "no_items"),
        ],
    )
