"""Tests for the built-in reports on three synthetic customers, with hand-computed results."""

from datetime import date, datetime

import pytest

from lapsewise.features.history import ExportHistory
from lapsewise.features.snapshots import SnapshotTable, monthly_snapshots
from lapsewise.plans import analysis, features, quality
from lapsewise.sources.literals import literal_table
from lapsewise.sources.parquet import write_table
from tests.events import recorded_events, rows_read_by_tasks
from tests.helpers import NAN, assert_rows
from tests.marketplace import (
    make_customer,
    exports,
    make_order,
    timestamp_string,
    write_exports,
)

# Ann churned after January. Bob reactivated after 204 days with the latest order. Cy is new.
JAN_10, JAN_31, JUL_01, AUG_01 = (
    f"2023-{day} 00:00:00" for day in ("01-10", "01-31", "07-01", "08-01")
)
SAMPLE_EXPORTS = {
    "raw_orders": [
        ("a1", "ann", "delivered", JAN_10, JAN_10, JAN_10, JAN_31, JAN_10),
        make_order("b1", "bob before", "2023-01-09 00:00:00"),
        make_order("b2", "bob", AUG_01),
        ("c1", "cy", "delivered", JUL_01, None, JUL_01, "never", JUL_01),
        make_order("no status", "cy", JUL_01, None),
    ],
    "raw_customers": [
        ("ann", "Ann", 1, "rio", "rj"),
        ("bob before", "Bob", 9, "lins", "sp"),
        ("bob", "Bob", 1, "RIO", "RJ"),
        ("cy", "Cy", 2, "rio", "sp"),
    ],
    "raw_order_items": [
        ("a1", 1, "lamp", "s1", JAN_10, 400.0, 1.0),
        ("a1", 2, "lamp", "s1", JAN_10, 500.0, 1.0),
        ("b1", 1, "lamp", "s1", JAN_10, 9.0, 1.0),
        ("b2", 1, "mystery", "s2", JAN_10, 19.0, 1.0),
        ("c1", 1, "lamp", None, JAN_10, 11.0, 1.0),
    ],
    "raw_payments": [
        ("a1", 1, "card", 3, 902.0),
        ("b1", 1, None, 1, 10.0),
        ("b2", 1, "card", 1, None),
        *(("c1", n, "voucher", 1, 1.0) for n in range(12)),
        ("no status", 1, "card", 1, 5.0),
    ],
    "raw_reviews": [
        ("r1", "a1", 1, None, "late", JAN_31, "2023-02-01 00:00:00"),
        ("r2", "b1", 4, "Fine", "fine", JAN_10, JAN_31),
        ("r3", "c1", 5, "Good", None, JUL_01, "soon"),
        ("r4", "c1", 3, "Fair", None, JUL_01, JUL_01),
    ],
    "raw_products": [("lamp", "casa", *[None] * 7)],
    "raw_sellers": [("s1", 1, "Rio", "rj")],
    "raw_geolocation": [(1, lat, 5.0, "x", "rj") for lat in (1.0, 2.0, None)],
}
EXPECTED = {
    analysis.churn_by_place: [
        ("city", "RJ", "Rio", 2, 1, 0.5),
        ("city", "SP", "Rio", 1, 0, 0.0),
        ("state", "RJ", None, 2, 1, 0.5),
        ("state", "SP", None, 1, 0, 0.0),
        ("all", None, None, 3, 1, 1 / 3),
    ],
    analysis.churn_map_by_zip: [
        (1, 2, 1, 0.5, 2, 1.5, 5.0),
        (2, 1, 0, 0.0, 0, None, None),
    ],
    analysis.churn_by_category: [
        ("Casa", 3, 2, 1, 0.5, 909.0, 900.0),
        ("Unknown", 1, 1, 0, 0.0, 19.0, 0.0),
    ],
    analysis.churn_by_seller: [
        ("s1", "RJ", 2, 2, 1, 0.5, 2.5),
        ("s2", None, 1, 1, 0, 0.0, None),
    ],
    analysis.churn_by_delivery_delay: [
        ("late", 1, 1, 1.0),
        ("on_time", 1, 0, 0.0),
        ("unknown", 1, 0, 0.0),
    ],
    analysis.churn_window_sweep: [
        (30, 3, 2, 2 / 3, 1),
        *((window_days, 3, 1, 1 / 3, 1) for window_days in (60, 90, 180)),
        *((window_days, 3, 0, 0.0, 0) for window_days in (270, 365)),
    ],
    analysis.monthly_churn_history: [
        (date(2023, 1, 1), 2, 0, 2, 0, 0),
        *((date(2023, month, 1), 2, 0, 0, 0, 0) for month in range(2, 7)),
        (date(2023, 7, 1), 3, 2, 1, 2, 0),
        (date(2023, 8, 1), 3, 1, 0, 0, 1),
    ],
    quality.city_spelling_merges: [("Rio", 3, 4, "rio")],
    quality.fill_effect_report: [
        ("product_category_name_english", 1, 1, 1, 0, 0),
        ("order_approved_at", 5, 1, 1, 0, 0),
        ("order_delivered_carrier_date", 5, 0, 0, 1, 1),
        ("order_delivered_customer_date", 5, 1, 1, 1, 1),
        ("review_comment_title", 4, 1, 1, 0, 0),
        ("review_comment_message", 4, 2, 2, 0, 0),
    ],
    quality.filled_time_audit: [
        (
            "c1",
            "order_delivered_customer_date",
            "delivered",
            datetime(2023, 7, 1),
            datetime(2023, 1, 31),
            1,
        )
    ],
    quality.payment_reconciliation: [
        ("b2", 20.0, 0.0, "missing_amount"),
        ("no status", 0.0, 5.0, "no_items"),
    ],
    features.join_fanout_profile: [
        (2, 1, 1, 1, 2),
        (1, 0, 1, 1, 1),
        (1, 0, 0, 1, 1),
        (0, 12, 2, 1, 24),
    ],
    features.lost_high_spenders: [("Ann", 1, 902.0, 203, 1.0)],
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("shop"), SAMPLE_EXPORTS)


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_expected_rows(spark, shop_dir, job):
    assert_rows(job(spark, shop_dir), EXPECTED[job])


def test_order_ledger_reference_date_includes_orders_with_null_customer(
    spark, tmp_path
):
    rows = [
        (1, datetime(2023, 1, 1), 10.0),
        (1, datetime(2022, 1, 1), NAN),
        (2, datetime(2023, 1, 2), None),
        (3, None, 1.0),
        (None, datetime(2023, 7, 1), 1.0),
    ]
    schema = "o_custkey bigint, o_orderdate timestamp_ntz, o_totalprice double"
    write_table(literal_table(spark, rows, schema), tmp_path, "orders")
    assert_rows(
        features.order_ledger_churn(spark, str(tmp_path)),
        [(1, 2, 10.0, 181, 1), (2, 1, None, 180, 0)],
    )


def test_snapshots_are_point_in_time_and_redo_overwrites_one_partition(
    spark, shop_dir, tmp_path
):
    def make_snapshot(month, ann_payments=(902.0, 3.0)):
        as_of = date(2023, month, 1)
        recency_days = (as_of - date(2023, 1, 10)).days
        churn_label = 1 if month == 2 else None
        ann_reviews = (None, 0) if month == 2 else (1.0, 1)
        yield as_of, "Ann", 1, ann_payments[0], recency_days, ann_payments[
            1
        ], *ann_reviews, churn_label
        yield as_of, "Bob", 1, None, recency_days + 1, None, 4.0, 1, churn_label

    other_rows = [row for month in (2, 4, 5, 6, 7) for row in make_snapshot(month)]
    other_rows.append((date(2023, 8, 1), "Cy", 1, 12.0, 31, 1.0, 3.0, 1, None))
    backfilled = features.backfill_feature_history(spark, shop_dir, str(tmp_path))
    assert_rows(backfilled, [*other_rows, *make_snapshot(3)])

    other_files = set(tmp_path.glob("*/snapshot_date=2023-0[!3]-01/*"))
    table = SnapshotTable(spark, tmp_path)
    table.redo(
        ExportHistory(exports(spark, **SAMPLE_EXPORTS | {"raw_payments": []})),
        date(2023, 3, 15),
    )
    assert_rows(
        table.read(), [*other_rows, *make_snapshot(3, ann_payments=(None, None))]
    )
    assert other_files and all(file.exists() for file in other_files)


def test_months_without_a_purchase_or_review_are_not_shuffled(spark, tmp_path):
    customers = [f"p{n}" for n in range(100)]
    orders = [
        make_order(customer, customer, timestamp_string(400)) for customer in customers
    ]
    tables = exports(
        spark,
        raw_orders=[*orders, make_order("latest", "stranger", timestamp_string(0))],
        raw_customers=[make_customer(customer, customer) for customer in customers],
    )
    snapshots = monthly_snapshots(ExportHistory(tables))
    with recorded_events(spark, tmp_path) as events:
        assert len(snapshots.collect()) == 6 * len(customers)
    assert max(map(sum, rows_read_by_tasks(events))) < 2 * len(customers)
