"""Tests for incremental ingestion of drop folders into cleaned tables. Dirty data is synthetic."""

from datetime import datetime

import pytest

from lapsewise.cleaning.drop_tables import DropFolderTables
from lapsewise.sources.versions import VersionedTable
from tests.helpers import assert_rows, write_files

ORDERS_HEADER = "order_id,order_status,order_delivered_customer_date\n"
PAYMENTS_HEADER = (
    "order_id,payment_sequential,payment_type,payment_installments,payment_value\n"
)
REVIEWS_HEADER = "order_id,review_score,review_comment_title\n"
INITIAL_FILES = {
    "b/orders.csv": f"{ORDERS_HEADER}o1,late,\no2,sent,2024-01-01 00:00:00\no3,sent,soon\n",
    "b/payments.csv": f"{PAYMENTS_HEADER}o1,1,card,3.0,10\no1,1,CARD,3,10\no2,1,card,x,5\no2,1,a,1,1,1\n",
    "b/reviews.csv": f"{REVIEWS_HEADER}o1,5.00,\no1,5,No Title\n",
}
LATE_ARRIVING_FILES = {
    "a/orders.csv": f"{ORDERS_HEADER}o1,sent,2024-01-03 00:00:00\n",
    "a/payments.csv": f"{PAYMENTS_HEADER}o1,1,card,3,1e1\n",
}


def overview(tables):
    order_columns = ("order_id", "order_status", "order_delivered_customer_date")
    return tables.order_overview().select(
        *order_columns, *tables.order_overview().columns[-4:]
    )


def test_incremental_ingestion_handles_interruptions_and_replays(
    spark, tmp_path, monkeypatch
):
    initial_dir = write_files(tmp_path / "1", INITIAL_FILES)
    late_dir = write_files(tmp_path / "2", LATE_ARRIVING_FILES)
    tables = DropFolderTables(spark, tmp_path / "out")
    assert tables.ingest("first", initial_dir)
    initial_rows = [
        ("o1", "late", None, 2, 20.0, 2, 5.0),
        ("o2", "sent", datetime(2024, 1, 1), 1, 5.0, 0, None),
        ("o3", "sent", datetime(2024, 1, 1), 0, None, 0, None),
    ]

    def interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(VersionedTable, "rewrite", interrupt)
        tables.ingest("second", late_dir)
    assert_rows(overview(tables), initial_rows)

    batches = [
        ("second", late_dir),
        ("first", initial_dir),
        ("first again", initial_dir),
    ]
    assert [tables.ingest(*batch) for batch in batches] == [True, False, True]
    assert_rows(
        overview(tables),
        [
            ("o1", "sent", datetime(2024, 1, 3), 2, 20.0, 2, 5.0),
            initial_rows[1],
            ("o3", "sent", datetime(2024, 1, 2), 0, None, 0, None),
        ],
    )
    assert_rows(
        tables.quarantined(),
        [("b", "payments.csv", 4, "too_many_fields", "o2,1,a,1,1,1")],
    )
    assert_rows(
        tables.problems().where(
            "problem != 'absent_column' OR column_name = 'review_id'"
        ),
        [
            ("unfit_number", "b", "payments.csv", 3, "payment_installments", "x"),
            (
                "unreadable_time",
                "b",
                "orders.csv",
                3,
                "order_delivered_customer_date",
                "soon",
            ),
            ("absent_column", "b", "reviews.csv", None, "review_id", None),
        ],
    )
