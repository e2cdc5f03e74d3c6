"""Test that streaming output matches batch output despite out-of-order data, restarts and replays."""

import os
from datetime import datetime
from pathlib import Path

from lapsewise.cleaning.tables import clean_customers, with_parsed_timestamps
from lapsewise.plans import cleaning
from lapsewise.plans.sql import load_statement
from lapsewise.schema import (
    ORDER_TIMESTAMPS,
    TYPED_ORDER_COLUMNS,
    to_ddl,
    export_schema,
)
from lapsewise.streaming.churn import ActivityPeriods, ChurnLabels
from lapsewise.streaming.cleaning import (
    CleanCustomers,
    CleanPayments,
    DailyMissingProfile,
)
from lapsewise.streaming.job import read_parquet_stream
from lapsewise.streaming.orders import IngestOrderFiles, OrderPayments
from tests.events import recorded_events, rows_read_by_tasks
from tests.helpers import NAN, assert_matches_sql, assert_rows
from tests.marketplace import (
    make_skewed_exports,
    make_customer,
    make_export,
    numbered,
    make_order,
    timestamp_string,
    write_export,
)


class Inbox:
    """A landing directory for one export's Parquet files, exposed as a streaming source."""

    def __init__(self, spark, root: Path, name: str):
        self._folder, self._name = root / name, name
        self._folder.mkdir()
        self.stream = read_parquet_stream(spark, self._folder, export_schema(name))

    def deliver(self, numbered_rows: list[tuple]) -> None:
        write_export(
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet",
            self._name,
            numbered_rows,
        )


def crash_before_last_commit(job) -> None:
    """Simulate a crash between writing the last micro-batch and committing it to the checkpoint."""
    commits_dir = Path(str(job.folder)) / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_restart(job, *inputs) -> None:
    """Process the available input, simulate a crash, and restart to replay the last micro-batch."""
    job.start(*inputs).awaitTermination()
    crash_before_last_commit(job)
    job.start(*inputs).awaitTermination()


def test_out_of_order_customers_match_batch_output(spark, tmp_path, awkward_dir):
    inbox = Inbox(spark, tmp_path, "raw_customers")
    job = CleanCustomers(spark, tmp_path / "job", availableNow=True)
    rows = numbered(make_skewed_exports()["raw_customers"])
    for batch in (rows[200:], rows[100:200], rows[:100]):
        inbox.deliver(batch)
        run_with_restart(job, inbox.stream)
    assert_matches_sql(job.read(), awkward_dir, load_statement("clean_customers"))


def test_payments_are_deduplicated_across_micro_batches(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "raw_payments")
    job = CleanPayments(spark, tmp_path / "job", availableNow=True)
    batches = [
        [(1, "o", 1, "e-wallet", 1, NAN), (2, None, 1, "card", 1, 0.0)],
        [(3, "o", 1, "E-WALLET", 1, None)],
        [(4, "o", 1, "e-wallet", 1, None), (5, None, 1, "card", 1, -0.0)],
    ]
    for batch in batches:
        inbox.deliver(batch)
        run_with_restart(job, inbox.stream)
    assert_rows(
        job.read(), [*[("o", 1, "E-Wallet", 1, None)] * 2, (None, 1, "Card", 1, 0.0)]
    )


def test_duplicate_payments_are_partially_aggregated_before_shuffle(
    spark, tmp_path, capsys
):
    inbox = Inbox(spark, tmp_path, "raw_payments")
    inbox.deliver(numbered([("o", 1, "card", 1, 5.0)] * 1000))
    job = CleanPayments(spark, tmp_path / "job", availableNow=True)
    query = job.start(inbox.stream)
    query.awaitTermination()
    assert job.read().count() == 1
    query.explain()
    assert "partial_min" in capsys.readouterr().out.split("Exchange")[-1]


def test_late_orders_update_daily_missing_profile(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "raw_orders")
    job = DailyMissingProfile(spark, tmp_path / "job", availableNow=True)
    batches = [
        [
            make_order("a", "c", "2022-01-01 23:59:59"),
            make_order("b", None, "yesterday"),
        ],
        [make_order("c", "c", "2024-01-01 00:00:00")],
        [make_order("d", None, "2022-01-01 00:00:00")],
    ]
    for batch in batches:
        inbox.deliver(numbered(batch))
        run_with_restart(job, inbox.stream)
    assert job.read().count() == 3 * 8
    assert_rows(
        job.read()
        .where("column_name = 'customer_id'")
        .selectExpr("string(purchase_date)", "row_count", "missing_share"),
        [("2022-01-01", 2, 0.5), ("2024-01-01", 1, 0.0), (None, 1, 1.0)],
    )


def test_payments_join_to_orders_regardless_of_arrival_order(spark, tmp_path):
    orders = Inbox(spark, tmp_path, "raw_orders")
    payments = Inbox(spark, tmp_path, "raw_payments")
    job = OrderPayments(spark, tmp_path / "job", availableNow=True)

    payments.deliver([(1, "late", 1, "card", 1, 5.0), (2, "never", 1, "card", 1, 9.0)])
    orders.deliver(
        [
            (5, *make_order("early", "c1", timestamp_string())),
            (6, *make_order(None, "c", timestamp_string())),
        ]
    )
    run_with_restart(job, orders.stream, payments.stream)
    assert_rows(job.read(), [("early", "c1", "delivered", 0, None)])

    payments.deliver(
        [
            (3, "late", 1, "card", 1, 5.0),
            (4, "late", 1, "CARD", 1, 5.0),
            (5, "early", 1, "card", 1, NAN),
        ]
    )
    run_with_restart(job, orders.stream, payments.stream)
    orders.deliver(
        [
            (7, *make_order("late", None, timestamp_string())),
            (8, *make_order("early", "c9", timestamp_string())),
        ]
    )
    payments.deliver([(6, "early", 2, "card", 1, 2.5)])
    run_with_restart(job, orders.stream, payments.stream)
    assert_rows(
        job.read(),
        [("early", "c1", "delivered", 1, 2.5), ("late", None, "delivered", 2, 10.0)],
    )


def test_each_order_file_is_ingested_exactly_once(spark, tmp_path):
    job = IngestOrderFiles(spark, tmp_path / "job", availableNow=True)
    csv_by_folder = {
        "2024/a": (
            "order_status,order_id,order_approved_at\n"
            '"two\nlines",o1,2024-03-10 02:30:00\n'
            "x,o2,soon,extra\n"
        ),
        "2024/b": "",
        "c": "\ufefforder_id,channel\r\no3,web\r\no3,web",
    }
    for folder, content in csv_by_folder.items():
        (tmp_path / "drops" / folder).mkdir(parents=True)
        for name in ("orders.csv", "orders.csv.bak"):
            (tmp_path / "drops" / folder / name).write_bytes(content.encode())
        run_with_restart(job, tmp_path / "drops")
    assert_rows(
        job.read().select("folder", "order_id", "order_status", "order_approved_at"),
        [
            ("2024/a", "o1", "two\nlines", datetime(2024, 3, 10, 2, 30)),
            *[("c", "o3", None, None)] * 2,
        ],
    )
    assert_rows(
        job.quarantined(),
        [("2024/a", "orders.csv", 2, "too_many_fields", "x,o2,soon,extra")],
    )


def test_ingestion_does_not_launch_one_task_per_folder(spark, tmp_path):
    num_folders = 40 * spark.sparkContext.defaultParallelism
    for i in range(num_folders):
        (tmp_path / "drops" / str(i)).mkdir(parents=True)
        (tmp_path / "drops" / str(i) / "orders.csv").write_text(f"order_id\no{i}\n")
    job = IngestOrderFiles(spark, tmp_path / "job", availableNow=True)
    original_conf = spark.conf.getAll
    with recorded_events(spark, tmp_path) as events:
        query = job.start(tmp_path / "drops")
        assert spark.streams.get(query.id)
        query.awaitTermination()
    assert max(map(len, rows_read_by_tasks(events))) <= num_folders / 4
    assert spark.conf.getAll == original_conf
    assert_rows(
        job.read().select("folder", "order_id"),
        [(str(n), f"o{n}") for n in range(num_folders)],
    )


def test_files_with_old_modification_times_are_ingested(spark, tmp_path):
    payments_job = CleanPayments(spark, tmp_path / "payments", availableNow=True)
    orders_job = IngestOrderFiles(spark, tmp_path / "orders", availableNow=True)
    for year in (2024, 2022):
        folder = tmp_path / "in" / str(year)
        write_export(
            folder / "paid.parquet",
            "raw_payments",
            [(1, f"o{year}", 1, "card", 1, 5.0)],
        )
        (folder / "orders.csv").write_text(f"order_id\no{year}\n")
        for path in folder.iterdir():
            os.utime(path, (datetime(year, 1, 1).timestamp(),) * 2)
        schema = export_schema("raw_payments")
        stream = read_parquet_stream(
            spark, tmp_path / "in", schema, pathGlobFilter="*.parquet"
        )
        payments_job.start(stream).awaitTermination()
        orders_job.start(tmp_path / "in").awaitTermination()
    for job in (payments_job, orders_job):
        assert_rows(job.read().select("order_id"), [("o2022",), ("o2024",)])


def test_churn_labels_match_batch_output(spark, tmp_path, awkward_dir):
    orders = cleaning.clean_orders(spark, awkward_dir)
    customers = cleaning.clean_customers(spark, awkward_dir)
    job = ChurnLabels(spark, tmp_path / "job", availableNow=True)
    for year_filter in ("= 2023", "= 2024", "< 2023"):
        orders.where(f"year(order_purchase_timestamp) {year_filter}").write.parquet(
            str(tmp_path / "in"), "append"
        )
        run_with_restart(
            job,
            read_parquet_stream(spark, tmp_path / "in", to_ddl(TYPED_ORDER_COLUMNS)),
            customers,
        )
    assert_matches_sql(job.read(), awkward_dir, load_statement("churn_labels"))


def test_late_order_merges_activity_periods_and_unmatched_order_triggers_churn(
    spark, tmp_path
):
    customers = clean_customers(
        make_export(spark, "raw_customers", [make_customer("c", "p")])
    )
    job = ActivityPeriods(spark, tmp_path / "job", availableNow=True)

    def ingest_and_get_periods(*orders):
        with_parsed_timestamps(
            make_export(spark, "raw_orders", orders), ORDER_TIMESTAMPS
        ).write.parquet(str(tmp_path / "in"), "append")
        run_with_restart(
            job,
            read_parquet_stream(spark, tmp_path / "in", to_ddl(TYPED_ORDER_COLUMNS)),
            customers,
        )
        return (
            job.read()
            .orderBy("first_purchase")
            .select("order_count", "outcome")
            .collect()
        )

    initial_orders = [
        make_order("a", "c", timestamp_string(600)),
        make_order("b", "c", timestamp_string(240)),
        make_order("b2", "c", timestamp_string(240)),
    ]
    assert ingest_and_get_periods(*initial_orders) == [(1, "won_back"), (2, "active")]
    assert ingest_and_get_periods(
        make_order("between", "c", timestamp_string(420))
    ) == [(4, "active")]
    assert ingest_and_get_periods(make_order("x", "stranger", timestamp_string())) == [
        (4, "churned")
    ]
    assert ingest_and_get_periods(
        make_order("oldest", "c", timestamp_string(780, seconds=1))
    ) == [
        (1, "won_back"),
        (4, "churned"),
    ]
