"""Incrementally ingest CSV drop folders into the cleaned orders, payments and reviews tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_except, avg, count, explode, lit, struct

from lapsewise.cleaning.tables import (
    ORDERS,
    PAYMENTS,
    REVIEW_PLACEHOLDERS,
    REVIEWS,
    fill_order_times,
    fill_review_texts,
    with_parsed_timestamps,
    normalize_payment_type,
)
from lapsewise.operators.columns import stack_tables, union_all
from lapsewise.operators.duplicates import remove_duplicates
from lapsewise.operators.profiling import unreadable_times
from lapsewise.schema import (
    ORDER_ID,
    ORDER_TIMESTAMPS,
    REVIEW_SCORE,
    ROW_NO,
    TYPED_ORDER_COLUMNS,
    to_ddl,
)
from lapsewise.session import run_concurrently
from lapsewise.sources.csv_files import (
    FILE,
    RECORD,
    REJECTED_SCHEMA,
    CsvFiles,
    accepted,
    rejected,
    unfit_cells,
)
from lapsewise.sources.drop_folders import DROP_FILES
from lapsewise.sources.paths import PathLike, SharedPath
from lapsewise.sources.scratch import materialize, scratch_scope
from lapsewise.sources.versions import VersionedTable

_RECORD_LOCATION_SCHEMA = "folder string, file_name string, record_no bigint"
_PROBLEM_SCHEMA = (
    f"problem string, {_RECORD_LOCATION_SCHEMA}, column_name string, raw_text string"
)
# Deduplication compares values before cleaning, so each row also stores its original values.
_AS_DELIVERED = "as_delivered"


class DropFolderTables:
    """Three incremental tables, each equivalent to cleaning all accepted records in one batch.

    Records are ordered by folder name and then by position in the file, so results do not depend
    on arrival order or batch boundaries. Every table is versioned and stays consistent and readable
    if an update is interrupted. Ingesting the same batch again completes the update.
    """

    def __init__(self, spark: SparkSession, folder: PathLike):
        self._spark, folder = spark, SharedPath(spark, folder)

        def make_distinct_table(name: str, schema: str) -> VersionedTable:
            return VersionedTable(spark, folder / name, schema, DataFrame.distinct)

        def make_cleaned_table(name: str, file_name: str) -> VersionedTable:
            columns = DROP_FILES[file_name] | {_AS_DELIVERED: "array<string>"}
            return make_distinct_table(name, to_ddl(columns))

        self._first_orders = VersionedTable(
            spark,
            folder / "first_orders",
            to_ddl(
                {ROW_NO: f"struct<{_RECORD_LOCATION_SCHEMA}>", **TYPED_ORDER_COLUMNS}
            ),
            lambda df: remove_duplicates(df, ORDER_ID),
        )
        self._orders = VersionedTable(
            spark, folder / ORDERS, to_ddl(TYPED_ORDER_COLUMNS)
        )
        self._payments = make_cleaned_table(PAYMENTS, "payments.csv")
        self._reviews = make_cleaned_table(REVIEWS, "reviews.csv")
        self._quarantine = make_distinct_table("quarantine", REJECTED_SCHEMA)
        self._problems = make_distinct_table("problems", _PROBLEM_SCHEMA)

    def ingest(self, batch_id: str, root: PathLike) -> bool:
        """Ingest only the drop folders under ``root``. Return False if the batch was already ingested.

        Ingestion is also idempotent for folders redelivered in another batch. Invalid numbers
        become null, and their records are kept.
        """
        if self._orders.journal.has(batch_id):
            return False
        root = SharedPath(self._spark, root)
        with scratch_scope(self._spark):
            parsed = run_concurrently(
                self._spark, lambda name: _read_typed_records(root, name), DROP_FILES
            )
            additions = self._additions(*zip(*parsed, strict=True))
            run_concurrently(
                self._spark, lambda pair: pair[0].merge(batch_id, pair[1]), additions
            )
            # New orders shift the medians used to impute existing ones, so rewrite the whole table.
            imputed_orders = fill_order_times(
                materialize(self._first_orders.read().drop(ROW_NO))
            )
            return self._orders.rewrite(batch_id, lambda _: imputed_orders)

    def _additions(
        self,
        typed_records: tuple[DataFrame, ...],
        missing_columns: tuple[DataFrame, ...],
    ) -> list[tuple[VersionedTable, DataFrame]]:
        orders = accepted(typed_records[0], struct(*RECORD).alias(ROW_NO))
        payments = accepted(typed_records[1]).withColumn(
            _AS_DELIVERED, array("payment_type")
        )
        reviews = accepted(typed_records[2]).withColumn(
            _AS_DELIVERED, array(*REVIEW_PLACEHOLDERS)
        )
        invalid_timestamps = unreadable_times(orders, ORDER_TIMESTAMPS)
        problems = {
            "unfit_number": union_all(map(unfit_cells, typed_records)),
            "unreadable_time": invalid_timestamps.select(
                f"{ROW_NO}.*", "column_name", "raw_text"
            ),
            "absent_column": union_all(missing_columns),
        }
        return [
            (self._first_orders, with_parsed_timestamps(orders, ORDER_TIMESTAMPS)),
            (self._payments, normalize_payment_type(payments)),
            (self._reviews, fill_review_texts(reviews)),
            (self._quarantine, union_all(map(rejected, typed_records))),
            (self._problems, stack_tables(problems, "problem")),
        ]

    def orders(self) -> DataFrame:
        """Return the cleaned orders."""
        return self._orders.read()

    def payments(self) -> DataFrame:
        """Return the cleaned payments."""
        return self._payments.read().drop(_AS_DELIVERED)

    def reviews(self) -> DataFrame:
        """Return the cleaned reviews."""
        return self._reviews.read().drop(_AS_DELIVERED)

    def quarantined(self) -> DataFrame:
        """Return rejected records with their folder, file, number, rejection reason and raw text."""
        return self._quarantine.read()

    def problems(self) -> DataFrame:
        """Return each 'absent_column', 'unfit_number' and 'unreadable_time' issue and its location."""
        return self._problems.read()

    def order_overview(self) -> DataFrame:
        """Return each order with its payment count, total paid, review count and mean score."""
        payment_aggs = count("*").alias("payment_count"), F.sum("payment_value").alias(
            "paid_total"
        )
        review_aggs = count("*").alias("review_count"), avg("review_score").alias(
            REVIEW_SCORE
        )
        return (
            self.orders()
            .join(
                self.payments().groupBy(ORDER_ID).agg(*payment_aggs), ORDER_ID, "left"
            )
            .join(self.reviews().groupBy(ORDER_ID).agg(*review_aggs), ORDER_ID, "left")
            .fillna(0, ["payment_count", "review_count"])
        )


def _read_typed_records(
    root: SharedPath, file_name: str
) -> tuple[DataFrame, DataFrame]:
    """Return the typed records of all files named ``file_name``, and each file's missing columns."""
    files = CsvFiles.read(root, file_name)
    columns = DROP_FILES[file_name]
    missing_column = explode(array_except(lit(list(columns)), "header")).alias(
        "column_name"
    )
    return files.typed(columns, point_zeros=True), files.headers.select(
        *FILE, missing_column
    )
