"""Streaming jobs that clean and profile exports."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from lapsewise.cleaning.tables import normalize_payment_type, normalize_location
from lapsewise.functions.times import parse_time
from lapsewise.operators.columns import data_columns, explode_entries
from lapsewise.operators.duplicates import remove_duplicates
from lapsewise.operators.missing import is_missing, normalize_nulls
from lapsewise.schema import (
    CUSTOMER_ID,
    EXPORT_COLUMNS,
    PURCHASED_AT,
    ROW_NO,
    to_ddl,
    export_schema,
)
from lapsewise.sources.parquet import AppendOnlyTable
from lapsewise.sources.versions import VersionedTable
from lapsewise.streaming.job import StreamJob


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, however late duplicates arrive. Requires update output mode.

    ``dropDuplicates`` would send all copies of a row to one task, whereas partial aggregation
    combines them before the shuffle. The aggregate is updated in every batch containing the row.
    Spark fixes ``current_timestamp`` per batch, so a row is new if its earliest and latest batch
    timestamps are equal.
    """
    columns = data_columns(stream)
    return (
        normalize_nulls(stream)
        .withColumn("_batch_time", current_timestamp())
        .groupBy(columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .where("_is_new")
        .select(columns)
    )


class CleanPayments(StreamJob):
    """Appends deduplicated payments to a Parquet table, with the payment type in title case."""

    @cached_property
    def _table(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, self.table_path, to_ddl(EXPORT_COLUMNS["raw_payments"])
        )

    def start(self, raw_payments: DataFrame) -> StreamingQuery:
        """Start or resume the job on a stream of raw payments."""
        cleaned = normalize_payment_type(deduplicate_stream(raw_payments))
        return self._start_batches(cleaned, self._table.append, "update")

    def read(self) -> DataFrame:
        """Return the cleaned payments written so far."""
        return self._table.read()


class CleanCustomers(StreamJob):
    """Deduplicates customers by ID, keeping the lowest row number regardless of arrival order."""

    @cached_property
    def _table(self) -> VersionedTable:
        return VersionedTable(
            self.spark,
            self.table_path,
            export_schema("raw_customers"),
            lambda df: remove_duplicates(df, CUSTOMER_ID),
        )

    def start(self, raw_customers: DataFrame) -> StreamingQuery:
        """Start or resume the job on a stream of raw customer records."""
        return self._start_batches(
            normalize_location(raw_customers, "customer"), self._table.merge
        )

    def read(self) -> DataFrame:
        """Return the cleaned customers written so far."""
        return self._table.read().drop(ROW_NO)


class DailyMissingProfile(StreamJob):
    """Counts missing values in orders by purchase date and column; late rows update earlier dates.

    Orders with a missing or unparseable purchase timestamp are counted under a null date.
    """

    @cached_property
    def _table(self) -> VersionedTable:
        schema = (
            "purchase_date date, column_name string, row_count bigint, missing_count bigint, "
            "missing_share double"
        )
        return VersionedTable(self.spark, self.table_path, schema)

    def start(self, raw_orders: DataFrame) -> StreamingQuery:
        """Start or resume the job on a stream of raw orders, keeping one state row per day."""
        counts = {
            name: {
                "row_count": count("*"),
                "missing_count": count_if(is_missing(raw_orders, name)),
            }
            for name in data_columns(raw_orders)
        }
        profile = (
            raw_orders.groupBy(
                parse_time(col(PURCHASED_AT)).cast("date").alias("purchase_date")
            )
            .agg(explode_entries(counts))
            .withColumn("missing_share", col("missing_count") / col("row_count"))
        )
        return self._start_batches(
            profile,
            lambda batch_id, df: self._table.rewrite(batch_id, lambda _: df),
            "complete",
        )

    def read(self) -> DataFrame:
        """Return the missing-value profile of all orders processed so far."""
        return self._table.read()
