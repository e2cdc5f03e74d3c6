"""Streaming jobs that ingest order files and match orders with their payments."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by
from pyspark.sql.streaming import StreamingQuery

from lapsewise.cleaning.tables import with_parsed_timestamps
from lapsewise.functions.aggregates import total
from lapsewise.operators.missing import drop_incomplete
from lapsewise.schema import (
    CUSTOMER_ID,
    ORDER_ID,
    ORDER_TIMESTAMPS,
    ROW_NO,
    STATUS,
    TYPED_ORDER_COLUMNS,
    to_ddl,
)
from lapsewise.sources.csv_files import REJECTED_SCHEMA, CsvFiles, accepted, rejected
from lapsewise.sources.drop_folders import DROP_FILES
from lapsewise.sources.parquet import AppendOnlyTable
from lapsewise.sources.paths import PathLike, SharedPath
from lapsewise.sources.scratch import scratch_scope
from lapsewise.sources.text_files import locate, read_lines
from lapsewise.sources.versions import VersionedTable
from lapsewise.streaming.cleaning import deduplicate_stream
from lapsewise.streaming.job import StreamJob, file_reader

_ORDER_FILE = "orders.csv"


class IngestOrderFiles(StreamJob):
    """Appends each ``orders.csv`` in a directory tree to a typed table exactly once."""

    @cached_property
    def _table(self) -> AppendOnlyTable:
        schema = to_ddl({"folder": "string", **TYPED_ORDER_COLUMNS})
        return AppendOnlyTable(self.spark, self.table_path, schema)

    @cached_property
    def _quarantine(self) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, self.folder / "quarantine", REJECTED_SCHEMA)

    def start(self, root: PathLike, **options: object) -> StreamingQuery:
        """Start or resume ingesting files under ``root``, passing ``options`` to the file source."""
        root = SharedPath(self.spark, root)

        def write_batch(batch_id: str, lines_df: DataFrame) -> bool:
            with scratch_scope(self.spark):
                typed_df = CsvFiles.from_lines(lines_df, locate(root)).typed(
                    DROP_FILES[_ORDER_FILE]
                )
                self._quarantine.append(batch_id, rejected(typed_df))
                self._table.append(
                    batch_id,
                    with_parsed_timestamps(
                        accepted(typed_df, "folder"), ORDER_TIMESTAMPS
                    ),
                )
            return True

        stream_df = read_lines(root, _ORDER_FILE, partial(file_reader, **options))
        return self._start_batches(stream_df, write_batch)

    def read(self) -> DataFrame:
        """Return the records accepted so far, with their source folder."""
        return self._table.read()

    def quarantined(self) -> DataFrame:
        """Return the records rejected so far, with their source location and raw text."""
        return self._quarantine.read()


def _merge_order_payments(df: DataFrame) -> DataFrame:
    return df.groupBy(ORDER_ID).agg(
        F.min(ROW_NO).alias(ROW_NO),
        min_by(CUSTOMER_ID, ROW_NO).alias(CUSTOMER_ID),
        min_by(STATUS, ROW_NO).alias(STATUS),
        total(col("payment_count")).alias("payment_count"),
        F.sum("paid_total").alias("paid_total"),
    )


class OrderPayments(StreamJob):
    """Maintains each order's payment count and total, regardless of which stream is ahead.

    A stream-stream join would need a bound on the lag between the two sides. Instead, both are
    merged into one stored row per order ID, which becomes visible once the order has arrived.
    """

    @cached_property
    def _table(self) -> VersionedTable:
        columns = {
            ORDER_ID: "string",
            ROW_NO: "bigint",
            CUSTOMER_ID: "string",
            STATUS: "string",
        }
        schema = to_ddl(columns | {"payment_count": "bigint", "paid_total": "double"})
        return VersionedTable(
            self.spark, self.table_path, schema, _merge_order_payments
        )

    def start(
        self, raw_orders_df: DataFrame, raw_payments_df: DataFrame
    ) -> StreamingQuery:
        """Start or resume the job. Incomplete and duplicate payments are dropped."""
        orders_df = raw_orders_df.where(col(ORDER_ID).isNotNull()).select(
            ORDER_ID, ROW_NO, CUSTOMER_ID, STATUS
        )
        payments_df = deduplicate_stream(drop_incomplete(raw_payments_df)).select(
            ORDER_ID,
            lit(1).alias("payment_count"),
            col("payment_value").alias("paid_total"),
        )
        combined_df = orders_df.unionByName(payments_df, allowMissingColumns=True)
        return self._start_batches(combined_df, self._table.merge, "update")

    def read(self) -> DataFrame:
        """Return the orders received so far. Unpaid orders have a count of 0 and a null total."""
        return self._table.read().where(col(ROW_NO).isNotNull()).drop(ROW_NO)
