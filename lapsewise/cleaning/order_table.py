"""Maintain a persisted order table by upserting successive exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewise.cleaning.tables import with_parsed_timestamps
from lapsewise.operators.columns import require_columns
from lapsewise.operators.duplicates import remove_duplicates
from lapsewise.schema import (
    ORDER_ID,
    ORDER_TIMESTAMPS,
    ROW_NO,
    TYPED_ORDER_COLUMNS,
    to_ddl,
    export_schema,
)
from lapsewise.sources.parquet import AppendOnlyTable
from lapsewise.sources.paths import PathLike, SharedPath
from lapsewise.sources.versions import VersionedTable

_COLUMNS = {**TYPED_ORDER_COLUMNS, ROW_NO: "bigint"}


class OrderTable:
    """Stores the latest version of each order, with parsed timestamps and no imputation.

    Row numbers must increase monotonically across exports. The row with the highest number
    replaces the entire record, regardless of arrival order.
    """

    def __init__(self, spark: SparkSession, folder: PathLike):
        folder = SharedPath(spark, folder)
        self._orders = VersionedTable(
            spark,
            folder / "table",
            to_ddl(_COLUMNS),
            lambda df: remove_duplicates(df, ORDER_ID, "last"),
        )
        self._quarantine = AppendOnlyTable(
            spark, folder / "quarantine", export_schema("raw_orders")
        )

    def merge(self, batch_id: str, raw_orders: DataFrame) -> bool:
        """Upsert a batch, quarantining rows with a null order id. Return False if already merged."""
        require_columns(raw_orders, _COLUMNS, batch_id)
        orders = raw_orders.select(*_COLUMNS)
        has_id = col(ORDER_ID).isNotNull()
        self._quarantine.append(batch_id, orders.where(~has_id))
        return self._orders.merge(
            batch_id, with_parsed_timestamps(orders.where(has_id), ORDER_TIMESTAMPS)
        )

    def read(self) -> DataFrame:
        """Return the current orders."""
        return self._orders.read()

    def quarantined(self) -> DataFrame:
        """Return the distinct raw rows that have a null order id."""
        return self._quarantine.read().distinct()
