"""Incrementally update stored customer features from new orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewise.features.customers import (
    ADDITIVE_TOTALS,
    merge_totals,
    feature_columns,
    totals_from_joined_rows,
)
from lapsewise.features.labels import IDLE_DAYS, LAST_PURCHASE, latest_purchase
from lapsewise.operators.columns import require_columns
from lapsewise.schema import FEATURE_COLUMNS, LABEL, PERSON_ID, PURCHASED_AT, to_ddl
from lapsewise.sources.paths import PathLike
from lapsewise.sources.versions import VersionedTable

# Columns from the wide join that are required in every batch.
JOINED_COLUMNS = (
    PERSON_ID,
    PURCHASED_AT,
    "payment_value",
    "payment_installments",
    "review_id",
    "review_score",
)
_SCHEMA = to_ddl({**FEATURE_COLUMNS, LAST_PURCHASE: "timestamp_ntz", **ADDITIVE_TOTALS})


class FeatureTable:
    """Versioned table of each person's features, label and underlying totals.

    Each batch is merged into the totals, so historical orders are never rescanned. All rows are
    then rewritten, because newer purchases advance the as-of timestamp used for recency and labels.
    """

    def __init__(
        self, spark: SparkSession, folder: PathLike, idle_days: int = IDLE_DAYS
    ):
        self._table = VersionedTable(spark, folder, _SCHEMA)
        self._idle_days = idle_days

    def merge(self, batch_id: str, batch_df: DataFrame) -> bool:
        """Merge a batch of new wide-join rows. Return False if ``batch_id`` was already merged."""
        require_columns(batch_df, JOINED_COLUMNS, batch_id)

        def apply_batch(existing_df: DataFrame) -> DataFrame:
            batch_totals = totals_from_joined_rows(batch_df)
            as_of = latest_purchase(
                existing_df.select(LAST_PURCHASE).union(batch_df.select(PURCHASED_AT))
            )
            totals = merge_totals(
                existing_df.select(*batch_totals.columns).unionByName(batch_totals)
            )
            return totals.select("*", *feature_columns(as_of, self._idle_days))

        return self._table.rewrite(batch_id, apply_batch)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the features at ``version`` (a 1-based batch number), defaulting to the latest."""
        return (
            self._table.read(version)
            .where(col(PERSON_ID).isNotNull())
            .select(*FEATURE_COLUMNS)
        )

    def label_changes(self, since_version: int) -> DataFrame:
        """Return current features with the label at ``since_version`` as ``initial_is_churned``.

        The column is null for people added after that version.
        """
        initial_labels = self.read(since_version).select(
            PERSON_ID, col(LABEL).alias(f"initial_{LABEL}")
        )
        return self.read().join(initial_labels, PERSON_ID, "left")
