"""Streaming jobs that maintain churn labels, activity spells and churn scores."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lapsewise.analysis.spells import (
    FIRST_PURCHASE,
    build_partial_spells,
    unite_spells,
    with_spell_status,
)
from lapsewise.cleaning.tables import CUSTOMERS, ORDERS
from lapsewise.features.history import History
from lapsewise.features.labels import LAST_PURCHASE, latest_purchase, recency_and_label
from lapsewise.model.churn_model import PREDICTION, PROBABILITY
from lapsewise.model.store import ModelStore
from lapsewise.schema import LABEL, PERSON_ID, PURCHASED_AT, to_ddl
from lapsewise.sources.versions import VersionedTable
from lapsewise.streaming.job import StreamJob

_SCORE_COLUMNS = {
    PERSON_ID: "string",
    LABEL: "int",
    PROBABILITY: "double",
    PREDICTION: "int",
}


class ChurnLabels(StreamJob):
    """Recomputes and publishes all churn labels after each batch.

    Newer purchases advance the as-of date, which can relabel inactive people as churned. Orders
    with no person ID also advance it, so they are stored as one extra row.
    """

    @cached_property
    def _table(self) -> VersionedTable:
        columns = {PERSON_ID: "string", LAST_PURCHASE: "timestamp_ntz"}
        schema = to_ddl(columns | {"days_since_last_order": "bigint", LABEL: "int"})
        return VersionedTable(self.spark, self.table_path, schema)

    def start(self, orders: DataFrame, customers: DataFrame) -> StreamingQuery:
        """Start or resume the job on a cleaned orders stream and a cleaned customers table."""

        def write_batch(batch_id: str, new_orders: DataFrame) -> bool:
            new_history = History({ORDERS: new_orders, CUSTOMERS: customers})
            return self._table.rewrite(
                batch_id, lambda labels: _update_labels(labels, new_history)
            )

        return self._start_batches(orders, write_batch)

    def read(self) -> DataFrame:
        """Return the current label for each person."""
        return self._table.read().where(col(PERSON_ID).isNotNull())


def _update_labels(labels: DataFrame, new_history: History) -> DataFrame:
    as_of = latest_purchase(
        labels.select(LAST_PURCHASE).union(new_history.purchases.select(PURCHASED_AT))
    )
    return (
        labels.select(PERSON_ID, LAST_PURCHASE)
        .union(new_history.person_purchases().select(PERSON_ID, PURCHASED_AT))
        .groupBy(PERSON_ID)
        .agg(F.max(LAST_PURCHASE).alias(LAST_PURCHASE))
        .select("*", *recency_and_label(as_of))
    )


class ActivityPeriods(StreamJob):
    """Maintains each person's activity spells. A late order can extend a spell or merge two.

    A spell's status depends on the latest purchase across all people, so it is computed on read.
    """

    @cached_property
    def _table(self) -> VersionedTable:
        timestamp_columns = dict.fromkeys(
            [FIRST_PURCHASE, LAST_PURCHASE], "timestamp_ntz"
        )
        schema = to_ddl(
            {PERSON_ID: "string", **timestamp_columns, "order_count": "bigint"}
        )
        return VersionedTable(self.spark, self.table_path, schema, unite_spells)

    def start(self, orders: DataFrame, customers: DataFrame) -> StreamingQuery:
        """Start or resume the job on a cleaned orders stream and a cleaned customers table."""

        def write_batch(batch_id: str, new_orders: DataFrame) -> bool:
            new_history = History({ORDERS: new_orders, CUSTOMERS: customers})
            return self._table.merge(
                batch_id, build_partial_spells(new_history.person_purchases())
            )

        return self._start_batches(orders, write_batch)

    def read(self) -> DataFrame:
        """Return all spells so far, each with a status of 'won_back', 'churned' or 'active'."""
        spells = self._table.read()
        person_spells = spells.where(col(PERSON_ID).isNotNull())
        return with_spell_status(person_spells, latest_purchase(spells)).drop(
            "next_purchase"
        )


class ChurnScores(StreamJob):
    """Scores incoming rows of raw customer features with the saved model and appends the result."""

    def start(self, features: DataFrame, model_store: ModelStore) -> StreamingQuery:
        """Start or resume the job with the store's current model, without any fitting."""
        scores = model_store.load().score(features).select(*_SCORE_COLUMNS)
        writer = scores.writeStream.format("parquet").option(
            "path", str(self.table_path)
        )
        return self._start(writer)

    def read(self) -> DataFrame:
        """Return the scores written so far."""
        return self.spark.read.schema(to_ddl(_SCORE_COLUMNS)).parquet(
            str(self.table_path)
        )
