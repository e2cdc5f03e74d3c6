"""Purchase history built from the usable rows of the cleaned tables, linking orders to people.

A row is usable if all of its columns are non-null, including columns that no feature uses.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.cleaning.tables import (
    CLEANERS,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    read_validated_export,
    fill_order_times,
    kept_orders,
    deduplicate_rows,
    with_parsed_timestamps,
    normalize_location,
)
from lapsewise.operators.columns import require_columns, stack_tables
from lapsewise.operators.joins import filter_by_keys, lookup
from lapsewise.operators.missing import drop_incomplete, is_missing
from lapsewise.operators.profiling import describe_columns
from lapsewise.schema import (
    APPROVED_AT,
    CUSTOMER_ID,
    DELIVERY_TIMESTAMPS,
    ITEM_TIMESTAMPS,
    ORDER_ID,
    ORDER_TIMESTAMPS,
    PERSON_ID,
    PURCHASED_AT,
    ROW_NO,
    STATUS,
)
from lapsewise.session import run_concurrently
from lapsewise.sources.parquet import ParquetFolder
from lapsewise.sources.paths import PathLike
from lapsewise.sources.scratch import materialize

# Cleaned tables and columns required to compute labels and features.
FEATURE_INPUTS = {
    ORDERS: (ORDER_ID, CUSTOMER_ID, PURCHASED_AT),
    CUSTOMERS: (CUSTOMER_ID, PERSON_ID),
    ITEMS: (ORDER_ID,),
    PAYMENTS: (ORDER_ID, "payment_installments", "payment_value"),
    REVIEWS: (ORDER_ID, "review_id", "review_score"),
}


def describe_cleaned_folder(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Return data_type, row_count and null_count for each column of each cleaned table.

    Raises an error if a table required for features is missing.
    """
    tables = ParquetFolder(spark, folder)
    tables.require(FEATURE_INPUTS)
    profiles = {
        name: describe_columns(df) for name, df in tables.select(tables).items()
    }
    return stack_tables(profiles).select(
        "table_name", "column_name", "data_type", "row_count", "null_count"
    )


class History:
    """Purchase history backed by cleaned tables, keyed by table name."""

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = tables

    @classmethod
    def read(cls, spark: SparkSession, folder: PathLike) -> History:
        """Read the cleaning job's output, raising if required tables or columns are missing."""
        tables = ParquetFolder(spark, folder)
        for name, df in tables.select(FEATURE_INPUTS).items():
            require_columns(df, FEATURE_INPUTS[name], name)
        return cls(tables)

    def cleaned(self, table: str) -> DataFrame:
        """Return all rows of a cleaned table."""
        return with_parsed_timestamps(
            self._tables[table], ORDER_TIMESTAMPS + ITEM_TIMESTAMPS
        )

    def expect_rereading(self, tables: Iterable[str]) -> None:
        """Hint that these tables will be read more than once. No-op for materialized tables."""

    def usable(self, table: str) -> DataFrame:
        """Return the rows of a cleaned table that contain no nulls."""
        return drop_incomplete(self.cleaned(table))

    @cached_property
    def purchases(self) -> DataFrame:
        """Usable orders, for jobs that need their IDs and purchase timestamps."""
        return self.usable(ORDERS)

    def person_purchases(self) -> DataFrame:
        """Left-join purchases to usable customers to add the person ID (null if unmatched)."""
        return lookup(
            self.purchases, self._usable_customers(CUSTOMER_ID, PERSON_ID), CUSTOMER_ID
        )

    def with_person(self, summaries: DataFrame, *columns: str) -> DataFrame:
        """Join the person ID and the given customer ``columns`` onto per-customer aggregates.

        Unmatched rows are dropped. Prefer this to :meth:`person_purchases` when individual orders
        are not needed: pre-aggregating avoids join skew from customers with many orders.
        """
        return summaries.join(
            self._usable_customers(CUSTOMER_ID, PERSON_ID, *columns), CUSTOMER_ID
        )

    def _usable_customers(self, *columns: str) -> DataFrame:
        return self.usable(CUSTOMERS).select(*columns)

    @property
    def as_of(self) -> Column:
        """Latest purchase timestamp, used as the reference time instead of the system clock.

        Includes purchases with no matching person.
        """
        return self.purchases.agg(F.max(PURCHASED_AT)).scalar()


class ExportHistory(History):
    """Purchase history backed by raw exports, applying only the cleaning steps a job needs."""

    def __init__(self, exports: Mapping[str, DataFrame]):
        super().__init__(exports)
        self._stored: dict[str, DataFrame] = {}

    @classmethod
    def read(cls, spark: SparkSession, folder: PathLike) -> ExportHistory:
        """Read a folder of raw Parquet exports."""
        return cls(ParquetFolder(spark, folder))

    def cleaned(self, table: str) -> DataFrame:
        if table in self._stored:
            return self._stored[table]
        if table == ORDERS:
            return fill_order_times(self._kept_orders)
        return CLEANERS[table](self._tables)

    def expect_rereading(self, tables: Iterable[str]) -> None:
        """Clean and materialize these tables concurrently, so each is deduplicated only once."""

        def materialize_table(table: str) -> None:
            self._stored[table] = materialize(self.cleaned(table))

        pending = [table for table in tables if table not in self._stored]
        run_concurrently(
            self._tables["raw_orders"].sparkSession, materialize_table, pending
        )

    @cached_property
    def _kept_orders(self) -> DataFrame:
        return materialize(
            kept_orders(read_validated_export(self._tables, "raw_orders"))
        )

    @cached_property
    def purchases(self) -> DataFrame:
        """Usable orders, with the timestamps that cleaning would impute left null.

        Median imputation fills a null if and only if the order's status group has a non-null value
        in that column, so usable orders can be identified without computing the medians.
        """
        orders = self._kept_orders
        max_by_status = orders.groupBy(STATUS).agg(
            *(F.max(name).alias(name) for name in DELIVERY_TIMESTAMPS)
        )
        imputable_statuses = drop_incomplete(max_by_status).select(STATUS)
        non_imputed_cols = [
            name
            for name in orders.columns
            if name not in (APPROVED_AT, *DELIVERY_TIMESTAMPS)
        ]
        return filter_by_keys(
            drop_incomplete(orders, non_imputed_cols), imputable_statuses
        )

    def _usable_customers(self, *columns: str) -> DataFrame:
        # Other columns are only needed for the null check, so prune them before the shuffle.
        customers = normalize_location(
            read_validated_export(self._tables, "raw_customers"), "customer"
        )
        projected_df = customers.select(
            ROW_NO, *columns, is_missing(customers, *customers.columns).alias("has_gap")
        )
        return (
            deduplicate_rows(projected_df, CUSTOMER_ID)
            .where("NOT has_gap")
            .drop("has_gap")
        )
