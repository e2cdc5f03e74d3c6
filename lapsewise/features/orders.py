"""The wide join of orders with their items, payments and reviews, and per-order aggregates.

The join produces ``max(1, items) * max(1, payments) * max(1, reviews)`` rows per order, and the
features are defined over those rows. Computing them does not require the join: within an order,
every payment is duplicated equally often, as is every review, so per-order counts and sums suffice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit

from lapsewise.cleaning.tables import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, REVIEWS
from lapsewise.features.history import FEATURE_INPUTS, History
from lapsewise.operators.columns import union_all
from lapsewise.operators.joins import (
    ROWS_PER_SALT_BUCKET,
    fan_out,
    join_children,
    lookup,
)
from lapsewise.schema import CUSTOMER_ID, ORDER_ID, PERSON_ID, PURCHASED_AT

# Count column name for each child table (one-to-many from orders).
CHILD_COUNTS = {ITEMS: "item_count", PAYMENTS: "payment_count", REVIEWS: "review_count"}
CHILDREN = tuple(CHILD_COUNTS)
# Additional per-order aggregates, over columns unique to each child table.
_CHILD_AGGREGATES = {
    ITEMS: [],
    PAYMENTS: [
        "sum(payment_value) AS payment_sum",
        "max(payment_value) AS largest_payment",
        "sum(double(payment_installments)) AS installment_sum",
    ],
    REVIEWS: ["sum(double(review_score)) AS score_sum"],
}


def _summarize_children(history: History, tables: tuple[str, ...]) -> DataFrame:
    """Aggregate the child tables together to one row per order id, including orphaned ids."""
    children = union_all(
        history.usable(table).select(
            *FEATURE_INPUTS[table], lit(True).alias(CHILD_COUNTS[table])
        )
        for table in tables
    )
    return children.groupBy(ORDER_ID).agg(
        *(count(CHILD_COUNTS[table]).alias(CHILD_COUNTS[table]) for table in tables),
        *(expr(agg_expr) for table in tables for agg_expr in _CHILD_AGGREGATES[table]),
    )


def _join_child_summaries(
    orders: DataFrame, history: History, tables: tuple[str, ...]
) -> DataFrame:
    """Left join child counts and sums to each order. Pre-aggregating avoids join skew."""
    count_cols = [CHILD_COUNTS[table] for table in tables]
    return orders.join(_summarize_children(history, tables), ORDER_ID, "left").fillna(
        0, count_cols
    )


def summarize_purchases(
    history: History, tables: tuple[str, ...] = CHILDREN
) -> DataFrame:
    """Return each usable order's customer id, purchase time and aggregates of ``tables``."""
    return _join_child_summaries(
        history.purchases.select(ORDER_ID, CUSTOMER_ID, PURCHASED_AT), history, tables
    )


def summarize_orders(history: History, tables: tuple[str, ...] = CHILDREN) -> DataFrame:
    """Like :func:`summarize_purchases`, with a nullable person id instead of the customer id."""
    orders = history.person_purchases().select(ORDER_ID, PERSON_ID, PURCHASED_AT)
    return _join_child_summaries(orders, history, tables)


def joined_rows(per: str | None = None) -> Column:
    """Return an order's fan-out in the wide join, in total or ``per`` row of one child table."""
    return fan_out(
        *(count_col for table, count_col in CHILD_COUNTS.items() if table != per)
    )


def expand_orders(
    orders: DataFrame, history: History, rows_per_slice: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Join each row of ``orders`` to every combination of its usable items, payments and reviews.

    Hot keys are detected from the child tables, so orphaned order ids are salted as well.
    """
    history.expect_rereading(CHILDREN)
    children = {
        count_col: history.usable(table) for table, count_col in CHILD_COUNTS.items()
    }
    child_counts = _summarize_children(history, CHILDREN)
    return join_children(orders, children, ORDER_ID, child_counts, rows_per_slice)


def merge_order_rows(
    history: History, rows_per_slice: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Join every usable order with its customer, items, payments and reviews."""
    orders = lookup(history.usable(ORDERS), history.usable(CUSTOMERS), CUSTOMER_ID)
    return expand_orders(orders, history, rows_per_slice)


def fan_out_profile(history: History) -> DataFrame:
    """Count orders and joined rows for each combination of item, payment and review counts."""
    return (
        summarize_purchases(history)
        .groupBy(*CHILD_COUNTS.values())
        .agg(count("*").alias("order_count"))
        .withColumn("joined_rows", col("order_count") * joined_rows())
    )
