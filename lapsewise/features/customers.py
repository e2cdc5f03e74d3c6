"""Compute customer features in two steps: aggregate totals per person, then derive features.

Totals are counts and sums, so they can be merged across customer records or batches. Orders with a
null person ID may also have a totals row, because they contribute to the as-of timestamp.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from lapsewise.cleaning.tables import PAYMENTS, REVIEWS
from lapsewise.features.history import History
from lapsewise.features.labels import (
    IDLE_DAYS,
    LAST_PURCHASE,
    latest_purchase,
    recency_and_label,
)
from lapsewise.features.orders import joined_rows, summarize_purchases
from lapsewise.schema import (
    CUSTOMER_ID,
    INSTALLMENTS,
    ORDER_COUNT,
    PERSON_ID,
    PURCHASED_AT,
    RECENCY,
    REVIEW_COUNT,
    REVIEW_SCORE,
    SPENDING,
)

# Additive aggregates and their types. value_count is the denominator for averaging payment_sum.
ADDITIVE_TOTALS = {
    "order_count": "bigint",
    "value_count": "bigint",
    "payment_count": "bigint",
    "payment_sum": "double",
    "installment_sum": "double",
    "review_count": "bigint",
    "score_sum": "double",
}


def _aggregate_totals(
    df: DataFrame, key: str, time_col: str, measures: dict[str, Column]
) -> DataFrame:
    sums = [
        F.sum(measures[name].cast(dtype)).alias(name)
        for name, dtype in ADDITIVE_TOTALS.items()
    ]
    return df.groupBy(key).agg(F.max(time_col).alias(LAST_PURCHASE), *sums)


def row_weighted_totals(order_summaries: DataFrame, key: str = PERSON_ID) -> DataFrame:
    """Compute the wide join's totals from order summaries, weighted by join fan-out."""
    payment_fanout = joined_rows(per=PAYMENTS)
    review_fanout = joined_rows(per=REVIEWS)
    measures = {
        "order_count": joined_rows(),
        "value_count": col("payment_count") * payment_fanout,
        "payment_count": col("payment_count") * payment_fanout,
        "payment_sum": col("payment_sum") * payment_fanout,
        "installment_sum": col("installment_sum") * payment_fanout,
        "review_count": col("review_count") * review_fanout,
        "score_sum": col("score_sum") * review_fanout,
    }
    return _aggregate_totals(order_summaries, key, PURCHASED_AT, measures)


def totals_from_joined_rows(joined_df: DataFrame) -> DataFrame:
    """Compute the same totals as :func:`row_weighted_totals` directly from the wide join."""
    measures = {
        "order_count": lit(1),
        "value_count": col("payment_value").isNotNull(),
        "payment_count": col("payment_installments").isNotNull(),
        "payment_sum": col("payment_value"),
        "installment_sum": col("payment_installments"),
        "review_count": col("review_id").isNotNull(),
        "score_sum": col("review_score"),
    }
    return _aggregate_totals(joined_df, PERSON_ID, PURCHASED_AT, measures)


def unweighted_totals(order_summaries: DataFrame, key: str = PERSON_ID) -> DataFrame:
    """Aggregate order summaries, counting each order, payment and review once.

    Spending is therefore averaged per paid order, not per payment.
    """
    measures = {name: col(name) for name in ADDITIVE_TOTALS}
    measures |= {"order_count": lit(1), "value_count": col("payment_count") > 0}
    return _aggregate_totals(order_summaries, key, PURCHASED_AT, measures)


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals into one row per person."""
    return _aggregate_totals(
        totals, PERSON_ID, LAST_PURCHASE, {name: col(name) for name in ADDITIVE_TOTALS}
    )


def feature_columns(as_of: Column, idle_days: int = IDLE_DAYS) -> list[Column]:
    """Return expressions for the six features and the label, derived from the totals columns.

    Averages are null when their count is zero.
    """
    recency, label = recency_and_label(as_of, idle_days)
    return [
        col("order_count").alias(ORDER_COUNT),
        try_divide("payment_sum", "value_count").alias(SPENDING),
        recency.alias(RECENCY),
        try_divide("installment_sum", "payment_count").alias(INSTALLMENTS),
        try_divide("score_sum", "review_count").alias(REVIEW_SCORE),
        col("review_count").alias(REVIEW_COUNT),
        label,
    ]


def features_from_totals(
    totals: DataFrame, as_of: Column | None = None, idle_days: int = IDLE_DAYS
) -> DataFrame:
    """Derive features and a label per person. ``as_of`` defaults to the totals' latest purchase."""
    as_of = latest_purchase(totals) if as_of is None else as_of
    person_totals = totals.where(col(PERSON_ID).isNotNull())
    return person_totals.select(PERSON_ID, *feature_columns(as_of, idle_days))


def customer_features(history: History, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Compute each person's features and label over the rows of the wide join.

    Because of join fan-out, an order with multiple items, payments or reviews is counted multiple
    times in every feature.
    """
    totals = row_weighted_totals(summarize_purchases(history), CUSTOMER_ID)
    return features_from_totals(
        merge_totals(history.with_person(totals)), history.as_of, idle_days
    )


def customer_features_by_order(
    history: History, idle_days: int = IDLE_DAYS
) -> DataFrame:
    """Compute each person's features and label, counting each order, payment and review once."""
    totals = unweighted_totals(
        summarize_purchases(history, (PAYMENTS, REVIEWS)), CUSTOMER_ID
    )
    return features_from_totals(
        merge_totals(history.with_person(totals)), history.as_of, idle_days
    )
