"""Churn labels. By default, a person has churned after more than 180 days without a purchase."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from lapsewise.features.history import History
from lapsewise.functions.numbers import flag, nan_to_null
from lapsewise.functions.times import days, elapsed_days
from lapsewise.schema import CUSTOMER_ID, LABEL, PERSON_ID, PURCHASED_AT

IDLE_DAYS = 180
LAST_PURCHASE = "last_purchase"


def exceeds_idle_days(
    start: Column, end: Column, idle_days: Column | int = IDLE_DAYS
) -> Column:
    """Check whether ``end`` is strictly more than ``idle_days`` 24-hour days after ``start``."""
    return end - start > days(idle_days)


def recency_and_label(
    as_of: Column, idle_days: int = IDLE_DAYS
) -> tuple[Column, Column]:
    """Return ``days_since_last_order`` and the 0/1 churn label, derived from ``last_purchase``.

    The label uses exact timestamps rather than whole days, so a recency of 180 days can have
    either label.
    """
    last_purchase = col(LAST_PURCHASE)
    return (
        elapsed_days(last_purchase, as_of).alias("days_since_last_order"),
        flag(exceeds_idle_days(last_purchase, as_of, idle_days)).alias(LABEL),
    )


def latest_purchase(df: DataFrame) -> Column:
    """Return the maximum ``last_purchase`` as a scalar subquery."""
    return df.agg(F.max(LAST_PURCHASE)).scalar()


def label_people(history: History, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Return last_purchase, days_since_last_order and the label per person with a usable order."""
    return (
        history.purchases.groupBy(CUSTOMER_ID)
        .agg(F.max(PURCHASED_AT).alias(PURCHASED_AT))
        .transform(history.with_person)
        .groupBy(PERSON_ID)
        .agg(F.max(PURCHASED_AT).alias(LAST_PURCHASE))
        .select("*", *recency_and_label(history.as_of, idle_days))
    )


def label_customers_from_orders(
    orders: DataFrame, customer: str, time: str, amount: str, idle_days: int = IDLE_DAYS
) -> DataFrame:
    """Compute each customer's churn label, order count and average amount from any orders table.

    Orders with a null timestamp are ignored. Orders with a null customer only contribute to the
    as-of timestamp.
    """
    timestamped_orders = orders.where(col(time).isNotNull()).withColumn(
        LAST_PURCHASE, col(time).cast("timestamp_ntz")
    )
    return (
        timestamped_orders.where(col(customer).isNotNull())
        .groupBy(customer)
        .agg(
            count("*").alias("order_count"),
            avg(nan_to_null(col(amount))).alias("avg_order_value"),
            F.max(LAST_PURCHASE).alias(LAST_PURCHASE),
        )
        .select("*", *recency_and_label(latest_purchase(timestamped_orders), idle_days))
        .drop(LAST_PURCHASE)
    )
