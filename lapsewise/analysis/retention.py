"""Cohort retention and time-to-repurchase analysis.

To limit skew, orders are reduced to one row per person and month or day before any per-person
window. A reseller's window partition is then bounded by the date range, not by their order count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lead,
    lit,
    map_from_entries,
    months_between,
    product,
    row_number,
    sequence,
    struct,
    when,
)

from lapsewise.features.history import History
from lapsewise.functions.times import month_start
from lapsewise.schema import CUSTOMER_ID, PERSON_ID, PURCHASED_AT


def cohort_retention(history: History) -> DataFrame:
    """Count buyers and orders by monthly cohort and months since first purchase.

    Months without buyers are zero-filled, up to the month of the latest purchase.
    """
    monthly_orders = (
        history.purchases.groupBy(
            CUSTOMER_ID, month_start(col(PURCHASED_AT)).alias("month")
        )
        .count()
        .transform(history.with_person)
        .groupBy(PERSON_ID, "month")
        .agg(F.sum("count").alias("count"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy(PERSON_ID)))
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    sales_entry = struct("months_since", struct("order_count", "buyers"))
    cohort_age = months_between(month_start(col("as_of")), "cohort_month").cast("int")
    # Every cohort member buys in month 0, so that month's buyer count is the cohort size.
    return (
        monthly_orders.groupBy("cohort_month", months_since)
        .agg(F.sum("count").alias("order_count"), count("*").alias("buyers"))
        .groupBy("cohort_month")
        .agg(map_from_entries(collect_list(sales_entry)).alias("sales"))
        .withColumn("as_of", history.as_of)
        .withColumn("months_since", explode(sequence(lit(0), cohort_age)))
        .selectExpr(
            "cohort_month",
            "months_since",
            "coalesce(sales[months_since].order_count, 0) AS order_count",
            "coalesce(sales[months_since].buyers, 0) AS buyers",
            "sales[0].buyers AS cohort_people",
        )
        .withColumn("retention_rate", col("buyers") / col("cohort_people"))
    )


def repurchase_curve(history: History) -> DataFrame:
    """Estimate the share of people who buy again within N days of a 'first' or 'repeat' purchase.

    Uses the Kaplan-Meier estimator: gaps still open at the latest purchase in the history are
    right-censored. Returns a row for each gap length with at least one repurchase.
    The point where the curve flattens suggests an inactivity threshold for churn.
    """
    person_window = Window.partitionBy(PERSON_ID).orderBy("day")
    next_purchase_day = lead("day").over(person_window)
    is_first = row_number().over(person_window) == 1
    purchase_gaps = (
        history.purchases.select(
            CUSTOMER_ID, col(PURCHASED_AT).cast("date").alias("day")
        )
        .distinct()
        .transform(history.with_person)
        .select(PERSON_ID, "day")
        .distinct()
        .select(
            when(is_first, "first").otherwise("repeat").alias("purchase"),
            datediff(
                coalesce(next_purchase_day, history.as_of.cast("date")), "day"
            ).alias("pause_days"),
            next_purchase_day.isNotNull().alias("has_ended"),
        )
    )
    curve_window = Window.partitionBy("purchase")
    survival = product(1 - col("comebacks") / col("pauses_seen"))
    return (
        purchase_gaps.groupBy("purchase", "pause_days")
        .agg(count("*").alias("pauses_seen"), count_if("has_ended").alias("comebacks"))
        .withColumn(
            "pauses_seen",
            F.sum("pauses_seen").over(curve_window.orderBy(desc("pause_days"))),
        )
        .withColumn(
            "returned_share", 1 - survival.over(curve_window.orderBy("pause_days"))
        )
        .where(col("comebacks") > 0)
    )
