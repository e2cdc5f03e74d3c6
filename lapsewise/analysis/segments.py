"""Churn by location, delivery status, product category and seller.

Rows are aggregated to one per segment and person before joining the labels, to avoid skew from
large sellers and from resellers with many orders.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    element_at,
    grouping,
    lit,
    struct,
    try_divide,
    when,
)

from lapsewise.cleaning.tables import (
    GEOLOCATION,
    ITEMS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    UNKNOWN_CATEGORY,
)
from lapsewise.features.history import ExportHistory, History
from lapsewise.features.labels import LAST_PURCHASE, recency_and_label
from lapsewise.features.orders import summarize_orders
from lapsewise.functions.aggregates import total
from lapsewise.functions.times import to_seconds
from lapsewise.operators.imputation import group_medians
from lapsewise.operators.joins import lookup
from lapsewise.operators.missing import drop_incomplete
from lapsewise.schema import (
    CUSTOMER_ID,
    DELIVERED_AT,
    ENGLISH_CATEGORY,
    LABEL,
    ORDER_ID,
    PERSON_ID,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
)
from lapsewise.sources.scratch import materialize


def _churn_aggregates() -> list[Column]:
    """Build people, churned_people and churn_rate aggregates. Expects one row per labelled person."""
    person_count = count("*")
    churned_count = count_if(col(LABEL) == 1)
    return [
        person_count.alias("people"),
        churned_count.alias("churned_people"),
        try_divide(churned_count, person_count).alias("churn_rate"),
    ]


def _people_by_latest_order(
    history: History, *customer_cols: str, **order_exprs: Column
) -> DataFrame:
    """Return each person's label with the given columns and expressions from their latest order.

    Ties on purchase time are broken by the smallest order id.
    """
    sortable_order = struct(
        -to_seconds(col(PURCHASED_AT)),
        ORDER_ID,
        col(PURCHASED_AT).alias(LAST_PURCHASE),
        *(expr.alias(name) for name, expr in order_exprs.items()),
    )
    _, label = recency_and_label(history.as_of)
    return (
        history.purchases.groupBy(CUSTOMER_ID)
        .agg(F.min(sortable_order).alias("latest"))
        .transform(history.with_person, *customer_cols)
        .groupBy(PERSON_ID)
        .agg(F.min(struct("latest.*", *customer_cols)).alias("latest"))
        .select("latest.*")
        .select(label, *customer_cols, *order_exprs)
    )


def _buyer_labels(orders: DataFrame) -> DataFrame:
    _, label = recency_and_label(orders.agg(F.max(PURCHASED_AT)).scalar())
    return (
        orders.groupBy(PERSON_ID)
        .agg(F.max(PURCHASED_AT).alias(LAST_PURCHASE))
        .select(PERSON_ID, label)
    )


def churn_by_place(history: History) -> DataFrame:
    """Compute churn by city, by state and overall, using each person's latest order location."""
    location_cols = ("customer_state", "customer_city")
    level = element_at(
        lit(["city", "state", "all"]), 1 + sum(map(grouping, location_cols))
    )
    return (
        _people_by_latest_order(history, *location_cols)
        .rollup(*location_cols)
        .agg(level.alias("level"), *_churn_aggregates())
        .select("level", *location_cols, "people", "churned_people", "churn_rate")
    )


def churn_by_postal_area(history: History) -> DataFrame:
    """Compute churn by zip code prefix, with the median coordinates of its geolocation points."""
    zip_col = "zip_code_prefix"
    points = history.cleaned(GEOLOCATION).select(
        col("geolocation_zip_code_prefix").alias(zip_col),
        col("geolocation_lat").alias("latitude"),
        col("geolocation_lng").alias("longitude"),
    )
    points = materialize(drop_incomplete(points))
    median_coords = group_medians(points, zip_col, ["latitude", "longitude"])
    return (
        _people_by_latest_order(history, "customer_zip_code_prefix")
        .groupBy(col("customer_zip_code_prefix").alias(zip_col))
        .agg(*_churn_aggregates())
        .join(
            points.groupBy(zip_col).agg(count("*").alias("point_count")),
            zip_col,
            "left",
        )
        .join(median_coords.toDF(zip_col, "latitude", "longitude"), zip_col, "left")
        .fillna({"point_count": 0})
    )


def churn_by_delivery(history: ExportHistory) -> DataFrame:
    """Compute churn by the latest order's delivery status: 'late', 'on_time' or 'unknown'.

    Requires the raw exports, as cleaned tables do not distinguish observed from imputed timestamps.
    """
    delivery_status = (
        when(col(DELIVERED_AT).isNull(), "unknown")
        .when(
            col(DELIVERED_AT).cast("date") > col(ESTIMATED_DELIVERY_AT).cast("date"),
            "late",
        )
        .otherwise("on_time")
    )
    people = _people_by_latest_order(history, delivery=delivery_status)
    return people.groupBy("delivery").agg(*_churn_aggregates())


def churn_by_category(history: History) -> DataFrame:
    """Compute item count, buyer churn, and total and churned revenue per product category."""
    orders = materialize(
        history.person_purchases().select(ORDER_ID, PERSON_ID, PURCHASED_AT)
    )
    sales = (
        history.usable(ITEMS)
        .select(ORDER_ID, "product_id", "price")
        .transform(lookup, history.cleaned(PRODUCTS), "product_id")
        .transform(lookup, orders.where(col(PERSON_ID).isNotNull()), ORDER_ID, "inner")
        .groupBy(
            coalesce(ENGLISH_CATEGORY, lit(UNKNOWN_CATEGORY)).alias("category"),
            PERSON_ID,
        )
        .agg(count("*").alias("items"), F.sum("price").alias("spent"))
    )
    return (
        lookup(sales, _buyer_labels(orders), PERSON_ID)
        .groupBy("category")
        .agg(
            F.sum("items").alias("item_count"),
            *_churn_aggregates(),
            F.sum("spent").alias("revenue"),
            total(col("spent"), where=col(LABEL) == 1).alias("churned_revenue"),
        )
    )


def churn_by_seller(history: History) -> DataFrame:
    """Return each seller's state, order count, buyer churn and mean review score."""
    orders = materialize(summarize_orders(history, (REVIEWS,)))
    seller_buyers = (
        history.usable(ITEMS)
        .select("seller_id", ORDER_ID)
        .distinct()
        .transform(lookup, orders.where(col(PERSON_ID).isNotNull()), ORDER_ID, "inner")
        .groupBy("seller_id", PERSON_ID)
        .agg(
            count("*").alias("orders"),
            F.sum("review_count").alias("reviews"),
            F.sum("score_sum").alias("scores"),
        )
    )
    seller_stats = (
        lookup(seller_buyers, _buyer_labels(orders), PERSON_ID)
        .groupBy("seller_id")
        .agg(
            F.sum("orders").alias("order_count"),
            *_churn_aggregates(),
            try_divide(F.sum("scores"), F.sum("reviews")).alias("avg_review_score"),
        )
    )
    states = history.cleaned(SELLERS).select("seller_id", "seller_state")
    return states.join(seller_stats, "seller_id", "right")
