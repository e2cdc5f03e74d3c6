"""Sessionize purchases into activity spells: runs of a person's purchases without a long gap.

A window over raw orders would sort all of a reseller's orders in one task. To avoid this skew,
orders are pre-aggregated per person and period of ``idle_days``. No gap within a period can exceed
the inactivity threshold, so no spell boundary is lost and the window has at most one row per period.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lead, lit, when

from lapsewise.features.history import History
from lapsewise.features.labels import IDLE_DAYS, LAST_PURCHASE, exceeds_idle_days
from lapsewise.functions.times import period_index
from lapsewise.schema import CUSTOMER_ID, PERSON_ID, PURCHASED_AT

FIRST_PURCHASE = "first_purchase"


def _spell_aggregates() -> list[Column]:
    return [
        F.min(FIRST_PURCHASE).alias(FIRST_PURCHASE),
        F.max(LAST_PURCHASE).alias(LAST_PURCHASE),
        F.sum("order_count").alias("order_count"),
    ]


def _aggregate_by_period(parts: DataFrame, key: str, idle_days: int) -> DataFrame:
    period = period_index(col(FIRST_PURCHASE), idle_days).alias("period")
    return parts.groupBy(key, period).agg(*_spell_aggregates()).drop("period")


def build_partial_spells(
    purchases: DataFrame, idle_days: int = IDLE_DAYS, key: str = PERSON_ID
) -> DataFrame:
    """Compute first_purchase, last_purchase and order_count per key and period of ``idle_days``."""
    purchased_at = col(PURCHASED_AT)
    spell_cols = {
        FIRST_PURCHASE: purchased_at,
        LAST_PURCHASE: purchased_at,
        "order_count": lit(1),
    }
    return _aggregate_by_period(purchases.withColumns(spell_cols), key, idle_days)


def partial_spells_by_person(history: History, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Return partial spells for every person in ``history``. See :func:`build_partial_spells`."""
    customer_spells = build_partial_spells(history.purchases, idle_days, CUSTOMER_ID)
    return _aggregate_by_period(
        history.with_person(customer_spells), PERSON_ID, idle_days
    )


def unite_spells(parts: DataFrame, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Merge a person's full or partial spells that overlap or are at most ``idle_days`` apart."""
    person_window = Window.partitionBy(PERSON_ID).orderBy(FIRST_PURCHASE)
    previous_end = F.max(LAST_PURCHASE).over(
        person_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        parts.withColumn(
            "is_return", exceeds_idle_days(previous_end, col(FIRST_PURCHASE), idle_days)
        )
        .withColumn("spell_no", count_if("is_return").over(person_window))
        .groupBy(PERSON_ID, "spell_no")
        .agg(*_spell_aggregates())
        .drop("spell_no")
    )


def with_next_purchase(spells: DataFrame) -> DataFrame:
    """Add next_purchase: the start of the person's next full or partial spell, or null if none."""
    person_window = Window.partitionBy(PERSON_ID).orderBy(FIRST_PURCHASE)
    return spells.withColumn("next_purchase", lead(FIRST_PURCHASE).over(person_window))


def with_spell_status(
    spells: DataFrame, as_of: Column, idle_days: int = IDLE_DAYS
) -> DataFrame:
    """Add each spell's outcome at ``as_of``: 'won_back', 'churned' or 'active'."""
    outcome = (
        when(col("next_purchase").isNotNull(), "won_back")
        .when(exceeds_idle_days(col(LAST_PURCHASE), as_of, idle_days), "churned")
        .otherwise("active")
    )
    return with_next_purchase(spells).withColumn("outcome", outcome)
