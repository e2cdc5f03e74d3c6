"""Churn and activity trends over time, and sensitivity to the inactivity threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    months_between,
    row_number,
    sequence,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from lapsewise.analysis.spells import (
    FIRST_PURCHASE,
    partial_spells_by_person,
    unite_spells,
    with_next_purchase,
    with_spell_status,
)
from lapsewise.features.history import History
from lapsewise.features.labels import IDLE_DAYS, LAST_PURCHASE, exceeds_idle_days
from lapsewise.functions.aggregates import total
from lapsewise.functions.times import days, month_start
from lapsewise.operators.columns import explode_entries
from lapsewise.schema import CUSTOMER_ID, PERSON_ID, PURCHASED_AT
from lapsewise.sources.scratch import materialize

IDLE_DAY_CHOICES = (30, 60, 90, 180, 270, 365)
# 2^14 registers give a standard error of 0.8% on distinct counts.
_HLL_LG_CONFIG_K = 14


def sweep_idle_days(
    history: History, thresholds: Sequence[int] = IDLE_DAY_CHOICES
) -> DataFrame:
    """For each inactivity threshold, count churned people and those who have ever reactivated."""
    partial_spells = with_next_purchase(
        partial_spells_by_person(history, min(thresholds))
    )
    people = partial_spells.groupBy(PERSON_ID).agg(
        F.max(LAST_PURCHASE).alias(LAST_PURCHASE),
        F.max(col("next_purchase") - col(LAST_PURCHASE)).alias("longest_pause"),
    )

    def build_metrics(idle_days: int) -> dict[str, Column]:
        churned_count = count_if(
            exceeds_idle_days(col(LAST_PURCHASE), col("as_of"), idle_days)
        )
        return {
            "people": count("*"),
            "churned_people": churned_count,
            "churn_rate": try_divide(churned_count, count("*")),
            "returned_people": count_if(col("longest_pause") > days(idle_days)),
        }

    return people.withColumn("as_of", history.as_of).agg(
        explode_entries(
            {idle_days: build_metrics(idle_days) for idle_days in thresholds},
            "idle_days",
        )
    )


def monthly_churn(history: History, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Count total, churned, new, newly churned and won-back people as of each month end.

    Instead of evaluating every person in every month, each spell emits at most two events (start
    and churn), and the monthly figures are running totals of the event counts.
    """
    spells = unite_spells(partial_spells_by_person(history, idle_days), idle_days)
    # The first month whose last second is more than idle_days after the end of the spell.
    churn_month = month_start(
        col(LAST_PURCHASE) + days(idle_days) + expr("INTERVAL '1' SECOND")
    )
    winback_month = month_start(col("next_purchase"))
    # A person who buys again before that month ends is not counted as churned.
    is_churn_observed = (col("outcome") == "churned") | (churn_month < winback_month)
    is_first = (
        row_number().over(Window.partitionBy(PERSON_ID).orderBy(FIRST_PURCHASE)) == 1
    )
    events = {
        "new": {"month": when(col("is_first"), month_start(col(FIRST_PURCHASE)))},
        "lost": {"month": when(is_churn_observed, churn_month)},
        "won": {"month": when(is_churn_observed, winback_month)},
    }
    event_counts = (
        with_spell_status(spells, history.as_of, idle_days)
        .withColumn("is_first", is_first)
        .select(explode_entries(events, "event"))
        .where(col("month").isNotNull())
        .groupBy("event", "month")
        .count()
    )

    def cumulative_count(event: str) -> Column:
        return total(col("count"), where=col("event") == event)

    def monthly_count(event: str) -> Column:
        is_current_month = col("month") == col("month_start")
        return total(col("count"), where=(col("event") == event) & is_current_month)

    months_left = months_between(month_start(history.as_of), "month").cast("int")
    return (
        event_counts.withColumn("months_left", months_left)
        .withColumn("age", explode(sequence(lit(0), "months_left")))
        .withColumn("month_start", add_months("month", "age"))
        .groupBy("month_start")
        .agg(
            cumulative_count("new").alias("people"),
            (cumulative_count("lost") - cumulative_count("won")).alias(
                "churned_people"
            ),
            monthly_count("new").alias("new_people"),
            monthly_count("lost").alias("newly_churned"),
            monthly_count("won").alias("won_back"),
        )
    )


def estimate_active_people(history: History, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Return daily order counts and approximate distinct buyers over the trailing ``idle_days``.

    Each day's buyers are aggregated into a HyperLogLog sketch. The calendar is split into blocks
    the size of the sliding window, so every window is a suffix of one block plus a prefix of the
    next. Two cumulative unions per block then cover all days, avoiding a 181-sketch union per day.
    """
    day = col("day")
    daily = materialize(
        history.purchases.groupBy(
            CUSTOMER_ID, unix_date(col(PURCHASED_AT).cast("date")).alias("day")
        )
        .count()
        .transform(history.with_person)
        .groupBy("day")
        .agg(
            F.sum("count").alias("order_count"),
            hll_sketch_agg(xxhash64(PERSON_ID), _HLL_LG_CONFIG_K).alias("buyers"),
        )
    )
    calendar = daily.agg(
        explode(sequence(F.min(day) - idle_days, F.max(day))).alias("day")
    )
    block_window = Window.partitionBy(floor(day / (idle_days + 1)))
    sketches = calendar.join(daily, "day", "left").select(
        day,
        coalesce("order_count", lit(0)).alias("order_count"),
        hll_union_agg("buyers", True)
        .over(block_window.orderBy(day))
        .alias("since_block_start"),
        hll_union_agg("buyers", True)
        .over(block_window.orderBy(day.desc()))
        .alias("to_block_end"),
    )
    suffix_sketches = sketches.select((day + idle_days).alias("day"), "to_block_end")
    window_sketch = hll_union("to_block_end", "since_block_start", True)
    return (
        sketches.drop("to_block_end")
        .join(suffix_sketches, "day")
        .select(
            date_from_unix_date(day).alias("activity_date"),
            "order_count",
            hll_sketch_estimate(window_sketch).alias("active_estimate"),
        )
    )
