"""Monthly point-in-time snapshots of every active person's features.

Each order and review is assigned to the first snapshot in which it is visible, and later snapshots
use running totals per person. Cost therefore does not scale with orders times months, and a window
partition has one row per month regardless of order volume. Months with no new activity are
forward-filled, and only after all grouping and sorting by person.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    sequence,
    when,
)

from lapsewise.cleaning.tables import PAYMENTS, REVIEWS, with_parsed_timestamps
from lapsewise.features.customers import ADDITIVE_TOTALS, feature_columns
from lapsewise.features.history import History
from lapsewise.features.labels import IDLE_DAYS, LAST_PURCHASE
from lapsewise.features.orders import summarize_orders
from lapsewise.functions.numbers import flag
from lapsewise.functions.times import days, month_start
from lapsewise.operators.columns import union_all
from lapsewise.operators.joins import lookup
from lapsewise.schema import (
    FEATURE_COLUMNS,
    LABEL,
    ORDER_ID,
    PERSON_ID,
    PURCHASED_AT,
    to_ddl,
)
from lapsewise.sources.paths import StagedOutput, PathLike, SharedPath
from lapsewise.sources.scratch import materialize

SNAPSHOT = "snapshot_date"
ANSWERED = "review_answer_timestamp"

_FEATURES = {
    name: data_type for name, data_type in FEATURE_COLUMNS.items() if name != LABEL
}
_COLUMNS = {SNAPSHOT: "date", **_FEATURES, "stays_away": "int"}


def _first_snapshot_after(timestamp: Column) -> Column:
    return add_months(month_start(timestamp), 1).alias(SNAPSHOT)


def _monthly_deltas(history: History, orders: DataFrame) -> DataFrame:
    """Return the increments to each person's totals, for snapshots with new activity."""
    purchases = orders.select(
        PERSON_ID,
        _first_snapshot_after(col(PURCHASED_AT)),
        col(PURCHASED_AT).alias("first_purchase"),
        col(PURCHASED_AT).alias(LAST_PURCHASE),
        lit(1).alias("order_count"),
        flag(col("payment_count") > 0).alias("value_count"),
        "payment_count",
        "payment_sum",
        "installment_sum",
    )
    answered = with_parsed_timestamps(history.usable(REVIEWS), [ANSWERED]).dropna(
        subset=ANSWERED
    )
    answered = answered.select(ORDER_ID, ANSWERED, "review_score")
    reviews = lookup(
        answered, orders.select(ORDER_ID, PERSON_ID, PURCHASED_AT), ORDER_ID, "inner"
    ).select(
        PERSON_ID,
        _first_snapshot_after(greatest(PURCHASED_AT, ANSWERED)),
        lit(1).alias("review_count"),
        col("review_score").cast("double").alias("score_sum"),
    )
    return (
        union_all([purchases, reviews])
        .groupBy(PERSON_ID, SNAPSHOT)
        .agg(
            F.min("first_purchase").alias("first_purchase"),
            F.max(LAST_PURCHASE).alias(LAST_PURCHASE),
            *(F.sum(name).alias(name) for name in ADDITIVE_TOTALS),
        )
    )


def monthly_snapshots(history: History, idle_days: int = IDLE_DAYS) -> DataFrame:
    """Return one row per month start and person with a purchase in the preceding ``idle_days``.

    Features count each earlier order and payment once, plus reviews answered by the snapshot date.
    ``stays_away`` is 1 if no purchase follows within ``idle_days``. It is null when the history
    ends before the label horizon (right-censored).
    """
    orders = materialize(summarize_orders(history, (PAYMENTS,)))
    as_of = orders.agg(F.max(PURCHASED_AT)).scalar()
    cutoff = col(SNAPSHOT).cast("timestamp_ntz")
    window_asc = Window.partitionBy(PERSON_ID).orderBy(SNAPSHOT)
    window_desc = Window.partitionBy(PERSON_ID).orderBy(desc(SNAPSHOT))
    window_cols = {
        **{
            name: coalesce(F.sum(name).over(window_asc), lit(0))
            for name in ADDITIVE_TOTALS
        },
        LAST_PURCHASE: F.max(LAST_PURCHASE).over(window_asc),
        "next_purchase": F.min("first_purchase").over(
            window_desc.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "unchanged_until": add_months(lead(SNAPSHOT).over(window_asc), -1),
    }
    last_month = least(
        "unchanged_until", month_start(col(LAST_PURCHASE) + days(idle_days))
    )
    months = sequence(
        SNAPSHOT, greatest(SNAPSHOT, last_month), expr("INTERVAL 1 MONTH")
    )
    horizon = cutoff + days(idle_days)
    churn_label = when(horizon <= as_of, 1 - flag(col("next_purchase") <= horizon))
    return (
        _monthly_deltas(history, orders.where(col(PERSON_ID).isNotNull()))
        .withColumns(window_cols)
        .withColumn(SNAPSHOT, explode(months))
        .where((cutoff <= as_of) & (col(LAST_PURCHASE) >= cutoff - days(idle_days)))
        .select(
            SNAPSHOT,
            PERSON_ID,
            *feature_columns(cutoff),
            churn_label.alias("stays_away"),
        )
        .drop(LABEL)
    )


class SnapshotTable:
    """A Parquet table of :func:`monthly_snapshots`, partitioned by month."""

    def __init__(self, spark: SparkSession, folder: PathLike):
        self._path = SharedPath(spark, folder) / "feature_snapshots.parquet"

    def backfill(self, history: History) -> None:
        """Write all monthly partitions, overwriting any existing table."""
        staged = StagedOutput(self._path)
        snapshots = monthly_snapshots(history).hint("rebalance", SNAPSHOT)
        snapshots.write.partitionBy(SNAPSHOT).parquet(str(staged))
        staged.publish()

    def redo(self, history: History, month: date) -> None:
        """Recompute and overwrite one month's partition, leaving the others untouched."""
        snapshot_date = month.replace(day=1)
        staged = StagedOutput(self._path / f"{SNAPSHOT}={snapshot_date}")
        snapshot = monthly_snapshots(history).where(col(SNAPSHOT) == snapshot_date)
        snapshot.drop(SNAPSHOT).write.parquet(str(staged))
        staged.publish()

    def read(self) -> DataFrame:
        """Read all snapshots. Filtering on the snapshot date enables partition pruning."""
        snapshots = self._path.spark.read.schema(to_ddl(_COLUMNS)).parquet(
            self._path.literal
        )
        return snapshots.select(*_COLUMNS)
