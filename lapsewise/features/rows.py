"""Row-level feature pipeline, from the wide join to the balanced training set.

All statistics here are defined over joined rows, not people. A person's rows share the same
features, so statistics are computed from one row per person or order, weighted by its joined row
count. The joined rows themselves are generated only for output.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from lapsewise.cleaning.tables import PAYMENTS
from lapsewise.features.customers import features_from_totals, row_weighted_totals
from lapsewise.features.history import History
from lapsewise.features.labels import IDLE_DAYS
from lapsewise.features.orders import (
    CHILDREN,
    expand_orders,
    joined_rows,
    summarize_orders,
)
from lapsewise.features.statistics import FeatureStatistics
from lapsewise.functions.aggregates import total
from lapsewise.functions.numbers import exceeds, flag
from lapsewise.operators.columns import explode_entries
from lapsewise.operators.joins import lookup
from lapsewise.operators.outliers import fit_fences, is_within
from lapsewise.operators.quantiles import Distribution
from lapsewise.operators.sampling import SEED, balance_classes, repeat_rows, split_rows
from lapsewise.schema import (
    LABEL,
    MODEL_FEATURES,
    ORDER_ID,
    ORDER_COUNT,
    PERSON_ID,
    PURCHASED_AT,
    RECENCY,
    REVIEW_SCORE,
    SPENDING,
)
from lapsewise.sources.paths import PathLike
from lapsewise.sources.scratch import materialize

HIGH_SPENDING_QUANTILE = 0.9
# Composite keys that uniquely identify a prepared row, before and after class balancing.
ROW_KEY = (ORDER_ID, "copy_no")
BALANCED_ROW_KEY = (*ROW_KEY, "draw_no")


class FeatureRows:
    """Build a training set from order history. Shared steps are computed lazily and cached."""

    def __init__(self, history: History, idle_days: int = IDLE_DAYS):
        self._history = history
        self._idle_days = idle_days

    @cached_property
    def orders(self) -> DataFrame:
        """The summary of each usable order."""
        return materialize(summarize_orders(self._history))

    @cached_property
    def people(self) -> DataFrame:
        """Features and label per person. The order count column holds the joined row count."""
        as_of = self.orders.agg(F.max(PURCHASED_AT)).scalar()
        totals = row_weighted_totals(self.orders)
        return materialize(features_from_totals(totals, as_of, self._idle_days))

    @cached_property
    def statistics(self) -> FeatureStatistics:
        """Outlier fences, medians, means and standard deviations over the joined rows."""
        return FeatureStatistics.fit(self.people, weight=col(ORDER_COUNT))

    def joined_row_count(self) -> int:
        """Return the row count of the wide join, including rows with a null person id."""
        return self.orders.agg(total(joined_rows())).first()[0]

    def spending_threshold(self, relative_error: float = 0.0) -> Column:
        """Return the 90th percentile of payment value over the joined rows, as a literal."""
        self._history.expect_rereading([PAYMENTS])
        weights = self.orders.select(
            ORDER_ID, joined_rows(per=PAYMENTS).alias("repeats")
        )
        payments = lookup(self._history.usable(PAYMENTS), weights, ORDER_ID, "inner")
        distribution = Distribution(
            payments, col("payment_value"), weight=col("repeats")
        )
        quantile = distribution.quantiles(
            {"threshold": HIGH_SPENDING_QUANTILE}, relative_error
        )
        return lit(quantile.first().threshold).cast("double")

    def labelled(self) -> DataFrame:
        """Return joined rows with person-level features and label, and row-level is_high_spender."""
        self._history.expect_rereading(CHILDREN)
        orders = lookup(self.orders.select(ORDER_ID, PERSON_ID), self.people, PERSON_ID)
        is_high_spender = flag(exceeds(col("payment_value"), self.spending_threshold()))
        return expand_orders(orders, self._history).withColumn(
            "is_high_spender", is_high_spender
        )

    def lost_high_spenders(self) -> DataFrame:
        """Return churned people with a payment above the threshold, and a count of such orders."""
        max_payment = col("largest_payment")
        threshold = self.spending_threshold()
        spenders = (
            self.orders.where(exceeds(max_payment, threshold))
            .groupBy(PERSON_ID)
            .agg(
                count("*").alias("high_orders"),
                F.max(max_payment).alias("largest_payment"),
            )
        )
        churned = self.people.where(col(LABEL) == 1).select(
            PERSON_ID, RECENCY, REVIEW_SCORE
        )
        return spenders.join(churned, PERSON_ID)

    def high_spenders(self, relative_error: float = 0.0) -> DataFrame:
        """Return each person's largest payment, the spending threshold and a high-spender flag."""
        threshold = self.spending_threshold(relative_error)
        max_payment = F.max("largest_payment")
        return (
            self.orders.where(col(PERSON_ID).isNotNull())
            .groupBy(PERSON_ID)
            .agg(
                max_payment.alias("largest_payment"),
                threshold.alias("spend_threshold"),
                flag(max_payment > threshold).alias("is_high_spender"),
            )
        )

    @cached_property
    def trimmed(self) -> DataFrame:
        """Joined rows with raw features, for people whose spending is neither null nor an outlier."""
        inliers = self.people.where(self.statistics.is_kept()).select(
            PERSON_ID, *MODEL_FEATURES, LABEL
        )
        orders = self.orders.select(ORDER_ID, PERSON_ID, joined_rows().alias("copies"))
        return repeat_rows(
            materialize(lookup(orders, inliers, PERSON_ID, "inner")), "copies"
        )

    def balanced(self, resampled_label: int = 0, seed: int = SEED) -> DataFrame:
        """Resample one class of the trimmed rows (active by default) to the size of the other."""
        return balance_classes(self.trimmed, LABEL, ROW_KEY, resampled_label, seed)

    def split_by_row(self, seed: int = SEED) -> DataFrame:
        """Split the balanced rows exactly 80/20 and count them per split and person as ``copies``."""
        return (
            split_rows(
                materialize(self.balanced(seed=seed)), BALANCED_ROW_KEY, seed=seed
            )
            .groupBy("split", PERSON_ID, *MODEL_FEATURES, LABEL)
            .agg(count("*").alias("copies"))
        )

    def standardized(self, df: DataFrame) -> DataFrame:
        """Standardise trimmed or balanced rows, keeping order and person ids for traceability."""
        return self.statistics.standardize(df).select(
            ORDER_ID, PERSON_ID, *MODEL_FEATURES, LABEL
        )

    def funnel(self) -> DataFrame:
        """Return the row, class and person counts at each stage up to the training set."""
        weight = col(ORDER_COUNT)
        is_churned = col(LABEL) == 1

        def count_where(condition: Column) -> dict[str, Column]:
            return {
                "row_count": total(weight, where=condition),
                "churned_rows": total(weight, where=condition & is_churned),
                "active_rows": total(weight, where=condition & ~is_churned),
                "people": count_if(condition),
            }

        with_person = count_where(lit(True))
        trimmed = count_where(
            is_within(col(SPENDING), fit_fences(self.people, SPENDING, weight))
        )
        class_size = trimmed["churned_rows"]
        total_rows = lit(self.joined_row_count()).cast("bigint")
        stages = {
            "joined": with_person | {"row_count": total_rows},
            "with_person": with_person,
            "with_payment": count_where(col(SPENDING).isNotNull()),
            "trimmed": trimmed,
            "balanced": {
                "row_count": 2 * class_size,
                "churned_rows": class_size,
                "active_rows": class_size,
                "people": lit(None).cast("bigint"),
            },
        }
        return self.people.agg(explode_entries(stages, "stage"))


def split_leakage(split_counts: DataFrame) -> DataFrame:
    """Count test rows and people per class, and how many also appear in the training split.

    ``split_counts`` has split, person, label and copies columns. A person's rows are identical, so
    a model can predict the leaked test rows by memorisation.
    """
    test_count = col("test")
    is_leaked = col("train") > 0
    return (
        split_counts.groupBy(LABEL, PERSON_ID)
        .agg(
            total(col("copies"), where=col("split") == "train").alias("train"),
            total(col("copies"), where=col("split") == "test").alias("test"),
        )
        .where(test_count > 0)
        .groupBy(LABEL)
        .agg(
            count("*").alias("test_people"),
            count_if(is_leaked).alias("leaked_people"),
            total(test_count).alias("test_rows"),
            total(test_count, where=is_leaked).alias("leaked_rows"),
        )
        .withColumn("leaked_share", col("leaked_rows") / col("test_rows"))
    )


def read_training_set(
    spark: SparkSession, cleaned_dir: PathLike, seed: int = SEED
) -> DataFrame:
    """Run the feature job: build a standardised, class-balanced training set from cleaned tables.

    Raises an error if a table is missing, a class is empty or a feature is entirely null.
    """
    feature_rows = FeatureRows(History.read(spark, cleaned_dir))
    return feature_rows.standardized(feature_rows.balanced(seed=seed))
