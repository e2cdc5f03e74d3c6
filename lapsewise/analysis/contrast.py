"""Univariate analysis of features against the churn label, before model training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    stddev_pop,
    try_divide,
    when,
)

from lapsewise.functions.numbers import flag
from lapsewise.operators.columns import explode_entries
from lapsewise.operators.metrics import class_report
from lapsewise.schema import CUSTOMER_FEATURES, LABEL, ORDER_COUNT


def compare_features_by_label(
    people: DataFrame, features: Sequence[str] = CUSTOMER_FEATURES
) -> DataFrame:
    """Compute each feature's mean for churned and active people and its correlation with the label.

    Null values are counted separately. The correlation is null if the feature or label is constant.
    """

    def build_feature_stats(name: str) -> dict[str, Column]:
        value = col(name).cast("double")
        label = when(value.isNotNull(), col(LABEL))
        # For a constant column the built-in corr raises an error or returns floating-point noise.
        both_vary = (F.min(value) < F.max(value)) & (F.min(label) < F.max(label))
        stddev_product = when(both_vary, stddev_pop(value) * stddev_pop(label))
        return {
            "people": count(value),
            "missing_people": count_if(value.isNull()),
            "mean_churned": avg(when(label == 1, value)),
            "mean_active": avg(when(label == 0, value)),
            "correlation": try_divide(covar_pop(value, label), stddev_product),
        }

    return people.agg(
        explode_entries(
            {name: build_feature_stats(name) for name in features}, "feature"
        )
    )


def one_time_buyer_baseline(people: DataFrame) -> DataFrame:
    """Return the classification report for a baseline that predicts churn for one-time buyers."""
    return class_report(people, col(LABEL), flag(col(ORDER_COUNT) == 1))
