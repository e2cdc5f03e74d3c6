"""Explain churn scores with exact Shapley values for every feature."""

from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, explode, lit, struct, when

from lapsewise.model.churn_model import PROBABILITY, ChurnModel
from lapsewise.operators.columns import column, require_columns
from lapsewise.operators.joins import lookup
from lapsewise.schema import INSTALLMENTS, ORDER_COUNT, REVIEW_SCORE, SPENDING
from lapsewise.sources.scratch import materialize

EFFECT_NAMES = {
    ORDER_COUNT: "orders_effect",
    SPENDING: "value_effect",
    INSTALLMENTS: "installments_effect",
    REVIEW_SCORE: "review_effect",
}


def _shapley_value(feature_index: int, feature_count: int) -> Column:
    """Return the feature's marginal contribution, averaged over all feature orderings."""
    bit, terms = 1 << feature_index, []
    for coalition in (subset for subset in range(2**feature_count) if not subset & bit):
        size = coalition.bit_count()
        weight = (
            factorial(size)
            * factorial(feature_count - size - 1)
            / factorial(feature_count)
        )
        terms.append(
            (col(f"answer_{coalition | bit}") - col(f"answer_{coalition}")) * weight
        )
    return sum(terms[1:], terms[0])


def explain_scores(model: ChurnModel, customers: DataFrame) -> DataFrame:
    """Add churn_probability, base_probability, each feature's effect and main_reason.

    ``customers`` has one distinct row per customer. Features outside a subset are set to their
    training mean, so the baseline is the prediction for an average customer, and the effects sum
    to the difference from it. The main reason is the feature with the largest positive effect,
    with ties broken by name. Explanations are computed once per distinct feature vector.
    """
    require_columns(customers, model.features)
    customers = materialize(customers)
    profiles = customers.select(*map(column, model.features)).distinct()
    return lookup(
        customers, materialize(_compute_shapley_values(model, profiles)), model.features
    )


def _compute_shapley_values(model: ChurnModel, profiles: DataFrame) -> DataFrame:
    """Score every feature subset in one pass, aggregating per profile before the shuffle."""
    features = model.features
    subsets = range(2 ** len(model.features))
    masked_features = {
        summary.feature: when(
            col("subset").bitwiseAND(1 << index) > 0, col("profile")[summary.feature]
        ).otherwise(summary.mean_value)
        for index, summary in enumerate(model.statistics.summaries)
    }
    masked_profiles = profiles.select(
        struct("*").alias("profile"), explode(lit(list(subsets))).alias("subset")
    ).withColumns(masked_features)
    subset_predictions = [
        F.max(when(col("subset") == subset, col(PROBABILITY))).alias(f"answer_{subset}")
        for subset in subsets
    ]
    effect_columns = {
        name: EFFECT_NAMES.get(name, f"{name}_effect") for name in features
    }
    top_effect = array_min(
        array(
            *(
                struct((-col(effect)).alias("against"), lit(name).alias("feature"))
                for name, effect in effect_columns.items()
            )
        )
    )
    return (
        model.score(masked_profiles)
        .groupBy("profile")
        .agg(*subset_predictions)
        .select(
            "profile.*",
            col(f"answer_{subsets[-1]}").alias(PROBABILITY),
            col("answer_0").alias("base_probability"),
            *(
                _shapley_value(index, len(features)).alias(effect)
                for index, effect in enumerate(effect_columns.values())
            ),
        )
        .withColumn(
            "main_reason", when(top_effect["against"] < 0, top_effect["feature"])
        )
    )
