"""Measure feature drift between the training population and the current population."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit, log, when

from lapsewise.cleaning.tables import PAYMENTS, REVIEWS
from lapsewise.features.customers import features_from_totals, unweighted_totals
from lapsewise.features.history import History
from lapsewise.features.labels import IDLE_DAYS
from lapsewise.features.orders import summarize_orders
from lapsewise.functions.aggregates import total, weighted_mean
from lapsewise.functions.numbers import exceeds, flag
from lapsewise.functions.times import days
from lapsewise.operators.columns import unpivot_values, stack_tables
from lapsewise.operators.quantiles import Distribution
from lapsewise.schema import MODEL_FEATURES, PURCHASED_AT
from lapsewise.sources.scratch import materialize

_DECILES = {f"decile_{number}": number / 10 for number in range(1, 10)}
# Keeps the stability index finite when a bin is empty in either population.
_MIN_BIN_SHARE = 1e-4
_SIDES = ("baseline", "current")


def population_stability(
    baseline: DataFrame, current: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compute each feature's population stability index (PSI), and count and mean per population.

    Bins are the baseline's exact deciles, plus one for nulls. By convention, a PSI below 0.1 is
    stable and one above 0.25 calls for retraining. The PSI is null if either population is empty.
    """
    feature_cols = {name: col(name).cast("double") for name in features}
    value = col("value")
    baseline_dist, current_dist = (
        Distribution(unpivot_values(df, feature_cols), value, ["column_name"])
        for df in (baseline, current)
    )
    bin_index = when(
        value.isNotNull(), sum(flag(exceeds(value, col(edge))) for edge in _DECILES)
    )

    def side_weight(side: str) -> Column:
        return when(col("side") == side, col("weight"))

    def bin_share(side: str) -> Column:
        side_total = F.sum(side).over(Window.partitionBy("column_name"))
        return when(
            side_total > 0, greatest(col(side) / side_total, lit(_MIN_BIN_SHARE))
        )

    # The deciles are safe to broadcast: there is only one row per feature.
    bins = (
        stack_tables(
            {"baseline": baseline_dist.counts, "current": current_dist.counts}, "side"
        )
        .join(broadcast(baseline_dist.quantiles(_DECILES)), "column_name", "left")
        .groupBy("column_name", bin_index.alias("bin"))
        .agg(
            *(total(side_weight(side)).alias(side) for side in _SIDES),
            *(
                weighted_mean(value, side_weight(side)).alias(f"{side}_mean")
                for side in _SIDES
            ),
        )
    )
    expected, actual = map(bin_share, _SIDES)
    mean_weights = {f"{side}_mean": col(side) for side in _SIDES}
    return (
        bins.withColumn("shift", (actual - expected) * log(actual / expected))
        .groupBy(col("column_name").alias("feature"))
        .agg(
            *(F.sum(side).alias(f"{side}_people") for side in _SIDES),
            *(
                weighted_mean(col(name), weight).alias(name)
                for name, weight in mean_weights.items()
            ),
            F.sum("shift").alias("stability_index"),
        )
    )


def feature_drift(history: History, lookback_days: int = IDLE_DAYS) -> DataFrame:
    """Compare current order-level features with those of the population ``lookback_days`` ago."""
    orders = materialize(summarize_orders(history, (PAYMENTS, REVIEWS)))
    as_of = orders.agg(F.max(PURCHASED_AT)).scalar()
    baseline_orders = orders.where(col(PURCHASED_AT) < as_of - days(lookback_days))
    baseline, current = (
        features_from_totals(unweighted_totals(df), as_of)
        for df in (baseline_orders, orders)
    )
    return population_stability(baseline, current)
