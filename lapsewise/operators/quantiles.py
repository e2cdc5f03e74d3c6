"""Compute exact quantiles for arbitrarily large groups.

Spark's ``percentile`` is exact but buffers all of a group's distinct values in one task. Clamping
values to a range around a quantile reduces their cardinality without changing that quantile. For
oversized groups, this range is found by iterative histogram refinement. Each pass aggregates before
shuffling and narrows the range by a factor of a few thousand, without sorting the values or
collecting an entire group in one place.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    percentile,
    struct,
    try_element_at,
    when,
    width_bucket,
)

from lapsewise.functions.aggregates import row_count
from lapsewise.functions.numbers import nan_to_null
from lapsewise.operators.joins import lookup
from lapsewise.sources.scratch import materialize, materialize_and_count

# Accuracy for ``percentile_approx``: the relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5000
VALUES_PER_TASK = 100_000
_BINS = 4096


class Distribution:
    """Per-group frequency distribution of a numeric expression.

    The input is evaluated once, on construction. ``counts`` contains the ``by`` columns, ``value``
    and ``weight``, with missing values counted under null. The ``weight`` argument is each input
    row's frequency weight (default 1).
    """

    def __init__(
        self,
        df: DataFrame,
        value: Column,
        by: Sequence[str] = (),
        weight: Column | None = None,
        values_per_task: int = VALUES_PER_TASK,
    ):
        self.by = list(by)
        self._values_per_task = max(values_per_task, 2)
        numeric_value = nan_to_null(value.cast("double")).alias("value")
        self.counts, self._size = materialize_and_count(
            df.groupBy(*self.by, numeric_value).agg(row_count(weight).alias("weight"))
        )

    def quantiles(
        self, probabilities: Mapping[str, float], rank_error: float = 0.0
    ) -> DataFrame:
        """Return one row per group, with a quantile column for each named probability ``p``.

        Quantiles are linearly interpolated at sorted position ``p * (n - 1)`` and are null for
        groups with no values. A nonzero ``rank_error`` lets the search stop early, at a value
        within ``rank_error * n`` of the target rank.
        """
        values_df = self.counts.withColumn("_group", struct(lit(0), *self.by))
        clamped = dict.fromkeys(probabilities, col("value"))
        ranges = self._narrow_ranges(values_df, probabilities, rank_error)
        if ranges is not None:
            bounds_map = map_from_entries(
                collect_list(struct("p", struct("low", "high")))
            )
            group_bounds = materialize(
                ranges.groupBy("_group").agg(bounds_map.alias("_at"))
            )
            values_df = lookup(values_df, group_bounds, "_group")
            for name, p in probabilities.items():
                bounds = try_element_at("_at", lit(float(p)))
                clamped[name] = least(greatest("value", bounds["low"]), bounds["high"])
        not_null = col("value").isNotNull()
        return values_df.groupBy(*self.by).agg(
            *(
                percentile(
                    when(not_null, clamped[name]), float(p), col("weight")
                ).alias(name)
                for name, p in probabilities.items()
            )
        )

    def _narrow_ranges(
        self,
        values_df: DataFrame,
        probabilities: Mapping[str, float],
        rank_error: float,
    ) -> DataFrame | None:
        """Find a low-cardinality range containing each quantile of each oversized group."""
        if self._size <= self._values_per_task:
            return None
        values_df = values_df.where(col("value").isNotNull())
        is_oversized = col("size") > self._values_per_task
        ranges, range_count = materialize_and_count(
            values_df.groupBy("_group")
            .agg(*_range_aggregates())
            .where(is_oversized)
            .withColumn(
                "p", explode(lit(sorted({float(p) for p in probabilities.values()})))
            )
        )
        if range_count == 0:
            return None
        while True:
            ranges = materialize(_narrow(values_df, ranges, rank_error))
            if ranges.where(is_oversized).isEmpty():
                return ranges


def _range_aggregates() -> list[Column]:
    return [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("size"),
    ]


def _narrow(values_df: DataFrame, ranges: DataFrame, rank_error: float) -> DataFrame:
    """Bin each range and narrow it to the part containing the two ranks that bracket the quantile."""
    value, low, high, weight = (
        col(name) for name in ("value", "low", "high", "weight")
    )
    # Each endpoint gets its own bin, so even an infinite range with undefined bin widths shrinks.
    bin_index = (
        when(value < low, -1)
        .when(value == low, 0)
        .when(value > high, _BINS + 3)
        .when(value == high, _BINS + 2)
        .otherwise(coalesce(width_bucket(value, low, high, _BINS), lit(1)))
    )
    bins = (
        lookup(values_df, ranges, "_group", "inner")
        .groupBy("_group", "p", bin_index.alias("bin"))
        .agg(F.sum(weight).alias("weight"), *_range_aggregates())
    )
    window = Window.partitionBy("_group", "p")
    ranked_bins = bins.withColumns(
        {
            "end": F.sum(weight).over(window.orderBy("bin")),
            "n": F.sum(weight).over(window),
        }
    )
    target_rank = col("p") * (col("n") - 1)
    has_lower, has_upper = (
        rank.between(col("end") - weight, col("end") - 1)
        for rank in (floor(target_rank), ceil(target_rank))
    )
    has_both = has_lower & has_upper
    is_unresolved = has_both & (weight > col("n") * rank_error)
    # If the ranks fall in different bins, their values are one bin's max and the next bin's min.
    return (
        ranked_bins.where(has_lower | has_upper)
        .groupBy("_group", "p")
        .agg(
            F.min(when(has_both, low).when(has_lower, high)).alias("low"),
            F.max(when(is_unresolved, high).when(has_upper, low)).alias("high"),
            F.sum(when(is_unresolved, col("size")).otherwise(1)).alias("size"),
        )
    )
