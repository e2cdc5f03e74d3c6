"""Feature preprocessing statistics, fitted once and applied to any DataFrame.

Uses exact, interpolated medians and population standard deviations. MLlib's ``Imputer`` and
``StandardScaler`` would give approximate medians and sample standard deviations instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    sqrt,
    when,
)

from lapsewise.errors import TrainingDataError
from lapsewise.functions.aggregates import total, weighted_mean
from lapsewise.operators.columns import unpivot_values, quoted
from lapsewise.operators.outliers import Fences, fit_fences, is_within
from lapsewise.operators.quantiles import Distribution
from lapsewise.schema import MODEL_FEATURES, SPENDING
from lapsewise.sources.literals import literal_table

# A standard deviation this small relative to the mean is rounding error in a constant feature.
_NOISE_TOLERANCE = 1e-12
_SCHEMA = (
    "feature string, row_count bigint, filled_rows bigint, median_value double, "
    "mean_value double, deviation double, lower_fence double, upper_fence double"
)


@dataclass(frozen=True)
class FeatureSummary:
    """One feature's statistics after outlier removal. Mean and stddev include imputed values."""

    feature: str
    row_count: int
    filled_rows: int
    median_value: float
    mean_value: float
    deviation: float
    # Set only for the feature used to remove outliers.
    lower_fence: float | None = None
    upper_fence: float | None = None

    def standardized_sql(self) -> str:
        """Return SQL that imputes the median and standardises the feature (0 if it is constant)."""
        if self.deviation == 0:
            return "double(0)"
        value = f"nanvl(double({quoted(self.feature)}), NULL)"
        imputed = f"coalesce({value}, double('{self.median_value!r}'))"
        return f"({imputed} - double('{self.mean_value!r}')) / double('{self.deviation!r}')"


@dataclass(frozen=True)
class FeatureStatistics:
    """Summary statistics for each feature, in model input order."""

    summaries: tuple[FeatureSummary, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        weight: Column | None = None,
        features: Sequence[str] = MODEL_FEATURES,
        trim_by: str | None = SPENDING,
    ) -> FeatureStatistics:
        """Remove outliers in ``trim_by``, unless it is None, and fit on the remaining rows.

        ``weight`` is each row's frequency weight. Raises an error if a feature is entirely null.
        """
        weighted = df.withColumn("_weight", lit(1) if weight is None else weight)
        fences: dict[str, Fences] = {}
        if trim_by:
            fences[trim_by] = fit_fences(weighted, trim_by, col("_weight"))
            weighted = weighted.where(is_within(col(trim_by), fences[trim_by]))
        unpivoted = unpivot_values(
            weighted, {name: col(name).cast("double") for name in features}, ["_weight"]
        )
        fitted = {row[0]: row for row in _summarize(unpivoted).collect()}
        if missing := [name for name in features if name not in fitted]:
            raise TrainingDataError(
                f"These features have no value to fit on: {', '.join(missing)}"
            )
        return cls(
            tuple(
                FeatureSummary(*fitted[name], *fences.get(name, ()))
                for name in features
            )
        )

    @classmethod
    def from_table(
        cls, df: DataFrame, features: Sequence[str] = MODEL_FEATURES
    ) -> FeatureStatistics:
        """Load statistics from a DataFrame produced by :meth:`to_table`."""
        summaries = {
            row.feature: FeatureSummary(**row.asDict()) for row in df.collect()
        }
        return cls(tuple(summaries[name] for name in features))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per feature, for storage or inspection."""
        return literal_table(spark, map(astuple, self.summaries), _SCHEMA)

    def is_kept(self) -> Column:
        """Return the outlier filter: the trimmed feature must be non-null and within the fences."""
        for summary in self.summaries:
            if summary.lower_fence is not None:
                fences = summary.lower_fence, summary.upper_fence
                return is_within(col(summary.feature), fences).eqNullSafe(True)
        return lit(True)

    def standardize(self, df: DataFrame) -> DataFrame:
        """Impute and standardise the feature columns without refitting or dropping rows."""
        return df.withColumns(
            {
                summary.feature: expr(summary.standardized_sql())
                for summary in self.summaries
            }
        )


def _summarize(unpivoted: DataFrame) -> DataFrame:
    """Compute row count, null count, median, mean and stddev per feature, skipping all-null ones."""
    distribution = Distribution(
        unpivoted, col("value"), ["column_name"], col("_weight")
    )
    medians = distribution.quantiles({"median": 0.5}).where(col("median").isNotNull())
    value = col("value")
    weight = col("weight")
    median = col("median")
    # Moments about the median are numerically stable, and imputed values contribute zero.
    offset = coalesce(value - median, lit(0.0))
    mean_offset = weighted_mean(offset, weight)
    mean = median + mean_offset
    variance = weighted_mean(offset * offset, weight) - mean_offset * mean_offset
    stddev = sqrt(greatest(variance, lit(0.0)))
    # The medians are safe to broadcast: there is only one row per feature.
    return (
        distribution.counts.join(broadcast(medians), "column_name")
        .groupBy("column_name", median)
        .agg(
            total(weight).alias("row_count"),
            total(weight, where=value.isNull()).alias("filled_rows"),
            mean.alias("mean"),
            when(stddev > F.abs(mean) * _NOISE_TOLERANCE, stddev)
            .otherwise(0.0)
            .alias("deviation"),
        )
        .select(
            "column_name", "row_count", "filled_rows", "median", "mean", "deviation"
        )
    )
