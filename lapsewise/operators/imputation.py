"""Impute missing numeric and timestamp values with group medians."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, percentile_approx, when
from pyspark.sql.types import TimestampNTZType

from lapsewise.functions.numbers import nan_to_null
from lapsewise.functions.times import from_seconds, to_seconds
from lapsewise.operators.columns import unpivot_values, explode_entries
from lapsewise.operators.joins import lookup
from lapsewise.operators.missing import is_missing
from lapsewise.operators.quantiles import SKETCH_ACCURACY, Distribution
from lapsewise.sources.scratch import materialize


def _is_timestamp(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, TimestampNTZType)


def _as_number(df: DataFrame, name: str) -> Column:
    value = col(name)
    return (
        to_seconds(value)
        if _is_timestamp(df, name)
        else nan_to_null(value.cast("double"))
    )


def _restore_type(df: DataFrame, name: str, numeric_value: Column) -> Column:
    return from_seconds(numeric_value) if _is_timestamp(df, name) else numeric_value


def group_medians(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return one row per non-null key, with each column's exact median as ``median_<column>``.

    For an even count, the two middle values are averaged. Groups with no values get a null median.
    """
    numeric_exprs = {name: _as_number(df, name) for name in columns}
    values_df = unpivot_values(
        df.where(col(key).isNotNull()), numeric_exprs, keep=[key]
    )
    distribution = Distribution(values_df, col("value"), by=[key, "column_name"])
    medians = distribution.quantiles({"median": 0.5})

    def pivot_median(name: str) -> Column:
        median = F.max(when(col("column_name") == name, col("median")))
        return _restore_type(df, name, median).alias(f"median_{name}")

    return medians.groupBy(key).agg(*map(pivot_median, columns))


def with_group_medians(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Add ``median_<column>`` and ``filled_<column>`` (the value, or the median if it is missing).

    Rows with a null key belong to no group and get null in both columns. Uses a join instead of
    a window function, which would shuffle each entire group to a single task.
    """
    medians = materialize(group_medians(df, key, columns))
    imputed_cols = {
        f"filled_{name}": when(col(key).isNull(), None)
        .when(is_missing(df, name), col(f"median_{name}"))
        .otherwise(col(name))
        for name in columns
    }
    return lookup(df, medians, key).withColumns(imputed_cols)


def fill_with_group_medians(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Replace each column with its imputed version from :func:`with_group_medians`."""
    return (
        with_group_medians(df, key, columns)
        .withColumns({name: col(f"filled_{name}") for name in columns})
        .drop(
            *(f"{prefix}_{name}" for prefix in ("median", "filled") for name in columns)
        )
    )


def estimate_group_medians(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return value_count, missing_count and an approximate median per non-null key and column.

    Runs in a single pass, with each task shuffling a small sketch per group. The columns must be
    all numeric or all timestamps.
    """

    def build_aggregates(name: str) -> dict[str, Column]:
        value = _as_number(df, name)
        return {
            "value_count": count_if(~is_missing(df, name)),
            "missing_count": count_if(is_missing(df, name)),
            "median": _restore_type(
                df, name, percentile_approx(value, 0.5, SKETCH_ACCURACY)
            ),
        }

    grouped = df.where(col(key).isNotNull()).groupBy(key)
    return grouped.agg(
        explode_entries({name: build_aggregates(name) for name in columns})
    )
