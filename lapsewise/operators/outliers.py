"""Detect outliers using Tukey's fences: values more than 1.5 * IQR below Q1 or above Q3."""

from collections.abc import Iterator, Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    first,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from lapsewise.errors import InputError
from lapsewise.functions.aggregates import total
from lapsewise.functions.numbers import TOLERANCE, exceeds, nan_to_null
from lapsewise.operators.columns import (
    column,
    numeric_columns,
    explode_entries,
    union_all,
)
from lapsewise.operators.quantiles import SKETCH_ACCURACY, Distribution
from lapsewise.schema import ROW_NO
from lapsewise.sources.literals import literal_table

QUARTILES = {"q1": 0.25, "q3": 0.75}
IQR_MULTIPLIER = 1.5

Fences = tuple[float | None, float | None]


def with_fences(quartiles: DataFrame) -> DataFrame:
    """Add lower_fence and upper_fence to a DataFrame with q1 and q3 columns."""
    q1, q3 = col("q1"), col("q3")
    margin = (q3 - q1) * IQR_MULTIPLIER
    return quartiles.withColumns(
        {"lower_fence": q1 - margin, "upper_fence": q3 + margin}
    )


def fit_fences(df: DataFrame, name: str, weight: Column | None = None) -> Fences:
    """Compute a column's exact Tukey fences. Both are None if the column has no values."""
    quartiles = Distribution(df, column(name), weight=weight).quantiles(QUARTILES)
    fences = with_fences(quartiles).first()
    return fences.lower_fence, fences.upper_fence


def is_within(value: Column, fences: Fences) -> Column:
    """Check whether a value is within the fences (inclusive). Returns null for missing values."""
    lower, upper = (lit(fence).cast("double") for fence in fences)
    return nan_to_null(value).between(lower - TOLERANCE, upper + TOLERANCE)


def remove_outliers(df: DataFrame, name: str) -> DataFrame:
    """Drop rows where the column's value is missing or an outlier. Fences are fitted only once."""
    return df.where(is_within(column(name), fit_fences(df, name)))


def is_outlier() -> Column:
    """Check whether the ``value`` column is below lower_fence or above upper_fence."""
    value = col("value")
    return exceeds(col("lower_fence"), value) | exceeds(value, col("upper_fence"))


class OutlierProfiler:
    """Profile outliers across the numeric columns of multiple tables at once.

    Values are tagged with a compact column index instead of table and column names. Every
    broadcast DataFrame has one row per column, regardless of the input size.
    """

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = tables
        self._columns = [
            (table, name)
            for table, df in tables.items()
            for name in numeric_columns(df)
        ]
        if not self._columns:
            raise InputError("There is no numeric column to look for outliers in")

    def summary(self) -> DataFrame:
        """Return value_count, exact q1, q3 and fences, and outlier_count for each column.

        Scans the tables once and counts outliers from the value frequencies.
        """
        distribution = Distribution(self._cells(), col("value"), by=["column_no"])
        return self._summarize(distribution.counts, distribution.quantiles(QUARTILES))

    def estimated_summary(self) -> DataFrame:
        """Compute :meth:`summary` with approximate quartiles, in two scans that shuffle no values."""

        def estimate_quartiles(exprs: dict[int, Column]) -> Column:
            pairs = {
                idx: percentile_approx(expr, list(QUARTILES.values()), SKETCH_ACCURACY)
                for idx, expr in exprs.items()
            }
            return explode_entries(
                {idx: {"both": pair} for idx, pair in pairs.items()}, "column_no"
            )

        quartiles = union_all(
            df.agg(estimate_quartiles(exprs)) for df, exprs in self._numbers()
        )
        return self._summarize(
            self._cells().withColumn("weight", lit(1)),
            quartiles.selectExpr("column_no", "both[0] AS q1", "both[1] AS q3"),
        )

    def outliers(self) -> DataFrame:
        """Return each value outside its column's exact fences, with row number and side (low/high)."""
        quartiles = Distribution(self._cells(), col("value"), ["column_no"]).quantiles(
            QUARTILES
        )
        side = when(col("value") < col("lower_fence"), "low").otherwise("high")
        return (
            self._cells(ROW_NO)
            .join(broadcast(with_fences(quartiles)), "column_no")
            .where(is_outlier())
            .join(broadcast(self._names()), "column_no")
            .select("table_name", "column_name", ROW_NO, "value", side.alias("side"))
        )

    def _numbers(self) -> Iterator[tuple[DataFrame, dict[int, Column]]]:
        """Yield each table that has numeric columns, with their expressions keyed by column index."""
        for table, columns in groupby(
            enumerate(self._columns), key=lambda entry: entry[1][0]
        ):
            exprs = {
                idx: nan_to_null(column(name).cast("double"))
                for idx, (_, name) in columns
            }
            yield self._tables[table], exprs

    def _cells(self, *id_cols: str) -> DataFrame:
        def unpivot_table(df: DataFrame, exprs: dict[int, Column]) -> DataFrame:
            long_df = df.select(*id_cols, posexplode(array(*exprs.values())))
            return long_df.selectExpr(
                *id_cols, f"pos + {min(exprs)} AS column_no", "col AS value"
            )

        return union_all(unpivot_table(df, exprs) for df, exprs in self._numbers())

    def _names(self) -> DataFrame:
        return literal_table(
            next(iter(self._tables.values())).sparkSession,
            [(idx, *names) for idx, names in enumerate(self._columns)],
            "column_no int, table_name string, column_name string",
        )

    def _summarize(self, values_df: DataFrame, quartiles: DataFrame) -> DataFrame:
        weight = col("weight")
        counts = (
            values_df.join(broadcast(with_fences(quartiles)), "column_no")
            .groupBy("column_no")
            .agg(
                total(weight, where=col("value").isNotNull()).alias("value_count"),
                *(
                    first(name).alias(name)
                    for name in ("q1", "q3", "lower_fence", "upper_fence")
                ),
                total(weight, where=is_outlier()).alias("outlier_count"),
            )
        )
        # Left-join so that columns from empty tables still appear in the summary.
        summary_df = self._names().join(counts, "column_no", "left")
        return summary_df.drop("column_no").fillna(0, ["value_count", "outlier_count"])
