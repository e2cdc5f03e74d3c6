"""Detect, drop and count missing values. Both null and NaN are treated as missing."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from lapsewise.functions.numbers import nan_to_null
from lapsewise.functions.text import format_percent
from lapsewise.operators.columns import column, data_columns, explode_entries, quoted


def _can_be_nan(df: DataFrame, name: str) -> bool:
    return df.schema[name].dataType.typeName() in ("float", "double")


def is_missing(df: DataFrame, *names: str) -> Column:
    """Build a predicate that is true if any of the named columns is null or NaN."""
    predicates = [f"isnull({quoted(name)})" for name in names]
    predicates += [f"isnan({quoted(name)})" for name in names if _can_be_nan(df, name)]
    return expr(" OR ".join(predicates))


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that missing values have a single representation."""
    float_cols = {
        name: nan_to_null(column(name)) for name in df.columns if _can_be_nan(df, name)
    }
    return df.withColumns(float_cols) if float_cols else df


def drop_incomplete(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of ``columns`` (default: all columns).

    Unlike ``DataFrame.dropna``, this uses per-column predicates that Spark pushes down to the scan.
    """
    return df.where(~is_missing(df, *(df.columns if columns is None else columns)))


def missing_profile(df: DataFrame) -> DataFrame:
    """Profile missing values per data column.

    Returns column_name, row_count, missing_count and missing_percentage (a formatted string).
    """
    counts = {
        name: {"missing_count": count_if(is_missing(df, name))}
        for name in data_columns(df)
    }
    profile = df.agg(count("*").alias("row_count"), explode_entries(counts))
    missing_pct = format_percent(col("missing_count"), col("row_count"))
    return profile.select(
        "column_name",
        "row_count",
        "missing_count",
        missing_pct.alias("missing_percentage"),
    )


def incomplete_row_profile(df: DataFrame) -> DataFrame:
    """Count the rows where each column is missing, and those where it is the only one missing.

    table_rows is the total row count; dropped_rows is how many :func:`drop_incomplete` would drop.
    """
    predicates = {name: is_missing(df, name) for name in df.columns}
    num_missing = col("_gaps")
    counts = {
        name: {
            "null_rows": count_if(pred),
            "sole_cause_rows": count_if(pred & (num_missing == 1)),
        }
        for name, pred in predicates.items()
    }
    return df.withColumn(
        "_gaps", reduce(add, (pred.cast("int") for pred in predicates.values()))
    ).agg(
        explode_entries(counts),
        count("*").alias("table_rows"),
        count_if(num_missing > 0).alias("dropped_rows"),
    )


def imputation_report(
    df: DataFrame, impute: Callable[[DataFrame], DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Report per-column missing counts before and after ``impute``, and values filled or erased.

    ``impute`` must preserve all rows and pass through any extra columns.
    """
    flags = {name: f"_was_missing_{position}" for position, name in enumerate(columns)}
    imputed_df = impute(
        df.withColumns({flag: is_missing(df, name) for name, flag in flags.items()})
    )

    def build_aggregates(name: str) -> dict[str, Column]:
        missing_before = col(flags[name])
        missing_after = is_missing(imputed_df, name)
        return {
            "row_count": count("*"),
            "missing_before": count_if(missing_before),
            "filled": count_if(missing_before & ~missing_after),
            "erased": count_if(~missing_before & missing_after),
            "missing_after": count_if(missing_after),
        }

    return imputed_df.agg(
        explode_entries({name: build_aggregates(name) for name in columns})
    )
