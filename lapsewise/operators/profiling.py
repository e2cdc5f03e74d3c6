"""Profile table schemas and sizes, and find data quality issues in string columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    element_at,
    lit,
    min_by,
    struct,
)

from lapsewise.functions.numbers import flag
from lapsewise.functions.text import title_case
from lapsewise.functions.times import DEFAULT_TIME_FORMATS, parse_time
from lapsewise.operators.columns import unpivot_values, data_columns, explode_entries
from lapsewise.operators.missing import is_missing
from lapsewise.schema import ROW_NO


def describe_columns(df: DataFrame) -> DataFrame:
    """Describe each data column.

    Returns column_name, position, data_type, null_count, row_count and column_count. If the
    caller does not select null_count, column pruning avoids reading any column data.
    """
    names, dtypes = data_columns(df), dict(df.dtypes)
    null_counts = array(*(count_if(is_missing(df, name)) for name in names))
    column_metadata = {
        name: {"position": lit(position), "data_type": lit(dtypes[name])}
        for position, name in enumerate(names, start=1)
    }
    return (
        df.agg(count("*").alias("row_count"), null_counts.alias("null_counts"))
        .select(
            explode_entries(column_metadata), "*", lit(len(names)).alias("column_count")
        )
        .withColumn("null_count", element_at("null_counts", col("position")))
        .drop("null_counts")
    )


def unreadable_times(
    df: DataFrame,
    columns: Sequence[str],
    time_formats: Sequence[str] = DEFAULT_TIME_FORMATS,
) -> DataFrame:
    """Return row_no, column_name and raw_text for each non-null, unparseable timestamp string."""
    dtypes = dict(df.dtypes)
    string_cols = {
        name: col(name) if dtypes[name] == "string" else lit(None).cast("string")
        for name in columns
    }
    raw_text = col("value")
    return (
        unpivot_values(df, string_cols, keep=[ROW_NO])
        .where(raw_text.isNotNull() & parse_time(raw_text, time_formats).isNull())
        .withColumnRenamed("value", "raw_text")
    )


def with_timestamp_parse_counts(
    df: DataFrame, columns: Sequence[str], time_formats: Sequence[str]
) -> DataFrame:
    """Add per-row counts of values that need a fallback format and values that fail to parse."""
    string_cols = [col(name) for name in columns]
    primary_count, parsed_count = (
        sum(flag(parse_time(raw_text, formats).isNotNull()) for raw_text in string_cols)
        for formats in (time_formats[:1], time_formats)
    )
    non_null_count = sum(flag(raw_text.isNotNull()) for raw_text in string_cols)
    counts = {
        "recovered_cells": parsed_count - primary_count,
        "unreadable_cells": non_null_count - parsed_count,
    }
    return df.withColumns(counts)


def find_case_variants(df: DataFrame, name: str) -> DataFrame:
    """Find title-cased values of a string column that have multiple raw spellings.

    Aggregates by spelling first, so each distinct spelling is converted to title case only once.
    """
    spellings = (
        df.where(col(name).isNotNull()).groupBy(col(name).alias("spelling")).count()
    )
    most_frequent_first = struct(-col("count"), "spelling")
    return (
        spellings.groupBy(title_case(col("spelling")).alias(name))
        .agg(
            count("*").alias("spellings"),
            F.sum("count").alias("row_count"),
            min_by("spelling", most_frequent_first).alias("commonest_spelling"),
        )
        .where(col("spellings") > 1)
    )
