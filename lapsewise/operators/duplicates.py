"""Find and remove duplicates, using null-safe equality and exact string comparison.

These operators use aggregations rather than window functions to handle skew. With map-side partial
aggregation, even a key that holds a third of all rows shuffles only one row per task.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from lapsewise.functions.aggregates import row_count, total
from lapsewise.functions.text import format_sorted_list
from lapsewise.operators.columns import column, data_columns, quoted, require_columns
from lapsewise.operators.missing import normalize_nulls
from lapsewise.schema import ROW_NO

GROUP_SIZE = "_group_size"

# A column name, a sequence of names, or None for all data columns.
Keys = str | Sequence[str] | None
Keep = Literal["first", "last", "none"]

_KEEP_AGGREGATES = {"first": min_by, "last": max_by, "none": min_by}
# 2^16 HyperLogLog registers give the distinct count a standard error of 0.4%.
_SKETCH_BITS = 16


def _key_names(df: DataFrame, keys: Keys) -> list[str]:
    if keys is None:
        return data_columns(df)
    key_cols = [keys] if isinstance(keys, str) else list(keys)
    require_columns(df, key_cols)
    return key_cols


def group_duplicates(
    df: DataFrame, keys: Keys = None, keep: Keep = "first", weight: Column | None = None
) -> DataFrame:
    """Return the first or last row per key, ordered by row number, along with its group size.

    NaN is normalized to null. Each row contributes ``weight`` (default 1) to the group size. The
    row number column is required only if there are non-key columns.
    """
    if keep not in _KEEP_AGGREGATES:
        raise ValueError(
            f"keep must be one of {', '.join(_KEEP_AGGREGATES)}, not {keep!r}"
        )
    key_cols = _key_names(df, keys)
    non_key_cols = [name for name in df.columns if name not in key_cols]
    grouped = normalize_nulls(df).groupBy(*map(quoted, key_cols))
    group_size = row_count(weight).alias(GROUP_SIZE)
    if not non_key_cols:
        return grouped.agg(group_size).select(*map(quoted, df.columns), GROUP_SIZE)
    require_columns(df, [ROW_NO])
    retained_row = _KEEP_AGGREGATES[keep](struct(*map(quoted, non_key_cols)), ROW_NO)
    return (
        grouped.agg(group_size, retained_row.alias("_survivor"))
        .select("*", "_survivor.*")
        .select(*map(quoted, df.columns), GROUP_SIZE)
    )


def _keep_condition(keep: Keep) -> Column:
    return col(GROUP_SIZE) == 1 if keep == "none" else lit(True)


def select_deduplicated_rows(groups_df: DataFrame, keep: Keep = "first") -> DataFrame:
    """Apply the ``keep`` policy to :func:`group_duplicates` output and drop the group size."""
    return groups_df.where(_keep_condition(keep)).drop(GROUP_SIZE)


def remove_duplicates(
    df: DataFrame, keys: Keys = None, keep: Keep = "first"
) -> DataFrame:
    """Deduplicate by key, keeping the first or last row. ``"none"`` drops all duplicated keys."""
    return select_deduplicated_rows(group_duplicates(df, keys, keep), keep)


def duplicate_counts(keep: Keep = "first") -> list[Column]:
    """Build aggregate expressions that summarize :func:`group_duplicates` output.

    Every row of a duplicated key counts as a duplicate, including any row that is retained.
    """
    group_size = col(GROUP_SIZE)
    rows_before = total(group_size)
    rows_after = count_if(_keep_condition(keep))
    return [
        rows_before.alias("rows_before"),
        total(group_size, where=group_size > 1).alias("duplicate_rows"),
        (rows_before - rows_after).alias("rows_removed"),
        rows_after.alias("rows_after"),
    ]


def duplicate_report(
    df: DataFrame, keys: Keys = None, weight: Column | None = None
) -> DataFrame:
    """Return one row with rows_before, duplicate_rows, rows_removed and rows_after."""
    return group_duplicates(df, keys, weight=weight).agg(*duplicate_counts())


def estimate_duplicates(df: DataFrame, keys: Keys = None) -> DataFrame:
    """Estimate duplicates with HyperLogLog in a single scan, without shuffling the input rows.

    Returns one row with row_count, distinct_estimate and removed_estimate.
    """
    key_cols = [column(name) for name in _key_names(df, keys)]
    # xxhash64 skips nulls, so (a, null) and (null, a) would collide without the null flags.
    key_hash = xxhash64(*key_cols, *(key_col.isNull() for key_col in key_cols))
    estimate = hll_sketch_estimate(hll_sketch_agg(key_hash, _SKETCH_BITS))
    counts = normalize_nulls(df).agg(
        count("*").alias("row_count"),
        least(estimate, count("*")).alias("distinct_estimate"),
    )
    return counts.withColumn(
        "removed_estimate", col("row_count") - col("distinct_estimate")
    )


def find_conflicting_ids(df: DataFrame, key: str) -> DataFrame:
    """Return non-null IDs with conflicting rows, their retained row number and differing columns."""
    versions = group_duplicates(df.where(column(key).isNotNull()))

    def name_if_conflicting(name: str) -> Column:
        value = column(name)
        is_partly_null = count(value).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(value) != F.max(value)), name)

    conflicting_cols = [
        name_if_conflicting(name) for name in data_columns(df) if name != key
    ]
    return (
        versions.groupBy(column(key).alias("id_value"))
        .agg(
            F.sum(GROUP_SIZE).alias("row_count"),
            count("*").alias("versions"),
            F.min(ROW_NO).alias("kept_row_no"),
            format_sorted_list(array(*conflicting_cols)).alias("differing_columns"),
        )
        .where(col("versions") > 1)
    )
