"""Joins that keep partitions balanced when join keys are skewed.

No broadcast hints are used. Spark broadcasts a side if its measured size is below the broadcast
threshold, and otherwise uses a shuffle join.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lapsewise.functions.aggregates import total
from lapsewise.operators.columns import column
from lapsewise.session import shuffle_partitions
from lapsewise.sources.scratch import materialize, materialize_and_count

MAX_PUSHDOWN_KEYS = 200
ROWS_PER_SALT_BUCKET = 100_000


def _suffix_overlapping_columns(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add the suffixes _x and _y to non-key columns present on both sides."""
    for name in (set(left.columns) & set(right.columns)) - set(keys):
        left = left.withColumnRenamed(name, f"{name}_x")
        right = right.withColumnRenamed(name, f"{name}_y")
    return left, right


def _left_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    left, right = _suffix_overlapping_columns(left, right, keys)
    return left.join(right, keys, "left")


def lookup(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``table`` using null-safe equality, keeping one copy of the join keys.

    Overlapping non-key columns get the suffixes ``_x`` and ``_y``.

    Use this when ``df`` may have skewed keys. Adaptive query execution (AQE) splits a skewed
    partition only if both sides come directly from a shuffle and no downstream operator relies on
    their partitioning. A plain join to a table just grouped by the join key silently misses this
    optimization; a null-safe join shuffles on its own derived keys, so it remains eligible.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if how not in ("left_semi", "left_anti"):
        df, table = _suffix_overlapping_columns(df, table, keys)
    key_aliases = {key: f"_partner_{position}" for position, key in enumerate(keys)}
    conditions = [
        column(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(
    df: DataFrame, keys: DataFrame, pushdown_limit: int = MAX_PUSHDOWN_KEYS
) -> DataFrame:
    """Filter to rows whose key is in ``keys``, a single-column DataFrame with no nulls.

    Uses predicate pushdown for up to ``pushdown_limit`` keys, and a left semi join otherwise.
    """
    (key,) = keys.columns
    key_values = [value for (value,) in keys.take(pushdown_limit + 1)]
    if len(key_values) <= pushdown_limit:
        return df.where(column(key).isin(key_values))
    return lookup(df, materialize(keys), key, "left_semi")


def fan_out(*child_count_cols: str) -> Column:
    """Compute the rows produced per parent by left-joining children with the given row counts."""
    return reduce(mul, (greatest(col(name), lit(1)) for name in child_count_cols))


def join_children(
    parents: DataFrame,
    children: Mapping[str, DataFrame],
    key: str,
    child_counts: DataFrame,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Left-join child tables to their parents, producing every combination of child rows per key.

    ``child_counts`` must have one row for each key in any child table, including orphan keys, with
    its exact row count per child table in columns named after the keys of ``children``.

    AQE cannot split the right side of a left join, so keys that produce more than
    ``rows_per_slice`` rows are salted: each key's largest child is hashed into salt buckets, and
    the other tables are replicated to every bucket. Each table is still shuffled only once.
    """
    largest = greatest(
        *(struct(col(name).alias("size"), lit(name)) for name in children)
    )
    hot_keys, hot_key_count = materialize_and_count(
        child_counts.select(
            key,
            least(ceil(fan_out(*children) / rows_per_slice), largest["size"]).alias(
                "_slices"
            ),
            largest["col2"].alias("_dealt"),
        ).where(col("_slices") > 1)
    )
    if hot_key_count == 0:
        return reduce(partial(_left_join, keys=[key]), children.values(), parents)

    all_salts = sequence(lit(0), coalesce(col("_slices") - 1, lit(0)))
    # A fixed partition count stops AQE from coalescing small salt buckets that grow after the join.
    joined_df = (
        lookup(parents, hot_keys, key)
        .withColumn("_slice", explode(all_salts))
        .repartition(shuffle_partitions(parents.sparkSession), key, "_slice")
    )
    for name, child_df in children.items():
        is_split_side = col("_dealt").eqNullSafe(name)
        row_salt = array(pmod(xxhash64(*map(column, child_df.columns)), "_slices"))
        salted_df = lookup(child_df, hot_keys, key).select(
            *map(column, child_df.columns),
            explode(when(is_split_side, row_salt).otherwise(all_salts)).alias("_slice"),
            lit(True).alias("_matched"),
        )
        # Drop empty salt buckets, which would otherwise look like parents without children.
        joined_df = (
            _left_join(joined_df, salted_df, [key, "_slice"])
            .where(col("_matched").isNotNull() | ~is_split_side)
            .drop("_matched")
        )
    return joined_df.drop("_slice", "_slices", "_dealt")


def join_coverage(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return one row with child_rows, null_key_rows, orphan_rows and childless_parents.

    Counts both sides per key in a single aggregation to avoid a join. Null keys never match.
    """
    tagged_keys = children.select(key, lit(True).alias("is_child")).unionByName(
        parents.select(key, lit(False).alias("is_child"))
    )
    key_stats = tagged_keys.groupBy(key).agg(
        count_if("is_child").alias("children"),
        bool_or(~col("is_child")).alias("has_parent"),
    )
    child_count = col("children")
    has_key = col(key).isNotNull()
    return key_stats.agg(
        total(child_count).alias("child_rows"),
        total(child_count, where=~has_key).alias("null_key_rows"),
        total(child_count, where=has_key & ~col("has_parent")).alias("orphan_rows"),
        count_if(has_key & (child_count == 0)).alias("childless_parents"),
    )
