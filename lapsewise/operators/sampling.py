"""Deterministic random sampling and splitting with exact sizes.

``sample`` and ``randomSplit`` only approximate the requested size, and their results depend on
partitioning. This module orders rows by a seeded hash of ``key_cols``, which together must
uniquely identify each row. The same data and seed therefore give the same result on any cluster
and across retries.

The leading bits of the hash divide that ordering into evenly sized buckets. Only bucket counts
are collected, and rows are ranked within each bucket, which avoids a single-partition sort.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from lapsewise.errors import TrainingDataError
from lapsewise.functions.aggregates import total
from lapsewise.session import shuffle_partitions
from lapsewise.sources.literals import literal_table

SEED = 42
TEST_FRACTION = 0.2
COPIES_PER_TASK = 50_000
_MAX_BUCKET_BITS = 16


class _RandomOrder:
    """A seeded random ordering of rows, with the starting offset of each hash bucket."""

    def __init__(self, df: DataFrame, key_cols: Sequence[str], seed: int):
        bucket_bits = min(
            shuffle_partitions(df.sparkSession).bit_length() + 4, _MAX_BUCKET_BITS
        )
        row_hash = xxhash64(lit(seed), *key_cols)
        self.rows = df.withColumn("_bucket", shiftright(row_hash, 64 - bucket_bits))
        self.rank_in_bucket = row_number().over(
            Window.partitionBy("_bucket").orderBy(row_hash, *key_cols)
        )
        bucket_sizes = dict(sorted(self.rows.groupBy("_bucket").count().collect()))
        self.row_count = sum(bucket_sizes.values())
        self.offsets = dict(
            zip(
                bucket_sizes, accumulate(bucket_sizes.values(), initial=0), strict=False
            )
        )

    def numbered(self, output_col: str) -> DataFrame:
        """Add each row's 1-based position in the ordering as ``output_col``."""
        offsets_df = literal_table(
            self.rows.sparkSession,
            self.offsets.items(),
            "_bucket bigint, _offset bigint",
        )
        # Safe to broadcast: there are at most 2^16 offsets, regardless of the row count.
        return (
            self.rows.join(broadcast(offsets_df), "_bucket")
            .withColumn(output_col, col("_offset") + self.rank_in_bucket)
            .drop("_bucket", "_offset")
        )

    def marked(self, num_rows: int, output_col: str) -> DataFrame:
        """Flag the first ``num_rows`` rows. Only the bucket containing the cutoff is ranked."""
        boundary_bucket, offset = max(
            (entry for entry in self.offsets.items() if entry[1] <= num_rows),
            default=(0, 0),
        )
        bucket = col("_bucket")
        non_boundary_df = self.rows.where(bucket != boundary_bucket).withColumn(
            output_col, bucket < boundary_bucket
        )
        boundary_df = self.rows.where(bucket == boundary_bucket).withColumn(
            output_col, self.rank_in_bucket <= num_rows - offset
        )
        return non_boundary_df.unionByName(boundary_df).drop("_bucket")


def number_rows(
    df: DataFrame, key_cols: Sequence[str], output_col: str, seed: int = SEED
) -> DataFrame:
    """Assign consecutive 1-based row numbers in random order."""
    return _RandomOrder(df, key_cols, seed).numbered(output_col)


def split_rows(
    df: DataFrame,
    key_cols: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``ceil(test_share * n)`` random rows, otherwise 'train'."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    ordering = _RandomOrder(df, key_cols, seed)
    # Avoid floating-point error: 0.07 * 100 is slightly above 7 and would round up to 8.
    test_count = math.ceil(Fraction(str(test_share)) * ordering.row_count)
    split_expr = when(col("split"), "test").otherwise("train")
    return ordering.marked(test_count, "split").withColumn("split", split_expr)


def split_by_identity(
    df: DataFrame,
    key_cols: Sequence[str],
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` by hashing each row's key, so assignments stay stable as the table grows.

    The trade-off is that the test fraction is only approximate.
    """
    normalized_hash = xxhash64(lit(seed), *key_cols) / 2.0**64 + 0.5
    return df.withColumn(
        "split", when(normalized_hash < test_share, "test").otherwise("train")
    )


def assign_folds(
    df: DataFrame, key_cols: Sequence[str], num_folds: int, seed: int = SEED
) -> DataFrame:
    """Randomly assign a 1-based ``fold`` as evenly as possible; lower folds get the remainder."""
    fold = (col("fold") - 1) % num_folds + 1
    return number_rows(df, key_cols, "fold", seed).withColumn("fold", fold.cast("int"))


def bootstrap(
    df: DataFrame, key_cols: Sequence[str], draws: int | None = None, seed: int = SEED
) -> DataFrame:
    """Sample rows independently and uniformly with replacement.

    ``draws`` defaults to the input row count. Each sampled row gets a 1-based ``draw_no``.
    """
    ordering = _RandomOrder(df, key_cols, seed)
    draws = ordering.row_count if draws is None else draws
    if draws and not ordering.row_count:
        raise TrainingDataError(f"Cannot draw {draws} rows from an empty table")
    sampled_index = pmod(
        xxhash64(lit(seed), lit("draw"), "id"), lit(max(ordering.row_count, 1))
    )
    draws_df = df.sparkSession.range(1, draws + 1).select(
        col("id").alias("draw_no"), (sampled_index + 1).alias("_place")
    )
    return draws_df.join(ordering.numbered("_place"), "_place").drop("_place")


def class_sizes(
    df: DataFrame, label_col: str, weight: Column | None = None
) -> dict[int, int]:
    """Return the row counts for labels 0 and 1, optionally weighted."""
    row_weight = lit(1) if weight is None else weight
    counts = df.agg(
        *(total(row_weight, where=col(label_col) == label) for label in (0, 1))
    ).first()
    return dict(enumerate(counts))


def require_both_classes(label_col: str, class_counts: dict[int, int]) -> None:
    """Raise ``TrainingDataError`` listing the empty classes, if there are any."""
    if empty_classes := [
        str(label) for label, count in class_counts.items() if not count
    ]:
        raise TrainingDataError(
            f"Empty class: no training rows have {label_col} {' or '.join(empty_classes)}"
        )


def class_weight(label_col: str, class_counts: dict[int, int]) -> Column:
    """Return a row weight that gives both classes equal total weight; class 0 has weight 1."""
    return when(
        col(label_col) == 1, class_counts[0] / max(class_counts[1], 1)
    ).otherwise(1.0)


def balance_classes(
    df: DataFrame,
    label_col: str,
    key_cols: Sequence[str],
    resampled_class: int = 0,
    seed: int = SEED,
) -> DataFrame:
    """Resample one class with replacement to match the size of the other.

    The resampled class is downsampled if it is the majority class. ``draw_no`` distinguishes
    copies of a row, and is 0 for the unchanged class.
    """
    class_counts = class_sizes(df, label_col)
    require_both_classes(label_col, class_counts)
    draws = class_counts[1 - resampled_class]
    unchanged_df = df.where(col(label_col) == 1 - resampled_class).withColumn(
        "draw_no", lit(0).cast("bigint")
    )
    return unchanged_df.unionByName(
        bootstrap(df.where(col(label_col) == resampled_class), key_cols, draws, seed)
    )


def repeat_rows(
    df: DataFrame, count_col: str, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Explode each row into ``count_col`` copies numbered by ``copy_no``, and drop ``count_col``.

    To avoid skew, rows with more than ``copies_per_task`` copies are split into chunks and
    repartitioned before being exploded. All other rows are exploded without a shuffle.
    """
    copy_count = col(count_col)
    chunk_start = col("_first_copy")
    unskewed_df = df.where(copy_count.between(1, copies_per_task)).withColumn(
        "_first_copy", lit(1)
    )
    skewed_df = (
        df.where(copy_count > copies_per_task)
        .withColumn(
            "_first_copy", explode(sequence(lit(1), copy_count, lit(copies_per_task)))
        )
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, chunk_start)
    )
    copy_numbers = sequence(
        chunk_start, least(chunk_start + (copies_per_task - 1), copy_count)
    )
    return (
        unskewed_df.unionByName(skewed_df)
        .withColumn("copy_no", explode(copy_numbers))
        .drop(count_col, "_first_copy")
    )
