"""Samples and splits have exact sizes, are uniform, and do not depend on the partitioning."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from lapsewise.errors import TrainingDataError
from lapsewise.operators.sampling import (
    balance_classes,
    bootstrap,
    class_sizes,
    class_weight,
    assign_folds,
    number_rows,
    repeat_rows,
    split_by_identity,
    split_rows,
)
from lapsewise.sources.literals import literal_table
from tests.helpers import assert_rows, sorted_rows


def labelled(spark, labels):
    return literal_table(spark, enumerate(labels), "id int, label int")


@pytest.mark.parametrize(
    "choose",
    [
        lambda df, seed: number_rows(df, ["id"], "place", seed),
        lambda df, seed: split_rows(df, ["id"], seed=seed),
        lambda df, seed: bootstrap(df, ["id"], seed=seed),
    ],
)
def test_sampling_depends_on_seed_but_not_on_partitioning(spark, configure, choose):
    baseline = sorted_rows(choose(spark.range(500).coalesce(1), 42))
    assert baseline != sorted_rows(choose(spark.range(500), 43))
    configure({"spark.sql.shuffle.partitions": "3"})
    assert baseline == sorted_rows(choose(spark.range(500).repartition(7), 42))


def test_rows_are_numbered_without_gaps(spark):
    assert_rows(
        number_rows(spark.range(999), ["id"], "place").select("place"),
        zip(range(1, 1000)),
    )


@pytest.mark.parametrize(
    ("size", "share", "test_rows"),
    [
        (0, 0.2, 0),
        (1, 0.2, 1),
        (11, 0.2, 3),
        (100, 0.07, 7),
        (5001, 0.2, 1001),
        (9, 1, 9),
    ],
)
def test_split_preserves_all_rows_and_rounds_test_size_up(
    spark, size, share, test_rows
):
    rows = split_rows(spark.range(size), ["id"], share).collect()
    assert sorted(row.id for row in rows) == list(range(size))
    assert sum(row.split == "test" for row in rows) == test_rows


def test_split_by_identity_is_stable_when_rows_are_added(spark):
    small_df, large_df = (
        split_by_identity(spark.range(size), ["id"]) for size in (1000, 5000)
    )
    assert_rows(small_df, large_df.where("id < 1000"))
    assert 900 < large_df.where("split = 'test'").count() < 1100


def test_remainder_rows_are_assigned_to_first_folds(spark):
    assert_rows(
        assign_folds(spark.range(11), ["id"], 3).groupBy("fold").count(),
        [(1, 4), (2, 4), (3, 3)],
    )


def test_bootstrap_draws_are_uniform_and_independent(spark):
    size = 10_000
    draws = bootstrap(spark.range(size), ["id"]).collect()
    assert sorted(row.draw_no for row in draws) == list(range(1, size + 1))
    assert abs(
        len({row.id for row in draws}) - size * (1 - 1 / math.e)
    ) < 2 * math.sqrt(size)
    assert abs(sum(row.id < size / 2 for row in draws) - size / 2) < 3 * math.sqrt(size)


def test_bootstrap_samples_small_table_uniformly(spark):
    counts = Counter(
        row.id for row in bootstrap(spark.range(3), ["id"], draws=3000).collect()
    )
    assert all(900 < counts[row_id] < 1100 for row_id in range(3))


@pytest.mark.parametrize(("churned", "active"), [(5, 2), (2, 5)])
def test_balance_classes_resamples_class_zero_as_majority_or_minority(
    spark, churned, active
):
    rows = balance_classes(
        labelled(spark, [1] * churned + [0] * active), "label", ["id"]
    ).collect()
    assert sorted(row.id for row in rows if row.label == 1) == list(range(churned))
    assert sum(row.label == 0 for row in rows) == churned
    assert len({(row.id, row.draw_no) for row in rows}) == 2 * churned


def test_sampling_from_empty_class_or_table_raises(spark):
    with pytest.raises(TrainingDataError, match="label 0"):
        balance_classes(labelled(spark, [1, 1]), "label", ["id"])
    with pytest.raises(TrainingDataError, match="empty table"):
        bootstrap(spark.range(0), ["id"], draws=1)
    assert bootstrap(spark.range(0), ["id"]).isEmpty()


def test_class_weights_correct_class_imbalance(spark):
    df = labelled(spark, [0, 0, 0, 1])
    assert_rows(
        df.select(class_weight("label", class_sizes(df, "label"))),
        zip([1.0, 1.0, 1.0, 3.0]),
    )


def test_repeat_rows_spreads_many_copies_across_partitions(spark):
    counts = {"none": 0, "one": 1, "full run": 10, "many": 1005}
    copies = repeat_rows(
        literal_table(spark, counts.items(), "id string, n bigint"),
        "n",
        copies_per_task=10,
    )
    assert_rows(
        copies, [(name, i + 1) for name, count in counts.items() for i in range(count)]
    )
    assert (
        copies.where("id = 'many'").select(spark_partition_id()).distinct().count() > 4
    )
