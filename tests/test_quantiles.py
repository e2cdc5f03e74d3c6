"""Tests for exact quantiles and outlier fences, using NumPy as the reference."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from lapsewise.operators.outliers import OutlierProfiler, remove_outliers
from lapsewise.operators.quantiles import Distribution
from lapsewise.sources.literals import literal_table
from tests.helpers import NAN, assert_rows

PROBABILITIES = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "p90": 0.9, "highest": 1.0}


def make_numeric_table(spark, values):
    return literal_table(spark, enumerate(values), "row_no bigint, x double")


def test_quantiles_are_interpolated_and_ignore_missing_values(spark):
    distribution = Distribution(
        make_numeric_table(spark, [1.0, 2.0, 3.0, 10.0, None, NAN]), col("x")
    )
    assert_rows(distribution.quantiles(PROBABILITIES), [(1.0, 1.75, 2.5, 7.9, 10.0)])


def test_quantiles_of_empty_input_are_null(spark):
    assert_rows(
        Distribution(make_numeric_table(spark, []), col("x")).quantiles(
            {"median": 0.5}
        ),
        [(None,)],
    )


@pytest.mark.parametrize("values_per_task", [2, 50, 100_000])
def test_range_narrowing_keeps_weighted_group_quantiles_exact(spark, values_per_task):
    rng = random.Random(1)
    groups = {
        "long tail": [rng.lognormvariate(0, 9) for _ in range(3000)],
        "ties": [float(rng.choice([1, 1, 1, rng.randrange(200)])) for _ in range(900)],
        "two clusters": [
            sign * (1e9 + rng.random()) for sign in (-1, 1) for _ in range(150)
        ],
        None: [rng.gauss(0, 1) for _ in range(400)],
        "single": [4.0],
    }
    weights = {
        name: [1 + index % 3 for index in range(len(values))]
        for name, values in groups.items()
    }
    rows = [
        (name, *pair)
        for name in groups
        for pair in zip(groups[name], weights[name], strict=True)
    ]
    rows += [("ties", None, 500), ("empty", None, 1)]
    df = literal_table(spark, rows, "name string, x double, repeats bigint")
    distribution = Distribution(df, col("x"), ["name"], col("repeats"), values_per_task)
    expected = [
        (
            name,
            *np.quantile(
                np.repeat(values, weights[name]), list(PROBABILITIES.values())
            ),
        )
        for name, values in groups.items()
    ]
    assert_rows(
        distribution.quantiles(PROBABILITIES), [*expected, ("empty", *[None] * 5)]
    )


def test_range_narrowing_terminates_with_infinite_values(spark):
    df = make_numeric_table(
        spark, [-math.inf, math.inf, -1.7e308, 1.7e308, *map(float, range(101))]
    )
    distribution = Distribution(df, col("x"), values_per_task=5)
    assert_rows(distribution.quantiles({"median": 0.5}), [(50.0,)])


def test_early_stopping_stays_within_rank_error(spark):
    distribution = Distribution(spark.range(100_000), col("id"), values_per_task=5)
    estimate = distribution.quantiles({"p90": 0.9}, rank_error=0.001).first().p90
    assert 0 < abs(estimate - 89_999.1) <= 100


@pytest.mark.parametrize(
    ("last", "is_outlier"), [(7.0, False), (7.0 + 1e-10, False), (8.0, True)]
)
def test_outlier_fences_are_inclusive_and_missing_values_are_dropped_but_not_reported(
    spark, last, is_outlier
):
    df = make_numeric_table(spark, [1.0, 2.0, 3.0, 4.0, last, None, NAN])
    assert remove_outliers(df, "x").count() == 5 - is_outlier
    assert_rows(
        OutlierProfiler({"t": df}).outliers(),
        [("t", "x", 4, last, "high")] * is_outlier,
    )


def test_outlier_summary_includes_columns_without_values(spark):
    profiler = OutlierProfiler(
        {
            "nulls": make_numeric_table(spark, [None, NAN]),
            "empty": make_numeric_table(spark, []),
        }
    )
    expected = [
        (table, "x", 0, None, None, None, None, 0) for table in ("nulls", "empty")
    ]
    assert_rows(profiler.summary(), expected)
    assert_rows(profiler.estimated_summary(), expected)
