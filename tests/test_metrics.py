"""Tests for metrics against hand-computed values."""

import math

import pytest

from lapsewise.analysis.contrast import compare_features_by_label
from tests.helpers import assert_rows


def test_constant_feature_has_null_correlation_across_partitions(spark):
    df = spark.range(0, 147, numPartitions=3).selectExpr(
        "0.1D AS flat", "id % 2 AS is_churned"
    )
    assert_rows(
        compare_features_by_label(df, ["flat"]), [("flat", 147, 0, 0.1, 0.1, None)]
    )
