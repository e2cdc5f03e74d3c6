"""Tests for profiling, dropping and imputing missing values."""

from datetime import datetime

import pytest

from lapsewise.operators.imputation import fill_with_group_medians
from lapsewise.operators.missing import (
    drop_incomplete,
    incomplete_row_profile,
    missing_profile,
)
from lapsewise.operators.profiling import describe_columns
from lapsewise.sources.literals import literal_table
from tests.helpers import NAN, assert_rows


@pytest.fixture
def rows(spark):
    return literal_table(
        spark,
        [(1.0, ""), (NAN, " "), (None, None), (4.0, "x")],
        "price double, note string",
    )


def test_nan_is_missing_and_blank_string_is_not(rows):
    assert_rows(
        missing_profile(rows), [("price", 4, 2, "50.00%"), ("note", 4, 1, "25.00%")]
    )
    assert_rows(drop_incomplete(rows), [(1.0, ""), (4.0, "x")])
    assert_rows(
        incomplete_row_profile(rows), [("price", 2, 1, 4, 2), ("note", 1, 0, 4, 2)]
    )


def test_empty_table_profile_lists_all_columns(rows):
    empty_df = rows.where("false")
    assert_rows(
        missing_profile(empty_df), [("price", 0, 0, None), ("note", 0, 0, None)]
    )
    assert_rows(
        describe_columns(empty_df),
        [("price", 1, "double", 0, 2, 0), ("note", 2, "string", 0, 2, 0)],
    )


def test_missing_values_are_imputed_with_group_median(spark):
    early = datetime(2024, 3, 9, 14)
    late = datetime(2024, 3, 10, 14, 0, 1)
    df = literal_table(
        spark,
        [
            ("a", early, 1.0),
            ("a", late, 2.0),
            ("a", None, NAN),
            ("b", None, None),
            (None, early, 5.0),
        ],
        "status string, time timestamp_ntz, price double",
    )
    assert_rows(
        fill_with_group_medians(df, "status", ["time", "price"]),
        [
            ("a", early, 1.0),
            ("a", late, 2.0),
            ("a", datetime(2024, 3, 10, 2, 0, 0, 500_000), 1.5),
            ("b", None, None),
            (None, None, None),
        ],
    )
