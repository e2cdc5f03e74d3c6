"""Tests for duplicate detection and deduplication."""

import pytest

from lapsewise.errors import InputError
from lapsewise.operators.duplicates import (
    find_conflicting_ids,
    duplicate_report,
    estimate_duplicates,
    remove_duplicates,
)
from lapsewise.sources.literals import literal_table
from tests.helpers import NAN, assert_rows


@pytest.fixture
def rows(spark):
    values = [
        (1, "a", None),
        (4, "a", NAN),
        (9, "a", 2.0),
        (5, "A", 1.0),
        (2, None, 3.0),
        (7, None, 4.0),
    ]
    return literal_table(
        spark, values, "row_no bigint, id string, `unit.price` double"
    ).repartition(3)


@pytest.mark.parametrize(
    ("keep", "expected"),
    [
        ("first", [(1, "a", None), (5, "A", 1.0), (2, None, 3.0)]),
        ("last", [(9, "a", 2.0), (5, "A", 1.0), (7, None, 4.0)]),
        ("none", [(5, "A", 1.0)]),
    ],
)
def test_deduplication_keeps_whole_rows_and_is_idempotent(rows, keep, expected):
    deduplicated_df = remove_duplicates(rows, "id", keep)
    assert_rows(deduplicated_df, expected)
    assert_rows(remove_duplicates(deduplicated_df, ["id"], keep), expected)


def test_keys_default_to_all_data_columns_and_nan_equals_null(rows):
    assert sorted(row.row_no for row in remove_duplicates(rows).collect()) == [
        1,
        2,
        5,
        7,
        9,
    ]


def test_report_counts_all_members_of_a_group_as_duplicates(rows):
    assert_rows(duplicate_report(rows, "id"), [(6, 5, 3, 3)])
    assert_rows(duplicate_report(rows.where("false"), "id"), [(0, 0, 0, 0)])


def test_conflicting_ids_list_differing_columns(rows):
    assert_rows(find_conflicting_ids(rows, "id"), [("a", 3, 2, 1, "unit.price")])


def test_estimate_distinguishes_keys_by_null_position(spark):
    df = literal_table(
        spark,
        [("x", None), (None, "x"), (None, "x"), (None, None)],
        "a string, b string",
    )
    assert_rows(estimate_duplicates(df), [(4, 3, 1)])
    assert_rows(estimate_duplicates(df.where("false")), [(0, 0, 0)])


def test_invalid_arguments_raise_descriptive_errors(rows):
    with pytest.raises(InputError, match="sku"):
        remove_duplicates(rows, "sku")
    with pytest.raises(InputError, match="row_no"):
        remove_duplicates(rows.drop("row_no"), "id")
    with pytest.raises(ValueError, match="middle"):
        remove_duplicates(rows, "id", "middle")
