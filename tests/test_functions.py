"""Tests for column expressions, using Python's behaviour as the reference."""

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from lapsewise.functions.numbers import flag, parse_as
from lapsewise.functions.text import format_percent, title_case
from lapsewise.functions.times import elapsed_days, from_seconds, parse_time, to_seconds
from lapsewise.sources.literals import literal_table


def apply(spark, function, values, data_type="string"):
    df = literal_table(spark, zip(values), f"value {data_type}")
    return [result for (result,) in df.select(function(col("value"))).collect()]


def test_title_case_starts_a_word_after_any_uncased_character(spark):
    cases = {
        "credit_card": "Credit_Card",
        "d'ULM-2a": "D'Ulm-2A",
        "  4-NOT  SPECIFIED ": "  4-Not  Specified ",
        "são": "SãO",
        "": "",
        None: None,
    }
    assert apply(spark, title_case, cases) == list(cases.values())


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text("abZÉçßǆİıªнЖ中🙂́ \t\n_-'$\\2"), min_size=40, max_size=60))
def test_title_case_matches_python(spark, texts):
    assert apply(spark, title_case, texts) == [text.title() for text in texts]


def test_format_percent_matches_python_rounding(spark):
    pairs = [(part, whole) for whole in (32, 160, 800, 3) for part in range(whole + 1)]
    df = literal_table(spark, [*pairs, (0, 0)], "part bigint, whole bigint")
    actual = [
        text
        for (text,) in df.select(format_percent(col("part"), col("whole"))).collect()
    ]
    assert actual == [*(f"{part / whole * 100:.2f}%" for part, whole in pairs), None]


def test_parse_time_accepts_only_valid_timestamps_in_expected_format(spark):
    valid = [
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
        "2024-02-29 12:00:00",
        "2024-03-10 02:30:00",
    ]
    invalid = [
        *(
            "2023-02-29 12:00:00",
            "2023-01-01 24:00:00",
            "2023-01-01 23:59:60",
            "0000-01-01 00:00:00",
        ),
        *(
            "2023-01-01",
            "2023-01-01T10:00:00",
            "2023-1-1 10:00:00",
            "2023-01-01 10:00:00.5",
        ),
        *(
            "2023-01-01 10:00:00\n",
            " 2023-01-01 10:00:00",
            "２０２３-01-01 10:00:00",
            "now",
            "",
            None,
        ),
    ]
    assert apply(spark, parse_time, valid) == [
        datetime.fromisoformat(text) for text in valid
    ]
    assert set(apply(spark, parse_time, invalid)) == {None}


def test_elapsed_days_counts_24_hour_periods_regardless_of_dst(spark):
    end = parse_time(lit("2024-03-11 02:30:00"))
    starts = [
        "2024-03-10 23:00:00",
        "2024-03-10 02:30:01",
        "2024-03-10 02:30:00",
        "2023-03-11 02:30:00",
    ]
    assert apply(spark, lambda start: elapsed_days(parse_time(start), end), starts) == [
        0,
        0,
        1,
        366,
    ]


def test_timestamps_round_trip_through_seconds(spark):
    timestamps = [
        datetime(1, 1, 1),
        datetime(9999, 12, 31, 23, 59, 58, 500_000),
        datetime(2024, 3, 10, 2, 30, 0, 123_457),
        None,
    ]
    assert (
        apply(
            spark, lambda ts: from_seconds(to_seconds(ts)), timestamps, "timestamp_ntz"
        )
        == timestamps
    )


def test_parse_as_is_stricter_than_a_cast(spark):
    texts = [
        " +7 ",
        "9223372036854775808",
        "1.",
        "-.5e1",
        "1d",
        "inf",
        "\t1",
        "1 2",
        "٣",
        ".",
    ]
    assert apply(spark, lambda text: parse_as(text, "bigint"), texts) == [
        7,
        *[None] * 9,
    ]
    doubles = apply(spark, lambda text: parse_as(text, "double"), texts)
    assert doubles == [7.0, 2.0**63, 1.0, -5.0, *[None] * 6]


def test_flag_returns_zero_for_null(spark):
    assert apply(spark, lambda value: flag(value > 1), [1, 2, None], "int") == [0, 1, 0]
