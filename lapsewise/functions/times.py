"""Expressions for ``timestamp_ntz`` columns, all independent of the session time zone.

Differences use subtraction because ``timestamp_diff`` converts through the session time zone and
shifts timestamps that fall in a daylight saving gap.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    extract,
    floor,
    lit,
    make_dt_interval,
    regexp_replace,
    trunc,
    when,
)

from lapsewise.errors import InputError

STANDARD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
DEFAULT_TIME_FORMATS = (STANDARD_TIME_FORMAT,)

# Matches only the standard format. The cast then rejects invalid calendar dates.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d [0-2]\d:[0-5]\d:[0-5]\d\z"
_FORMAT_TOKEN = re.compile("yyyy|MM|dd|HH|mm|ss")
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _to_standard_format(text: Column, fmt: str) -> Column:
    if fmt == STANDARD_TIME_FORMAT:
        return text
    tokens = _FORMAT_TOKEN.findall(fmt)
    if len(set(tokens)) < len(tokens) or not {"yyyy", "MM", "dd"} <= set(tokens):
        raise InputError(
            f"The time layout {fmt!r} needs yyyy, MM and dd, and no part twice"
        )
    regex = _FORMAT_TOKEN.sub(
        lambda match: rf"(\d{{{len(match[0])}}})", re.escape(fmt.replace("'", ""))
    )
    group_refs = {token: f"${index}" for index, token in enumerate(tokens, start=1)}
    pattern = rf"\A{regex}\z"
    replacement = _FORMAT_TOKEN.sub(
        lambda match: group_refs.get(match[0], "00"), STANDARD_TIME_FORMAT
    )
    return when(text.rlike(pattern), regexp_replace(text, pattern, replacement))


def parse_time(text: Column, layouts: Sequence[str] = DEFAULT_TIME_FORMATS) -> Column:
    """Strictly parse text with the first format that yields a valid timestamp, or return null.

    Each format in ``layouts`` requires yyyy, MM and dd. HH, mm and ss are optional and default to
    zero. All other characters are literals, whether or not they are single-quoted.
    """
    if not layouts:
        raise InputError("At least one time layout is needed")
    candidates = (_to_standard_format(text, fmt) for fmt in layouts)
    return coalesce(
        *(
            when(c.rlike(_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))
            for c in candidates
        )
    )


def days(num_days: Column | int) -> Column:
    """Return an interval of ``num_days`` 24-hour days."""
    return make_dt_interval(lit(num_days))


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the number of whole 24-hour periods from ``start`` to ``end``."""
    return extract(lit("DAY"), end - start).cast("bigint")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month containing ``timestamp``, as a date."""
    return trunc(timestamp.cast("date"), "month")


def to_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to epoch seconds as a double, for use in numeric aggregates."""
    return (timestamp - expr(_EPOCH)).cast("decimal(18, 6)").cast("double")


def from_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, rounded to the nearest microsecond."""
    return expr(_EPOCH) + expr("INTERVAL '1' SECOND") * seconds


def from_nanoseconds(nanoseconds: Column) -> Column:
    """Convert integer epoch nanoseconds to a timestamp, rounded to the nearest microsecond."""
    return from_seconds(nanoseconds.cast("decimal(19, 0)") / 1_000_000_000)


def period_index(timestamp: Column, period_days: int) -> Column:
    """Return the index of the fixed-length, epoch-aligned period containing ``timestamp``."""
    return floor(to_seconds(timestamp) / (period_days * 86_400))
