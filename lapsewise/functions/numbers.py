"""Expressions for parsing and comparing numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nanvl, regexp_replace, try_divide, when

# Values this close to a computed threshold are treated as equal to it, to absorb rounding error.
TOLERANCE = 1e-9

# Accepted format for each numeric type. Spark's cast alone also accepts "1d", "inf" and tabs.
_NUMBER_PATTERNS = {
    "bigint": r"\A *[+-]?[0-9]+ *\z",
    "double": r"\A *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z",
}


def parse_as(text: Column, data_type: str, allow_zero_fraction: bool = False) -> Column:
    """Parse text as a ``bigint``, ``double`` or ``string``. Invalid values become null.

    ``allow_zero_fraction`` lets a bigint end in ``.0``, as pandas writes integer columns with nulls.
    """
    if data_type == "string":
        return text
    if data_type == "bigint" and allow_zero_fraction:
        text = regexp_replace(text, r"(?<=[0-9])\.0+ *\z", "")
    return when(text.rlike(_NUMBER_PATTERNS[data_type]), text.try_cast(data_type))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark would otherwise count NaN and sort it above every number."""
    return nanvl(value, lit(None))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def exceeds(value: Column, threshold: Column) -> Column:
    """Check whether a value exceeds a threshold by more than the floating-point tolerance."""
    return value > threshold + TOLERANCE


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 where the ratio is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
