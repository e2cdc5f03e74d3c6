"""Aggregate expressions for frequency-weighted rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, when


def row_count(weight: Column | None = None) -> Column:
    """Count rows, weighted by ``weight`` if given."""
    return count("*") if weight is None else F.sum(weight)


def total(value: Column, where: Column | None = None) -> Column:
    """Sum ``value``, optionally filtered by ``where``. Return 0 if there are no values to sum."""
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    return try_divide(
        F.sum(value.cast("double") * weight), F.sum(when(value.isNotNull(), weight))
    )
