"""String formatting expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    format_number,
    initcap,
    lit,
    regexp_replace,
    sort_array,
    try_divide,
    when,
)

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{Lt}"
_WORD_OR_SEPARATOR = f"[{_CASED}]+|[^{_CASED} ]+"


def title_case(text: Column) -> Column:
    """Capitalise each run of cased letters: ``pay_in_4x`` becomes ``Pay_In_4X``.

    ``initcap`` treats only spaces as word boundaries, so a temporary space is inserted before each
    run and removed afterwards. Nulls are preserved.
    """
    spaced = regexp_replace(text, _WORD_OR_SEPARATOR, " $0")
    titled = regexp_replace(initcap(spaced), " (?=[^ ])", "")
    # Explicit null handling lets a downstream null filter check the input and skip the regexes.
    return when(text.isNotNull(), coalesce(titled, lit("")))


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio like ``3.12%``, rounding half to even. Return null if ``denominator`` is 0."""
    return concat(format_number(try_divide(numerator, denominator) * 100, 2), lit("%"))


def format_sorted_list(names: Column) -> Column:
    """Format an array as a comma-separated string, sorted by code point and skipping nulls."""
    return array_join(sort_array(names), ",")
