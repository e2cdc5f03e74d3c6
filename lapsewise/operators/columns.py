"""Select, validate and reshape columns."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct
from pyspark.sql.types import NumericType

from lapsewise.errors import InputError
from lapsewise.schema import ROW_NO


def quoted(name: str) -> str:
    """Quote an identifier so Spark treats dots and backticks, e.g. from file headers, literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return expr(quoted(name))


def data_columns(df: DataFrame) -> list[str]:
    """Return all column names except the row number column."""
    return [name for name in df.columns if name != ROW_NO]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric data columns, including numeric IDs."""
    return [
        name
        for name in data_columns(df)
        if isinstance(df.schema[name].dataType, NumericType)
    ]


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise a single ``InputError`` listing any required columns that are missing."""
    if missing := [name for name in names if name not in df.columns]:
        raise InputError(
            f"{table_name} lacks the required columns: {', '.join(missing)}"
        )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack_tables(
    tables: Mapping[str, DataFrame], name_column: str = "table_name"
) -> DataFrame:
    """Union tables that share a schema, prepending a column with the source table name."""
    return union_all(
        df.select(lit(name).alias(name_column), "*") for name, df in tables.items()
    )


def explode_entries(
    entries: Mapping[str, Mapping[str, Column]], name_column: str = "column_name"
) -> Column:
    """Build a generator for ``select`` that explodes a wide row into one row per entry.

    Each output row holds the entry's name and fields. Unlike ``unpivot``, this supports multiple
    values per entry, so a single aggregation can profile every column of a table.
    """
    structs = [
        struct(
            lit(name).alias(name_column),
            *(value.alias(field) for field, value in fields.items()),
        )
        for name, fields in entries.items()
    ]
    return inline(array(*structs))


def unpivot_values(
    df: DataFrame, values: Mapping[str, Column], keep: Iterable[str] = ()
) -> DataFrame:
    """Unpivot ``values`` to long format, returning the ``keep`` columns, column_name and value."""
    keep = list(keep)
    wide_df = df.select(*keep, *(value.alias(name) for name, value in values.items()))
    return wide_df.unpivot(
        keep, [column(name) for name in values], "column_name", "value"
    )
