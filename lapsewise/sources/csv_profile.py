"""Profile CSV files with unknown schemas, treating each file as a separate table."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
    when,
    zip_with,
)

from lapsewise.functions.aggregates import total
from lapsewise.functions.text import format_percent
from lapsewise.operators.joins import lookup
from lapsewise.operators.outliers import QUARTILES, is_outlier, with_fences
from lapsewise.operators.quantiles import Distribution
from lapsewise.sources.csv_files import FILE, CsvFiles, padded_cells, rejected
from lapsewise.sources.drop_folders import open_drop_folders, report_folders_without_csv
from lapsewise.sources.parquet import write_and_count
from lapsewise.sources.paths import PathLike, SharedPath
from lapsewise.sources.scratch import materialize

logger = logging.getLogger(__name__)

_COLUMN_KEYS = [*FILE, "position"]


def _as_value(cell: Column, data_type: Column) -> Column:
    """Convert a cell to a struct that compares by value, with ``number`` set if it is numeric."""
    # Adding zero normalizes -0.0 to 0.0.
    as_double = when(data_type != "string", cell.try_cast("double") + 0.0)
    as_bigint = when(data_type == "bigint", cell.try_cast("bigint"))
    as_string = when(data_type == "string", cell)
    return struct(
        as_double.alias("number"), as_bigint.alias("exact"), as_string.alias("text")
    )


def _distinct_records(files: CsvFiles, column_types: DataFrame) -> DataFrame:
    """Deduplicate each file's accepted records into ``values``, with their counts in ``copies``."""
    sorted_columns = sort_array(collect_list(struct("position", "data_type")))
    types_by_file = column_types.groupBy(FILE).agg(
        sorted_columns["data_type"].alias("types")
    )
    records = materialize(
        lookup(files.records, types_by_file, FILE)
        .groupBy(*FILE, zip_with(padded_cells(), "types", _as_value).alias("values"))
        .agg(F.count("*").alias("copies"))
    )
    return records.where(col("values").isNotNull())


def _count_outliers(records: DataFrame) -> DataFrame:
    numeric_values = (
        records.select(*FILE, "copies", posexplode("values.number"))
        .where(col("col").isNotNull())
        .withColumn("position", col("pos") + 1)
    )
    distribution = Distribution(numeric_values, col("col"), _COLUMN_KEYS, col("copies"))
    return (
        lookup(
            distribution.counts,
            with_fences(distribution.quantiles(QUARTILES)),
            _COLUMN_KEYS,
        )
        .groupBy(*_COLUMN_KEYS, "lower_fence", "upper_fence")
        .agg(total(col("weight"), where=is_outlier()).alias("outliers"))
    )


def profile_csv_files(
    spark: SparkSession, root: PathLike, report_folder: PathLike
) -> DataFrame:
    """Profile the types, missing values, duplicates and outliers of ``.csv`` files under ``root``.

    Returns one row per file and column, based on accepted records only. ``duplicate_rows`` and
    ``distinct_rows`` are file-level metrics that compare numbers by value. String columns have no
    outlier fences or count. Also writes the ``rejected_records`` and ``folders_without_csv``
    tables to ``report_folder``.
    """
    listing, files = open_drop_folders(SharedPath(spark, root))
    report_folders_without_csv(listing, report_folder)
    if count := write_and_count(
        rejected(files.records), report_folder, "rejected_records"
    ):
        logger.warning("%d records were rejected; see %s", count, report_folder)
    column_types = materialize(files.column_types())
    records = _distinct_records(files, column_types)
    occurrences = col("copies")
    row_counts = records.groupBy(FILE).agg(
        total(occurrences).alias("row_count"),
        total(occurrences, where=occurrences > 1).alias("duplicate_rows"),
        F.count("*").alias("distinct_rows"),
    )
    missing_count = col("row_count") - col("value_count")
    return (
        column_types.join(row_counts, FILE, "left")
        .join(_count_outliers(records), _COLUMN_KEYS, "left")
        .fillna(0, ["row_count", "duplicate_rows", "distinct_rows", "outliers"])
        .select(
            *_COLUMN_KEYS,
            "column_name",
            "data_type",
            "row_count",
            missing_count.alias("missing_count"),
            format_percent(missing_count, col("row_count")).alias("missing_percentage"),
            "duplicate_rows",
            "distinct_rows",
            "lower_fence",
            "upper_fence",
            when(col("data_type") != "string", col("outliers")).alias("outlier_count"),
        )
    )
