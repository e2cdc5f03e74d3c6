"""Inspect incoming files stored in the ``csv_files`` table (folder, file_name, content)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lapsewise.sources.csv_files import FILE, CsvFiles, check_headers
from lapsewise.sources.drop_folders import DROP_FILES
from lapsewise.sources.parquet import ParquetFolder


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file from all of its values."""
    files_df = ParquetFolder(spark, data_dir)["csv_files"]
    return CsvFiles.from_contents(
        files_df.where(col("file_name").endswith(".csv"))
    ).column_types()


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each drop folder for the required files and each file for the required columns."""
    files_df = ParquetFolder(spark, data_dir)["csv_files"]
    required_files = CsvFiles.from_contents(
        files_df.where(col("file_name").isin(*DROP_FILES))
    )
    return check_headers(files_df.select(*FILE), required_files.headers, DROP_FILES)
