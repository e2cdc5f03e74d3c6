"""Validate and ingest drop folders: many small folders of CSV files under a common root."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, regexp_replace

from lapsewise.schema import EXPORT_COLUMNS
from lapsewise.sources.csv_files import (
    FILE,
    CsvFiles,
    accepted,
    check_headers,
    rejected,
)
from lapsewise.sources.literals import literal_table
from lapsewise.sources.parquet import write_and_count, write_table
from lapsewise.sources.paths import PathLike, SharedPath
from lapsewise.sources.text_files import locate, read_lines

logger = logging.getLogger(__name__)

# The files expected in every drop folder, mapped to their columns.
DROP_FILES = {
    "orders.csv": EXPORT_COLUMNS["raw_orders"],
    "payments.csv": EXPORT_COLUMNS["raw_payments"],
    "reviews.csv": EXPORT_COLUMNS["raw_reviews"],
}


def open_drop_folders(root: SharedPath) -> tuple[DataFrame, CsvFiles]:
    """Return a recursive listing of ``root`` (``folder``, ``file_name``) and its CSV files.

    The listing includes empty files. Each top-level folder also gets a row with a null file name,
    so that empty folders are listed too.
    """
    spark = root.spark
    lines = read_lines(root)
    files = literal_table(spark, zip(lines.inputFiles()), "file string").select(
        *locate(root)
    )
    folders = literal_table(spark, zip(root.folder_names()), "folder string")
    listing = files.unionByName(folders, allowMissingColumns=True)
    return listing, CsvFiles.from_lines(
        lines.where(col("file").endswith(".csv")), locate(root)
    )


def report_folders_without_csv(listing: DataFrame, report_folder: PathLike) -> None:
    """Write the ``folders_without_csv`` table and log a warning if it is not empty."""
    is_csv = col("file_name").endswith(".csv")
    no_csv = (
        listing.groupBy("folder")
        .agg(count_if(is_csv).alias("tables"))
        .where("tables = 0")
    )
    if count := write_and_count(
        no_csv.select("folder"), report_folder, "folders_without_csv"
    ):
        logger.warning("%d folders hold no CSV file; see %s", count, report_folder)


def check_drop_folders(spark: SparkSession, root: PathLike) -> DataFrame:
    """Report whether each expected file exists and has the required columns, per folder."""
    listing, files = open_drop_folders(SharedPath(spark, root))
    return check_headers(listing, files.headers, DROP_FILES)


def describe_drop_folders(
    spark: SparkSession, root: PathLike, report_folder: PathLike
) -> DataFrame:
    """Load each CSV file as a separate table and return its shape (zeros for an empty file).

    Folders with no CSV files are reported in the ``folders_without_csv`` table.
    """
    listing, files = open_drop_folders(SharedPath(spark, root))
    report_folders_without_csv(listing, report_folder)
    return (
        listing.where(col("file_name").endswith(".csv"))
        .join(files.shapes(), FILE, "left")
        .fillna(0)
        .withColumn("file_name", regexp_replace("file_name", r"\.csv\z", ""))
        .withColumnRenamed("file_name", "table_name")
    )


@dataclass(frozen=True)
class IngestResult:
    """The valid and quarantined records written for one type of drop file."""

    table: DataFrame
    quarantine: DataFrame

    def verdicts(self) -> DataFrame:
        """Return each record's folder, record number and verdict, plus the values of 'ok' ones."""
        quarantined = self.quarantine.select("folder", "record_no", "verdict")
        return quarantined.unionByName(
            self.table.withColumn("verdict", lit("ok")), allowMissingColumns=True
        )


def ingest_drop_files(
    spark: SparkSession,
    root: PathLike,
    file_name: str,
    output_folder: PathLike,
    strict: bool = True,
) -> IngestResult:
    """Ingest ``file_name`` from all folders into a Parquet table and quarantine invalid records.

    Both tables keep the source folder and record number. If ``strict`` is False, a non-numeric
    value in a numeric column becomes null instead of causing the record to be quarantined.
    """
    typed = CsvFiles.read(SharedPath(spark, root), file_name).typed(
        DROP_FILES[file_name], strict
    )
    table_name = file_name.removesuffix(".csv")
    return IngestResult(
        write_table(accepted(typed, "folder", "record_no"), output_folder, table_name),
        write_table(rejected(typed), output_folder, f"{table_name}_quarantine"),
    )
