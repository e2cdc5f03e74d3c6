"""Read and write folders of Parquet tables."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from lapsewise.errors import InputError
from lapsewise.sources.catalog import TableFolder
from lapsewise.sources.literals import literal_table
from lapsewise.sources.paths import StagedOutput, PathLike, SharedPath
from lapsewise.sources.scratch import RowCounter

# pandas stores an unnamed row index in this column. It is not data, so it is dropped on read.
_PANDAS_INDEX = "__index_level_0__"


class ParquetFolder(TableFolder):
    """A catalog of a folder's ``*.parquet`` tables, with schemas inferred from the files."""

    suffix = ".parquet"

    def _open(self, name: str, path: SharedPath) -> DataFrame:
        if (path / "_temporary").exists():
            raise InputError(f"{path} is only partly written")
        return self.spark.read.parquet(path.literal).drop(_PANDAS_INDEX)


def _write_and_publish(df: DataFrame, target: SharedPath) -> None:
    staged_output = StagedOutput(target)
    df.write.parquet(str(staged_output))
    staged_output.publish()


def write_table(df: DataFrame, folder: PathLike, name: str) -> DataFrame:
    """Write ``<folder>/<name>.parquet``, replacing any existing table, and read it back."""
    spark = df.sparkSession
    target = SharedPath(spark, folder) / f"{name}.parquet"
    _write_and_publish(df, target)
    return spark.read.schema(df.schema).parquet(target.literal)


def write_and_count(df: DataFrame, folder: PathLike, name: str) -> int:
    """Like :func:`write_table`, but return the number of rows written."""
    counter = RowCounter(df)
    write_table(counter.rows, folder, name)
    return counter.count()


class AppendOnlyTable:
    """An append-only Parquet table with one folder per batch. Replayed batches are skipped."""

    def __init__(self, spark: SparkSession, folder: PathLike, schema: str):
        self._folder = SharedPath(spark, folder)
        self._schema = schema

    def append(self, batch_id: str, df: DataFrame) -> bool:
        """Append a batch atomically. Return False if it was already appended."""
        target = self._folder / f"batch-{quote(batch_id, safe='')}"
        if target.exists():
            return False
        _write_and_publish(df, target)
        return True

    def read(self) -> DataFrame:
        """Read all batches appended so far."""
        spark = self._folder.spark
        if not self._folder.exists():
            return literal_table(spark, [], self._schema)
        return spark.read.schema(self._schema).parquet(
            self._folder.literal, recursiveFileLookup=True
        )
