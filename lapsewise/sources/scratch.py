"""Materialize intermediate results in the cluster's shared checkpoint folder.

Results reused by several jobs are written there as Parquet. Unlike cached data, they survive
executor loss and use no memory. Later scans benefit from column pruning, and Spark has accurate
size statistics when deciding whether to use a broadcast join.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lapsewise.errors import InputError
from lapsewise.sources.paths import PathLike, SharedPath, TemporaryFolder

_application_folders: dict[str, str] = {}
_application_folders_lock = Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder from ``spark.checkpoint.dir`` or the SparkContext.

    In local mode, a temporary folder is created if neither is set.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise InputError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_folder = TemporaryFolder(
            SharedPath(spark, tempfile.gettempdir()), "lapsewise"
        )
        temp_folder.remove_at_exit()
        folder = str(temp_folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def _current_folder(spark: SparkSession) -> SharedPath:
    if scope_path := _scope_folder.get():
        return SharedPath(spark, scope_path)
    app_id = spark.sparkContext.applicationId
    with _application_folders_lock:
        if app_id not in _application_folders:
            folder = TemporaryFolder(
                SharedPath(spark, checkpoint_folder(spark)), "lapsewise"
            )
            folder.remove_at_exit()
            _application_folders[app_id] = str(folder)
        return SharedPath(spark, _application_folders[app_id])


def scratch_path(spark: SparkSession, name: str | None = None) -> SharedPath:
    """Return a shared temporary path, valid until the application or enclosing scope ends.

    If ``name`` is omitted, each call returns a unique path.
    """
    return _current_folder(spark) / (name or uuid4().hex)


def resolve_output_path(spark: SparkSession, path: PathLike | None) -> SharedPath:
    """Return the given output path, or a scratch path if it is None."""
    return scratch_path(spark) if path is None else SharedPath(spark, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results created inside the block on exit.

    DataFrames that read them become invalid, so write anything needed later to permanent storage
    before leaving the block.
    """
    folder = TemporaryFolder(_current_folder(spark), "scope")
    token = _scope_folder.set(str(folder))
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def compression_codec(spark: SparkSession) -> str:
    """Return the Parquet codec for large text and ID columns: the session's if set, else zstd."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly write ``df`` to a scratch path and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(str(path), compression=compression)
    return spark.read.schema(df.schema).parquet(path.literal)


class RowCounter:
    """Counts a DataFrame's rows during a write, without triggering an extra Spark job."""

    def __init__(self, df: DataFrame):
        self._seen = Observation()
        self.rows = df.observe(self._seen, F.count("*").alias("row_count"))

    def count(self) -> int:
        """Return the row count, blocking until ``self.rows`` has been written."""
        return self._seen.get["row_count"]


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    counter = RowCounter(df)
    return materialize(counter.rows), counter.count()
