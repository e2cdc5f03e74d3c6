"""File stream readers and a base class that manages each job's output and checkpoint paths."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from lapsewise.sources.paths import PathLike, SharedPath

_STATE_STORE_CONFIG_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def file_reader(spark: SparkSession, **options: object) -> DataStreamReader:
    """Return a file stream reader that picks up every new file, regardless of its age.

    By default, Spark skips files modified more than a week before the newest file it has seen.
    """
    return spark.readStream.option("maxFileAge", "36500d").options(**options)


def read_parquet_stream(
    spark: SparkSession, path: PathLike, schema: str, **options: object
) -> DataFrame:
    """Stream the Parquet files arriving under a folder or glob pattern, using ``schema``.

    ``options`` are passed to Spark's file source, for example ``maxBytesPerTrigger``.
    """
    reader = file_reader(spark, **options).schema(schema)
    return reader.parquet(str(path), recursiveFileLookup=True)


class StreamJob:
    """Base class for resumable streaming jobs that keep their output and checkpoint in one folder.

    ``trigger`` is passed to ``DataStreamWriter.trigger``. For example, ``availableNow=True``
    processes all available data and then stops. Without a trigger, the job runs until stopped.
    """

    def __init__(self, spark: SparkSession, folder: PathLike, **trigger: object):
        self.spark = spark
        self.folder = SharedPath(spark, folder)
        self.table_path = self.folder / "table"
        self._trigger = trigger

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        writer = writer.option("checkpointLocation", str(self.folder / "progress"))
        if self._trigger:
            writer = writer.trigger(**self._trigger)
        if self.spark.conf.get(_STATE_STORE_CONFIG_KEY, None):
            return writer.start()
        # Use RocksDB because unbounded state would outgrow the default on-heap state store.
        self.spark.conf.set(_STATE_STORE_CONFIG_KEY, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            self.spark.conf.unset(_STATE_STORE_CONFIG_KEY)

    def _start_batches(
        self,
        stream: DataFrame,
        write_batch: Callable[[str, DataFrame], bool],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its ID to ``write_batch``.

        ``write_batch`` must return False if the batch was already written.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not write_batch(str(batch_id), batch_df):
                # Force evaluation, since Spark only commits state for batches that are computed.
                batch_df.write.format("noop").mode("append").save()

        return self._start(
            stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        )
