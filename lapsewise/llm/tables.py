"""Helpers for selecting document columns and materializing intermediate tables."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from lapsewise.operators.columns import require_columns
from lapsewise.sources.paths import PathLike
from lapsewise.sources.scratch import resolve_output_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 1 MB, unless the session already configures a size.

    Text data fills Spark's default 64 MB batches, and each task holds several copies off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "1m")


def select_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns``, dropping null ids and filling null text."""
    require_columns(documents, ["doc_id", "text"], "The document table")
    _limit_arrow_batch_size(documents.sparkSession)
    return documents.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text_or_empty("text").alias("text"), *extra_columns
    )


def filter_by_id(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Apply a ``left_semi`` or ``left_anti`` join on ``doc_id``, preserving column order."""
    documents = documents.where(col("doc_id").isNotNull()).alias("documents")
    return documents.join(
        ids.alias("ids"), col("documents.doc_id") == col("ids.doc_id"), how
    )


def materialize(df: DataFrame, path: PathLike | None = None) -> DataFrame:
    """Write ``df`` to Parquet, by default in the shared checkpoint folder, and read it back.

    Its shuffle files are cleaned up immediately instead of at a later garbage collection,
    so a multi-step job only needs enough disk space for its largest step.
    """
    spark = df.sparkSession
    output_path = resolve_output_path(spark, path)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(str(output_path))
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(output_path.literal)


def materialize_with_metrics(
    df: DataFrame, *metrics: Column, path: PathLike | None = None
) -> tuple:
    """Return the result of :func:`materialize`, followed by each aggregate metric (0 if null)."""
    observation = Observation()
    aliased_metrics = [metric.alias(f"measure_{i}") for i, metric in enumerate(metrics)]
    materialized = materialize(df.observe(observation, *aliased_metrics), path)
    values = observation.get
    return materialized, *(values.get(f"measure_{i}") or 0 for i in range(len(metrics)))
