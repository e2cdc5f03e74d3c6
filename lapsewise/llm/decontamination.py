"""Detect and remove training documents that contain benchmark passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    expr,
    greatest,
    size,
    sort_array,
    struct,
    when,
)

from lapsewise.llm.positional_index import PositionalIndex
from lapsewise.llm.tables import filter_by_id, materialize
from lapsewise.sources.scratch import scratch_path, scratch_scope


def _covered_length(sorted_spans: Column) -> Column:
    """Count the positions covered by at least one span."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        newly_covered = max_end - greatest(acc["reach"], span["start"])
        return struct(
            max_end.alias("reach"), (acc["total"] + newly_covered).alias("total")
        )

    return aggregate(sorted_spans, expr("struct(0L AS reach, 0L AS total)"), add_span)[
        "total"
    ]


def contamination_report(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Report how much of each indexed document overlaps with the benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any match), ``item_ids`` (sorted as
    strings), ``spans`` (word positions of the matches) and ``contaminated``. See
    :meth:`PositionalIndex.search` for the matching rules. Items with a null id count towards
    ``n_hit`` but are omitted from ``item_ids``. Rows with the same ``doc_id`` are merged, using
    the maximum word count and the union of their matches.
    """
    hits = (
        index.search(benchmark, window, slop)
        .unionByName(index.documents(), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max("n_words").alias("n_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
            sort_array(
                collect_set(when(col("start").isNotNull(), struct("start", "end")))
            ).alias("spans"),
        )
    )
    return hits.select(
        "doc_id",
        "n_words",
        _covered_length(col("spans")).alias("n_hit"),
        "item_ids",
        "spans",
        (size("spans") > 0).alias("contaminated"),
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the documents that have no benchmark match, unchanged.

    Rows with the same id are kept or dropped together. The index is released after the search.
    """
    spark = documents.sparkSession
    path = scratch_path(spark)
    with scratch_scope(spark):
        matches = PositionalIndex.build(documents).search(benchmark, window, slop)
        contaminated_ids = materialize(matches.select("doc_id").distinct(), path)
    return filter_by_id(documents, contaminated_ids, "left_anti")
