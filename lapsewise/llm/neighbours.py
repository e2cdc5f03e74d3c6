"""Nearest-neighbour search by Euclidean distance, with one vantage-point tree per shard.

Each tree node splits its vectors at their median distance from one of them, the vantage point.
By the triangle inequality, a query's distance to that boundary is a lower bound on its distance
to any vector on the far side. That subtree is pruned if the bound, times ``factor``, exceeds the
current k-th nearest distance. With factor 1 the search is exact. A larger factor prunes more, and
the ``i``-th neighbour found is at most ``factor`` times as far away as the true one.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
)

from lapsewise.errors import InputError
from lapsewise.llm.arrays import MB, even_slices
from lapsewise.llm.tables import materialize_with_metrics
from lapsewise.operators.columns import require_columns
from lapsewise.sources.paths import PathLike, SharedPath

LEAF_SIZE = 128
SHARD_BYTES = 8 * MB
SHARD_BYTES_PER_TASK = 32 * MB
QUERY_BLOCK_BYTES = 32 * MB

_SHARD_SCHEMA = (
    "dimensions int, leaf_size int, ids binary, vectors binary, radii binary"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_ROUNDING_TOLERANCE = 1e-9


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and double-precision ``embedding`` of finite, non-zero vectors with ids."""
    require_columns(df, ["vec_id", "embedding"], "The table of vectors")
    df = df.select(col("vec_id").cast("long"), col("embedding").cast("array<double>"))
    # Spark orders NaN above infinity, and a null component makes the first condition null.
    return df.where(
        forall("embedding", lambda value: F.abs(value) < float("inf"))
        & exists("embedding", lambda value: value != 0)
        & col("vec_id").isNotNull()
    )


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(left - right).sum(axis=1))


class _VantagePointTree(NamedTuple):
    """An array-backed tree. Each node is a row range: vantage point, inner half, outer half."""

    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    leaf_size: int


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2


def _build_tree(
    ids: np.ndarray, vectors: np.ndarray, leaf_size: int
) -> _VantagePointTree:
    order, radii = np.argsort(ids), np.zeros(len(ids))
    stack = [(0, len(ids))]
    while stack:
        start, end = stack.pop()
        if end - start <= leaf_size:
            continue
        # Pick the last row: it is farthest from the parent vantage point, and outliers split well.
        order[[start, end - 1]] = order[[end - 1, start]]
        remaining = order[start + 1 : end]
        middle = _split_index(start, end)
        distances = _distances(vectors[remaining], vectors[order[start]])
        by_distance = np.argsort(distances, kind="stable")
        remaining[:] = remaining[by_distance]
        radii[start] = distances[by_distance[middle - start - 1]]
        stack += [(start + 1, middle), (middle, end)]
    return _VantagePointTree(ids[order], vectors[order], radii, leaf_size)


class _KnnSearch:
    """Running top-k neighbours for a batch of queries that traverse the trees together."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, factor: float):
        self.ids = ids
        self.vectors = vectors
        self.k = k
        self.factor = factor
        self.squares = np.square(vectors).sum(axis=1)
        self.best_ids = np.zeros((len(ids), k), np.int64)
        self.best = np.full((len(ids), k), np.inf)

    def visit(
        self, tree: _VantagePointTree, start: int, end: int, queries: np.ndarray
    ) -> None:
        """Search a node, visiting each query's near subtree first, then the other unless pruned."""
        if not len(queries):
            return
        if end - start <= tree.leaf_size:
            self._offer(tree.ids[start:end], tree.vectors[start:end], queries)
            return
        self._offer(
            tree.ids[start : start + 1], tree.vectors[start : start + 1], queries
        )
        distances = _distances(self.vectors[queries], tree.vectors[start])
        radius = tree.radii[start]
        bound = (
            np.abs(distances - radius) - _ROUNDING_TOLERANCE * (distances + radius)
        ) * self.factor
        inside = distances < radius
        middle = _split_index(start, end)
        self.visit(tree, start + 1, middle, queries[inside])
        self.visit(
            tree, middle, end, queries[~inside | (bound <= self.best[queries, -1])]
        )
        self.visit(
            tree,
            start + 1,
            middle,
            queries[~inside & (bound <= self.best[queries, -1])],
        )

    def _offer(self, ids: np.ndarray, vectors: np.ndarray, queries: np.ndarray) -> None:
        """Prefilter candidates with one matrix product, then update the top k by exact distance."""
        squared_norms = self.squares[queries, None] + np.square(vectors).sum(axis=1)
        lower_bound = (
            squared_norms * (1 - _ROUNDING_TOLERANCE)
            - 2 * self.vectors[queries] @ vectors.T
        )
        is_candidate = ~(lower_bound > self.best[queries, -1:] ** 2) & (
            self.ids[queries, None] != ids
        )
        has_candidates = is_candidate.any(axis=1)
        queries, (rows, columns) = queries[has_candidates], np.nonzero(
            is_candidate[has_candidates]
        )
        distances = np.full((len(queries), len(ids)), np.inf)
        distances[rows, columns] = _distances(
            self.vectors[queries[rows]], vectors[columns]
        )
        all_ids = np.hstack(
            [self.best_ids[queries], np.broadcast_to(ids, distances.shape)]
        )
        distances = np.hstack([self.best[queries], distances])
        nearest = np.lexsort((all_ids, distances))[:, : self.k]
        self.best_ids[queries] = np.take_along_axis(all_ids, nearest, axis=1)
        self.best[queries] = np.take_along_axis(distances, nearest, axis=1)

    def found(self) -> pa.RecordBatch:
        """Return one row per (query, neighbour) pair."""
        filled = np.isfinite(self.best)
        columns = [
            self.ids[np.nonzero(filled)[0]],
            self.best_ids[filled],
            self.best[filled],
        ]
        return pa.record_batch(columns, schema=_RESULT_SCHEMA)


def _to_matrix_batches(
    batch: pa.RecordBatch, max_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ids and vector matrices in chunks of bounded size, grouped by dimension."""
    dimensions = pc.list_value_length(batch["embedding"])
    for dimension in dimensions.unique().to_pylist():
        group = batch.filter(pc.equal(dimensions, dimension))
        vectors = group["embedding"].flatten().to_numpy().reshape(-1, dimension)
        for chunk in even_slices(np.full(len(group), vectors[0].nbytes), max_bytes):
            yield group["vec_id"].to_numpy()[chunk], vectors[chunk]


def _search_shards(
    shards: pa.Table, queries: pa.Table, k: int, factor: float
) -> pa.Table:
    trees = [
        _VantagePointTree(
            np.frombuffer(shard["ids"], np.int64),
            np.frombuffer(shard["vectors"]).reshape(-1, shard["dimensions"]),
            np.frombuffer(shard["radii"]),
            shard["leaf_size"],
        )
        # Use a deterministic tree order so that a retried task prunes the same nodes.
        for shard in sorted(shards.to_pylist(), key=lambda shard: shard["ids"])
    ]
    results = []
    for batch in queries.combine_chunks().to_batches():
        for ids, vectors in _to_matrix_batches(batch, MB // 4):
            search = _KnnSearch(ids, vectors, k, factor)
            for tree in trees:
                if tree.vectors.shape[1] == vectors.shape[1]:
                    search.visit(tree, 0, len(tree.ids), np.arange(len(ids)))
            results.append(search.found())
    return pa.Table.from_batches(results, _RESULT_SCHEMA)


def _shard_size_aggregates() -> tuple[Column, Column]:
    return count("*"), coalesce(F.sum(octet_length("vectors")), lit(0))


class VantagePointIndex:
    """A sharded index of the valid vectors in a table with ``vec_id`` and ``embedding``.

    Each task splits its own partition into shards of bounded size, so building requires no shuffle
    and introduces no skew. Rows with a null id are skipped, as are vectors that are null, empty,
    zero or contain a null or non-finite component. Duplicate rows are each indexed.
    """

    def __init__(self, shards: DataFrame, n_shards: int, n_bytes: int):
        self.shards = shards
        self._lanes = max(1, min(n_shards, 16), n_bytes // SHARD_BYTES_PER_TASK)

    @classmethod
    def build(
        cls,
        df: DataFrame,
        path: PathLike | None = None,
        leaf_size: int = LEAF_SIZE,
        shard_bytes: int = SHARD_BYTES,
    ) -> "VantagePointIndex":
        """Build the index as a new Parquet table, by default in the checkpoint directory."""
        if leaf_size < 1:
            raise InputError("leaf_size must be at least 1")

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, vectors in _to_matrix_batches(batch, shard_bytes):
                    tree = _build_tree(ids, vectors, leaf_size)
                    yield pa.record_batch(
                        {
                            "dimensions": np.int32([vectors.shape[1]]),
                            "leaf_size": np.int32([leaf_size]),
                            "ids": [tree.ids.tobytes()],
                            "vectors": [tree.vectors.tobytes()],
                            "radii": [tree.radii.tobytes()],
                        }
                    )

        shards = filter_valid_vectors(df).mapInArrow(build_shards, _SHARD_SCHEMA)
        return cls(
            *materialize_with_metrics(shards, *_shard_size_aggregates(), path=path)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: PathLike) -> "VantagePointIndex":
        """Load an index that :meth:`build` wrote to ``path``."""
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(
            SharedPath(spark, path).literal
        )
        return cls(shards, *shards.agg(*_shard_size_aggregates()).first())

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        factor: float = 2.0,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return the ``k`` nearest neighbours found for each query, excluding the query's own id.

        Returns ``query_id``, ``rank`` (1-based, ties broken by smaller id), ``vec_id`` and the
        exact distance as ``score``. Only vectors of the same dimension are compared. Queries are
        deduplicated by id, keeping the lexicographically smallest vector. Each task searches a few
        shards for one block of queries, so neither side needs to fit in memory.
        """
        if k < 1 or not factor >= 1:
            raise InputError("k and factor must be at least 1")
        queries, n_bytes = materialize_with_metrics(
            filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("embedding").alias("embedding")),
            F.sum(size("embedding") * 8 + k * 24),
        )
        n_buckets = self._lanes
        n_blocks = n_bytes // block_bytes + 1
        shards = self.shards.withColumn("lane", pmod(F.hash("ids"), n_buckets))
        shards = shards.withColumn(
            "block", explode(sequence(lit(0), lit(n_blocks - 1)))
        )
        queries = queries.withColumn("block", pmod(F.hash("vec_id"), n_blocks))
        queries = queries.withColumn(
            "lane", explode(sequence(lit(0), lit(n_buckets - 1)))
        )
        rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return (
            shards.groupBy("lane", "block")
            .cogroup(queries.groupBy("lane", "block"))
            .applyInArrow(
                lambda shard_bucket, block: _search_shards(
                    shard_bucket, block, k, factor
                ),
                "query_id long, vec_id long, score double",
            )
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(col("rank") <= k)
        )

    def recall(self, queries: DataFrame, k: int = 10, factor: float = 2.0) -> float:
        """Return recall@k for tuning ``factor``, or 1 if there are no true neighbours."""
        join_keys = ["query_id", "vec_id"]
        retrieved = (
            self.search(queries, k, factor)
            .select(*join_keys, lit(1).alias("hit"))
            .distinct()
        )
        ground_truth = self.search(queries, k, factor=1).join(
            retrieved, join_keys, "left"
        )
        recall_at_k = ground_truth.agg(avg(coalesce("hit", lit(0)))).first()[0]
        return 1.0 if recall_at_k is None else recall_at_k
