"""Tests for vantage-point search, checked against brute-force nearest neighbours."""

import numpy as np
import pytest

from lapsewise.llm.neighbours import VantagePointIndex
from lapsewise.llm.queries import nearest_embeddings
from lapsewise.sources.literals import literal_table
from tests.helpers import NAN, assert_rows, sorted_rows
from tests.llm.corpus import read_rows, with_conflicting_columns


def vectors(spark, rows):
    return with_conflicting_columns(
        literal_table(spark, rows, "vec_id long, embedding array<double>")
    )


def exact_neighbours(rows, queries, k):
    ids, matrix = (np.array(column) for column in zip(*rows, strict=True))
    for query_id, query in queries:
        distances = np.sqrt(((matrix - query) ** 2).sum(axis=1))
        nearest = [idx for idx in np.lexsort((ids, distances)) if ids[idx] != query_id][
            :k
        ]
        for rank, idx in enumerate(nearest, start=1):
            yield query_id, rank, int(ids[idx]), float(distances[idx])


def compute_recall(actual, expected):
    retrieved_pairs = {(row[0], row[2]) for row in actual}
    return np.mean([(row[0], row[2]) in retrieved_pairs for row in expected])


def test_factor_one_is_exact_with_many_ties_shards_and_blocks(spark):
    points = np.random.default_rng(1).integers(1, 6, (900, 3)).astype(float)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    index = VantagePointIndex.build(vectors(spark, rows), leaf_size=2, shard_bytes=2000)
    neighbours_df = index.search(
        vectors(spark, rows[::25]), k=7, factor=1, block_bytes=3000
    )
    assert_rows(neighbours_df, exact_neighbours(rows, rows[::25], 7))


def test_larger_factor_prunes_more_within_approximation_bound(spark):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(8000, 12)).tolist()))
    index = VantagePointIndex.build(vectors(spark, rows).coalesce(1))
    queries_df = vectors(spark, rows[::100])
    expected = list(exact_neighbours(rows, rows[::100], 10))
    approximate = sorted_rows(index.search(queries_df, factor=8))
    assert all(
        row[3] <= 8 * exact_row[3]
        for row, exact_row in zip(approximate, expected, strict=True)
    )
    assert index.recall(queries_df, factor=8) == pytest.approx(
        compute_recall(approximate, expected)
    )
    assert (
        compute_recall(approximate, expected)
        < 0.9
        <= compute_recall(sorted_rows(index.search(queries_df)), expected)
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [float("-inf"), 1.0],
    ]
    rows = [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0]), (4, [1.0, 0.0, 0.0])]
    vectors_df = vectors(
        spark, [*rows, (1, [1.0, 0.0]), (2, [1.0, 2.0]), (2, [1.0, 2.0])]
    )
    neighbours_df = VantagePointIndex.build(vectors_df).search(vectors_df)
    assert_rows(neighbours_df, [(1, 1, 2, 2.0), (1, 2, 2, 2.0), (2, 1, 1, 2.0)])
    assert VantagePointIndex.build(vectors(spark, [])).search(vectors_df).isEmpty()
    assert VantagePointIndex.build(vectors_df).search(vectors(spark, [])).isEmpty()


def test_saved_index_supports_new_queries(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(305, 4)).tolist()))
    VantagePointIndex.build(vectors(spark, rows[:300]), tmp_path / "index", leaf_size=4)
    index = VantagePointIndex.load(spark, tmp_path / "index")
    neighbours_df = index.search(vectors(spark, rows[300:]), k=3, factor=1)
    assert_rows(neighbours_df, exact_neighbours(rows[:300], rows[300:], 3))


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = read_rows(sample_dir, "embeddings", "vec_id", "embedding")
    expected = list(
        exact_neighbours(rows, [row for row in rows if row[0] % 100 == 0], 10)
    )
    assert (
        compute_recall(sorted_rows(nearest_embeddings(spark, sample_dir)), expected)
        >= 0.9
    )
