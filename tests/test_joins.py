"""Tests for joins, including skewed joins where one key holds a third of the rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id

from lapsewise.features.history import ExportHistory
from lapsewise.features.orders import merge_order_rows
from lapsewise.operators.joins import (
    join_children,
    join_coverage,
    filter_by_keys,
    lookup,
)
from lapsewise.sources.literals import literal_table
from tests.events import recorded_events, rows_read_by_tasks
from tests.helpers import assert_rows, final_plan
from tests.marketplace import make_order, timestamp_string, write_exports


def test_lookup_matches_null_keys_and_suffixes_shared_columns(spark):
    left = literal_table(spark, [("a", 1), (None, 2), ("z", 3)], "id string, size int")
    right = literal_table(
        spark, [("a", 10), ("a", 11), (None, 20)], "id string, size int"
    )
    joined = lookup(left, right, "id")
    assert joined.columns == ["id", "size_x", "size_y"]
    assert_rows(joined, [("a", 1, 10), ("a", 1, 11), (None, 2, 20), ("z", 3, None)])


def test_lookup_allows_aqe_skew_join_when_right_side_is_aggregated(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = (
        spark.range(60_000).groupBy(col("id").cast("string").alias("key")).count()
    )
    assert "skew=true" not in final_plan(skewed_df.join(lookup_df, "key", "left"))
    assert "skew=true" in final_plan(
        lookup(skewed_df, lookup_df, "key")
        .groupBy("key", "count")
        .agg(F.max("payload"))
    )


@pytest.mark.parametrize("listed_keys", [0, 10])
def test_filter_by_keys_returns_same_rows_via_filter_or_join(spark, listed_keys):
    df = literal_table(spark, [("a",), ("a",), ("b",), (None,)], "id string")
    keys = literal_table(spark, [("a",), ("c",)], "id string")
    assert_rows(filter_by_keys(df, keys, listed_keys), [("a",), ("a",)])
    assert filter_by_keys(df, keys.where("false"), listed_keys).isEmpty()


def make_parent_child_tables(spark, child_counts):
    """Return a parent table, two child tables and the given child row counts per parent."""
    counts = literal_table(
        spark,
        [(key, *pair) for key, pair in enumerate(child_counts)],
        "id int, xs bigint, ys bigint",
    )
    children = {
        name: counts.where(col(name) > 0).select(
            "id", explode(sequence(lit(1), name)).alias(name[0])
        )
        for name in ("xs", "ys")
    }
    return counts.select("id"), children, counts


@pytest.mark.parametrize("rows_per_slice", [1, 7, 10_000])
def test_salted_join_matches_plain_left_join(spark, rows_per_slice):
    parents, children, counts = make_parent_child_tables(
        spark, [(0, 0), (1, 1), (40, 0), (0, 9), (3, 25), (12, 12)]
    )
    expected = parents.join(children["xs"], "id", "left").join(
        children["ys"], "id", "left"
    )
    joined = join_children(parents, children, "id", counts, rows_per_slice)
    assert joined.columns == expected.columns
    assert_rows(joined, expected)


def test_join_children_spreads_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    parents, children, counts = make_parent_child_tables(
        spark, [(6000, 2), *[(1, 1)] * 50]
    )
    joined = join_children(parents, children, "id", counts, rows_per_slice=100)
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 12_050
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("hot_order", ["unknown", "incomplete", "o1"])
def test_wide_join_avoids_task_skew_for_valid_and_invalid_hot_orders(
    spark, configure, tmp_path, hot_order
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "2k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    orders = [make_order(f"o{n}", "c", timestamp_string()) for n in range(600)]
    items = [
        (
            f"o{n % 600}" if n % 3 else hot_order,
            n,
            "g",
            "s",
            timestamp_string(),
            1.0,
            1.0,
        )
        for n in range(9000)
    ]
    tables = {
        "raw_orders": [*orders, make_order("incomplete", None, timestamp_string())],
        "raw_order_items": items,
    }
    history = ExportHistory.read(spark, write_exports(tmp_path / "in", tables))
    with recorded_events(spark, tmp_path) as events:
        joined = merge_order_rows(history, rows_per_slice=100).collect()
    assert len(joined) == 200 + (9000 if hot_order == "o1" else 6000)
    assert max(map(max, rows_read_by_tasks(events))) < 9000 / 4


def test_join_coverage_counts_orphans_and_unmatched_parents(spark):
    children = literal_table(
        spark, [("a",), ("a",), ("x",), ("x",), (None,)], "id string"
    )
    parents = literal_table(spark, [("a",), ("b",), ("b",), (None,)], "id string")
    assert_rows(join_coverage(children, parents, "id"), [(5, 1, 2, 1)])


@pytest.mark.parametrize("rows_per_slice", [1, 100])
def test_join_children_suffixes_shared_columns(spark, rows_per_slice):
    parents = literal_table(spark, [("o",)], "id string")
    items = literal_table(
        spark, [("o", "gift"), ("o", "fragile")], "id string, note string"
    )
    payments = literal_table(spark, [("o", "retried")], "id string, note string")
    counts = literal_table(
        spark, [("o", 2, 1)], "id string, items bigint, payments bigint"
    )
    children = {"items": items, "payments": payments}
    joined = join_children(parents, children, "id", counts, rows_per_slice)
    assert joined.columns == ["id", "note_x", "note_y"]
    assert_rows(joined, [("o", "gift", "retried"), ("o", "fragile", "retried")])
