"""Tests that tasks stay balanced when a third of all rows share a text, line, length or key."""

import pytest

from lapsewise.llm.chat import format_conversations
from lapsewise.llm.packing import pack_pieces
from lapsewise.llm.quality import pool_by_site
from lapsewise.llm.repeats import remove_repeats
from lapsewise.llm.reply_trees import ReplyTrees
from lapsewise.llm.simhash import near_duplicate_groups
from lapsewise.llm.warc import write_archive
from lapsewise.sources.scratch import scratch_path
from tests.events import recorded_events, rows_read_by_tasks
from tests.llm.corpus import documents, random_text

HOT_TEXT = random_text(0, 12)
CASES = {
    "copies": (lambda n: HOT_TEXT, near_duplicate_groups),
    "line": (
        lambda n: f"{random_text(n, 7)} {HOT_TEXT} {random_text(n + 1, 7)}",
        lambda df: remove_repeats(df, crowd_size=500),
    ),
    "length": (
        lambda n: HOT_TEXT,
        lambda df: pack_pieces(
            df.selectExpr("doc_id", "0 AS piece", "length(text) AS length")
        ),
    ),
}
# Synthetic rows: `key` is 0 for a third of them, and `text` is derived from the key.
JOINS = {
    "conversation": (
        "key conv_id, id message_id, nullif(key, id) parent_id, 'user' role, text, id % 7 score",
        lambda df: format_conversations(ReplyTrees.of_messages(df)),
    ),
    "fingerprint": ("id doc_id, text", near_duplicate_groups),
    "host": ("id doc_id, text host, '' path, rand(1) text_score", pool_by_site),
    "payload": (
        "id page_id, 'https://hot.example/' || md5(string(id)) url, repeat(text, 4) html",
        lambda df: write_archive(df, scratch_path(df.sparkSession), shards=32),
    ),
}


def assert_no_skew(events):
    large_stages = [
        task_rows for task_rows in rows_read_by_tasks(events) if sum(task_rows) >= 2000
    ]
    assert large_stages
    assert not [
        task_rows
        for task_rows in large_stages
        if max(task_rows) >= 0.3 * sum(task_rows)
    ]


@pytest.mark.parametrize("case", CASES)
def test_skewed_group_is_distributed_across_tasks(spark, configure, tmp_path, case):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    make_hot_text, operator = CASES[case]
    rows = [
        (n, random_text(n, 20 + n % 40) if n % 3 else make_hot_text(n))
        for n in range(1, 3001)
    ]
    with recorded_events(spark, tmp_path) as events:
        assert len(operator(documents(spark, rows)).collect()) == len(rows)
    assert_no_skew(events)


@pytest.mark.parametrize("case", JOINS)
def test_skewed_join_key_is_split_when_auto_broadcast_is_disabled(
    spark, configure, tmp_path, case
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    columns, operator = JOINS[case]
    df = spark.sql(f"""SELECT {columns} FROM (
            SELECT id, if(id % 3 = 0, 0, id - id % 3 + 1) AS key, md5(string(key)) AS text
            FROM range(0, 9000, 1, 8))""")
    with recorded_events(spark, tmp_path) as events:
        assert operator(df).collect()
    assert_no_skew(events)
