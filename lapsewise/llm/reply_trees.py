"""Extract conversations from reply trees by selecting the highest-scoring root-to-leaf paths.

Paths are found by pointer doubling, so a thread of depth ``d`` takes ``log2(d)`` self-joins. The
joins shuffle only ids and scores, and are keyed by message so that a very large tree is spread
over all tasks.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    inline,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from lapsewise.errors import InputError
from lapsewise.llm.tables import text_or_empty, materialize, materialize_with_metrics
from lapsewise.operators.columns import require_columns
from lapsewise.operators.joins import lookup
from lapsewise.sources.scratch import scratch_path, scratch_scope

TURNS_PER_BLOCK = 4096
PATH = ["conv_id", "branch", "branch_score", "length"]

_MESSAGE = ["conv_id", "message_id"]


def _with_content_key(df: DataFrame, key: str) -> DataFrame:
    """Add ``content``, a compact key that identifies a row's role and text within its tree."""
    df = df.withColumns({name: text_or_empty(name) for name in ("role", "text")})
    return df.withColumn("content", struct(key, xxhash64("role", "text").alias("hash")))


def _build_ancestor_tables(links: DataFrame) -> list[DataFrame]:
    """Build tables where level ``k`` holds each message's ``ancestor`` ``2 ** k`` steps up, if any.

    ``length`` and ``score`` total the path up to but excluding that ancestor, or through the root.
    """
    levels, prev_n_unresolved = [], None
    segments = links.selectExpr(
        *_MESSAGE, "parent_id AS ancestor", "1L AS length", "score"
    )
    while True:
        segments, n_unresolved = materialize_with_metrics(segments, count("ancestor"))
        levels.append(segments)
        # In a tree, some message reaches its root on every pass, so no progress implies a cycle.
        if n_unresolved in (0, prev_n_unresolved):
            return levels
        prev_n_unresolved = n_unresolved
        ancestor_segments = segments.toDF(
            "conv_id", "ancestor", "next_ancestor", "more_length", "more_score"
        )
        segments = (
            segments.where(col("ancestor").isNotNull())
            .join(ancestor_segments, ["conv_id", "ancestor"], "left")
            .selectExpr(
                *_MESSAGE,
                "next_ancestor AS ancestor",
                "length + coalesce(more_length, 0) AS length",
                "score + coalesce(more_score, 0) AS score",
            )
            .unionByName(segments.where(col("ancestor").isNull()))
        )


def _expand_paths(paths: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Expand each path from its leaf to one row per message, taking the longest jumps first."""
    for level, segments in reversed(list(enumerate(levels))):
        ancestors = segments.where(col("ancestor").isNotNull()).select(
            *_MESSAGE, "ancestor"
        )
        current_node = struct("message_id", "position")
        ancestor_node = struct(
            col("ancestor").alias("message_id"),
            (col("position") - 2**level).alias("position"),
        )
        paths = (
            paths.join(ancestors, _MESSAGE, "left")
            .select(*PATH, inline(array(current_node, ancestor_node)))
            .where(col("position") >= 0)
        )
    return paths


@dataclass(frozen=True)
class ReplyTrees:
    """Reply trees, with structure and text stored separately. A null role or text becomes empty."""

    links: DataFrame
    """One row per message: conv_id, message_id, parent_id, score, content and n_rows."""
    contents: DataFrame
    """conv_id, content, role and text of every input row."""

    @classmethod
    def of_messages(cls, messages: DataFrame) -> "ReplyTrees":
        """Build trees from rows of conv_id (the tree), message_id, parent_id, role, text and score.

        Rows with a null conv_id or message_id are dropped, and a null or NaN score is treated as 0.
        Rows with the same id are deduplicated, keeping the one with the highest score.
        """
        columns = [*_MESSAGE, "parent_id", "role", "text", "score"]
        require_columns(messages, columns, "The table of messages")
        messages = _with_content_key(
            messages.select(columns).dropna(subset=_MESSAGE), "message_id"
        )
        score = expr("coalesce(nanvl(double(score), 0D), 0D)").alias("score")
        links = materialize(
            messages.select(
                *_MESSAGE, struct(score, "parent_id", "content").alias("link")
            )
            .groupBy(*_MESSAGE)
            .agg(F.max("link").alias("link"), count("*").alias("n_rows"))
            .select(*_MESSAGE, "link.*", "n_rows")
        )
        return cls(links, messages.select("conv_id", "content", "role", "text"))

    @classmethod
    def of_turns(cls, turns: DataFrame) -> "ReplyTrees":
        """Build single-branch trees from flat rows of conv_id, turn, role and text.

        Every row with a conv_id, including duplicates, is a message replying to the previous row.
        Rows are ordered by turn with nulls last. Ties are broken by role and then by the full text,
        which is only retained for tied rows. Long conversations are numbered in blocks of turns.
        """
        columns = ["conv_id", "turn", "role", "text"]
        require_columns(turns, columns, "The table of turns")
        turns = _with_content_key(
            turns.select(columns).dropna(subset="conv_id"), "turn"
        )
        block = coalesce(floor(col("turn") / TURNS_PER_BLOCK), lit(2**63 - 1))
        turns_with_block = turns.withColumn("block", block)
        tie_keys = ["conv_id", "turn", "role"]
        ties, n_ties = materialize_with_metrics(
            turns_with_block.groupBy(*tie_keys)
            .agg((count("*") > 1).alias("is_tied"))
            .where("is_tied"),
            count("*"),
        )
        flagged_turns = (
            lookup(turns_with_block, ties, tie_keys)
            if n_ties
            else turns_with_block.withColumn("is_tied", lit(False))
        )
        cumulative_window = Window.partitionBy("conv_id").orderBy("block")
        block_offsets = (
            turns_with_block.groupBy("conv_id", "block")
            .count()
            .withColumn("before", F.sum("count").over(cumulative_window) - col("count"))
        )
        block_window = Window.partitionBy("conv_id", "block").orderBy(
            "turn", "role", "text"
        )
        links = materialize(
            flagged_turns.withColumn("text", when(col("is_tied"), col("text")))
            .withColumn("place", row_number().over(block_window) - 1)
            .join(block_offsets, ["conv_id", "block"])
            .selectExpr(
                "conv_id",
                "before + place AS message_id",
                "nullif(before + place, 0) - 1 AS parent_id",
                "0D AS score",
                "content",
                "1L AS n_rows",
            )
        )
        return cls(links, turns.select("conv_id", "content", "role", "text"))

    def best_paths(self, branches: int = 1) -> DataFrame:
        """Return the messages on the top ``branches`` root-to-leaf paths of each tree.

        Paths are ranked by total score, with ties going to the smaller leaf id. A message whose
        parent is null or unknown is a root. Messages in or descended from a cycle are excluded.
        Returns conv_id, branch (the 1-based rank), branch_score, length, message_id, position
        (0-based) and content.
        """
        if branches < 1:
            raise InputError("branches must be at least 1")
        spark = self.links.sparkSession
        parents = self.links.select(
            "conv_id", col("parent_id").alias("message_id")
        ).distinct()
        rank_window = Window.partitionBy("conv_id").orderBy(desc("score"), "message_id")
        result_path = scratch_path(spark)
        with scratch_scope(spark):
            *levels, full_paths = _build_ancestor_tables(self.links)
            top_leaves = (
                full_paths.where(col("ancestor").isNull())
                .join(parents, _MESSAGE, "left_anti")
                .withColumn("branch", row_number().over(rank_window))
                .where(col("branch") <= branches)
                .withColumns(
                    {"branch_score": col("score"), "position": col("length") - 1}
                )
                .select(*PATH, "message_id", "position")
            )
            path_messages = _expand_paths(top_leaves, levels).join(self.links, _MESSAGE)
            return materialize(
                path_messages.select(*PATH, "message_id", "position", "content"),
                result_path,
            )
