"""Format conversations for training with a loss mask, and parse them back.

Each turn is serialized as ``<|im_start|>role\\ntext<|im_end|>\\n``. The text is escaped by adding
one backslash to every run of zero or more backslashes between ``<`` and ``|``. This prevents
control token injection, and removing that backslash restores the text. Roles are URL-encoded.
"""

import re
from collections.abc import Collection, Iterable, Iterator
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    count,
    first,
    floor,
    length,
    lit,
    regexp_replace,
    sort_array,
    struct,
    transform,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewise.errors import InputError
from lapsewise.llm.arrays import MB, bounded_batches
from lapsewise.llm.reply_trees import PATH, ReplyTrees
from lapsewise.llm.tables import materialize_with_metrics
from lapsewise.operators.joins import lookup

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 1024

_TURN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: Column) -> Column:
    """Escape any sequence that could be parsed as a control token."""
    return regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Return the role and unescaped text of each turn."""
    return [
        (unquote_plus(role), unescape(text)) for role, text in _TURN.findall(formatted)
    ]


def _loss_spans(turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        end = start + length(turn["body"])
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["is_trained"], appended).otherwise(acc["spans"])
        return struct((end + len(TURN_END)).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start long, end long>>")
    initial = struct(lit(0).cast("long").alias("length"), empty_spans.alias("spans"))
    return aggregate(turns, initial, add_turn)["spans"]


def _format_parts(
    steps: DataFrame, trained_roles: Collection[str], part_size: int
) -> DataFrame:
    turn = struct(
        "position",
        concat(lit(TURN_START), url_encode("role"), lit("\n")).alias("head"),
        escape(col("text")).alias("body"),
        col("role").isin(list(trained_roles)).alias("is_trained"),
    )
    rendered = transform("turns", lambda x: concat(x.head, x.body, lit(TURN_END)))
    return (
        steps.groupBy(*PATH, floor(col("position") / part_size).alias("part"))
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .withColumn("n_parts", ceil(col("length") / part_size))
        .withColumns(
            {"text": array_join(rendered, ""), "loss_spans": _loss_spans(col("turns"))}
        )
        .drop("turns", "length")
    )


def _join_texts_by_tree(
    steps: DataFrame, contents: DataFrame, excluded: DataFrame
) -> DataFrame:
    """Join steps to their texts, partitioned by tree for the aggregation that follows."""
    content_window = Window.partitionBy("conv_id", "content")
    return (
        steps.unionByName(contents, allowMissingColumns=True)
        .transform(lookup, excluded, "conv_id", "left_anti")
        .repartition("conv_id")
        .withColumns(
            {name: first(name, True).over(content_window) for name in ("role", "text")}
        )
        .where(col("position").isNotNull())
    )


def format_conversations(
    trees: ReplyTrees,
    branches: int = 1,
    trained_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format each path from :meth:`~ReplyTrees.best_paths` as one conversation.

    Returns conv_id, branch, branch_score, part, n_parts, text and loss_spans. The spans locate the
    messages of ``trained_roles`` in ``text``, as end-exclusive code point offsets. To bound row
    size, conversations longer than ``turns_per_part`` turns are split into parts, numbered from 0,
    that concatenate to the full conversation.

    The texts of a tree that fits in one part are shuffled once. Larger trees are partitioned by
    message and then by part, so no single task has to hold all of their texts.
    """
    if turns_per_part < 1:
        raise InputError("turns_per_part must be at least 1")
    steps = trees.best_paths(branches)
    sizes = trees.links.groupBy("conv_id").agg(F.sum("n_rows").alias("n_rows"))
    large_trees, n_large = materialize_with_metrics(
        sizes.where(col("n_rows") > turns_per_part), count("*")
    )
    small_tree_steps = _join_texts_by_tree(steps, trees.contents, large_trees)
    single_part = _format_parts(small_tree_steps, trained_roles, turns_per_part)
    # A literal n_parts lets Spark prune these trees when filtering for multi-part conversations.
    single_part = single_part.withColumn("n_parts", lit(1).cast("long"))
    if not n_large:
        return single_part
    contents = lookup(trees.contents, large_trees, "conv_id", "left_semi").distinct()
    large_tree_steps = lookup(steps, contents, ["conv_id", "content"], "inner")
    return single_part.unionByName(
        _format_parts(large_tree_steps, trained_roles, turns_per_part)
    )


def _digest(parts: Iterable[dict]) -> dict:
    turns_hash = sha256()
    loss_hash = sha256()
    n_turns = 0
    loss_chars = 0
    formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and summarize the model input per ``conv_id`` and ``branch``.

    ``n_turns`` counts the turns, and ``turns_sha256`` hashes each as role, newline, text, newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans.
    ``formatted_chars`` is the total length. Hashing is sequential, so a single task streams all
    parts of a conversation in order.
    """
    keys = ["conv_id", "branch"]
    schema = StructType(
        [*formatted.select(*keys).schema, *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = chain.from_iterable(
            batch.to_pylist() for batch in bounded_batches(batches, 4 * MB)
        )
        digests = (
            dict(zip(keys, key_values, strict=True)) | _digest(conversation_parts)
            for key_values, conversation_parts in groupby(parts, itemgetter(*keys))
        )
        while chunk := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    single_part, multi_part = (
        formatted.where(condition).select(*keys, "part", "text", "loss_spans")
        for condition in ("n_parts = 1", "n_parts > 1")
    )
    sorted_parts = multi_part.repartition(*keys).sortWithinPartitions(*keys, "part")
    return single_part.mapInArrow(compute_digests, schema).union(
        sorted_parts.mapInArrow(compute_digests, schema)
    )
