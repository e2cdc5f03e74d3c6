"""Pack document pieces into fixed-capacity sequences using minimum bin slack.

Pieces of equal length are interchangeable, so the packing plan only needs a histogram of piece
lengths, which has at most ``capacity`` entries regardless of corpus size. The plan is therefore
computed globally, which avoids a partially filled sequence at the end of each partition. Spark
then ranks the pieces within each length and joins each rank to its slot in the plan.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from lapsewise.errors import InputError
from lapsewise.llm.tables import materialize
from lapsewise.operators.columns import require_columns
from lapsewise.sources.literals import literal_table

TOKENS_PER_GROUP = 250_000
MIN_GROUPS_PER_LENGTH = 16

_SLOT_SCHEMA = (
    "slot_length long, first_rank long, end_rank long, "
    "first_sequence long, per_sequence long, first_offset long"
)


def find_min_slack_bin(
    lengths: list[int], counts: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Return the minimum-slack combination of lengths that includes a longest piece.

    ``lengths`` lists the available lengths in ascending order. ``reachable`` is a subset-sum
    bitset: bit ``s`` is set if some subset of the pieces tried so far sums to ``s``. Long pieces
    are tried first and short ones are used only when needed, saving them to fill later bins.
    """
    longest = lengths[-1]
    free_space = capacity - longest
    reachable = 1
    capacity_mask = (2 << free_space) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, free_space)]):
        for _ in range(min(counts[length] - (length == longest), free_space // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> free_space:
            break
    combination = Counter([longest])
    remaining_sum = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        if not (prev_reachable >> remaining_sum) & 1:
            combination[length] += 1
            remaining_sum -= length
    return combination


def plan_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Greedily pack all pieces, yielding each minimum-slack combination and its number of bins.

    A combination stays optimal while enough pieces remain, so all its bins are allocated at once.
    """
    remaining, lengths = dict(counts), sorted(counts)
    while lengths:
        combination = find_min_slack_bin(lengths, remaining, capacity)
        n_bins = min(
            remaining[length] // per_bin for length, per_bin in combination.items()
        )
        yield combination, n_bins
        for length, per_bin in combination.items():
            remaining[length] -= per_bin * n_bins
            if not remaining[length]:
                lengths.remove(length)


def _plan_to_slots(
    plan: Iterable[tuple[Counter[int], int]],
) -> Iterator[tuple[int, ...]]:
    """Yield one slot per combination and length, mapping a rank range to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for combination, n_bins in plan:
        offset = 0
        for length, per_bin in sorted(combination.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + per_bin * n_bins, sequence_id, per_bin, offset
            next_rank[length] += per_bin * n_bins
            offset += per_bin * length
        sequence_id += n_bins


def _rank_within_length(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Assign each piece a zero-based rank within its length, salting the window to avoid skew."""
    group_counts = literal_table(
        pieces.sparkSession,
        (
            (length, max(MIN_GROUPS_PER_LENGTH, length * count // TOKENS_PER_GROUP))
            for length, count in counts.items()
        ),
        "length long, groups long",
    )
    salted = (
        pieces.select("length", "doc_id", "piece", struct("*").alias("row"))
        .join(broadcast(group_counts), "length")
        .select(
            "length", pmod(xxhash64("doc_id", "piece"), "groups").alias("salt"), "row"
        )
    )
    cumulative_window = Window.partitionBy("length").orderBy("salt")
    group_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .withColumn("before", F.sum("count").over(cumulative_window) - col("count"))
    )
    group_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", xxhash64("row")
    )
    return (
        salted.withColumn("place", row_number().over(group_window) - 1)
        .join(group_offsets, ["length", "salt"])
        .select("length", (col("before") + col("place")).alias("rank"), "row")
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. All input columns are preserved,
    except that existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows are
    packed separately. Raises ``InputError`` if a length is null or not between 1 and ``capacity``.
    The result does not depend on the input's partitioning.
    """
    require_columns(pieces, ["doc_id", "piece", "length"], "The table of pieces")
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise InputError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )

    # Each combination at least halves the remaining count of one length and leaves less than a full
    # bin of it, so the plan size is bounded by the capacity regardless of the number of pieces.
    slots = literal_table(
        pieces.sparkSession, _plan_to_slots(plan_bins(counts, capacity)), _SLOT_SCHEMA
    )
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    return (
        _rank_within_length(pieces, counts)
        .join(broadcast(slots), join_condition)
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, ``token_ids`` and ``pieces``.

    The piece offsets mark the boundaries for masking cross-document attention.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "token_ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("members")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate(
            "members.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("token_ids"),
        transform("members", lambda piece: piece.dropFields("token_ids")).alias(
            "pieces"
        ),
    )
