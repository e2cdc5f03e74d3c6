"""Group near-duplicate documents by SimHash, with covering locality-sensitive hashing.

Covering LSH (Pagh, 2016) has no false negatives: any two fingerprints within the Hamming radius
match under at least one of its bit masks. Only fingerprints in the same bucket are compared.
Oversized buckets are split again with covering masks over the bits that can still differ.
"""

from collections.abc import Iterator
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    udf,
)
from xxhash import xxh64_intdigest

from lapsewise.errors import InputError
from lapsewise.llm.arrays import MB, bounded_batches, even_slices, to_utf8_bytes
from lapsewise.llm.components import LINK_SCHEMA, to_star_links, connected_components
from lapsewise.llm.tables import (
    filter_by_id,
    text_or_empty,
    materialize,
    materialize_with_metrics,
    select_texts,
)
from lapsewise.operators.columns import union_all

SEED = 42
MAX_RADIUS = 7
MAX_BUCKET_SIZE = 256
SHINGLES_PER_BATCH = 60_000
PAIRS_PER_BATCH = 1_000_000


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and a 64-bit SimHash ``fingerprint`` for each row.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than
    ``shingle_words`` words forms a single shingle, and a text without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise InputError("shingle_words must be at least 1")

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, 8 * MB):
            hashes = np.array(
                [simhash(text, shingle_words) for text in to_utf8_bytes(batch["text"])]
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": hashes})

    return select_texts(documents).mapInArrow(
        compute_fingerprints, "doc_id long, fingerprint long"
    )


def covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Return masks extending ``base_mask`` such that any ``radius`` free bits are all unset in one.

    Each free bit is assigned a non-zero vector over GF(2) with ``radius + 1`` dimensions. The mask
    for a vector ``v`` selects the bits whose vector is not orthogonal to ``v``. The vectors of
    ``radius`` bits cannot span the space, so some ``v`` is orthogonal to all of them.
    """
    # Put unit vectors first so every mask gains a bit while more than `radius` bits are free.
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    bits = [1 << position for position in range(63)] + [-1 << 63]
    free_bits = list(zip((bit for bit in bits if not base_mask & bit), cycle(vectors)))
    return sorted(
        {
            base_mask | sum(bit for bit, u in free_bits if (u & v).bit_count() % 2)
            for v in vectors
        }
    )


def _link_bucket_members(buckets: DataFrame, radius: int) -> DataFrame:
    """Compare all pairs within each bucket and emit at most one link per member."""

    def link_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket_sizes = (
                pc.list_value_length(batch["members"]).to_numpy().astype(np.int64)
            )
            for rows in even_slices(bucket_sizes**2 // 2, PAIRS_PER_BATCH):
                nodes, hashes = (
                    f.to_numpy() for f in batch["members"][rows].flatten().flatten()
                )
                hashes = hashes.view(np.uint64)
                sizes = bucket_sizes[rows]
                bucket_ends = np.repeat(np.cumsum(sizes), sizes)
                members, pairs = np.arange(len(nodes)), []
                for offset in range(1, sizes.max()):
                    members = members[members + offset < bucket_ends[members]]
                    distances = np.bitwise_count(
                        hashes[members] ^ hashes[members + offset]
                    )
                    matches = members[distances <= radius]
                    pairs.append([nodes[matches], nodes[matches + offset]])
                yield from to_star_links(*np.hstack(pairs)).to_batches()

    return buckets.select("members").mapInArrow(link_members, LINK_SCHEMA)


def find_near_duplicate_links(
    nodes: DataFrame, radius: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return links with the same connected components as all pairs within ``radius`` bits.

    ``nodes`` has one ``node`` per ``fingerprint``. Each split roughly halves a bucket's free bits,
    and a bucket with ``b`` free bits holds at most ``2 ** b`` distinct fingerprints, so the default
    settings need at most three passes.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise InputError(f"The bit distance must be between 0 and {MAX_RADIUS}")
    is_oversized = col("count") > max(max_bucket_size, 1 << radius)
    refine_mask = udf(
        lambda mask: covering_masks(radius, mask), "array<long>", useArrow=True
    )
    pending = nodes.withColumn("masks", lit(np.array(covering_masks(radius))))
    buckets = []
    while True:
        entries = pending.select("node", "fingerprint", explode("masks").alias("mask"))
        entries = entries.withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
        bucket_counts, n_oversized = materialize_with_metrics(
            entries.groupBy("mask", "key").count().where(col("count") > 1),
            count_if(is_oversized),
        )
        buckets.append(
            entries.join(bucket_counts.where(~is_oversized), ["mask", "key"])
            .groupBy(struct("mask", "key"))
            .agg(collect_list(struct("node", "fingerprint")).alias("members"))
        )
        if not n_oversized:
            return _link_bucket_members(union_all(buckets), radius)
        oversized = bucket_counts.where(is_oversized).withColumn(
            "masks", refine_mask("mask")
        )
        pending = materialize(entries.join(oversized, ["mask", "key"]))


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the component's smallest id).

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, so all texts
    without words fall in one group. Identical fingerprints are deduplicated before the search.
    Rows that share an id are treated as one document, using their smallest fingerprint.
    """
    doc_fingerprints = materialize(
        fingerprints(documents, shingle_words)
        .groupBy("doc_id")
        .agg(F.min("fingerprint").alias("fingerprint"))
    )
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(find_near_duplicate_links(nodes, max_distance))
    return doc_fingerprints.join(
        nodes.join(components, "node", "left"), "fingerprint"
    ).select(
        "doc_id", "fingerprint", coalesce("component", "node").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep each group's row with the smallest id, unchanged, breaking ties by smallest text.

    The texts are shuffled only if there are duplicate ids, or if the set of dropped ids is too
    large for Spark to broadcast.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    ids_to_drop = materialize(
        groups.where(col("doc_id") != col("component_id")).select("doc_id")
    )
    deduplicated = filter_by_id(documents, ids_to_drop, "left_anti")
    if deduplicated.groupBy("doc_id").count().where(col("count") > 1).isEmpty():
        return deduplicated
    return (
        deduplicated.groupBy("doc_id")
        .agg(min_by(struct("*"), text_or_empty("text")).alias("row"))
        .select("row.*")
    )
