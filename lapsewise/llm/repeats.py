"""Deduplicate repeated substrings across a corpus using a partitioned suffix array.

Identical windows of ``min_length`` bytes are adjacent in a suffix array. Sorting one array over the
whole corpus would shuffle every position, so the suffixes are partitioned by anchor instead:

1. Find shared anchors. A window whose anchor occurs only once is unique and needs no sorting.
2. Shuffle the remaining windows by anchor, as text excerpts. Each task sorts its suffixes and
   reports every window that duplicates an earlier one.
3. Remove the reported spans from their documents.

Hashes are only used for partitioning. Window equality is always verified on the actual bytes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    flatten,
    lit,
    min_by,
    octet_length,
    pmod,
    sha2,
    shiftleft,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from lapsewise.errors import InputError
from lapsewise.llm.anchors import anchor_runs
from lapsewise.llm.arrays import (
    MB,
    bounded_batches,
    even_slices,
    find_sorted,
    list_array,
    merge_spans,
    sizes_to_offsets,
    concat_ranges,
    run_bounds,
    to_utf8_bytes,
)
from lapsewise.llm.suffix_sort import SuffixSorter
from lapsewise.llm.tables import materialize, materialize_with_metrics, select_texts
from lapsewise.session import shuffle_partitions

BATCH_BYTES = 8 * MB
SORT_BYTES = MB
TEXT_BYTES_PER_BUCKET = 32 * MB
HOT_ANCHOR_THRESHOLD = 1 << 16
SAMPLED_WINDOWS_PER_HOT_ANCHOR = 1 << 10
MAX_HOT_ANCHORS = 1_000_000

_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_LOW_32_MASK = (1 << 32) - 1
_SPAN_SCHEMA = "doc_id long, start long, end long"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _find_hot_anchors(texts: DataFrame, window_size: int, crowd_size: int) -> Broadcast:
    """Broadcast the anchors with too many windows for one task, estimated from a document sample.

    Hot anchors only affect how a window is routed. The result is the same for any set of them.
    """
    stride = max(crowd_size // SAMPLED_WINDOWS_PER_HOT_ANCHOR, 1)

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, BATCH_BYTES):
            runs = anchor_runs(to_utf8_bytes(batch["text"]), window_size)
            yield pa.record_batch({"anchor": runs.anchors, "n": runs.sizes})

    hot_anchors = (
        texts.where(pmod(xxhash64("doc_id"), stride) == 0)
        .mapInArrow(count_windows, "anchor long, n long")
        .groupBy("anchor")
        .agg(F.sum("n").alias("n"))
        .where(col("n") * stride >= crowd_size)
        .orderBy(desc("n"))
        .limit(MAX_HOT_ANCHORS)
    )
    return texts.sparkSession.sparkContext.broadcast(
        np.sort(hot_anchors.toArrow()["anchor"])
    )


def _find_shared_anchors(
    texts: DataFrame, window_size: int, hot_anchors: Broadcast, n_buckets: int
) -> DataFrame:
    """Return, for each ``text_hash``, the ``anchors`` it shares with a different text.

    Anchors are shuffled as one array per batch and bucket, which is far cheaper than one row each.
    """

    def bucket_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, BATCH_BYTES):
            runs = anchor_runs(to_utf8_bytes(batch["text"]), window_size)
            runs = runs.where(~find_sorted(hot_anchors.value, runs.anchors)[1])
            bucket_ids = (runs.anchors >> 24) % n_buckets
            order = (
                np.sort((bucket_ids << 32) | np.arange(len(bucket_ids))) & _LOW_32_MASK
            )
            bounds = run_bounds(bucket_ids[order])
            yield pa.record_batch(
                {
                    "lane": bucket_ids[order][bounds[:-1]],
                    "anchors": list_array(runs.anchors[order], bounds),
                    "owners": list_array(
                        batch["text_hash"].take(runs.texts[order]), bounds
                    ),
                }
            )

    def find_shared_in_bucket(bucket: pa.Table) -> pa.Table:
        anchors, text_hashes = (
            pc.list_flatten(bucket[name]).to_numpy() for name in ("anchors", "owners")
        )
        order = np.argsort(anchors)
        anchors = anchors[order]
        text_hashes = text_hashes[order]
        shared_anchors = anchors[1:][
            (anchors[1:] == anchors[:-1]) & (text_hashes[1:] != text_hashes[:-1])
        ]
        indices = np.flatnonzero(find_sorted(shared_anchors, anchors)[1])
        indices = indices[np.argsort(text_hashes[indices], kind="stable")]
        indices = indices[run_bounds(text_hashes[indices], anchors[indices])[:-1]]
        bounds = run_bounds(text_hashes[indices])
        return pa.table(
            {
                "text_hash": text_hashes[indices][bounds[:-1]],
                "some": list_array(anchors[indices], bounds),
            }
        )

    return (
        texts.select("text", _text_hash())
        .mapInArrow(
            bucket_anchors, "lane long, anchors array<long>, owners array<long>"
        )
        .groupBy("lane")
        .applyInArrow(find_shared_in_bucket, "text_hash long, some array<long>")
        .groupBy("text_hash")
        .agg(flatten(collect_list("some")).alias("anchors"))
    )


class _Stretches(NamedTuple):
    """Runs of consecutive windows in a batch: row index, start offset and window count of each."""

    rows: np.ndarray
    places: np.ndarray
    sizes: np.ndarray

    def where(self, selection: np.ndarray | slice) -> "_Stretches":
        """Return the runs selected by a mask, index array or slice."""
        return _Stretches(*(field[selection] for field in self))

    def spans(self, batch: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
        """Return each run's byte span in its document, given that batch texts begin at ``start``."""
        starts = batch["start"].to_numpy()[self.rows] + self.places
        doc_ids = batch["doc_id"].take(self.rows)
        ends = starts + self.sizes + window_size - 1
        return pa.record_batch({"doc_id": doc_ids, "start": starts, "end": ends})

    def excerpts(
        self, batch: pa.RecordBatch, texts: list[bytes], window_size: int
    ) -> pa.RecordBatch:
        """Return each run's span together with its ``text``."""
        ends = self.places + self.sizes + window_size - 1
        bounds = zip(
            self.rows.tolist(), self.places.tolist(), ends.tolist(), strict=True
        )
        excerpt_texts = pa.array(
            [texts[row][start:end] for row, start, end in bounds], pa.binary()
        )
        return self.spans(batch, window_size).append_column("text", excerpt_texts)


def _sort_excerpts(
    sorter: SuffixSorter, excerpts: pa.RecordBatch
) -> tuple[_Stretches, _Stretches]:
    """Split the excerpts' windows into first occurrences and duplicates.

    Excerpts with the same ``key`` must be in corpus order.
    """
    lengths = pc.binary_length(excerpts["text"]).to_numpy()
    offsets = sizes_to_offsets(lengths)
    window_counts = lengths - sorter.depth + 1
    text = b"".join([*excerpts["text"].to_pylist(), bytes(8)])
    suffixes = concat_ranges(offsets[:-1], window_counts)

    # Bucket by key and prefix first, so the mergesort only has to handle small buckets.
    prefixes = np.ndarray(len(text) - 7, "<i8", text, strides=(1,))[suffixes]
    prefixes <<= 8 * max(8 - sorter.depth, 0)
    keys = (
        np.repeat(excerpts["key"].to_numpy(), window_counts) + prefixes
    ) * _HASH_MULTIPLIER
    is_first = np.zeros(len(text), bool)
    is_first[sorter.distinct(text, suffixes, keys)] = True

    rows = np.repeat(np.arange(len(excerpts)), window_counts)
    bounds = run_bounds(rows, is_first[suffixes])
    rows = rows[bounds[:-1]]
    starts = suffixes[bounds[:-1]]
    window_runs = _Stretches(rows, starts - offsets[rows], np.diff(bounds))
    return window_runs.where(is_first[starts]), window_runs.where(~is_first[starts])


def _combine_hot_windows(
    sorter: SuffixSorter, excerpts: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Deduplicate the windows of hot anchors before the shuffle, like a map-side combine.

    Duplicates are emitted as rows with empty text. First occurrences are emitted one per row, keyed
    by a hash of the whole window, so a frequent line in varying contexts is spread over all tasks.
    """
    first_occurrences, duplicates = _sort_excerpts(sorter, excerpts)
    offsets = concat_ranges(first_occurrences.places, first_occurrences.sizes)
    single_windows = _Stretches(
        np.repeat(first_occurrences.rows, first_occurrences.sizes),
        offsets,
        np.ones_like(offsets),
    )
    texts = excerpts["text"].to_pylist()
    for chunk in even_slices(single_windows.sizes * sorter.depth, BATCH_BYTES):
        windows = single_windows.where(chunk).excerpts(excerpts, texts, sorter.depth)
        hashes = np.fromiter(
            map(xxh64_intdigest, windows["text"].to_pylist()), np.uint64
        )
        yield windows.append_column("key", pa.array(hashes.view(np.int64)))
    spans = duplicates.spans(excerpts, sorter.depth)
    yield spans.append_column("text", pa.repeat(b"", len(spans))).append_column(
        "key", spans[0]
    )


def _find_repeated_spans(
    texts: DataFrame, window_size: int, hot_anchors: Broadcast
) -> DataFrame:
    """Return the duplicate spans, which may overlap, given texts and their shared ``anchors``.

    A text with a hash collision (``collides``) may share further anchors, so it is sorted in full.
    """

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorter = SuffixSorter(window_size)
        for batch in bounded_batches(batches, BATCH_BYTES):
            batch = batch.sort_by("doc_id")
            batch_texts = to_utf8_bytes(batch["text"])
            runs = anchor_runs(batch_texts, window_size)
            batch_anchors = np.sort(runs.anchors)
            repeated_in_batch = batch_anchors[1:][
                batch_anchors[1:] == batch_anchors[:-1]
            ]
            shared_anchors = np.concatenate(
                [batch["anchors"].flatten().to_numpy(), repeated_in_batch]
            )
            is_shared = runs.recurring | np.asarray(
                pc.is_in(runs.anchors, pa.array(shared_anchors))
            )
            is_shared |= np.asarray(batch["collides"])[runs.texts]
            is_hot = find_sorted(hot_anchors.value, runs.anchors)[1]
            for mask, should_combine in ((is_shared & ~is_hot, False), (is_hot, True)):
                selected_runs = runs.where(mask)
                window_runs = _Stretches(
                    selected_runs.texts, selected_runs.starts, selected_runs.sizes
                )
                for chunk in even_slices(selected_runs.sizes + window_size, SORT_BYTES):
                    excerpts = window_runs.where(chunk).excerpts(
                        batch, batch_texts, window_size
                    )
                    excerpts = excerpts.append_column(
                        "key", pa.array(selected_runs.anchors[chunk])
                    )
                    yield from (
                        _combine_hot_windows(sorter, excerpts)
                        if should_combine
                        else [excerpts]
                    )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorter, carryover = SuffixSorter(window_size), []
        for batch in bounded_batches(batches, SORT_BYTES):
            has_text = pc.binary_length(batch["text"]).to_numpy() > 0
            yield batch.select(["doc_id", "start", "end"]).filter(~has_text)
            if has_text.any():
                excerpts = pa.concat_batches([*carryover, batch.filter(has_text)])
                first_occurrences, duplicates = _sort_excerpts(sorter, excerpts)
                yield duplicates.spans(excerpts, window_size)
                # The last key may continue in the next batch, so carry over its first occurrences.
                keys = excerpts["key"]
                first_occurrences = first_occurrences.where(
                    keys.to_numpy()[first_occurrences.rows] == keys[-1].as_py()
                )
                last_key_excerpts = first_occurrences.excerpts(
                    excerpts, excerpts["text"].to_pylist(), window_size
                )
                carryover = [
                    last_key_excerpts.append_column(
                        "key", keys.take(first_occurrences.rows)
                    )
                ]

    return (
        texts.withColumn("start", lit(0))
        .mapInArrow(extract_excerpts, f"{_SPAN_SCHEMA}, text binary, key long")
        .repartition("key")
        .sortWithinPartitions("key", "doc_id", "start")
        .mapInArrow(find_duplicates, _SPAN_SCHEMA)
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches, BATCH_BYTES):
        texts = to_utf8_bytes(batch["text"])
        span_counts = (
            pc.list_value_length(batch["packed_spans"]).fill_null(0).to_numpy()
        )
        row_offsets = np.repeat(np.arange(len(texts)), span_counts) << 32
        packed_spans = batch["packed_spans"].flatten().to_numpy()
        starts, ends = merge_spans(
            row_offsets + (packed_spans >> 32),
            row_offsets + (packed_spans & _LOW_32_MASK),
        )
        bounds = np.searchsorted(starts >> 32, np.arange(len(texts) + 1))
        starts = starts & _LOW_32_MASK
        ends = ends & _LOW_32_MASK
        deduped_texts = list(texts)
        for row in np.flatnonzero(span_counts):
            span_slice = slice(bounds[row], bounds[row + 1])
            gaps = zip([0, *ends[span_slice]], [*starts[span_slice], None], strict=True)
            deduped_texts[row] = b"".join(texts[row][start:end] for start, end in gaps)
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": [len(text) for text in texts],
                "spans": list_array(spans, bounds),
                "kept": deduped_texts,
            }
        )


def remove_repeats(
    documents: DataFrame, min_length: int = 100, crowd_size: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Substrings
    are matched against the original input, may overlap, and never cross documents. Returns
    ``doc_id``, ``n_bytes``, the removed ``spans`` (maximal, in bytes, end exclusive) and the
    ``kept`` bytes. A span boundary may split a character, so decode ``kept`` leniently. Rows with
    the same id are deduplicated, keeping the text with the smallest hash.

    Hot anchors, with roughly ``crowd_size`` windows or more, are combined before the shuffle, and
    only the first of several identical documents is sorted. Neither changes the result.
    """
    if min_length < 1:
        raise InputError("min_length must be at least 1")
    input_texts = select_texts(documents)
    summary = struct(
        _text_hash(),
        sha2("text", 256).alias("digest"),
        octet_length("text").cast("long").alias("n_bytes"),
    )
    doc_metadata, n_bytes = materialize_with_metrics(
        input_texts.select("doc_id", summary.alias("summary"))
        .groupBy("doc_id")
        .agg(F.min("summary").alias("summary"))
        .select("doc_id", "summary.*")
        .where(col("n_bytes") >= min_length),
        F.sum("n_bytes"),
    )
    canonical_docs = doc_metadata.groupBy("text_hash", "digest").agg(
        F.min("doc_id").alias("doc_id")
    )
    duplicate_docs = doc_metadata.join(canonical_docs, "doc_id", "left_anti")

    hot_anchors = _find_hot_anchors(input_texts, min_length, crowd_size)
    # Buckets are hash-partitioned, so several per task are needed to balance the load.
    n_buckets = max(
        4 * shuffle_partitions(input_texts.sparkSession),
        n_bytes // TEXT_BYTES_PER_BUCKET,
    )
    shared_anchors = _find_shared_anchors(
        input_texts, min_length, hot_anchors, n_buckets
    )
    has_collision = count("*").over(Window.partitionBy("text_hash")) > 1
    docs_to_sort = materialize(
        canonical_docs.withColumn("collides", has_collision)
        .join(shared_anchors, "text_hash", "left")
        .select("doc_id", "anchors", "collides")
    )

    texts = input_texts.groupBy("doc_id").agg(
        min_by("text", _text_hash()).alias("text")
    )
    packed_span = shiftleft("start", 32) + col("end")
    spans = materialize(
        _find_repeated_spans(
            texts.join(docs_to_sort, "doc_id"), min_length, hot_anchors
        )
        .unionByName(
            duplicate_docs.selectExpr("doc_id", "0L AS start", "n_bytes AS end")
        )
        .groupBy("doc_id")
        .agg(collect_list(packed_span).alias("packed_spans"))
    )
    return texts.join(spans, "doc_id", "left").mapInArrow(_remove_spans, _RESULT_SCHEMA)
