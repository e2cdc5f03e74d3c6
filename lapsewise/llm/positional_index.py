"""A positional inverted index over a corpus, with exact phrase and proximity search.

The index is partitioned by document. Each task batches whole documents into segments of a few
megabytes, tokenizes them, and records the positions of every term. Building the index requires no
shuffle, and posting lists are bounded by the segment size, even for very frequent terms.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, pmod, xxhash64

from lapsewise.errors import InputError
from lapsewise.llm.arrays import (
    MB,
    binary_array,
    bounded_batches,
    even_slices,
    merge_spans,
    sizes_to_offsets,
    concat_ranges,
    to_utf8_bytes,
)
from lapsewise.llm.tables import text_or_empty, materialize, select_texts
from lapsewise.llm.words import TokenizedTexts, split_words
from lapsewise.operators.columns import require_columns, union_all
from lapsewise.sources.paths import PathLike, SharedPath

SEGMENT_BYTES = 6 * MB
ITEM_BLOCK_BYTES = 4 * MB
CANDIDATES_PER_BATCH = 1_000_000

# Each row holds either a term's posting list, as delta-encoded 32-bit positions, or the range of
# positions covered by a document.
_INDEX_SCHEMA = (
    "segment long, term string, gaps binary, doc_id long, first long, n_words long"
)
_MATCH_SCHEMA = "doc_id long, item_id string, start long, end long"
_GAP_DTYPE = np.dtype("<u4")
_POSITION_MASK = (1 << 32) - 1
_NO_TERM = -1


def _build_segment(segment_id: int, batch: pa.RecordBatch) -> pa.Table:
    words = split_words(to_utf8_bytes(batch["text"]))
    keys = np.sort((words.codes.astype(np.int64) << 32) | np.arange(len(words.codes)))
    positions = keys.astype(_GAP_DTYPE)
    term_offsets = sizes_to_offsets(np.bincount(words.codes))
    gaps = np.diff(positions, prepend=positions[:1])
    gaps[term_offsets[:-1]] = positions[term_offsets[:-1]]
    postings = pa.table({"term": words.terms, "gaps": binary_array(gaps, term_offsets)})
    documents = pa.table(
        {
            "doc_id": batch["doc_id"],
            "first": words.offsets[:-1],
            "n_words": np.diff(words.offsets),
        }
    )
    rows = pa.concat_tables([postings, documents], promote_options="default")
    return rows.add_column(0, "segment", pa.array(np.full(len(rows), segment_id)))


class _Postings:
    """The posting lists of one segment, stored as a sorted array of ``term << 32 | position``."""

    def __init__(self, rows: pa.Table, n_terms: int):
        rows = rows.sort_by("code")
        codes = rows["code"].to_numpy()
        sizes = pc.binary_length(rows["gaps"]).to_numpy() // _GAP_DTYPE.itemsize
        prefix_sums = sizes_to_offsets(
            np.frombuffer(b"".join(rows["gaps"].to_pylist()), _GAP_DTYPE)
        )
        keys = prefix_sums[1:] + np.repeat(
            (codes << 32) - prefix_sums[sizes_to_offsets(sizes)[:-1]], sizes
        )
        self.keys = np.append(keys, n_terms << 32)
        self.sizes = np.zeros(n_terms, np.int64)
        self.sizes[codes] = sizes
        self.offsets = sizes_to_offsets(self.sizes)

    def positions(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return (
            self.keys[concat_ranges(self.offsets[terms], self.sizes[terms])]
            & _POSITION_MASK
        )

    def next_position(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after its entry in ``min_positions``.

        If there is none, the returned position is past the end of the segment.
        """
        base_keys = terms.astype(np.int64) << 32
        search_keys = base_keys + np.minimum(min_positions, _POSITION_MASK)
        return self.keys[np.searchsorted(self.keys, search_keys)] - base_keys


class _Phrases(NamedTuple):
    """The distinct word n-grams of each item in a block."""

    item_ids: pa.Array
    items: np.ndarray
    terms: np.ndarray
    n_terms: int


def _extract_phrases(
    item_ids: pa.Array, words: TokenizedTexts, window: int
) -> _Phrases:
    word_counts = np.diff(words.offsets)
    phrase_counts = np.where(
        word_counts > 0, np.maximum(word_counts - window + 1, 1), 0
    )
    item_idx = np.repeat(np.arange(len(word_counts)), phrase_counts)
    positions = concat_ranges(words.offsets[:-1], phrase_counts)[:, None] + np.arange(
        window
    )
    in_item = positions < words.offsets[item_idx + 1, None]
    terms = np.where(in_item, words.codes.take(positions, mode="clip"), _NO_TERM)
    distinct = np.unique(np.column_stack([item_idx.astype(np.int32), terms]), axis=0)
    return _Phrases(
        item_ids, distinct[:, 0].astype(np.int64), distinct[:, 1:], len(words.terms)
    )


def _intersect_postings(
    postings: _Postings, terms: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Match the phrases in ``terms``, yielding arrays of phrase index, first and last position.

    Candidate start positions come from the posting list of each phrase's rarest term, shifted back
    by that term's offset. The remaining lists filter the candidates in order of term frequency.
    """
    term_freqs = np.where(terms == _NO_TERM, _POSITION_MASK, postings.sizes[terms])
    candidate_phrases = np.flatnonzero(term_freqs.all(axis=1))
    terms = terms[candidate_phrases]
    term_freqs = term_freqs[candidate_phrases]
    freq_order = np.argsort(term_freqs, axis=1)
    min_freqs = term_freqs.min(axis=1)
    for batch_slice in even_slices(min_freqs * (slop + 1), CANDIDATES_PER_BATCH):
        phrase_idx = np.arange(batch_slice.start, batch_slice.stop)
        start = postings.positions(terms[phrase_idx, freq_order[batch_slice, 0]])
        phrase_idx = np.repeat(phrase_idx, min_freqs[batch_slice] * (slop + 1))
        start = (start[:, None] - np.arange(slop + 1)).ravel() - freq_order[
            phrase_idx, 0
        ]
        phrase_idx = phrase_idx[start >= 0]
        start = start[start >= 0]
        for offsets in freq_order.T[1:]:
            term = terms[phrase_idx, offsets[phrase_idx]]
            min_pos = start + offsets[phrase_idx]
            is_match = (term == _NO_TERM) | (
                postings.next_position(term, min_pos) <= min_pos + slop
            )
            phrase_idx = phrase_idx[is_match]
            start = start[is_match]

        # Every term is now within slop of its expected position. Verify that they occur in order.
        last = postings.next_position(terms[phrase_idx, 0], start)
        matches_start = last == start
        for term in terms[phrase_idx].T[1:]:
            last = np.where(
                term == _NO_TERM, last, postings.next_position(term, last + 1)
            )
        is_match = matches_start & (
            last - start < (terms[phrase_idx] != _NO_TERM).sum(axis=1) + slop
        )
        yield candidate_phrases[phrase_idx[is_match]], start[is_match], last[is_match]


def _search_segment(
    rows: pa.Table, phrases: _Phrases, slop: int
) -> Iterator[pa.RecordBatch]:
    postings = _Postings(rows.filter(pc.is_valid(rows["code"])), phrases.n_terms)
    documents = rows.filter(pc.greater(rows["n_words"], 0)).sort_by("first")
    doc_ids, doc_starts, n_words = (
        documents[c].to_numpy() for c in ("doc_id", "first", "n_words")
    )
    for phrase_idx, start, last in _intersect_postings(postings, phrases.terms, slop):
        doc_idx = np.searchsorted(doc_starts, start, side="right") - 1
        in_document = last < doc_starts[doc_idx] + n_words[doc_idx]
        item_keys = phrases.items[phrase_idx] << 32
        start, last = merge_spans(
            (item_keys + start)[in_document], (item_keys + last)[in_document]
        )
        doc_idx = np.searchsorted(doc_starts, start & _POSITION_MASK, side="right") - 1
        yield pa.record_batch(
            {
                "doc_id": doc_ids[doc_idx],
                "item_id": phrases.item_ids.take(start >> 32),
                "start": (start & _POSITION_MASK) - doc_starts[doc_idx],
                "end": (last & _POSITION_MASK) - doc_starts[doc_idx] + 1,
            }
        )


class PositionalIndex:
    """A persisted positional index of every word in a corpus, reusable across searches."""

    def __init__(self, rows: DataFrame):
        self.rows = rows

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: PathLike | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> "PositionalIndex":
        """Index all documents into a new Parquet table, by default in the checkpoint directory."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            base_id = TaskContext.get().partitionId() << 32
            for segment_id, batch in enumerate(
                bounded_batches(batches, segment_bytes), base_id
            ):
                yield from _build_segment(segment_id, batch).to_batches()

        return cls(
            materialize(
                select_texts(documents).mapInArrow(index_partition, _INDEX_SCHEMA), path
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: PathLike) -> "PositionalIndex":
        """Load an index that :meth:`build` wrote to ``path``."""
        return cls(
            spark.read.schema(_INDEX_SCHEMA).parquet(SharedPath(spark, path).literal)
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id`` and ``n_words`` for every indexed document row."""
        return self.rows.where(col("doc_id").isNotNull()).select("doc_id", "n_words")

    def search(
        self,
        items: DataFrame,
        window: int = 10,
        slop: int = 0,
        block_bytes: int = ITEM_BLOCK_BYTES,
    ) -> DataFrame:
        """Find all occurrences of ``window`` consecutive words of an item in the indexed documents.

        ``items`` must have ``item_id`` and ``text``. Items shorter than ``window`` must match in
        full, and items with no words never match. ``slop`` is the maximum number of extra words
        allowed within a match. Word order is preserved, and the shortest match is used for each
        start position.

        Returns ``doc_id``, ``item_id`` as a string, and the word positions ``start`` and ``end``
        (exclusive). Overlapping matches of an item may be merged into one row. Items are broadcast
        in blocks of about ``block_bytes``, and the index is scanned once per block.
        """
        if window < 1 or slop < 0:
            raise InputError("window must be at least 1, and slop at least 0")
        require_columns(items, ["item_id", "text"], "The table of items")
        items = items.select(
            col("item_id").cast("string"), text_or_empty("text").alias("text")
        )
        n_blocks = (
            items.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
        ) // block_bytes + 1
        item_block_id = pmod(xxhash64("item_id", "text"), n_blocks)
        return union_all(
            self._search_block(
                items.where(item_block_id == block_id).distinct(), window, slop
            )
            for block_id in range(n_blocks)
        )

    def _search_block(self, block: DataFrame, window: int, slop: int) -> DataFrame:
        spark, items = block.sparkSession, block.toArrow()
        words = split_words(to_utf8_bytes(items["text"]))
        phrases = _extract_phrases(items["item_id"].combine_chunks(), words, window)
        broadcast_phrases = spark.sparkContext.broadcast(tuple(phrases))
        terms = pa.table({"term": words.terms, "code": np.arange(len(words.terms))})

        def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            segment = pa.Table.from_batches(batches)
            yield from _search_segment(
                segment, _Phrases(*broadcast_phrases.value), slop
            )

        matches = materialize(
            self.rows.join(broadcast(spark.createDataFrame(terms)), "term", "left")
            .where(col("code").isNotNull() | col("doc_id").isNotNull())
            .drop("term")
            .groupBy("segment")
            .applyInArrow(find_matches, _MATCH_SCHEMA)
        )
        broadcast_phrases.destroy()
        return matches
