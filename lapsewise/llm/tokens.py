"""Tokenize documents and split them into pieces that fit a model's context window."""

import json
import os
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from lapsewise.errors import InputError
from lapsewise.llm.arrays import (
    MB,
    binary_array,
    bounded_batches,
    even_slices,
    sizes_to_offsets,
    concat_ranges,
)
from lapsewise.llm.tables import select_texts

BATCH_BYTES = 3 * MB
MEMO_BYTES = 16 * MB
TOKEN_ID_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"

# These settings identify a tokenizer that lowercases text, drops whitespace and encodes each run
# of letters or punctuation independently.
_WORD_END = "</w>"
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"

Encoded = tuple[np.ndarray, np.ndarray]
"""The concatenated token ids of several texts, and the token count of each text."""


def _is_wordwise(config: dict) -> bool:
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORDWISE_SPLITTERS
        and config["model"].get("end_of_word_suffix") == _WORD_END
        and all(
            token["content"].startswith("<|")
            and token["content"].strip("<|>").isalpha()
            for token in config["added_tokens"]
        )
    )


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> Encoded:
    ids = [
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    ]
    return np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), np.fromiter(
        map(len, ids), np.int64
    )


def _concat_encoded(first: Encoded, second: Encoded) -> Encoded:
    return np.concatenate([first[0], second[0]]), np.concatenate([first[1], second[1]])


def _gather_encoded(encoded: Encoded, items: np.ndarray, bounds: np.ndarray) -> Encoded:
    """Build each text ``i`` by concatenating the encodings of ``items[bounds[i]:bounds[i + 1]]``."""
    ids, sizes = encoded
    selected_sizes = sizes[items]
    selected_ids = ids[concat_ranges(sizes_to_offsets(sizes)[items], selected_sizes)]
    return selected_ids, np.diff(sizes_to_offsets(selected_sizes)[bounds])


def _encode_stems(
    tokenizer: Tokenizer, is_word_end: np.ndarray, stems: pa.Array
) -> Encoded:
    """Encode many stems per line, relying on each non-empty stem having one end-of-word token."""
    words = stems.to_pylist()
    lines = [
        " ".join(words[start : start + 256]) for start in range(0, len(words), 256)
    ]
    ids, _ = _encode_each(tokenizer, lines)
    sizes = np.zeros(len(stems), np.int64)
    is_nonempty = pc.binary_length(stems).to_numpy() > 0
    sizes[is_nonempty] = np.diff(np.flatnonzero(is_word_end[ids]), prepend=-1)
    return ids, sizes


def _encode_stems_cached(
    tokenizer: Tokenizer, is_word_end: np.ndarray, cache: dict, stems: pa.Array
) -> tuple[Encoded, np.ndarray]:
    """Return the cached and new encodings, and the index of each of the distinct ``stems`` in them.

    The cache grows until it is full, by which point it holds the frequent stems of the corpus.
    """
    cached_stems = cache.get("stems", stems[:0])
    cached_encoded = cache.get(
        "encoded", (np.zeros(0, TOKEN_ID_DTYPE), np.zeros(0, np.int64))
    )
    matches = pc.index_in(cached_stems, stems)
    indices = np.full(len(stems), -1)
    indices[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
    new_stems = stems.filter(indices < 0)
    indices[indices < 0] = len(cached_stems) + np.arange(len(new_stems))
    encoded = _concat_encoded(
        cached_encoded, _encode_stems(tokenizer, is_word_end, new_stems)
    )
    if sum(part.nbytes for part in (cached_stems, new_stems, *encoded)) <= MEMO_BYTES:
        cache.update(stems=pa.concat_arrays([cached_stems, new_stems]), encoded=encoded)
    return encoded, indices


def _encode_words(
    tokenizer: Tokenizer, is_word_end: np.ndarray, cache: dict, words: pa.Array
) -> Encoded:
    """Encode words, reusing stems across words that differ in case or trailing punctuation."""
    stems = pc.ascii_rtrim(words, string.punctuation)
    is_plain = pc.match_substring_regex(stems, _PLAIN_WORD)
    stems = pc.ascii_lower(pc.if_else(is_plain, stems, "")).dictionary_encode()
    letters = string.ascii_letters + "".join(map(chr, range(ord("À"), ord("ÿ") + 1)))
    suffixes = pc.if_else(
        is_plain, pc.utf8_ltrim(words, letters), words
    ).dictionary_encode()

    encoded_stems, stem_indices = _encode_stems_cached(
        tokenizer, is_word_end, cache, stems.dictionary
    )
    parts = _concat_encoded(
        encoded_stems, _encode_each(tokenizer, suffixes.dictionary.to_pylist())
    )
    part_indices = stem_indices[
        stems.indices.to_numpy()
    ], suffixes.indices.to_numpy() + len(encoded_stems[1])
    return _gather_encoded(
        parts,
        np.column_stack(part_indices).ravel(),
        np.arange(0, 2 * len(words) + 1, 2),
    )


def _encode(
    tokenizer: Tokenizer, is_word_end: np.ndarray | None, cache: dict, texts: pa.Array
) -> Iterator[tuple[slice, Encoded]]:
    """Yield row slices and their token ids, for about 1 MB of text at a time."""
    slices = even_slices(pc.binary_length(texts).to_numpy(), MB)
    if is_word_end is None:
        yield from (
            (rows, _encode_each(tokenizer, texts[rows].to_pylist())) for rows in slices
        )
        return
    words = pc.ascii_split_whitespace(texts)
    offsets = words.offsets.to_numpy()
    words = words.values.dictionary_encode()
    encoded_words = _encode_words(tokenizer, is_word_end, cache, words.dictionary)
    for rows in slices:
        bounds = offsets[rows.start : rows.stop + 1]
        codes = words.indices.to_numpy()[bounds[0] : bounds[-1]]
        yield rows, _gather_encoded(encoded_words, codes, bounds - bounds[0])


def _split_into_pieces(
    doc_ids: np.ndarray, encoded: Encoded, end_id: int, max_length: int
) -> pa.RecordBatch:
    ids, sizes = encoded
    ids = np.insert(ids, np.cumsum(sizes), end_id)
    sizes = sizes + 1
    piece_counts = -(-sizes // max_length)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(
        np.repeat(sizes, piece_counts) - piece_indices * max_length, max_length
    )
    return pa.record_batch(
        {
            "doc_id": np.repeat(doc_ids, piece_counts),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": lengths,
            "token_ids": binary_array(ids, sizes_to_offsets(lengths)),
        }
    )


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str | os.PathLike,
    max_length: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``max_length``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document),
    ``length`` and ``token_ids`` (little-endian uint32). A null or empty text produces one piece
    containing only ``end_id``. Input rows are not deduplicated.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and is only needed on the driver. If the
    tokenizer encodes words independently, each distinct word in a batch is encoded once, and each
    worker caches up to ``MEMO_BYTES`` of them for later batches.
    """
    if max_length < 1:
        raise InputError("max_length must be at least 1")
    config_json = Path(tokenizer_file).read_text(encoding="utf-8")
    word_end_mask = None
    if _is_wordwise(config := json.loads(config_json)):
        vocab = config["model"]["vocab"]
        word_end_mask = np.zeros(max(vocab.values()) + 1, bool)
        word_end_mask[
            [token_id for token, token_id in vocab.items() if token.endswith(_WORD_END)]
        ] = True
    # Workers reuse their copy of a broadcast variable, so the cache persists across tasks.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        (config_json, word_end_mask, {})
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer_json, is_word_end, cache = broadcast_state.value
        tokenizer = None
        for batch in bounded_batches(batches, BATCH_BYTES):
            if tokenizer is None:
                tokenizer = Tokenizer.from_str(tokenizer_json)
                tokenizer.no_truncation()
                tokenizer.no_padding()
            for rows, encoded in _encode(tokenizer, is_word_end, cache, batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"][rows].to_numpy(), encoded, end_id, max_length
                )

    texts = select_texts(documents).withColumn("text", make_valid_utf8("text"))
    return texts.mapInArrow(tokenize_partition, PIECE_SCHEMA)
