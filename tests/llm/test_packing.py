"""Tests for tokenization (against the reference tokenizer) and packing (against exhaustive search)."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lapsewise.errors import InputError
from lapsewise.llm import tokens
from lapsewise.llm.packing import (
    assemble_sequences,
    find_min_slack_bin,
    pack_pieces,
    plan_bins,
)
from lapsewise.llm.queries import default_tokenizer_file, packed_documents
from lapsewise.llm.tokens import tokenize_into_pieces
from lapsewise.sources.literals import literal_table
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_rows,
    with_conflicting_columns,
)

PIECE_SCHEMA = "doc_id long, piece int, length long, token_ids binary"


def expected_pieces(rows, tokenizer_file, max_length):
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings, strict=True):
        token_ids = np.array([*encoding.ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(token_ids), max_length)):
            piece_tokens = token_ids[start : start + max_length]
            yield doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()


def sequence_lengths(packed_rows) -> list[int]:
    """Return the length of each sequence, asserting that its pieces have no gaps or overlaps."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
    return [sum(length for _, length in pieces) for pieces in sequences.values()]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    tokenizer_file = Path(os.environ["TOKENIZER_DIR"], name)
    edge_case_text = (
        "It's THE, the. don't' a<|endoftext|> <|ENDOFTEXT|> b<| İ. ÿ× Ö!? é. ́a 3.5"
    )
    fuzz_texts = [random_text(seed, 60, "aBsté'.<|>İ̸́ \x1c7Σ÷") for seed in range(20)]
    texts = [
        *EDGE_CASE_TEXTS,
        edge_case_text,
        *fuzz_texts,
        "a " * 15,
        "a " * 16,
        random_text(1, 20_000),
    ]
    rows = [*enumerate(texts), (3, "x")]
    pieces_df = tokenize_into_pieces(
        documents(spark, [*rows, (None, "no id")]), tokenizer_file, 16
    )
    assert_rows(pieces_df, expected_pieces(rows, tokenizer_file, 16))


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=9))
def test_bin_has_minimum_slack_and_plan_covers_all_pieces(lengths):
    longest, *others = sorted(lengths, reverse=True)
    subset_sums = {
        longest + sum(subset) for n in range(9) for subset in combinations(others, n)
    }
    best_bin = find_min_slack_bin(sorted(set(lengths)), Counter(lengths), 30)
    assert sum(best_bin.elements()) == max(
        total for total in subset_sums if total <= 30
    )
    plan = plan_bins(Counter(lengths), 30)
    packed_lengths = [
        length
        for pattern, repeats in plan
        for length in [*pattern.elements()] * repeats
    ]
    assert sorted(packed_lengths) == sorted(lengths)


def test_plan_stays_small_for_billions_of_pieces():
    counts = {length: 10**9 + length**3 for length in range(1, 129)}
    assert len(list(plan_bins(counts, 128))) < 4 * 128


def test_min_slack_finds_packing_missed_by_first_fit_decreasing(spark):
    rows = [
        (n, 0, length, bytes([n]) * 4 * length)
        for n, length in enumerate([3, 2, 2] * 40)
    ]
    pieces_df = with_conflicting_columns(
        literal_table(spark, [*rows, *rows[:3]], PIECE_SCHEMA)
    )
    packed_df = pack_pieces(pieces_df, capacity=7)
    packed_rows = packed_df.collect()
    assert sequence_lengths(packed_rows) == [7] * 41
    assert {row.rank for row in packed_rows} == {"other"}
    assert_rows(pack_pieces(pieces_df.repartition(3), capacity=7), packed_rows)
    for sequence in assemble_sequences(packed_df).collect():
        assert sequence.token_ids == b"".join(
            rows[piece.doc_id][3] for piece in sequence.pieces
        )


def test_empty_input_returns_no_pieces_and_invalid_piece_length_raises(spark):
    assert pack_pieces(
        tokenize_into_pieces(documents(spark, []), default_tokenizer_file())
    ).isEmpty()
    with pytest.raises(InputError, match="2 pieces"):
        pack_pieces(
            literal_table(spark, [(1, 0, 9, b""), (2, 0, None, b"")], PIECE_SCHEMA),
            capacity=8,
        )


def test_sample_packing_is_close_to_lower_bound(spark, sample_dir):
    packed_rows = packed_documents(spark, sample_dir).collect()
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    expected = expected_pieces(rows, default_tokenizer_file(), 2048)
    assert_rows(
        [row[:5] for row in packed_rows],
        [(*row[:4], zlib.crc32(row[4])) for row in expected],
    )
    lengths = sequence_lengths(packed_rows)
    assert max(lengths) <= 2048
    assert len(lengths) <= 1.003 * sum(lengths) / 2048 + 1


@pytest.mark.parametrize("memo_bytes", [0, 6000, 10**6])
def test_token_ids_are_independent_of_word_cache_size(spark, monkeypatch, memo_bytes):
    monkeypatch.setattr(tokens, "BATCH_BYTES", 500)
    monkeypatch.setattr(tokens, "MEMO_BYTES", memo_bytes)
    texts = [random_text(n % 25, 90, "abcAé.") for n in range(40)] + EDGE_CASE_TEXTS
    pieces = tokenize_into_pieces(
        documents(spark, enumerate(texts)), default_tokenizer_file()
    ).collect()
    tokenizer = Tokenizer.from_file(str(default_tokenizer_file()))
    assert [np.frombuffer(row.token_ids, "<u4").tolist() for row in sorted(pieces)] == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
