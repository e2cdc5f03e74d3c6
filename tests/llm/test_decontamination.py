"""Tests for phrase and proximity search, checked against a brute-force scan."""

import random
import re

import pytest

from lapsewise.llm.decontamination import contamination_report, remove_contaminated
from lapsewise.llm.positional_index import PositionalIndex
from lapsewise.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap
from lapsewise.sources.literals import literal_table
from tests.helpers import assert_matches_sql, assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)


def make_benchmark(spark, items):
    return with_conflicting_columns(
        literal_table(spark, items, "item_id long, text string")
    )


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def matches_phrase(words, phrase, slop):
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        remaining = list(phrase)
        for position, word in enumerate(
            words[start : start + len(phrase) + slop], start
        ):
            if word == remaining[0] and not (remaining := remaining[1:]):
                yield range(start, position + 1)
                break


def expected_report(rows, items, window, slop):
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for item_id, item_words in (
            (item_id, tokenize(item_text)) for item_id, item_text in items
        ):
            for start in range(
                max(len(item_words) - window + 1, 1) if item_words else 0
            ):
                for match in matches_phrase(
                    words, item_words[start : start + window], slop
                ):
                    matched_positions.update(match)
                    matched_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(matched_positions)


@pytest.mark.parametrize(
    ("window", "slop", "block_bytes"), [(5, 0, 300), (4, 2, 10**6)]
)
def test_search_matches_brute_force_across_segments_and_blocks(
    spark, tmp_path, window, slop, block_bytes
):
    rng = random.Random(window)

    def make_text(n_words):
        words = rng.choices(["a", "A", "b", "c", "é", "É", "7"], k=n_words)
        return "".join(word + rng.choice(" _\n,") for word in words)

    long_text = f"{random_text(2, 30_000)} p q r s t"
    texts = [*EDGE_CASE_TEXTS, "ends with p q", "r s t begins", "z " * 50, long_text]
    rows = list(enumerate(texts + [make_text(rng.randrange(60)) for _ in range(60)]))
    items = [(n + 5, make_text(n)) for n in (0, 3, 4, 5, 6, 9, 14)]
    items += [
        (1, "p q r s t"),
        (1, "p q r s t"),
        (2, None),
        (3, "Z " * 20),
        (None, "x"),
    ]
    docs_df = documents(spark, [*rows, rows[-1], (None, "x")])
    PositionalIndex.build(docs_df, tmp_path / "index", segment_bytes=500)
    index = PositionalIndex.load(spark, tmp_path / "index")
    expected = list(expected_report(rows, items, window, slop))
    report_df = contamination_report(index, make_benchmark(spark, items), window, slop)
    assert_rows(report_df.drop("spans"), expected)
    blockwise_matches = index.search(
        make_benchmark(spark, items), window, slop, block_bytes
    ).collect()
    assert {(row.doc_id, row.item_id) for row in blockwise_matches if row.item_id} == {
        (doc_id, item_id)
        for doc_id, _, _, item_ids, _ in expected
        for item_id in item_ids
    }


def test_removes_only_documents_with_ten_word_benchmark_overlap(spark):
    item_words = random_text(1, 12).split()
    rows = [
        (1, " ".join(item_words[1:11]).upper()),
        (2, " ".join(item_words[:9])),
        (3, None),
        (3, None),
    ]
    docs_df = documents(spark, rows)
    clean_df = remove_contaminated(
        docs_df, make_benchmark(spark, [(1, " ".join(item_words))])
    )
    assert_rows(clean_df, docs_df.where("doc_id > 1"))


def test_handles_empty_corpus_or_benchmark(spark):
    empty_index = PositionalIndex.build(documents(spark, []))
    assert contamination_report(
        empty_index, make_benchmark(spark, [(1, "a")])
    ).isEmpty()
    index = PositionalIndex.build(documents(spark, [(1, "a b"), (2, None)]))
    assert_rows(
        contamination_report(index, make_benchmark(spark, [])),
        [(1, 2, 0, [], [], False), (2, 0, 0, [], [], False)],
    )


def test_sample_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        benchmark_overlap(spark, sample_dir), sample_dir, BENCHMARK_OVERLAP_SQL
    )
