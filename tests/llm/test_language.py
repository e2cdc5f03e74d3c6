"""Tests for language identification: code lengths against a reference PPM coder, and held-out accuracy."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from lapsewise.llm import language
from lapsewise.llm.language import (
    ContextTree,
    count_contexts,
    identify_languages,
    filter_by_language,
    training_sample,
    estimate_baseline_costs,
)
from lapsewise.llm.queries import document_languages
from tests.helpers import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, read_rows

# Alphabets of two synthetic languages used in these tests.
ALPHABETS = {"front": "abcdeé", "back": "duvwxü"}
TRAINING = [
    (n, random_text(n, 40, ALPHABETS[lang]), lang)
    for n, lang in enumerate([*ALPHABETS] * 4)
]


def labelled(spark, rows):
    return documents(spark, rows, ", lang string")


def iter_contexts(text, order):
    data = b"\xff" * order + text.encode()
    for position in range(order, len(data)):
        yield [
            data[position - depth : position] for depth in range(order, -1, -1)
        ], data[position]


def reference_code_length(train_texts, text, order):
    counts = defaultdict(Counter)
    for contexts, byte in (
        step for train_text in train_texts for step in iter_contexts(train_text, order)
    ):
        for context in contexts:
            counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts(text, order):
        excluded = set()
        for byte_counts in filter(None, map(counts.get, contexts)):
            total = sum(
                n for symbol, n in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits -= math.log2((byte_counts[byte] or len(byte_counts)) / total)
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_across_block_boundaries(
    spark, monkeypatch, order
):
    monkeypatch.setattr(language, "BLOCK_BYTES", 211)
    train_rows = [*TRAINING, TRAINING[0], (90, None, "front"), (91, "unlabelled", None)]
    model = count_contexts(labelled(spark, train_rows), order)
    texts = [
        TRAINING[0][1],
        random_text(20, 3000, ALPHABETS["back"]),
        "abc uvw",
        "d",
        EDGE_CASE_TEXTS[-1],
    ]
    train_texts = {
        lang: [text or "" for _, text, label in train_rows if label == lang]
        for lang in ALPHABETS
    }
    expected = []
    for doc_id, text in enumerate(texts):
        bits = {
            lang: reference_code_length(train_texts[lang], text, order)
            for lang in ALPHABETS
        }
        best_lang = min(bits, key=bits.get)
        candidate_bits = [*bits.values(), 8 * len(text.encode())]
        expected.append(
            (
                doc_id,
                best_lang,
                1 / sum(2 ** (bits[best_lang] - b) for b in candidate_bits),
                bits[best_lang],
            )
        )
    assert_rows(identify_languages(documents(spark, enumerate(texts)), model), expected)


def test_training_sample_is_stratified_by_language(spark):
    rows = [(n, f"{n:010}", "common") for n in range(3000)]
    docs_df = labelled(
        spark, [*rows, (-1, "rare", "rare"), (-2, "x" * 10**6, "one long text")]
    )
    sample_df = training_sample(docs_df, max_bytes=1500)
    counts = Counter(row.lang for row in sample_df.collect())
    assert 50 <= counts.pop("common") <= 56 and counts == {
        "rare": 1,
        "one long text": 1,
    }
    assert_rows(training_sample(docs_df.repartition(3), max_bytes=1500), sample_df)


def test_next_byte_probabilities_sum_to_one_in_any_context(spark):
    model = count_contexts(labelled(spark, TRAINING[::2])).toArrow()
    for context in (b"abc", b"a b", b"zza", b"zzz", b"\xff\xff\xff"):
        ngrams = (int.from_bytes(context, "big") << 8) + np.arange(256)
        assert np.exp2(-ContextTree(model).code_lengths(ngrams)).sum() == pytest.approx(
            1
        )


def test_rejects_texts_without_letters_or_in_unknown_script(spark):
    unknown_rows = [
        (n, text, None)
        for n, text in enumerate([None, "", "12 !", "日本語のテキスト"], 50)
    ]
    docs_df = labelled(
        spark, [*TRAINING, TRAINING[0], *unknown_rows, (None, "abc", None)]
    )
    model = count_contexts(docs_df)
    no_letters_df = identify_languages(docs_df.where("doc_id BETWEEN 50 AND 52"), model)
    assert_rows(no_letters_df, [(n, "und", 0.0, None) for n in (50, 51, 52)])
    assert_rows(filter_by_language(docs_df, model), docs_df.where("doc_id < 50"))
    assert_rows(
        filter_by_language(docs_df, model, languages=["back"]),
        docs_df.where("lang = 'back'"),
    )


def test_baseline_costs_use_two_fold_cross_validation_on_distinct_texts(spark):
    docs_df = labelled(spark, [*TRAINING, *[TRAINING[0]] * 3, (20, "abc", "single")])
    rows = docs_df.selectExpr("lang", "text", "xxhash64(text) & 1").collect()
    costs = defaultdict(list)
    for lang, text, test_fold in set(rows):
        if train_texts := [
            train_text
            for label, train_text, fold in rows
            if label == lang and fold != test_fold
        ]:
            costs[lang].append(
                reference_code_length(train_texts, text, 3) / len(text.encode())
            )
    expected = {
        lang: np.quantile(lang_costs, 0.75) for lang, lang_costs in costs.items()
    }
    assert expected and estimate_baseline_costs(docs_df) == pytest.approx(expected)
    assert estimate_baseline_costs(docs_df.where("false")) == {}


def test_ties_break_alphabetically_and_untrained_model_returns_undetermined(spark):
    same_text_df = labelled(spark, [(1, "abc " * 50, "b"), (2, "abc " * 50, "a")])
    tied_df = identify_languages(same_text_df, count_contexts(same_text_df))
    assert_rows(tied_df.drop("bits"), [(1, "a", 0.5), (2, "a", 0.5)])
    empty_df = same_text_df.where("false")
    untrained_df = identify_languages(same_text_df, count_contexts(empty_df))
    assert_rows(untrained_df, [(1, "und", 0.0, None), (2, "und", 0.0, None)])
    assert identify_languages(empty_df, count_contexts(same_text_df)).isEmpty()


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, sample_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert len(predictions) == len(labels)
    assert {row.doc_id for row in held_out} == {
        n for n in labels if zlib.crc32(b"%d" % n) % 4 == 2
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.97
    assert all(0 <= row.score <= 1 for row in predictions)
