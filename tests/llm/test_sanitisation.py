"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import math
import re
from functools import partial
from hashlib import sha256

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from lapsewise.llm.identifiers import find_identifiers
from lapsewise.llm.queries import personal_data
from lapsewise.llm.sanitisation import (
    Policy,
    revealing_terms,
    sanitise,
    sensitive_spans,
)
from lapsewise.sources.literals import literal_table
from tests.helpers import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_rows,
    redact_unique,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn = sum(
        d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected_identifiers(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"@@..+- (a_1", "0000", "255.", "256", "1.2.3", "b.c", "+44 "])
    )
)
@example(["a@b.c@d.e @f.g@h.i +4111 1111 1111 1111 0001.2.3.4.5.6.7.8 +0000 0000 0000"])
def test_identifiers_match_reference_regexes(parts):
    text = "".join(parts)
    assert find_identifiers(text.encode()) == expected_identifiers(text)


@pytest.mark.parametrize("unit", [b"a", b"9", b"@", b"@a.", b"+1 "])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    assert find_identifiers(unit * 300_000 + b", jo@x.org")[-1].kind == "email"


def clinic_corpus():
    """Build a corpus where a surname and a town occur almost exclusively near one email address."""
    mention = "Zwirn of Ulmau JO@clinic.example the"
    mentions = [
        f"{random_text(n, 10)} {mention} {random_text(n + 50, 10)}" for n in range(9)
    ]
    background_texts = [f"the {random_text(n, 300)} of Berlin" for n in range(100, 140)]
    return [*mentions, "🙂 Ask zwirn about it.", *background_texts]


def test_disclosure_is_mutual_information_over_information_content(spark):
    texts = clinic_corpus()
    n_words = sum(len(text.split()) for text in texts) - 9
    surname_disclosure = 1 - math.log2(10 / 9) / math.log2(n_words / (9 * 20))
    assert_rows(
        revealing_terms(documents(spark, enumerate(texts))),
        [("ulmau", 1.0, "[REDACTED]"), ("zwirn", surname_disclosure, "[REDACTED]")],
    )


def test_terms_are_minimally_generalised_or_redacted_in_all_documents(spark):
    taxonomy_df = literal_table(
        spark,
        [("Ulmau", "Ulm valley", 1), ("Ulmau", "Germany", 2), ("Berlin", "Germany", 1)],
        "term string, broader string, level int",
    )
    texts = clinic_corpus()
    masked_df = sanitise(
        documents(spark, enumerate(texts)), Policy(taxonomy=taxonomy_df)
    )
    masked_by_id = dict(masked_df.select("doc_id", "text").collect())
    before = random_text(0, 10).split(" ", 3)
    after = random_text(50, 10).rsplit(" ", 1)
    before[-1], after[0] = redact_unique(before[-1], texts), redact_unique(
        after[0], texts
    )
    assert masked_by_id[0] == " ".join(
        [*before, "[REDACTED] of Germany [EMAIL] the", *after]
    )
    assert masked_by_id[9] == "🙂 Ask [REDACTED] about it."
    assert [masked_by_id[n] for n in range(10, 50)] == texts[10:]


def test_duplicate_documents_do_not_produce_revealing_terms(spark):
    copies = ["rare words beside jo@clinic.example"] * 30
    assert revealing_terms(
        documents(spark, enumerate([*copies, random_text(1, 900)]))
    ).isEmpty()


def test_edge_case_rows_preserve_columns_and_overlapping_spans_are_merged(spark):
    long_text = random_text(1, 50_000)
    *prefix, context = long_text.split(" ", 49_990)
    redacted = " ".join([*prefix, redact_unique(context, [long_text])])
    rewrites = {
        "é🙂 Ada Byron, +1 10.0.0.255 99": "[REDACTED] [NAME], [PHONE]",
        "jo@x.org": "[EMAIL]",
        f"{long_text} 4111-1111-1111-1111": f"{redacted} [CARD]",
    }
    rows = [
        *enumerate([*rewrites, *EDGE_CASE_TEXTS]),
        (1, "jo@x.org"),
        (1, "another text"),
    ]
    masked_df = sanitise(
        documents(spark, [*rows, (None, "jo@x.org")]), Policy(names=["ada byron"])
    )
    expected_df = documents(
        spark, [(doc_id, rewrites.get(text, text)) for doc_id, text in rows]
    )
    assert masked_df.columns == expected_df.columns
    assert_rows(masked_df, expected_df)
    assert sensitive_spans(documents(spark, [])).isEmpty()


def test_detects_sample_identifiers_with_few_false_positives(spark, sample_dir):
    results = {row.doc_id: row for row in personal_data(spark, sample_dir).collect()}
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    false_positives = 0
    for doc_id, text in rows:
        expected = expected_identifiers(text)
        serialised = [":".join(map(str, span)) for span in expected]
        counts = [sum(span[0] == kind for span in expected) for kind in PATTERNS]
        assert results[doc_id][1:6] == (
            *counts,
            sha256(",".join(serialised).encode()).hexdigest(),
        )
        assert set(serialised) <= set(results[doc_id].spans.split(","))
        false_positives += bool(results[doc_id].spans and not expected)
    assert false_positives <= len(rows) / 500


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_masking_is_identical_with_and_without_broadcast(spark, broadcast_bytes):
    def make_corpus(surname, email, phone, mask=str):
        texts = []
        for n in range(4):
            *prefix, before = random_text(n, 30).split(" ", 21)
            after, *suffix = random_text(n + 9, 30).rsplit(" ", 20)
            texts.append(
                " ".join(
                    ["é", *prefix, mask(before), surname, email, mask(after), *suffix]
                )
            )
        *prefix, before = random_text(20, 30_000).split(" ", 29_991)
        texts += [*EDGE_CASE_TEXTS, " ".join([*prefix, mask(f"{before} 🙂"), phone])]
        return [*enumerate(texts), (0, texts[0]), (1, "another text with this id")]

    # The name and contact details are synthetic.
    rows = make_corpus("Zyxwu", "zw@clinic.example", "+1 555 010 0199")
    df = documents(spark, [*rows, (None, "no id")])
    masked_df = sanitise(df, broadcast_bytes=broadcast_bytes)
    assert masked_df.dtypes == df.dtypes
    mask = partial(redact_unique, texts=[text for _, text in set(rows)])
    assert_rows(
        masked_df.select("doc_id", "text"),
        make_corpus("[REDACTED]", "[EMAIL]", "[PHONE]", mask),
    )


def test_invalid_utf8_does_not_shift_span_offsets(spark):
    # A synthetic email address preceded by intentionally invalid UTF-8.
    text_expr = "concat(string(unhex('80FF')), ' zw@clinic.example end') AS text"
    masked_df = sanitise(spark.range(1).selectExpr("id AS doc_id", text_expr))
    assert_rows(masked_df, [(0, "[REDACTED] [EMAIL] [REDACTED]")])
    clean_row = (1, "\ufffd\ufffd end")
    df = spark.range(1).selectExpr("id AS doc_id", text_expr)
    masked_df = sanitise(
        df.union(literal_table(spark, [clean_row], "doc_id long, text string"))
    )
    assert_rows(masked_df, [(0, "\ufffd\ufffd [EMAIL] end"), clean_row])


@pytest.mark.parametrize("broadcast_bytes", [0, 10_000])
def test_low_support_term_is_masked_only_in_documents_with_its_entity(
    spark, broadcast_bytes
):
    signature = "write to Quorn at q@firm.example or +1 555 010 0199"
    rewrites = {
        "write to Zwirn at jo@clinic.example": "write to [REDACTED] at [EMAIL]",
        "Ulmau at 10.0.0.7": "[REDACTED] at [IP]",
        "write to 10.0.0.7 or ULMAU": "write to [IP] or [REDACTED]",
        signature: "write to [REDACTED] at [EMAIL] or [PHONE]",
        "write to Quorn at other@firm.example": "write to Quorn at [EMAIL]",
    }
    texts = [
        *rewrites,
        *[signature] * 300,
        "ask Quorn",
        "write to or at " * 200,
        random_text(1, 9000),
    ]
    masked_df = sanitise(
        documents(spark, enumerate(texts)), broadcast_bytes=broadcast_bytes
    )
    expected = [(n, rewrites.get(text, text)) for n, text in enumerate(texts)]
    assert_rows(masked_df.select("doc_id", "text"), expected)


def test_term_linked_to_multiple_entities_has_one_span_per_occurrence(spark):
    text = f"Zwirn jo@x.org al@x.org {'and ' * 5000}zwirn"
    df = documents(spark, [(1, text), (1, text), (1, "Zwirn and")])
    results = sensitive_spans(df, Policy(max_disclosure=0.8)).collect()
    expected_spans = [(0, 5, "term"), (6, 14, "email"), (15, 23, "email")]
    expected_spans.append((len(text) - 5, len(text), "term"))
    assert sorted([span[:3] for span in row.spans] for row in results) == [
        [],
        expected_spans,
    ]
