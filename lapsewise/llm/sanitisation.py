"""Redact personal data (PII) and the terms that could be used to re-identify it.

Masking an e-mail address is not enough if its owner's rare surname appears next to it. Following
Sánchez and Batet (2016), how much a term ``t`` discloses about a protected entity ``c`` is their
pointwise mutual information in the corpus, normalised by the entity's information content,

    disclosure(t, c) = log(P(c | t) / P(c)) / -log(P(c)),

where ``c`` is the event that a word of the corpus occurs near a mention of the entity. A score of 1
means the term occurs nowhere else, so it fully identifies the entity.

A term that reaches the threshold is masked in every document that mentions the entity, however
rarely the two co-occur. If enough distinct contexts support the association, it is masked globally.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    format_string,
    greatest,
    inline,
    isnotnull,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_divide,
    upper,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest, xxh128_digest

from lapsewise.errors import InputError
from lapsewise.llm.arrays import (
    MB,
    bounded_batches,
    list_array,
    sizes_to_offsets,
    to_utf8_bytes,
)
from lapsewise.llm.identifiers import (
    KINDS,
    NAME,
    Identifier,
    find_identifiers,
    name_pattern,
)
from lapsewise.llm.tables import (
    text_or_empty,
    materialize,
    materialize_with_metrics,
    select_texts,
)
from lapsewise.llm.words import TokenizedTexts, split_words
from lapsewise.operators.columns import require_columns
from lapsewise.operators.joins import lookup

TERM = "term"
REDACTED = "[REDACTED]"
BATCH_BYTES = 3 * MB
BLOOM_FILTER_BITS = 1 << 26
BROADCAST_BYTES = 32 * MB

_MASKS = {kind: f"[{kind.upper()}]" for kind in (*KINDS, NAME)}
_DICT_ENTRY_BYTES = 150
_ENTITY_SET_BYTES = 350
_SPARK_HASH_SEED = 42
_CANDIDATE_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "term": pa.string(),
        "mentioned": pa.binary(),
    }
)


@dataclass(frozen=True)
class Policy:
    """Settings for which entities to protect and how much a term may disclose about them."""

    names: Collection[str] = ()
    """Entities to protect besides e-mail and IP addresses and card and phone numbers."""
    max_disclosure: float = 0.95
    """Disclosure score at or above which a term is generalised or redacted."""
    reach: int = 10
    """Context window size, in words on each side of a mention."""
    min_contexts: int = 3
    """Minimum number of an entity's distinct contexts a term must occur in to be masked globally."""
    taxonomy: DataFrame | None = None
    """The generalisations of terms: ``term``, ``broader``, and ``level`` (1 is the closest)."""

    def __post_init__(self) -> None:
        if not 0 < self.max_disclosure <= 1 or self.reach < 1:
            raise InputError("max_disclosure must be in (0, 1], and reach at least 1")


def _build_bloom_filter(terms: DataFrame) -> Broadcast:
    """Broadcast a fixed-size Bloom filter of ``terms``. Later exact joins drop false positives."""
    bits = terms.select(pmod(xxhash64("term"), BLOOM_FILTER_BITS).alias("bit"))
    bitmap_words = bits.groupBy(expr("bit DIV 64")).agg(
        expr("bit_or(shiftleft(1L, int(bit % 64)))")
    )
    indices, values = bitmap_words.toArrow().columns
    return terms.sparkSession.sparkContext.broadcast(
        (indices.to_numpy(), values.to_numpy())
    )


def _might_contain(bloom_filter: Broadcast, terms: pa.Array) -> np.ndarray:
    indices, values = bloom_filter.value
    bitmap = np.zeros(BLOOM_FILTER_BITS // 64, np.int64)
    bitmap[indices] = values
    hashes = np.array(
        [xxh64_intdigest(term, _SPARK_HASH_SEED) for term in to_utf8_bytes(terms)],
        np.uint64,
    )
    word_index, bit_index = np.divmod((hashes % BLOOM_FILTER_BITS).astype(np.int64), 64)
    return (bitmap[word_index] >> bit_index) & 1 == 1


def _entity_key(identifier: Identifier, text: bytes) -> bytes:
    return xxh128_digest(identifier.entity(text))


def _non_identifier_words(
    texts: list[bytes], identifiers: list[list[Identifier]]
) -> TokenizedTexts:
    """Split the texts into words, excluding anything that is part of an identifier."""
    masked_texts = [bytearray(text) for text in texts]
    for text, matches in zip(masked_texts, identifiers, strict=True):
        for _, start, end in matches:
            text[start:end] = bytes(end - start)
    return split_words(masked_texts)


def _entity_contexts(texts: DataFrame, policy: Policy) -> DataFrame:
    """Return each entity's distinct per-document contexts, as bags of words, with their counts."""
    name_regex = name_pattern(policy.names)
    context_size = policy.reach

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, BATCH_BYTES):
            scanned = [
                (text, find_identifiers(text, name_regex))
                for text in to_utf8_bytes(batch["text"])
            ]
            if not (
                scanned := [(text, matches) for text, matches in scanned if matches]
            ):
                continue
            words, entities, bags = (
                _non_identifier_words(*zip(*scanned, strict=True)),
                [],
                [],
            )
            for row, (text, matches) in enumerate(scanned):
                word_slice = slice(*words.offsets[row : row + 2])
                starts, context_by_entity = words.byte_bounds[
                    word_slice, 0
                ] - words.byte_offsets[row], defaultdict(set)
                for identifier in matches:
                    next_word = int(np.searchsorted(starts, identifier.start))
                    context_range = range(
                        max(next_word - context_size, 0),
                        min(next_word + context_size, len(starts)),
                    )
                    context_by_entity[_entity_key(identifier, text)].update(
                        context_range
                    )
                entities += context_by_entity
                bags += [
                    np.unique_counts(words.codes[word_slice][list(indices)])
                    for indices in context_by_entity.values()
                ]
            codes, counts = map(np.concatenate, zip(*bags, strict=True))
            entries = pa.StructArray.from_arrays(
                [words.terms.take(codes), counts], ["term", "n"]
            )
            offsets = sizes_to_offsets([len(bag.values) for bag in bags])
            yield pa.record_batch(
                {"entity": entities, "bag": list_array(entries, offsets)}
            )

    return (
        texts.select("text")
        .mapInArrow(
            extract_contexts, "entity binary, bag array<struct<term string, n long>>"
        )
        .groupBy("entity", sort_array("bag").alias("bag"))
        .agg(count("*").alias("copies"))
    )


def _term_frequencies(
    texts: DataFrame, candidate_terms: DataFrame, policy: Policy
) -> tuple[DataFrame, int]:
    """Return the corpus frequencies of the candidate terms, and the total word count."""
    name_regex = name_pattern(policy.names)
    bloom_filter = _build_bloom_filter(candidate_terms)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, BATCH_BYTES):
            batch_texts = to_utf8_bytes(batch["text"])
            words = _non_identifier_words(
                batch_texts,
                [find_identifiers(text, name_regex) for text in batch_texts],
            )
            counts = pa.record_batch(
                {"term": words.terms, "n": np.bincount(words.codes)}
            )
            yield counts.filter(_might_contain(bloom_filter, words.terms))
            yield pa.record_batch(
                {"term": [None], "n": [len(words.codes)]}, schema=counts.schema
            )

    counts = texts.select("text").mapInArrow(count_terms, "term string, n long")
    return materialize_with_metrics(
        counts.groupBy("term").agg(F.sum("n").alias("n")),
        F.sum(when(col("term").isNull(), col("n"))),
    )


def _normalize_taxonomy(policy: Policy) -> DataFrame | None:
    """Return the taxonomy with ``term`` and ``concept`` ASCII-lowercased to match corpus words."""
    if policy.taxonomy is None:
        return None
    require_columns(policy.taxonomy, ["term", "broader", "level"], "The taxonomy")

    def lowercase_ascii(name: str) -> Column:
        return translate(
            name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
        )

    return (
        policy.taxonomy.dropna(subset=["term", "broader", "level"])
        .groupBy(
            lowercase_ascii("term").alias("term"),
            lowercase_ascii("broader").alias("concept"),
        )
        .agg(F.min("broader").alias("broader"), F.min("level").alias("level"))
        .where(col("term") != col("concept"))
    )


def _with_broader_terms(df: DataFrame, taxonomy: DataFrame | None) -> DataFrame:
    """Add a copy of each row for every generalisation of its term, so that counts roll up."""
    if taxonomy is None:
        return df
    broader_rows = df.join(taxonomy, "term").withColumn("term", col("concept"))
    return df.unionByName(broader_rows.select(*df.columns))


def _disclosure_score(
    cooccurrence_col: str, frequency_col: str, context_total_col: str, n_words: int
) -> Column:
    information_content = log2(lit(n_words) / col(context_total_col))
    conditional_information = log2(
        greatest(frequency_col, cooccurrence_col) / col(cooccurrence_col)
    )
    return coalesce(
        1 - try_divide(conditional_information, information_content), lit(1.0)
    )


def revealing_pairs(documents: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return ``term``, ``entity``, ``disclosure`` and ``replacement`` for each pair to mask.

    Every term near an entity is scored over all documents, including duplicates. ``entity`` is a
    hash of the entity in whose documents the term is masked, or null for :func:`revealing_terms`.
    The replacement is the closest generalisation that reveals no entity, or else ``REDACTED``.
    """

    def sum_counts(name: str) -> tuple[Column, Column]:
        return F.sum(col("n") * col("copies")).alias(name), F.sum("n").alias(
            f"{name}_once"
        )

    texts = select_texts(documents)
    taxonomy = _normalize_taxonomy(policy)
    context_terms = materialize(_entity_contexts(texts, policy)).select(
        "entity", "copies", inline("bag")
    )
    pairs = materialize(
        _with_broader_terms(context_terms, taxonomy)
        .groupBy("entity", "term")
        .agg(*sum_counts("together"), count("*").alias("contexts"))
        .transform(
            lookup,
            context_terms.groupBy("entity").agg(*sum_counts("near_entity")),
            "entity",
        )
    )
    candidate_terms = pairs.select("term")
    if taxonomy is not None:
        candidate_terms = candidate_terms.union(taxonomy.select("term"))
    counts, n_words = _term_frequencies(texts, candidate_terms, policy)
    dedup_adjustments = context_terms.where(col("copies") > 1).selectExpr(
        "term", "0L AS n", "n * (1 - copies) AS n_once"
    )
    frequencies = (
        _with_broader_terms(
            counts.withColumn("n_once", col("n")).unionByName(dedup_adjustments),
            taxonomy,
        )
        .groupBy("term")
        .agg(F.sum("n").alias("anywhere"), F.sum("n_once").alias("anywhere_once"))
    )
    raw_score = _disclosure_score("together", "anywhere", "near_entity", n_words)
    deduped_score = _disclosure_score(
        "together_once", "anywhere_once", "near_entity_once", n_words
    )
    entity_disclosure = struct("entity", raw_score.alias("disclosure"))
    global_disclosure = struct(
        lit(None).cast("binary").alias("entity"),
        when(col("contexts") >= policy.min_contexts, deduped_score).alias("disclosure"),
    )
    sensitive_pairs = (
        lookup(pairs, frequencies, "term", "inner")
        .select("term", inline(array(entity_disclosure, global_disclosure)))
        .where(col("disclosure") >= policy.max_disclosure)
        .groupBy("term", "entity")
        .agg(F.max("disclosure").alias("disclosure"))
    )
    if taxonomy is None:
        return sensitive_pairs.withColumn("replacement", lit(REDACTED))
    safe_replacements = (
        taxonomy.join(
            sensitive_pairs.select(col("term").alias("concept")), "concept", "left_anti"
        )
        .groupBy("term")
        .agg(F.min(struct("level", "broader"))["broader"].alias("replacement"))
    )
    return sensitive_pairs.join(safe_replacements, "term", "left").fillna(
        {"replacement": REDACTED}
    )


def revealing_terms(documents: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return the terms masked in all documents: ``term``, ``disclosure`` and ``replacement``.

    All documents are counted, but identical contexts around an entity count only once, so
    duplicating a page does not cause its ordinary words to be masked in unrelated documents.
    """
    return (
        revealing_pairs(documents, policy).where(col("entity").isNull()).drop("entity")
    )


def _find_candidates(
    texts: list[bytes], name_regex: re.Pattern[bytes] | None, bloom_filter: Broadcast
) -> list:
    """Return, per text, a null placeholder row, its identifiers, then its Bloom filter matches."""
    identifiers = [find_identifiers(text, name_regex) for text in texts]
    candidates = [
        [(*identifier, None, _entity_key(identifier, text)) for identifier in matches]
        for text, matches in zip(texts, identifiers, strict=True)
    ]
    if len(bloom_filter.value[0]):
        words = _non_identifier_words(texts, identifiers)
        candidate_indices = np.flatnonzero(
            _might_contain(bloom_filter, words.terms)[words.codes]
        )
        terms = to_utf8_bytes(words.terms.take(words.codes[candidate_indices]))
        for row, start, end, term in zip(
            *words.locate(candidate_indices), terms, strict=True
        ):
            candidates[row].append(
                (TERM, start, end, term.decode(errors="replace"), None)
            )
    rows = [(row, None, None, None, None, None) for row in range(len(texts))]
    for row, matches in enumerate(candidates):
        if matches:
            char_offsets = sizes_to_offsets(
                np.frombuffer(texts[row], np.uint8) & 0xC0 != 0x80
            )
            rows += [
                (row, kind, char_offsets[a], char_offsets[b], *rest)
                for kind, a, b, *rest in matches
            ]
    return rows


def sensitive_spans(documents: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the ``spans`` to redact for each distinct (id, text).

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` and ``replacement``.
    Kinds are those of :mod:`identifiers`, plus ``term`` for each occurrence of a term that reveals
    an entity mentioned in the text or is among the :func:`revealing_terms`. Spans are ordered by
    start and then by kind. Spans of different kinds may overlap.
    """
    return _find_sensitive_spans(
        documents, materialize(revealing_pairs(documents, policy)), policy
    )


def _find_sensitive_spans(
    documents: DataFrame, sensitive_pairs: DataFrame, policy: Policy
) -> DataFrame:
    name_regex = name_pattern(policy.names)
    bloom_filter = _build_bloom_filter(sensitive_pairs)

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, BATCH_BYTES):
            rows = _find_candidates(
                to_utf8_bytes(batch["text"]), name_regex, bloom_filter
            )
            matches = pa.record_batch(
                list(zip(*rows, strict=True)), schema=_CANDIDATE_SCHEMA
            )
            doc_keys = batch.drop_columns("text").take(matches["row"])
            yield pa.record_batch(
                doc_keys.columns + matches.columns[1:],
                doc_keys.column_names + matches.column_names[1:],
            )

    candidates = select_texts(
        documents, xxhash64(text_or_empty("text")).alias("text_hash")
    ).mapInArrow(
        extract_candidates,
        "doc_id long, text_hash long, kind string, start long, end long, term string, "
        "mentioned binary",
    )
    span = struct(
        "start",
        array_position(lit([*KINDS, NAME, TERM]), col("kind")).alias("precedence"),
        "end",
        "kind",
        coalesce("replacement", format_string("[%s]", upper("kind"))).alias(
            "replacement"
        ),
    )
    entity_window = Window.partitionBy(
        "doc_id", "text_hash", coalesce("mentioned", "entity")
    )
    should_redact = col("entity").isNull() | (
        count("mentioned").over(entity_window) > 0
    )
    spans = sort_array(
        collect_set(when(col("kind").isNotNull() & col("applies"), span))
    )
    return (
        # Salt null join keys with a value that cannot match a word, to avoid skew.
        candidates.withColumn("term", coalesce("term", format_string("#%d", "doc_id")))
        .join(sensitive_pairs, "term", "left")
        .where(~col("kind").eqNullSafe(TERM) | col("replacement").isNotNull())
        .repartition("doc_id", "text_hash")
        .withColumn("applies", should_redact)
        .groupBy("doc_id", "text_hash")
        .agg(transform(spans, lambda x: x.dropFields("precedence")).alias("spans"))
    )


def _redact_text(text: str | None, spans: list | None) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], span["replacement"]]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def _redact_by_broadcast(
    df: DataFrame, sensitive_pairs: DataFrame, policy: Policy
) -> DataFrame:
    """Add ``new_text`` for each ``row`` that needs redaction, broadcasting all revealing terms."""
    name_regex = name_pattern(policy.names)
    bloom_filter = _build_bloom_filter(sensitive_pairs)
    term_lookup = {}
    for term, entity, replacement in sensitive_pairs.select(
        "term", "entity", "replacement"
    ).collect():
        term_lookup.setdefault(term, (replacement, set()))[1].add(entity)
    broadcast_lookup = df.sparkSession.sparkContext.broadcast(term_lookup)

    def get_replacement(term: str, mentioned_entities: set[bytes]) -> str | None:
        replacement, revealed_entities = broadcast_lookup.value.get(term, (None, ()))
        return (
            replacement
            if None in revealed_entities
            or not mentioned_entities.isdisjoint(revealed_entities)
            else None
        )

    def redact_batch(texts: list[bytes]) -> Iterator[str | None]:
        spans = [[] for _ in texts]
        mentioned_entities = defaultdict(set)
        for row, kind, start, end, term, entity in _find_candidates(
            texts, name_regex, bloom_filter
        ):
            if entity is not None:
                mentioned_entities[row].add(entity)
            replacement = (
                get_replacement(term, mentioned_entities[row])
                if kind == TERM
                else _MASKS.get(kind)
            )
            if replacement is not None:
                spans[row].append(
                    {"start": start, "end": end, "replacement": replacement}
                )
        for text, text_spans in zip(texts, spans, strict=True):
            yield (
                _redact_text(text.decode(), sorted(text_spans, key=itemgetter("start")))
                if text_spans
                else None
            )

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        batches = bounded_batches([pa.record_batch({"text": texts})], BATCH_BYTES)
        return pa.array(
            [
                redacted
                for batch in batches
                for redacted in redact_batch(to_utf8_bytes(batch[0]))
            ],
            pa.string(),
        )

    return df.withColumn("new_text", redact_udf(text_or_empty("row.text")))


def _redact_by_join(
    df: DataFrame, sensitive_pairs: DataFrame, policy: Policy
) -> DataFrame:
    """Add ``new_text`` for each ``row`` that needs redaction, using joins for any number of terms."""

    @arrow_udf("string")
    def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    doc_spans = materialize(
        _find_sensitive_spans(df.select("row.*"), sensitive_pairs, policy).where(
            size("spans") > 0
        )
    )
    return (
        df.select(
            "row.doc_id", xxhash64(text_or_empty("row.text")).alias("text_hash"), "row"
        )
        .join(doc_spans, ["doc_id", "text_hash"], "left")
        .withColumn(
            "new_text", redact_udf(when(isnotnull("spans"), col("row.text")), "spans")
        )
    )


def sanitise(
    documents: DataFrame,
    policy: Policy = Policy(),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the documents with every sensitive span of ``text`` replaced.

    Overlapping spans are replaced as one, and invalid UTF-8 bytes become U+FFFD. Nothing else
    changes: a null text stays null, and duplicate rows are preserved.

    If the revealing terms fit in ``broadcast_bytes``, they are broadcast and texts are redacted
    map-side. Otherwise the texts are joined with their spans, which gives the same result.
    """
    require_columns(documents, ["doc_id", "text"], "The document table")
    documents = documents.withColumn("text", make_valid_utf8("text"))
    overhead = _DICT_ENTRY_BYTES + _ENTITY_SET_BYTES
    sensitive_pairs, n_bytes = materialize_with_metrics(
        revealing_pairs(documents, policy),
        F.sum(octet_length("term") + octet_length("replacement") + overhead),
    )
    redact = _redact_by_broadcast if n_bytes <= broadcast_bytes else _redact_by_join
    rows = documents.where(col("doc_id").isNotNull()).select(struct("*").alias("row"))
    redacted_row = col("row").withField("text", coalesce("new_text", "row.text"))
    return (
        redact(rows, sensitive_pairs, policy)
        .select(redacted_row.alias("row"))
        .select("row.*")
    )
