"""Predefined jobs, ``job(spark, data_dir) -> DataFrame``, over a directory of corpus tables.

The directory contains the Parquet tables ``documents``, ``benchmark``, ``labels``, ``embeddings``,
``pages`` and ``conversations``. Each job applies one operator to a full table and reports large
outputs as digests so that runs can be compared.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from lapsewise.errors import InputError
from lapsewise.llm.chat import audit_conversations, format_conversations
from lapsewise.llm.decontamination import contamination_report
from lapsewise.llm.identifiers import KINDS
from lapsewise.llm.language import count_contexts, identify_languages
from lapsewise.llm.neighbours import VantagePointIndex
from lapsewise.llm.packing import pack_pieces
from lapsewise.llm.positional_index import PositionalIndex
from lapsewise.llm.quality import classify_quality
from lapsewise.llm.repeats import remove_repeats
from lapsewise.llm.reply_trees import ReplyTrees
from lapsewise.llm.sanitisation import sensitive_spans
from lapsewise.llm.simhash import near_duplicate_groups
from lapsewise.llm.tokens import tokenize_into_pieces
from lapsewise.llm.warc import read_archive, write_archive
from lapsewise.sources.parquet import ParquetFolder
from lapsewise.sources.paths import PathLike
from lapsewise.sources.scratch import resolve_output_path

CONTEXT_LENGTH = 2048
TOKENIZER_NAME = "word_bpe_49k.json"

# DuckDB reference queries that define the expected output of two of the jobs.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), words AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), places AS (
    SELECT *, unnest(range(1, len(words) + 1)) AS place FROM words
), windows AS (
    SELECT DISTINCT item_id, least(len(words), 10) AS width,
        array_to_string(words[place : place + 9], ' ') AS phrase
    FROM places WHERE doc_id IS NULL AND place <= greatest(len(words) - 9, 1)
), stretches AS (
    SELECT doc_id, place, width, array_to_string(words[place : place + width - 1], ' ') AS phrase
    FROM places, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
    FROM stretches JOIN windows USING (width, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), ''))
        AS items_sha256,
    count(hit) > 0 AS contaminated
FROM words LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id
"""
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        CASE WHEN payload_bytes >= 100 THEN
            nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""


def read_documents(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it has fewer partitions than cores."""
    documents = ParquetFolder(spark, data_dir)["documents"]
    n_cores = spark.sparkContext.defaultParallelism
    return (
        documents.repartition(n_cores)
        if documents.rdd.getNumPartitions() < n_cores
        else documents
    )


def default_tokenizer_file() -> Path:
    """Return the default tokenizer path, using the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}")
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def checksummed_pieces(
    documents: DataFrame, tokenizer_file: Path | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit the context length, with a CRC-32 of the token IDs."""
    pieces = tokenize_into_pieces(
        documents, tokenizer_file or default_tokenizer_file(), CONTEXT_LENGTH
    )
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def packed_documents(
    spark: SparkSession, data_dir: PathLike, tokenizer_file: Path | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence and offset."""
    pieces = checksummed_pieces(read_documents(spark, data_dir), tokenizer_file)
    return pack_pieces(pieces.drop("token_ids"), CONTEXT_LENGTH)


def benchmark_overlap(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Report each document's word overlap with benchmark items, based on 10-gram matches."""
    index = PositionalIndex.build(read_documents(spark, data_dir))
    return contamination_report(
        index, ParquetFolder(spark, data_dir)["benchmark"]
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def nearest_embeddings(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of those with an ID divisible by 100."""
    embeddings = ParquetFolder(spark, data_dir)["embeddings"]
    return VantagePointIndex.build(embeddings).search(
        embeddings.where(col("vec_id") % 100 == 0)
    )


def personal_data(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Report each document's PII counts by kind and all spans to sanitise as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return sensitive_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Predict each document's language, holding a quarter out of training for evaluation."""
    documents = read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    predictions = identify_languages(
        documents, count_contexts(documents.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits"
    )


def near_duplicates(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Score each document's quality and flag whether to keep it.

    These documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    labels = ParquetFolder(spark, data_dir)["labels"]
    return classify_quality(
        read_documents(spark, data_dir), labels, col("source"), col("lang")
    )


def archived_pages(
    spark: SparkSession, data_dir: PathLike, archive_dir: PathLike | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return the record metadata."""
    output_dir = resolve_output_path(spark, archive_dir)
    write_archive(ParquetFolder(spark, data_dir)["pages"], output_dir)
    return read_archive(spark, output_dir, with_payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Deduplicate passages of at least 100 bytes and report how much is removed per document."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def audit_flat_conversations(turns: DataFrame) -> DataFrame:
    """Format a table of numbered turns and return a round-trip audit of each conversation."""
    return audit_conversations(format_conversations(ReplyTrees.of_turns(turns))).drop(
        "branch"
    )


def formatted_conversations(spark: SparkSession, data_dir: PathLike) -> DataFrame:
    """Format the ``conversations`` table and return its round-trip audit."""
    return audit_flat_conversations(ParquetFolder(spark, data_dir)["conversations"])
