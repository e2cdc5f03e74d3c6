"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the output of the previous stage.
``sf_dir`` is the directory containing the Parquet tables ``documents`` and ``benchmark``.

Usage: ``python corpus_pipeline.py <data> <output>``.
"""

import argparse
import json
import sys
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from lapsewise.errors import InputError
from lapsewise.llm.decontamination import remove_contaminated
from lapsewise.llm.language import (
    count_contexts,
    filter_by_language,
    estimate_baseline_costs,
)
from lapsewise.llm.packing import pack_pieces
from lapsewise.llm.queries import CONTEXT_LENGTH, checksummed_pieces, read_documents
from lapsewise.llm.sanitisation import sanitise
from lapsewise.llm.simhash import drop_near_duplicates
from lapsewise.llm.tables import materialize
from lapsewise.session import session_builder
from lapsewise.sources.literals import literal_table
from lapsewise.sources.parquet import ParquetFolder, write_table
from lapsewise.sources.paths import PathLike, SharedPath, TemporaryFolder
from lapsewise.sources.scratch import scratch_path, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language models on the labelled documents and drop documents that clearly match none."""
    return filter_by_language(
        docs, count_contexts(docs), costs=estimate_baseline_costs(docs)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the first document in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return remove_contaminated(docs, ParquetFolder(spark, sf_dir)["benchmark"])


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that reveal them, then recompute ``n_chars``."""
    return sanitise(docs).withColumn("n_chars", length("text").cast("long"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    packed = pack_pieces(checksummed_pieces(docs), CONTEXT_LENGTH)
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each result is written as Parquet to the checkpoint directory and deleted once the next stage
    has consumed it.
    """
    docs = read_documents(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = TemporaryFolder(scratch_path(spark), name)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), stage_dir / "result")
        if previous_dir is not None:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: PathLike
) -> DataFrame:
    """Like :func:`run`, but keep every stage's output so that an interrupted run can resume.

    Tables are committed by rename into a subdirectory of ``output`` named after the input
    fingerprint. A rerun computes only the missing stages, and changed inputs trigger a full run.
    Returns one row per ``stage`` with its ``row_count``, ``reused`` flag and ``path``.
    """
    fingerprints = ParquetFolder(spark, sf_dir).fingerprints(["documents", "benchmark"])
    run_key = json.dumps([fingerprints, [name for name, _ in STAGES]], sort_keys=True)
    run_dir = SharedPath(spark, output) / sha256(run_key.encode()).hexdigest()[:16]
    run_dir.make_folder()
    docs = read_documents(spark, sf_dir)
    checkpoints = ParquetFolder(spark, run_dir)
    report = []
    for name, stage in STAGES:
        if reused := name in checkpoints:
            docs = checkpoints[name]
        else:
            with scratch_scope(spark):
                docs = write_table(stage(spark, docs, sf_dir), run_dir, name)
        report.append((name, docs.count(), reused, str(run_dir / f"{name}.parquet")))
    return literal_table(
        spark, report, "stage string, row_count long, reused boolean, path string"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Turn documents into packed sequences. After a stop, give the same command again."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data", help="folder of the tables documents and benchmark")
    parser.add_argument("output", help="folder for the tables of all stages")
    args = parser.parse_args(argv)
    spark = session_builder("lapsewise corpus pipeline").getOrCreate()
    try:
        run_with_checkpoints(spark, args.data, args.output).show(truncate=False)
    except InputError as error:
        sys.exit(str(error))


if __name__ == "__main__":
    main()
