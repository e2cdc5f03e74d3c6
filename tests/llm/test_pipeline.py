"""End-to-end pipeline tests on a synthetic corpus with one case targeting each stage."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lapsewise.llm.queries import default_tokenizer_file
from lapsewise.llm.tables import materialize
from lapsewise.sources.literals import literal_table
from lapsewise.sources.parquet import write_table
from tests.llm.corpus import documents, random_text, read_rows, redact_unique

EXTRA_COLUMNS = ", lang string, source string, n_chars long"
QUESTION = random_text(50, 14)


def write_corpus(spark, data_dir, rows):
    benchmark_df = literal_table(spark, [(1, QUESTION)], "item_id long, text string")
    write_table(benchmark_df, data_dir, "benchmark")
    return write_table(documents(spark, rows, EXTRA_COLUMNS), data_dir, "documents")


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    texts = {
        1: random_text(1, 20_000),
        2: random_text(2, 200),
        3: "12345 !!!",
        4: None,
        5: f"{random_text(1, 20_000)} appended",
        6: f"{random_text(6, 100)} {QUESTION} {random_text(7, 100)}",
        7: f"{random_text(8, 100)} jo@clinic.example {random_text(9, 100)}",
    }
    rows = [
        (n, text, None if n in (2, 3) else "xx", None, None)
        for n, text in texts.items()
    ]
    docs_df = write_corpus(
        spark, tmp_path, [*rows, rows[1], (None, "no id", "xx", None, 5)]
    )
    expected_dtypes, ids_by_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == expected_dtypes
        ids_by_stage.append(
            sorted(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    assert ids_by_stage == [[1, 2, 2, 5, 6, 7], [1, 2, 6, 7], [1, 2, 7], [1, 2, 7]]
    assert docs_df.where("n_chars = length(text)").count() == 3

    pieces = sorted(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    )
    tokenizer = Tokenizer.from_file(str(default_tokenizer_file()))
    email_context = random_text(8, 100).split(" ", 90)[-1], random_text(9, 10)
    redacted_context = [
        redact_unique(passage, map(texts.get, ids_by_stage[-1]))
        for passage in email_context
    ]
    for doc_id in ids_by_stage[-1]:
        text = texts[doc_id].replace(
            " jo@clinic.example ".join(email_context),
            " [EMAIL] ".join(redacted_context),
        )
        token_bytes = b"".join(row.token_ids for row in pieces if row.doc_id == doc_id)
        token_ids = np.frombuffer(token_bytes, "<u4")
        assert token_ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            0,
        ]


def test_drops_unseen_language_in_known_script(spark, sample_dir):
    rows = read_rows(sample_dir, "documents", "doc_id", "text", "lang")
    french_ids = {doc_id for doc_id, _, lang in rows if lang == "fr"}
    # Very short texts may pass the filter, as may document 39, which is nearly half English.
    ambiguous_ids = {39} | {doc_id for doc_id, text, _ in rows if len(text) < 100}
    rows = [
        (doc_id, text, None if doc_id in french_ids else lang)
        for doc_id, text, lang in rows
    ]
    # Also remove the label from a third of the other documents to hold them out of training.
    rows = [(doc_id, text, lang if doc_id % 3 else None) for doc_id, text, lang in rows]
    docs_df = documents(spark, rows, ", lang string")
    retained_rows = (
        corpus_pipeline.keep_known_languages(spark, docs_df, sample_dir)
        .select("doc_id")
        .collect()
    )
    dropped_ids = {doc_id for doc_id, _, _ in rows} - {
        row.doc_id for row in retained_rows
    }
    assert (
        french_ids - ambiguous_ids
        and french_ids - ambiguous_ids <= dropped_ids <= french_ids
    )


def test_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_failed_run_resumes_and_changed_inputs_invalidate_checkpoints(
    spark, tmp_path, monkeypatch
):
    def run_pipeline(last_filter):
        stages = [
            ("first", lambda spark, docs_df, data_dir: docs_df.where("doc_id > 0")),
            ("last", lambda spark, docs_df, data_dir: docs_df.where(last_filter)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        report_df = corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path / "in"), tmp_path / "out"
        )
        return [row[:3] for row in report_df.collect()]

    rows = [(n, "text", "xx", None, 4) for n in range(5)]
    write_corpus(spark, tmp_path / "in", rows)
    with pytest.raises(Exception, match="planned stop"):
        run_pipeline("assert_true(doc_id < 4, 'planned stop') IS NULL")
    assert run_pipeline("doc_id > 1") == [("first", 4, True), ("last", 3, False)]
    write_corpus(spark, tmp_path / "in", rows[:3])
    assert run_pipeline("doc_id > 1") == [("first", 2, False), ("last", 1, False)]


def test_cli_reports_missing_tables_before_running(spark, tmp_path):
    with pytest.raises(SystemExit, match="lacks the tables"):
        corpus_pipeline.main([str(tmp_path), str(tmp_path / "out")])
    assert not (tmp_path / "out").exists()
