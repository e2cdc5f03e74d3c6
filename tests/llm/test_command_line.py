"""Tests for the corpus job CLI."""

import pytest

from lapsewise.llm.__main__ import main
from lapsewise.llm.warc import read_archive
from lapsewise.sources.parquet import ParquetFolder


def test_job_writes_output_table_and_retains_archive(spark, sample_dir, tmp_path):
    main(["archived_pages", sample_dir, str(tmp_path)])
    n_pages = ParquetFolder(spark, sample_dir)["pages"].count()
    assert ParquetFolder(spark, tmp_path)["archived_pages"].count() == n_pages
    assert read_archive(spark, tmp_path / "archive").count() == n_pages


def test_missing_table_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="lacks the tables: documents"):
        main(["near_duplicates", str(tmp_path), str(tmp_path)])
