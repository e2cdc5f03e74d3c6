"""Table writes are atomic, batches are idempotent, and user files are never deleted."""

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lapsewise.errors import InputError
from lapsewise.sources.literals import literal_table
from lapsewise.sources.parquet import AppendOnlyTable, ParquetFolder, write_table
from lapsewise.sources.paths import SharedPath
from lapsewise.sources.scratch import (
    checkpoint_folder,
    materialize,
    materialize_and_count,
    scratch_path,
    scratch_scope,
)
from lapsewise.sources.versions import VersionedTable
from tests.helpers import assert_rows

SCHEMA = "name string, amount bigint"


def make_failing_rows(spark):
    """Return a DataFrame that raises an error when a task writes it."""
    return spark.range(1).selectExpr(
        "'x' AS name", "bigint(if(id = 0, raise_error('stop'), 1)) AS amount"
    )


def test_table_discovery_requires_exact_parquet_suffix(spark, tmp_path):
    pd.DataFrame({"a": [1, 2, 3]}, index=[5, 9, 7]).to_parquet(
        tmp_path / "file.parquet"
    )
    spark.range(3).write.parquet(str(tmp_path / "folder.parquet"))
    for filename in ("old.PARQUET", "notes.txt", "a.csv"):
        (tmp_path / filename).write_text("not a table")
    tables = ParquetFolder(spark, tmp_path)
    assert {name: df.columns for name, df in tables.items()} == {
        "file": ["a"],
        "folder": ["id"],
    }
    with pytest.raises(InputError, match=r"old\.parquet, other\.parquet"):
        tables.require(["file", "old", "other"])


def test_partially_written_table_is_rejected(spark, tmp_path):
    (tmp_path / "busy.parquet" / "_temporary").mkdir(parents=True)
    with pytest.raises(InputError, match="partly written"):
        ParquetFolder(spark, tmp_path).select(["busy"])


def test_write_table_overwrites_atomically_and_keeps_a_backup(spark, tmp_path):
    write_table(literal_table(spark, [("old", 1)], SCHEMA), tmp_path, "t")
    with pytest.raises(PySparkException):
        write_table(make_failing_rows(spark), tmp_path, "t")
    assert_rows(ParquetFolder(spark, tmp_path)["t"], [("old", 1)])
    assert_rows(
        write_table(literal_table(spark, [("new", 2)], SCHEMA), tmp_path, "t"),
        [("new", 2)],
    )
    (backup_path,) = (tmp_path / "_replaced").iterdir()
    assert_rows(spark.read.parquet(str(backup_path)), [("old", 1)])


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "deep").mkdir()
    (tmp_path / "deep" / "a").write_text("1")
    before = SharedPath(spark, tmp_path).fingerprint()
    assert SharedPath(spark, tmp_path).fingerprint() == before
    (tmp_path / "deep" / "a").write_text("12")
    assert SharedPath(spark, tmp_path).fingerprint() != before


def test_scratch_scope_cleans_up_only_its_own_intermediate_results(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_path = scratch_path(spark)
        inner_path.make_folder()
    assert str(inner_path).startswith(checkpoint_folder(spark))
    assert not inner_path.exists()
    assert outer_df.count() == 3


def test_materialize_and_count_handles_empty_relation_propagation(spark):
    empty_df = (
        spark.range(9).where("id > 99").groupBy("id").count().join(spark.range(5), "id")
    )
    assert materialize_and_count(empty_df)[1] == 0


def test_merge_accumulates_batches_with_compaction_and_time_travel(spark, tmp_path):
    def open_table():
        return VersionedTable(
            spark,
            tmp_path,
            SCHEMA,
            lambda df: df.groupBy("name").agg(F.sum("amount").alias("amount")),
        )

    assert open_table().read().isEmpty()
    part_counts = []
    for batch in range(1, 8):
        table = open_table()
        assert table.merge(
            f"day/{batch}*",
            literal_table(spark, [("all", batch), (f"n{batch}", 1)], SCHEMA),
        )
        part_counts.append(len(table.journal.entry()["parts"]))
    assert part_counts == [1, 1, 2, 1, 2, 2, 3]
    assert not table.merge("day/2*", literal_table(spark, [("all", 100)], SCHEMA))
    with pytest.raises(PySparkException):
        table.merge("day/8*", make_failing_rows(spark))
    assert_rows(
        open_table().read(), [("all", 28), *((f"n{batch}", 1) for batch in range(1, 8))]
    )
    assert_rows(table.read(version=3).where("name = 'all'"), [("all", 6)])
    with pytest.raises(InputError, match="no version 8"):
        table.read(version=8)


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendOnlyTable(spark, tmp_path / "t", SCHEMA)
    df = literal_table(spark, [("a", 1)], SCHEMA)
    assert table.read().isEmpty()
    with pytest.raises(PySparkException):
        table.append("1", df.unionByName(make_failing_rows(spark)))
    for batch in ("1", "2", "1"):
        table.append(batch, df)
    assert_rows(table.read(), [("a", 1), ("a", 1)])
