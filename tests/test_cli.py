"""End-to-end CLI tests, from CSV input to scoring."""

from lapsewise.cleaning.drop_tables import DropFolderTables
from lapsewise.cli import main
from lapsewise.plans.sql import load_statement
from lapsewise.sources.parquet import ParquetFolder
from tests.helpers import assert_matches_sql, write_files
from tests.marketplace import make_skewed_exports, write_csv_exports


def test_report_command_runs_on_loaded_exports(spark, tmp_path, awkward_dir):
    input_dir = write_csv_exports(tmp_path / "in", make_skewed_exports())
    loaded_dir = str(tmp_path / "loaded")
    output_dir = str(tmp_path / "out")
    assert main(["load", input_dir, loaded_dir]) == 0
    for name in ("duplicate_audit", "churn_by_place"):
        assert main(["report", name, loaded_dir, output_dir]) == 0
        assert_matches_sql(
            ParquetFolder(spark, output_dir)[name], awkward_dir, load_statement(name)
        )


def test_drop_folders_can_be_profiled_and_ingested(spark, tmp_path, capsys):
    input_dir = str(write_files(tmp_path / "in", {"a/orders.csv": "order_id\no1\n"}))
    output_dir = str(tmp_path)
    assert (
        main(["profile", input_dir, output_dir])
        == main(["ingest", input_dir, output_dir])
        == 0
    )
    assert ParquetFolder(spark, output_dir)["profile"].first().row_count == 1
    assert DropFolderTables(spark, output_dir).orders().first().order_id == "o1"
    assert "absent_column" in capsys.readouterr().out


def test_invalid_input_logs_error_and_returns_nonzero_exit_code(
    spark, tmp_path, caplog
):
    assert main(["train", str(tmp_path), str(tmp_path / "model")]) == 1
    assert "lacks the tables: cleaned_orders_table.parquet" in caplog.text
