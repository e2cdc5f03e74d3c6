"""Tests for the order of cleaning steps and the resumable job that writes cleaned tables."""

from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from lapsewise.cleaning import tables
from lapsewise.cleaning.order_table import OrderTable
from lapsewise.cleaning.run import clean_csv_folder, run_cleaning
from lapsewise.errors import InputError
from lapsewise.features.history import describe_cleaned_folder
from lapsewise.plans.cleaning import COMMON_TIMESTAMP_FORMATS, clean_with_time_layouts
from lapsewise.plans.sql import load_statement
from lapsewise.sources.parquet import ParquetFolder
from lapsewise.sources.paths import SharedPath
from tests.helpers import assert_matches_sql, assert_rows
from tests.marketplace import (
    make_skewed_exports,
    make_export,
    make_order,
    timestamp_string,
    write_csv_exports,
    write_exports,
)


def modification_times(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_deduplication_runs_before_case_normalisation(spark):
    points = [(1, 0.0, 0.0, city, "rj") for city in ("rio", "RIO", "rio")]
    assert_rows(
        tables.clean_geolocation(make_export(spark, "raw_geolocation", points)),
        [(1, 0.0, 0.0, "Rio", "RJ")] * 2,
    )


def test_category_falls_back_to_untranslated_name_then_unknown(spark):
    categories = {"a": "casa", "b": "pc_gamer", "c": None, "d": "jogos"}
    products_df = make_export(
        spark, "raw_products", [(*pair, *[None] * 7) for pair in categories.items()]
    )
    translations_df = make_export(
        spark,
        "raw_category_translation",
        [("casa", "home_decor"), ("jogos", None), ("jogos", "games")],
    )
    assert_rows(
        tables.clean_products(products_df, translations_df),
        [("a", "Home_Decor"), ("b", "Pc_Gamer"), ("c", "Unknown"), ("d", "Jogos")],
    )


def test_unknown_columns_and_typed_timestamps_pass_through(spark):
    raw_df = make_export(
        spark, "raw_orders", [make_order("o", "c", "2024-01-02 03:04:05")]
    ).withColumns(
        {
            "order_approved_at": expr("TIMESTAMP_NTZ '2024-01-03 00:00:00'"),
            "sales.channel": lit("web"),
        }
    )
    cleaned = tables.clean_orders(raw_df).first()
    assert (cleaned.order_approved_at, cleaned["sales.channel"]) == (
        datetime(2024, 1, 3),
        "web",
    )


def test_report_includes_duplicates_null_rates_and_invalid_timestamps(spark, tmp_path):
    invalid_order = (
        "o2",
        "c",
        "delivered",
        timestamp_string(),
        None,
        "soon",
        timestamp_string(),
        timestamp_string(),
    )
    exports = ParquetFolder(
        spark,
        write_exports(
            tmp_path / "in",
            {
                "raw_orders": [
                    *[make_order("o1", "c", timestamp_string())] * 3,
                    invalid_order,
                ]
            },
        ),
    )
    (report,) = run_cleaning(exports, tmp_path / "out", [tables.ORDERS])
    assert report.duplicates == {
        "rows_before": 4,
        "duplicate_rows": 3,
        "rows_removed": 2,
        "rows_after": 2,
    }
    assert (
        report.missing_shares["before_filling"]["order_delivered_carrier_date"]
        == "50.00%"
    )
    assert set(report.missing_shares["cleaned"].values()) == {"0.00%"}
    assert report.findings == {"unreadable_times": 1}
    findings = ParquetFolder(
        spark, tmp_path / "out" / f"{tables.ORDERS}.parquet" / "_findings"
    )
    assert_rows(
        findings["unreadable_times"], [(10, "order_delivered_carrier_date", "soon")]
    )


def test_csv_and_parquet_exports_produce_same_cleaned_tables(
    spark, tmp_path, awkward_dir
):
    raw_tables = make_skewed_exports()
    summary_df = clean_csv_folder(
        spark, write_csv_exports(tmp_path / "in", raw_tables), tmp_path / "out"
    )
    outputs = ParquetFolder(spark, tmp_path / "out")
    for table, cleaner in tables.CLEANERS.items():
        assert_matches_sql(
            outputs[table], awkward_dir, load_statement(cleaner.function.__name__)
        )
    assert_rows(
        summary_df.select("table_name", "rows_read"),
        [
            (table, len(raw_tables[cleaner.inputs[0]]))
            for table, cleaner in tables.CLEANERS.items()
        ],
    )
    grouped_stats = describe_cleaned_folder(spark, tmp_path / "out").groupBy(
        "table_name", "row_count"
    )
    assert_rows(
        summary_df.select("table_name", "rows_written", "column_count", "null_cells"),
        grouped_stats.agg(count("*"), F.sum("null_count")),
    )


def test_extra_timestamp_formats_recover_values_and_change_imputed_medians(
    spark, tmp_path
):
    timestamps = [
        "2024-03-10T02:30:00",
        "31/01/2024 10:05",
        "2024-02-01",
        "2024-02-30",
        "2024-02-01 ",
    ]
    rows = [
        ("a", "c", "sent", *timestamps),
        make_order("b", "c", "2024-02-03 00:00:00", "sent"),
        make_order("c", "c", None, "sent"),
        make_order("a", "later", "never"),
    ]
    folder = write_exports(tmp_path / "in", {"raw_orders": rows})
    feb_dates = [datetime(2024, 2, day) for day in (1, 2, 3)]
    parsed_timestamps = datetime(2024, 3, 10, 2, 30), datetime(2024, 1, 31, 10, 5)
    assert_rows(
        clean_with_time_layouts(spark, folder, str(tmp_path / "out")),
        [
            (
                "a",
                "c",
                "sent",
                *parsed_timestamps,
                feb_dates[0],
                feb_dates[2],
                None,
                3,
                2,
            ),
            ("b", "c", "sent", *[feb_dates[2]] * 5, 0, 0),
            ("c", "c", "sent", None, None, *feb_dates[1:], None, 0, 0),
        ],
    )
    assert ParquetFolder(spark, tmp_path / "out")["unreadable_times"].count() == 2 + 5

    def resume_cleaning(**options):
        exports = ParquetFolder(spark, folder)
        return run_cleaning(
            exports, tmp_path / "run", [tables.ORDERS], resume=True, **options
        )[0]

    assert resume_cleaning().findings == {"unreadable_times": 10}
    assert resume_cleaning(time_layouts=COMMON_TIMESTAMP_FORMATS).findings == {
        "unreadable_times": 7
    }
    with pytest.raises(InputError, match="needs yyyy, MM and dd"):
        resume_cleaning(time_layouts=["HH:mm"])


def test_interrupted_publish_preserves_previous_table_and_findings(
    spark, tmp_path, monkeypatch
):
    def clean(label, **options):
        folder = write_exports(
            tmp_path / label, {"raw_orders": [make_order(label, "c", label)]}
        )
        run_cleaning(
            ParquetFolder(spark, folder), tmp_path / "out", [tables.ORDERS], **options
        )

    def interrupt(*_):
        raise KeyboardInterrupt

    def interrupt_final_rename(path, target):
        (interrupt if str(target) == str(table_path) else original_move)(path, target)

    table_path = tmp_path / "out" / f"{tables.ORDERS}.parquet"
    original_move = SharedPath.move_to
    clean("old")
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(SharedPath, "move_to", interrupt_final_rename)
        clean("between the renames")
    assert not table_path.exists()
    with pytest.raises(KeyboardInterrupt):
        clean("refused", gate=interrupt)
    assert (
        ParquetFolder(spark, tmp_path / "out")[tables.ORDERS].first().order_id == "old"
    )
    assert (
        ParquetFolder(spark, table_path / "_findings")["unreadable_times"]
        .first()
        .raw_text
        == "old"
    )


def test_empty_exports_produce_empty_tables(spark, tmp_path):
    reports = run_cleaning(
        ParquetFolder(spark, write_exports(tmp_path / "in", {})), tmp_path / "out"
    )
    assert {report.duplicates["rows_before"] for report in reports} == {0}
    assert (
        describe_cleaned_folder(spark, tmp_path / "out").where("row_count = 0").count()
        == 43
    )


def test_interrupted_run_resumes_without_rewriting_completed_tables(
    spark, tmp_path, awkward_dir
):
    def interrupt_at_payments(report):
        if report.table == tables.PAYMENTS:
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        run_cleaning(
            ParquetFolder(spark, awkward_dir),
            tmp_path,
            resume=True,
            gate=interrupt_at_payments,
        )
    completed = list(tables.CLEANERS)[:4]
    assert sorted(ParquetFolder(spark, tmp_path)) == sorted(completed)
    mtimes = [modification_times(tmp_path / f"{table}.parquet") for table in completed]

    reports = run_cleaning(ParquetFolder(spark, awkward_dir), tmp_path, resume=True)
    assert [report.run for report in reports] == [1] * 4 + [2] * 4
    assert [
        modification_times(tmp_path / f"{table}.parquet") for table in completed
    ] == mtimes
    assert_matches_sql(
        ParquetFolder(spark, tmp_path)[tables.PAYMENTS],
        awkward_dir,
        load_statement("clean_payments"),
    )


def test_upsert_keeps_latest_version_regardless_of_arrival_order(spark, tmp_path):
    raw_df = make_export(
        spark,
        "raw_orders",
        [
            make_order("a", "c1", timestamp_string()),
            make_order(None, "c2", timestamp_string()),
            make_order("a", None, "never", "canceled"),
        ],
    )
    table = OrderTable(spark, tmp_path)
    older_df = raw_df.where("row_no < 7")
    newer_df = raw_df.where("row_no = 7")
    merge_results = [
        table.merge(*batch)
        for batch in [
            ("1", older_df),
            ("2", newer_df),
            ("1", older_df),
            ("1 again", older_df),
        ]
    ]
    assert merge_results == [True, True, False, True]
    assert_rows(table.read(), [("a", None, "canceled", *[None] * 5, 7)])
    assert_rows(table.quarantined(), raw_df.where("order_id IS NULL"))
