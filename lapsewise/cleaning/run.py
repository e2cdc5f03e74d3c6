"""Resumable cleaning job that writes the cleaned tables and their reports.

Each table is written to a hidden staging directory along with its audit findings and manifest, then
all three are published with a single rename. The manifest contains the table's report and is the
durable record that the table is complete and of which inputs produced it.
"""

import json
import logging
from collections.abc import Callable, Iterable, Sequence
from contextlib import closing
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from lapsewise.cleaning.audit import RecordingAudit
from lapsewise.cleaning.tables import CLEANERS, read_validated_export
from lapsewise.functions.times import DEFAULT_TIME_FORMATS
from lapsewise.operators.columns import stack_tables
from lapsewise.operators.duplicates import (
    Keep,
    Keys,
    group_duplicates,
    select_deduplicated_rows,
)
from lapsewise.operators.missing import is_missing
from lapsewise.session import iter_concurrent_results
from lapsewise.sources.catalog import TableFolder
from lapsewise.sources.csv_folder import CsvFolder
from lapsewise.sources.parquet import ParquetFolder, write_and_count, write_table
from lapsewise.sources.paths import (
    StagedOutput,
    PathLike,
    SharedPath,
    restore_interrupted,
)
from lapsewise.sources.scratch import compression_codec, scratch_scope

logger = logging.getLogger(__name__)

MANIFEST_FILE = "_cleaning.json"
FINDINGS_FOLDER = "_findings"


@dataclass(frozen=True)
class TableReport:
    """Data quality metrics and output metadata for one cleaned table."""

    table: str
    # 1-based sequence number among the runs that wrote to the output folder.
    run: int
    rows_read: int
    column_types: dict[str, str]
    # Keys: rows_before, duplicate_rows, rows_removed and rows_after (the output row count).
    duplicates: dict[str, int]
    # Keyed by stage ("before_filling", "cleaned"), then by column.
    missing_shares: dict[str, dict[str, str | None]]
    # Row counts of the tables in <table>.parquet/_findings/.
    findings: dict[str, int]


def run_cleaning(
    exports: TableFolder,
    output_folder: PathLike,
    tables: Iterable[str] = tuple(CLEANERS),
    *,
    time_layouts: Sequence[str] = DEFAULT_TIME_FORMATS,
    resume: bool = False,
    workers: int = len(CLEANERS),
    gate: Callable[[TableReport], None] | None = None,
) -> list[TableReport]:
    """Clean the exports into ``<output_folder>/<table>.parquet`` and return a report per table.

    All inputs are validated before anything is written. Up to ``workers`` tables are staged
    concurrently and published in order. Timestamps are parsed with the formats in ``time_layouts``.
    With ``resume``, completed tables are skipped if their exports and formats are unchanged.
    ``gate`` is called with each report before its table is published and may raise to abort the
    run, leaving the previous version of the table and its findings in place.
    """
    spark, tables = exports.spark, list(tables)
    output_path = SharedPath(spark, output_folder)
    fingerprints = exports.fingerprints(_required_exports(tables))
    for table in CLEANERS:
        restore_interrupted(output_path / f"{table}.parquet")
    manifests = {table: _read_manifest(output_path, table) for table in CLEANERS}
    run_id = 1 + max(
        (manifest["report"]["run"] for manifest in manifests.values() if manifest),
        default=0,
    )

    def get_input_signature(table: str) -> dict[str, object]:
        settings = (
            {"time_layouts": list(time_layouts)} if CLEANERS[table].reads_times else {}
        )
        return {name: fingerprints[name] for name in CLEANERS[table].inputs} | settings

    reports = {
        table: TableReport(**manifests[table]["report"])
        for table in tables
        if resume
        and manifests[table]
        and manifests[table]["exports"] == get_input_signature(table)
    }
    if reports:
        logger.info("Keeping the complete tables: %s", ", ".join(reports))
    pending = [table for table in tables if table not in reports]
    for name in exports.select(_required_exports(pending)):
        read_validated_export(exports, name)

    staged_outputs = {
        table: StagedOutput(output_path / f"{table}.parquet") for table in pending
    }

    def stage_table(table: str) -> TableReport:
        return _write_staging_table(
            exports, table, run_id, staged_outputs[table], time_layouts
        )

    with closing(
        iter_concurrent_results(spark, stage_table, pending, workers)
    ) as staged_reports:
        for report in staged_reports:
            logger.info("Cleaned %s: %s", report.table, json.dumps(asdict(report)))
            if gate:
                gate(report)
            _publish(
                staged_outputs[report.table], report, get_input_signature(report.table)
            )
            reports[report.table] = report
    return [reports[table] for table in tables]


def summarize_run(
    spark: SparkSession, output_folder: PathLike, reports: Sequence[TableReport]
) -> DataFrame:
    """Return each table's run number, input row count, and output row, column and null counts.

    Output counts are computed by reading the written tables back.
    """
    output_tables = ParquetFolder(spark, output_folder).select(
        report.table for report in reports
    )

    def summarize_table(report: TableReport) -> DataFrame:
        df = output_tables[report.table]
        return df.agg(
            lit(report.run).alias("written_in_run"),
            lit(report.rows_read).cast("bigint").alias("rows_read"),
            count("*").alias("rows_written"),
            lit(len(df.columns)).alias("column_count"),
            sum(count_if(is_missing(df, name)) for name in df.columns).alias(
                "null_cells"
            ),
        )

    return stack_tables({report.table: summarize_table(report) for report in reports})


def clean_csv_folder(
    spark: SparkSession,
    input_folder: PathLike,
    output_folder: PathLike,
    time_layouts: Sequence[str] = DEFAULT_TIME_FORMATS,
) -> DataFrame:
    """Clean a folder of the nine CSV exports into eight tables and return the run summary."""
    with scratch_scope(spark):
        exports = CsvFolder(spark, input_folder)
        reports = run_cleaning(exports, output_folder, time_layouts=time_layouts)
    return summarize_run(spark, output_folder, reports)


def write_deduplicated(
    df: DataFrame, keys: Keys, keep: Keep, output_folder: PathLike, name: str
) -> DataFrame:
    """Deduplicate and write a DataFrame, log the duplicate counts, and return the written table."""
    audit = RecordingAudit()
    groups_df = audit.count_duplicates(group_duplicates(df, keys, keep), keep)
    written_df = write_table(
        select_deduplicated_rows(groups_df, keep), output_folder, name
    )
    logger.info(
        "Duplicates in %s by %s: %s", name, keys or "all columns", audit.duplicates()
    )
    return written_df


def _required_exports(tables: Iterable[str]) -> list[str]:
    return [name for table in tables for name in CLEANERS[table].inputs]


def _count_files(table_folder: SharedPath) -> int:
    return table_folder.count("*.parquet")


def _read_manifest(output_path: SharedPath, table: str) -> dict | None:
    """Return the table's manifest, or None if the table is absent, incomplete or missing files."""
    table_folder = output_path / f"{table}.parquet"
    if not (table_folder / MANIFEST_FILE).exists():
        return None
    manifest = (table_folder / MANIFEST_FILE).read_json()
    return manifest if manifest["files"] == _count_files(table_folder) else None


def _write_staging_table(
    exports: TableFolder,
    table: str,
    run_id: int,
    staging: StagedOutput,
    time_layouts: Sequence[str],
) -> TableReport:
    cleaner, audit = CLEANERS[table], RecordingAudit()
    with scratch_scope(exports.spark):
        cleaned_df = cleaner(exports, audit, time_layouts)
        cleaned_df.write.parquet(
            str(staging), compression=compression_codec(exports.spark)
        )
    for name in cleaner.inputs:
        for finding_type, df in exports.findings(name).items():
            audit.add_finding(f"{finding_type}_{name}", df)
    folder = staging / FINDINGS_FOLDER
    finding_counts = {
        name: write_and_count(df, folder, name) for name, df in audit.findings.items()
    }
    duplicate_counts = audit.duplicates()
    primary_export, *lookups = cleaner.inputs
    return TableReport(
        table=table,
        run=run_id,
        # Duplicates are counted after the lookup join, which may have fanned out rows.
        rows_read=(
            exports[primary_export].count()
            if lookups
            else duplicate_counts["rows_before"]
        ),
        column_types=dict(cleaned_df.dtypes),
        duplicates=duplicate_counts,
        missing_shares=audit.missing_shares(),
        findings=finding_counts,
    )


def _publish(
    staging: StagedOutput, report: TableReport, exports: dict[str, object]
) -> None:
    manifest = {
        "exports": exports,
        "files": _count_files(staging),
        "report": asdict(report),
    }
    (staging / MANIFEST_FILE).write_json(manifest)
    staging.publish()
