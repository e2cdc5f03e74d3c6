"""Command-line interface. Run with ``python -m lapsewise <command>`` or via ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewise.cleaning.drop_tables import DropFolderTables
from lapsewise.cleaning.run import run_cleaning, summarize_run
from lapsewise.errors import InputError, TrainingDataError
from lapsewise.features.customers import customer_features
from lapsewise.features.history import History
from lapsewise.features.rows import read_training_set
from lapsewise.features.snapshots import SNAPSHOT, SnapshotTable
from lapsewise.functions.times import DEFAULT_TIME_FORMATS
from lapsewise.model.boosting import DEFAULT_SETTINGS, BoostingSettings
from lapsewise.model.explanation import explain_scores
from lapsewise.model.retraining import retrain_on_deliveries
from lapsewise.model.scoring import score_customers
from lapsewise.model.store import ModelStore
from lapsewise.model.training import clean_and_train, train_model
from lapsewise.operators.columns import stack_tables
from lapsewise.plans import analysis, quality
from lapsewise.schema import EXPORT_COLUMNS, LABEL, PERSON_ID
from lapsewise.session import session_builder
from lapsewise.sources.catalog import TableFolder
from lapsewise.sources.csv_folder import CsvFolder
from lapsewise.sources.csv_profile import profile_csv_files
from lapsewise.sources.drop_folders import check_drop_folders
from lapsewise.sources.parquet import ParquetFolder, write_table
from lapsewise.sources.paths import SharedPath
from lapsewise.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

_FORMATS = {"csv": CsvFolder, "parquet": ParquetFolder}
_REPORTS = {
    name: job
    for module in (quality, analysis)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}
_PATH_HELP = {
    "folder": "any folder with CSV files in or below it",
    "exports": "folder of the raw exports",
    "loaded": "folder of the raw exports as Parquet tables",
    "cleaned": "folder of the cleaned tables",
    "model": "folder of the saved models",
    "output": "folder to write to",
    "inbox": "folder with one subfolder per delivery",
}


def _open_exports(spark: SparkSession, args: argparse.Namespace) -> TableFolder:
    return _FORMATS[args.format](spark, args.exports, dict(args.file))


def _build_boosting_settings(args: argparse.Namespace) -> BoostingSettings:
    return replace(DEFAULT_SETTINGS, max_trees=args.max_trees, max_depth=args.max_depth)


def check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check each drop folder for the required files and columns, and write header_check.parquet."""
    report_df = write_table(
        check_drop_folders(spark, args.inbox), args.output, "header_check"
    )
    return (
        report_df.groupBy("file_name", "status").count().orderBy("file_name", "status")
    )


def profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write profile.parquet: the types, gaps, duplicates and outliers of any CSV files."""
    return write_table(
        profile_csv_files(spark, args.folder, args.output), args.output, "profile"
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest a batch of drop folders into the cleaned orders, payments and reviews tables."""
    tables = DropFolderTables(spark, args.output)
    tables.ingest(SharedPath(spark, args.inbox).fingerprint(), args.inbox)
    return tables.problems().groupBy("problem", "file_name").count()


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write each export to Parquet with row numbers, recording bad data in rejected/ and unfit/."""
    exports = _open_exports(spark, args)
    row_counts = {}
    for name, df in exports.select(exports).items():
        row_counts[name] = write_table(df, args.loaded, name).groupBy().count()
        for finding_type, findings in exports.findings(name).items():
            write_table(findings, f"{args.loaded}/{finding_type}", name)
    return stack_tables(row_counts)


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the named data quality or churn report to <name>.parquet."""
    return write_table(_REPORTS[args.name](spark, args.loaded), args.output, args.name)


def clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean the nine exports into eight Parquet tables."""
    exports = _open_exports(spark, args)
    time_formats = args.time_layout or DEFAULT_TIME_FORMATS
    reports = run_cleaning(
        exports, args.cleaned, time_layouts=time_formats, resume=args.resume
    )
    return summarize_run(spark, args.cleaned, reports)


def features(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write standardized features with balanced classes to training_set.parquet."""
    training_df = write_table(
        read_training_set(spark, args.cleaned), args.output, "training_set"
    )
    return training_df.groupBy(LABEL).count().orderBy(LABEL)


def snapshots(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write active customers' features as of each month's start to feature_snapshots.parquet."""
    history = History.read(spark, args.cleaned)
    table = SnapshotTable(spark, args.output)
    if args.month:
        table.redo(history, args.month)
    else:
        table.backfill(history)
    return table.read().groupBy(SNAPSHOT).count().orderBy(SNAPSHOT)


def train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, evaluate and save the churn model."""
    return train_model(
        spark, args.cleaned, args.model, _build_boosting_settings(args)
    ).report("class_report")


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean the exports and train the model, skipping completed tables on restart."""
    exports = _open_exports(spark, args)
    time_formats = args.time_layout or DEFAULT_TIME_FORMATS
    return clean_and_train(
        exports, args.cleaned, args.model, _build_boosting_settings(args), time_formats
    )


def score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score every customer with the saved model and write churn_scores.parquet."""
    history = History.read(spark, args.cleaned)
    store = ModelStore(spark, args.model)
    scores = score_customers(history, store, args.output)
    return scores.groupBy("prediction").count().orderBy("prediction")


def explain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the feature contributions for each customer's score to churn_reasons.parquet."""
    model = ModelStore(spark, args.model).load()
    features_df = customer_features(History.read(spark, args.cleaned)).select(
        PERSON_ID, *model.features
    )
    explanations = write_table(
        explain_scores(model, features_df), args.output, "churn_reasons"
    )
    return explanations.groupBy("main_reason").count().orderBy("main_reason")


def retrain(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retrain on all data deliveries if a new one has arrived, and keep the better model."""
    return retrain_on_deliveries(
        spark, args.inbox, args.model, _build_boosting_settings(args)
    )


_COMMANDS = {
    check: ("inbox", "output"),
    profile: ("folder", "output"),
    ingest: ("inbox", "output"),
    load: ("exports", "loaded"),
    report: ("loaded", "output"),
    clean: ("exports", "cleaned"),
    features: ("cleaned", "output"),
    snapshots: ("cleaned", "output"),
    train: ("cleaned", "model"),
    run: ("exports", "cleaned", "model"),
    score: ("cleaned", "model", "output"),
    explain: ("cleaned", "model", "output"),
    retrain: ("inbox", "model"),
}


def _export_and_stem(text: str) -> tuple[str, str]:
    export, _, stem = text.partition("=")
    if export not in EXPORT_COLUMNS or not stem:
        raise argparse.ArgumentTypeError(
            f"expected EXPORT=STEM for one of {list(EXPORT_COLUMNS)}"
        )
    return export, stem


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="lapsewise", description="From exports to a churn model."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, path_args in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        if job is report:
            subparser.add_argument(
                "name", choices=_REPORTS, metavar="name", help=", ".join(_REPORTS)
            )
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_HELP[path_arg])
        if "exports" in path_args:
            subparser.add_argument("--format", choices=_FORMATS, default="csv")
            subparser.add_argument(
                "--file",
                type=_export_and_stem,
                action="append",
                default=[],
                metavar="EXPORT=STEM",
                help="read an export from a file of another name, as in raw_orders=orders_2024",
            )
        if job is clean:
            subparser.add_argument(
                "--resume", action="store_true", help="keep finished tables"
            )
        if job in (clean, run):
            subparser.add_argument(
                "--time-layout",
                action="append",
                metavar="LAYOUT",
                help=f"how times are written, by default {DEFAULT_TIME_FORMATS[0]}; may be repeated",
            )
        if job is snapshots:
            subparser.add_argument(
                "--month",
                type=date.fromisoformat,
                help="redo only the month of this ISO date",
            )
        if job in (train, run, retrain):
            subparser.add_argument(
                "--max-trees", type=int, default=DEFAULT_SETTINGS.max_trees
            )
            subparser.add_argument(
                "--max-depth", type=int, default=DEFAULT_SETTINGS.max_depth
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its summary, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lapsewise").setLevel(logging.INFO)
    spark = session_builder(f"lapsewise {args.job.__name__}").getOrCreate()
    try:
        with scratch_scope(spark):
            args.job(spark, args).show(100, truncate=False)
    except (InputError, TrainingDataError) as error:
        logger.error("%s", error)
        return 1
    return 0
