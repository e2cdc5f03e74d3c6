"""Train, evaluate and save a model from cleaned tables or CSV exports.

The balanced dataset is split by row, so a person's duplicate rows leak across the train/test split.
The test set is also used to select the number of trees, so the reported metrics are optimistic.
See :mod:`lapsewise.model.validation` for an unbiased evaluation.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapsewise.cleaning.run import run_cleaning
from lapsewise.features.history import History
from lapsewise.features.rows import FeatureRows, split_leakage
from lapsewise.functions.times import DEFAULT_TIME_FORMATS
from lapsewise.model.boosting import (
    DEFAULT_SETTINGS,
    Booster,
    BoostingSettings,
    measure_losses,
)
from lapsewise.model.churn_model import PREDICTION, PROBABILITY
from lapsewise.model.evaluation import log_class_report, report_on
from lapsewise.model.store import ModelStore
from lapsewise.operators.sampling import number_rows, repeat_rows
from lapsewise.schema import LABEL, PERSON_ID, to_ddl
from lapsewise.sources.catalog import TableFolder
from lapsewise.sources.literals import literal_table
from lapsewise.sources.paths import PathLike
from lapsewise.sources.scratch import materialize, scratch_scope

logger = logging.getLogger(__name__)


def train_model(
    spark: SparkSession,
    cleaned_folder: PathLike,
    model_path: PathLike,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> ModelStore:
    """Train a model on a folder of cleaned tables and save it, overwriting any existing model.

    Also saves the reports ``loss_curve``, ``class_report``, ``row_counts``, ``leakage`` and
    ``test_people``. The last lists each person in the test set, with their row count in ``copies``.
    """
    store = ModelStore(spark, model_path)
    with scratch_scope(spark):
        features = FeatureRows(History.read(spark, cleaned_folder))
        people = materialize(features.split_by_row(settings.seed))
        train = people.where("split = 'train'")
        test = people.where("split = 'test'").drop("split")
        full_model = Booster(train, features.statistics, settings).fit(
            settings.max_trees
        )
        curve = measure_losses(full_model, test, settings.patience)
        model = full_model.leading(curve.best_size)
        logger.info(
            "Test loss after each tree: %s", [round(loss, 5) for loss in curve.losses]
        )
        counts = _row_counts(features, people)
        reports = {
            "loss_curve": curve.to_table(spark).withColumn(
                "test_rows", lit(counts["test_rows"]).cast("bigint")
            ),
            "class_report": report_on(model, test),
            "row_counts": literal_table(
                spark, [counts.values()], to_ddl(dict.fromkeys(counts, "bigint"))
            ),
            "leakage": split_leakage(people),
            "test_people": test,
        }
        store.save(model, reports)
    log_class_report(
        f"Test rows, {model.tree_count} trees", store.report("class_report")
    )
    return store


def _row_counts(features: FeatureRows, people: DataFrame) -> dict[str, int]:
    split_counts = dict(people.groupBy("split").sum("copies").collect())
    return {
        "joined_rows": features.joined_row_count(),
        "people": features.people.count(),
        "kept_rows": features.statistics.summaries[0].row_count,
        "balanced_rows": sum(split_counts.values()),
        "train_rows": split_counts["train"],
        "test_rows": split_counts["test"],
    }


def clean_and_train(
    exports: TableFolder,
    cleaned_folder: PathLike,
    model_path: PathLike,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    time_formats: Sequence[str] = DEFAULT_TIME_FORMATS,
) -> DataFrame:
    """Clean and train, then return a one-row summary of row counts, tree count and test accuracy.

    Safe to rerun after an interruption: tables already cleaned from the same exports are skipped.
    Accuracy is evaluated on the model reloaded from ``model_path``.
    """
    run_cleaning(exports, cleaned_folder, time_layouts=time_formats, resume=True)
    store = train_model(exports.spark, cleaned_folder, model_path, settings)
    model = store.load()
    accuracy = report_on(model, store.report("test_people")).first().accuracy
    return store.report("row_counts").withColumns(
        {"tree_count": lit(model.tree_count), "accuracy": lit(accuracy)}
    )


def predict_test_rows(store: ModelStore) -> DataFrame:
    """Return the saved model's prediction for each test row, numbered by ``test_no``."""
    columns = (PERSON_ID, LABEL, PROBABILITY, PREDICTION)
    scored = materialize(
        store.load().score(store.report("test_people")).select(*columns, "copies")
    )
    predictions = number_rows(
        repeat_rows(scored, "copies"), [PERSON_ID, "copy_no"], "test_no"
    )
    return predictions.select("test_no", *columns)
