"""Jobs that train, evaluate and apply churn models from the raw exports.

Evaluation and scoring jobs load the model from ``model_path`` and raise an error if none is saved
there. Without a path, they use a scratch directory keyed by the fingerprint of the exports. It is
populated on first use and lasts for the application's lifetime, so those jobs share one model.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.cleaning.run import run_cleaning
from lapsewise.features.customers import customer_features, customer_features_by_order
from lapsewise.features.history import FEATURE_INPUTS, ExportHistory, History
from lapsewise.features.person_split import split_people
from lapsewise.model import evaluation, validation
from lapsewise.model.boosting import DEFAULT_SETTINGS, BoostingSettings
from lapsewise.model.churn_model import PREDICTION, PROBABILITY
from lapsewise.model.explanation import explain_scores
from lapsewise.model.scoring import score_customers
from lapsewise.model.store import ModelStore
from lapsewise.model.training import predict_test_rows, train_model
from lapsewise.schema import LABEL, MODEL_FEATURES, PERSON_ID
from lapsewise.sources.parquet import ParquetFolder
from lapsewise.sources.paths import PathLike, SharedPath
from lapsewise.sources.scratch import resolve_output_path, scratch_path, scratch_scope


def _model_folder(
    spark: SparkSession, data_dir: str, model_path: str | None
) -> PathLike:
    return model_path or scratch_path(
        spark, f"model-{SharedPath(spark, data_dir).fingerprint()}"
    )


def _clean(spark: SparkSession, data_dir: str) -> SharedPath:
    cleaned_path = scratch_path(spark)
    run_cleaning(ParquetFolder(spark, data_dir), cleaned_path, FEATURE_INPUTS)
    return cleaned_path


def _train(
    spark: SparkSession,
    data_dir: str,
    model_dir: PathLike,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> ModelStore:
    with scratch_scope(spark):
        return train_model(spark, _clean(spark, data_dir), model_dir, settings)


def trained_store(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> ModelStore:
    """Return the store at ``model_path`` as is, or else the scratch store, trained on first use."""
    model_dir = _model_folder(spark, data_dir, model_path)
    store = ModelStore(spark, model_dir)
    return (
        store if model_path or store.has_model() else _train(spark, data_dir, model_dir)
    )


def store_and_history(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> tuple[ModelStore, History]:
    """Return the same store as :func:`trained_store`, along with the history to score.

    If the model must be trained first, the exports are cleaned once and reused for both.
    """
    model_dir = _model_folder(spark, data_dir, model_path)
    store = ModelStore(spark, model_dir)
    if model_path or store.has_model():
        return store, ExportHistory.read(spark, data_dir)
    cleaned_path = _clean(spark, data_dir)
    return train_model(spark, cleaned_path, model_dir), History.read(
        spark, cleaned_path
    )


def train_churn_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Clean the exports, retrain and save the model, then reload it to predict the test set."""
    model_dir = _model_folder(spark, data_dir, model_path)
    return predict_test_rows(_train(spark, data_dir, model_dir, settings))


def boosting_loss_curve(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the test loss per boosting round until early stopping, flagging the selected round.

    Uses the model saved at ``model_path``, or trains a new one if no path is given.
    """
    if model_path:
        return ModelStore(spark, model_path).report("loss_curve")
    return _train(spark, data_dir, scratch_path(spark)).report("loss_curve")


def churn_model_report(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return the model's accuracy, precision, recall and F1 on the test set, with row counts."""
    store = trained_store(spark, data_dir, model_path)
    test_df = store.report("test_people")
    test_count = test_df.agg(F.sum("copies")).scalar()
    return evaluation.report_on(store.load(), test_df).withColumn(
        "test_rows", test_count
    )


def churn_feature_importance(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Rank the four model features by how much the test loss increases without each one."""
    store = trained_store(spark, data_dir, model_path)
    return evaluation.feature_importance(store.load(), store.report("test_people"))


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score every customer from raw features with the saved model, and write the scores."""
    store, history = store_and_history(spark, data_dir, model_path)
    return score_customers(history, store, resolve_output_path(spark, output_dir))


def explain_churn_scores(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each customer's score, feature contributions and top reason from the saved model."""
    store, history = store_and_history(spark, data_dir, model_path)
    model = store.load()
    features_df = customer_features(history)
    return explain_scores(model, features_df.select(PERSON_ID, *MODEL_FEATURES, LABEL))


def train_by_person(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train with disjoint train and test customers, save the model, and score all customers."""
    split = split_people(
        customer_features_by_order(ExportHistory.read(spark, data_dir))
    )
    store = ModelStore(spark, resolve_output_path(spark, model_path))
    model = validation.train_on_split(split, store, settings)
    return model.score(split.people).select(
        PERSON_ID, LABEL, "split", PROBABILITY, PREDICTION
    )


def churn_score_calibration(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the observed churn rate of held-out customers per score bin, for threshold selection.

    Reads the table that :func:`train_by_person` saved with the model at ``model_path``, or trains
    a new model if no path is given.
    """
    if not model_path:
        model_path = str(scratch_path(spark))
        train_by_person(spark, data_dir, model_path, settings)
    return ModelStore(spark, model_path).report("calibration")


def tune_churn_model(spark: SparkSession, data_dir: str, trees: int = 30) -> DataFrame:
    """Select a tree depth of 2, 4 or 6 using three-fold cross-validation by customer."""
    features_df = customer_features_by_order(ExportHistory.read(spark, data_dir))
    return validation.cross_validate_depths(features_df, trees=trees)


def backtest_churn_model(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train on an earlier period and predict churn over the last 180 days."""
    history = ExportHistory.read(spark, data_dir)
    return validation.backtest(history, settings=settings).drop(PREDICTION)
