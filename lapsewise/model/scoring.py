"""Score customers with a saved model."""

from pyspark.sql import DataFrame

from lapsewise.features.customers import customer_features
from lapsewise.features.history import History
from lapsewise.model.store import ModelStore
from lapsewise.schema import LABEL, MODEL_FEATURES, PERSON_ID
from lapsewise.sources.parquet import write_table
from lapsewise.sources.paths import PathLike


def score_customers(
    history: History, store: ModelStore, output_folder: PathLike
) -> DataFrame:
    """Write ``churn_scores`` for every customer, including outliers, and return the saved table.

    Imputation and feature scaling use the statistics saved with the model; nothing is refitted.
    """
    model = store.load()
    customers = customer_features(history).select(PERSON_ID, *MODEL_FEATURES, LABEL)
    return write_table(model.score(customers), output_folder, "churn_scores")
