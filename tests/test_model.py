"""Tests for model training, persistence and scoring, using few trees to keep them fast."""

import math
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from lapsewise.errors import InputError
from lapsewise.features.customers import customer_features_by_order
from lapsewise.features.history import ExportHistory
from lapsewise.features.statistics import FeatureStatistics
from lapsewise.plans import features, models
from tests.marketplace import exports


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data with one predictive feature, and its feature statistics."""
    df = spark.range(600).selectExpr(
        "id",
        "double(id) AS signal",
        "if(id % 9 = 0, NULL, double(hash(id))) AS noise",
        "int((id > 200) != (id % 11 = 0)) AS is_churned",
        "1 + id % 3 AS copies",
    )
    return df, FeatureStatistics.fit(df, features=["signal", "noise"], trim_by=None)


@pytest.mark.parametrize(
    "job",
    [
        models.score_with_saved_model,
        models.explain_churn_scores,
        models.churn_model_report,
        models.churn_feature_importance,
        models.churn_score_calibration,
        models.boosting_loss_curve,
    ],
)
def test_missing_saved_model_raises_without_training(spark, sample_dir, tmp_path, job):
    with pytest.raises(InputError, match="no saved model"):
        job(spark, sample_dir, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_cross_validation_selects_depth_with_lowest_mean_log_loss(spark, sample_dir):
    customers = customer_features_by_order(ExportHistory.read(spark, sample_dir))
    trials = models.tune_churn_model(spark, sample_dir, trees=4).toPandas()
    assert list(trials.max_depth) == [2] * 3 + [4] * 3 + [6] * 3
    assert list(trials.fold) == [1, 2, 3] * 3
    assert trials.test_people.sum() == 3 * customers.count()
    assert set(trials.max_depth[trials.is_chosen]) == {
        trials.groupby("max_depth").log_loss.mean().idxmin()
    }
    assert trials.log_loss[trials.is_chosen].mean() < 0.58
