"""Churn and retention reports computed from the raw exports."""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.analysis import contrast, drift, retention, segments, trends
from lapsewise.features.customers import customer_features
from lapsewise.features.history import ExportHistory


def churn_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn by city, by state and overall."""
    return segments.churn_by_place(ExportHistory.read(spark, data_dir))


def churn_map_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn rate and coordinates of each postal area."""
    return segments.churn_by_postal_area(ExportHistory.read(spark, data_dir))


def churn_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of churned customers and their revenue per product category."""
    return segments.churn_by_category(ExportHistory.read(spark, data_dir))


def churn_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate customer churn and review scores by seller."""
    return segments.churn_by_seller(ExportHistory.read(spark, data_dir))


def churn_by_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn by the last order's delivery outcome: late, on time or unknown."""
    return segments.churn_by_delivery(ExportHistory.read(spark, data_dir))


def churn_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the churn rate and number of returning customers across inactivity thresholds."""
    return trends.sweep_idle_days(ExportHistory.read(spark, data_dir))


def monthly_churn_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, churned and reactivated customers per month, evaluating churn at month end."""
    return trends.monthly_churn(ExportHistory.read(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by first purchase month."""
    return retention.cohort_retention(ExportHistory.read(spark, data_dir))


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the repurchase rate within N days, to help choose the inactivity threshold."""
    return retention.repurchase_curve(ExportHistory.read(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily count of customers with a purchase in the trailing 180 days."""
    return trends.estimate_active_people(ExportHistory.read(spark, data_dir))


def feature_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature between churned and active customers."""
    return contrast.compare_features_by_label(
        customer_features(ExportHistory.read(spark, data_dir))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model feature's drift over the last 180 days, to decide when to retrain."""
    return drift.feature_drift(ExportHistory.read(spark, data_dir))


def rule_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accuracy, precision, recall and F1 for the baseline that one-time buyers churn."""
    report_df = contrast.one_time_buyer_baseline(
        customer_features(ExportHistory.read(spark, data_dir))
    )
    return report_df.select(
        "label", "precision_score", "recall_score", "f1_score", "support", "accuracy"
    )
