"""Jobs that build labels, features and training sets from the raw exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lapsewise.cleaning.run import run_cleaning
from lapsewise.features import customers, orders
from lapsewise.features.history import FEATURE_INPUTS, ExportHistory
from lapsewise.features.labels import label_customers_from_orders, label_people
from lapsewise.features.person_split import split_people
from lapsewise.features.rows import (
    ROW_KEY,
    FeatureRows,
    read_training_set,
    split_leakage,
)
from lapsewise.features.snapshots import SnapshotTable
from lapsewise.operators.missing import normalize_nulls
from lapsewise.operators.sampling import (
    bootstrap,
    class_sizes,
    class_weight,
    split_rows,
)
from lapsewise.schema import CUSTOMER_FEATURES, LABEL, ORDER_ID, PERSON_ID, ROW_NO
from lapsewise.sources.parquet import ParquetFolder, write_table
from lapsewise.sources.scratch import resolve_output_path

# Relative rank error allowed in the approximate quantile used as the spending threshold.
_THRESHOLD_RANK_ERROR = 0.0005


def _feature_rows(spark: SparkSession, data_dir: str) -> FeatureRows:
    return FeatureRows(ExportHistory.read(spark, data_dir))


def merge_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join complete orders to their customer and each item, payment and review combination."""
    return orders.merge_order_rows(ExportHistory.read(spark, data_dir))


def join_fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fan-out caused by items, payments and reviews in the wide join."""
    return orders.fan_out_profile(ExportHistory.read(spark, data_dir))


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last purchase, labeled churned if over 180 days before the latest."""
    return label_people(ExportHistory.read(spark, data_dir))


def order_ledger_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer churn and spend from the typed ``orders`` table, with no cleaning or joins."""
    orders_df = ParquetFolder(spark, data_dir)["orders"]
    return label_customers_from_orders(
        orders_df, customer="o_custkey", time="o_orderdate", amount="o_totalprice"
    )


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer order, spend, installment and review features and labels over joined rows."""
    return customers.customer_features(ExportHistory.read(spark, data_dir))


def customer_features_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer features, counting each order, payment and review once."""
    return customers.customer_features_by_order(ExportHistory.read(spark, data_dir))


def backfill_feature_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill monthly snapshots of active customers' point-in-time features and churn outcomes."""
    snapshot_table = SnapshotTable(spark, resolve_output_path(spark, output_dir))
    snapshot_table.backfill(ExportHistory.read(spark, data_dir))
    return snapshot_table.read()


def churn_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each joined row with its customer's features, label and a top-decile payment flag."""
    order_cols = (
        ORDER_ID,
        "order_item_id",
        "payment_sequential",
        "review_id",
        "payment_value",
    )
    labeled_df = _feature_rows(spark, data_dir).labelled()
    return labeled_df.select(
        *order_cols, PERSON_ID, *CUSTOMER_FEATURES, LABEL, "is_high_spender"
    )


def lost_high_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churned customers with a top-decile payment, as targets for win-back campaigns."""
    return _feature_rows(spark, data_dir).lost_high_spenders()


def approx_high_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's largest payment, flagged against the approximate 90th percentile."""
    return _feature_rows(spark, data_dir).high_spenders(_THRESHOLD_RANK_ERROR)


def feature_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the outlier bounds, medians, means and standard deviations for preprocessing."""
    stats_df = _feature_rows(spark, data_dir).statistics.to_table(spark)
    return write_table(
        stats_df, resolve_output_path(spark, output_dir), "feature_statistics"
    )


def scaled_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return joined rows with spend outliers removed, nulls imputed and features standardized."""
    feature_rows = _feature_rows(spark, data_dir)
    return feature_rows.standardized(feature_rows.trimmed)


def build_training_set(
    spark: SparkSession, data_dir: str, cleaned_dir: str | None = None
) -> DataFrame:
    """Write the cleaned exports and build the balanced, standardized training set from them."""
    cleaned_path = resolve_output_path(spark, cleaned_dir)
    run_cleaning(
        ParquetFolder(spark, data_dir), cleaned_path, FEATURE_INPUTS, resume=True
    )
    return read_training_set(spark, cleaned_path)


def training_set_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and customers at each step from the wide join to the balanced training set."""
    return _feature_rows(spark, data_dir).funnel()


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the preprocessed rows exactly 80/20 and add weights to balance the training classes."""
    split_df = split_rows(_feature_rows(spark, data_dir).trimmed, ROW_KEY)
    is_training = col("split") == "train"
    weight = class_weight(LABEL, class_sizes(split_df.where(is_training), LABEL))
    return split_df.select(
        ORDER_ID,
        PERSON_ID,
        LABEL,
        "split",
        when(is_training, weight).otherwise(1.0).alias("weight"),
    )


def split_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training job's test rows whose customer also appears in the training set."""
    return split_leakage(_feature_rows(spark, data_dir).split_by_row())


def person_split_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split by customer, fit preprocessing on the training set only, and write both sets."""
    split = split_people(customer_features_by_order(spark, data_dir))
    split.write(resolve_output_path(spark, output_dir))
    return split.statistics.standardize(split.people)


def bootstrap_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic bootstrap sample of the raw payments, the same size as the input."""
    payments_df = ParquetFolder(spark, data_dir)["raw_payments"].select(
        ROW_NO, ORDER_ID, "payment_value"
    )
    return bootstrap(normalize_nulls(payments_df), [ROW_NO])
