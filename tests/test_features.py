"""Tests for labels, features and training sets on small, hand-verifiable order histories."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from lapsewise.cleaning.run import run_cleaning
from lapsewise.cleaning.tables import CLEANERS
from lapsewise.errors import InputError, TrainingDataError
from lapsewise.features.customers import customer_features, customer_features_by_order
from lapsewise.features.feature_table import FeatureTable
from lapsewise.features.history import FEATURE_INPUTS, ExportHistory, History
from lapsewise.features.labels import label_people
from lapsewise.features.orders import merge_order_rows
from lapsewise.features.rows import FeatureRows, read_training_set
from lapsewise.features.statistics import FeatureStatistics
from lapsewise.plans import features as plans
from lapsewise.plans.sql import load_statement
from lapsewise.schema import MODEL_FEATURES, PERSON_ID, SPENDING
from lapsewise.sources.literals import literal_table
from lapsewise.sources.parquet import ParquetFolder
from lapsewise.sources.scratch import materialize
from tests.helpers import NAN, assert_matches_sql, assert_rows, run_sql
from tests.marketplace import make_customer, exports, make_order, timestamp_string


def test_join_fanout_inflates_features_unless_aggregated_by_order(spark):
    history = ExportHistory(
        exports(
            spark,
            raw_orders=[make_order("o", "c", timestamp_string())],
            raw_customers=[make_customer("c", "p")],
            raw_order_items=[
                ("o", item_no, "g", "s", timestamp_string(), 1.0, 1.0)
                for item_no in (1, 2)
            ],
            raw_payments=[
                ("o", 1, "card", 1, 10.0),
                ("o", 2, "card", 4, 30.0),
                ("o", 3, "card", 1, NAN),
            ],
            raw_reviews=[
                ("r", "o", 5, None, None, timestamp_string(), timestamp_string())
            ],
        )
    )
    assert merge_order_rows(history).count() == 4
    assert_rows(customer_features(history), [("p", 4, 20.0, 0, 2.5, 5.0, 4, 0)])
    assert_rows(
        customer_features_by_order(history), [("p", 1, 40.0, 0, 2.5, 5.0, 1, 0)]
    )


def test_churn_label_requires_over_180_inactive_days_as_of_latest_valid_order(spark):
    undelivered = (
        "later",
        "c1",
        "created",
        timestamp_string(-9),
        None,
        None,
        None,
        timestamp_string(),
    )
    orders = [
        make_order("on the limit", "c1", timestamp_string(180)),
        make_order("past it", "c2", timestamp_string(180, seconds=1)),
        make_order("of nobody", "unknown", timestamp_string()),
        undelivered,
    ]
    history = ExportHistory(
        exports(
            spark,
            raw_orders=orders,
            raw_customers=[make_customer("c1", "p1"), make_customer("c2", "p2")],
        )
    )
    assert_rows(
        label_people(history).drop("last_purchase"), [("p1", 180, 0), ("p2", 180, 1)]
    )


def test_high_spender_flag_requires_payment_strictly_above_90th_percentile(spark):
    history = ExportHistory(
        exports(
            spark,
            raw_orders=[
                make_order(f"o{n}", "c", timestamp_string()) for n in range(12)
            ],
            raw_payments=[(f"o{n}", 1, "card", 1, float(n)) for n in range(1, 12)],
        )
    )
    flags = FeatureRows(history).labelled().select("payment_value", "is_high_spender")
    assert_rows(flags, [(None, 0), *((n, 0) for n in range(1, 11)), (11, 1)])


def test_features_from_cleaned_tables_match_features_from_exports(
    spark, tmp_path, awkward_dir
):
    with pytest.raises(InputError, match="cleaned_orders_table"):
        read_training_set(spark, tmp_path)
    run_cleaning(ParquetFolder(spark, awkward_dir), tmp_path, FEATURE_INPUTS)
    history = History.read(spark, tmp_path)
    assert_matches_sql(
        customer_features(history), awkward_dir, load_statement("customer_features")
    )


def test_tables_written_by_pandas_produce_same_features(spark, tmp_path, awkward_dir):
    for table in FEATURE_INPUTS:
        pdf = run_sql(
            awkward_dir, load_statement(CLEANERS[table].function.__name__)
        ).df()
        pdf = pdf.astype(dict.fromkeys(pdf.select_dtypes("datetime"), "datetime64[ns]"))
        pdf.to_parquet(tmp_path / f"{table}.parquet", index=True)
    history = History.read(spark, tmp_path)
    assert_matches_sql(
        customer_features(history), awkward_dir, load_statement("customer_features")
    )
    assert_matches_sql(
        merge_order_rows(history), awkward_dir, load_statement("merge_order_rows")
    )


def test_features_are_imputed_with_median_and_scaled_by_population_stddev(spark):
    df = literal_table(
        spark,
        [(1.0, 0.3), (2.0, 0.1 + 0.2), (3.0, 0.3), (10.0, 0.3), (NAN, None)],
        "varied double, constant double",
    )
    statistics = FeatureStatistics.fit(df, features=df.columns, trim_by=None)
    imputed = np.array([1, 2, 3, 10, 2.5])
    assert_rows(
        statistics.standardize(df),
        [(z, 0.0) for z in (imputed - imputed.mean()) / imputed.std()],
    )
    assert (
        FeatureStatistics.from_table(statistics.to_table(spark), df.columns)
        == statistics
    )


def test_fit_raises_on_all_null_feature(spark):
    df = literal_table(spark, [(1.0, None)], "known double, unknown double")
    with pytest.raises(TrainingDataError, match="unknown"):
        FeatureStatistics.fit(df, features=df.columns, trim_by="known")


def test_person_split_fits_preprocessing_on_training_set_only(
    spark, tmp_path, data_dir
):
    actual = (
        plans.person_split_training_set(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index(PERSON_ID)
    )
    customers = (
        run_sql(data_dir, load_statement("customer_features_by_order"))
        .df()
        .set_index(PERSON_ID)
    )
    assert sorted(actual.index) == sorted(customers.index)
    raw = customers.loc[actual.index, list(MODEL_FEATURES)]
    is_test = actual.split == "test"
    is_train = actual.split == "train"
    assert is_test.sum() == math.ceil(len(customers) / 5)

    q1, q3 = raw[SPENDING][~is_test].quantile([0.25, 0.75])
    assert is_train.equals(
        ~is_test & raw[SPENDING].between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    )
    imputed = raw.fillna(raw[is_train].median())
    expected = (imputed - imputed[is_train].mean()) / imputed[is_train].std(ddof=0)
    np.testing.assert_allclose(actual[list(MODEL_FEATURES)], expected, atol=1e-9)

    churned = is_train & (actual.is_churned == 1)
    assert set(actual.copies[is_test | churned]) == {1}
    assert set(actual.copies[actual.split == "trimmed"]) == {0}
    assert actual.copies[is_train].sum() == 2 * churned.sum()
    output_tables = ParquetFolder(spark, tmp_path)
    assert (output_tables["train_set"].count(), output_tables["test_set"].count()) == (
        2 * churned.sum(),
        is_test.sum(),
    )


def test_bootstrapped_payments_match_source_rows(spark, awkward_dir):
    payments = {
        row[0]: (row[0], row[1], row[-1])
        for row in run_sql(awkward_dir, load_statement("payment_rows")).fetchall()
    }
    draws = plans.bootstrap_payments(spark, awkward_dir).collect()
    assert sorted(draw.draw_no for draw in draws) == list(range(1, len(payments) + 1))
    assert all(draw[1:] == payments[draw.row_no] for draw in draws)


def test_feature_table_merge_is_incremental_and_idempotent(
    spark, tmp_path, awkward_dir
):
    joined = materialize(plans.merge_order_rows(spark, awkward_dir))
    is_old = col("order_purchase_timestamp") < lit(timestamp_string(100)).cast(
        "timestamp_ntz"
    )
    batches = [
        ("old", joined.where(is_old)),
        ("none", joined.where("false")),
        *[("new", joined.where(~is_old))] * 2,
    ]
    table = FeatureTable(spark, tmp_path)
    assert [table.merge(*batch) for batch in batches] == [True, True, True, False]
    assert_matches_sql(table.read(), awkward_dir, load_statement("customer_features"))
    changes = {row[-2:] for row in table.label_changes(since_version=1).collect()}
    assert changes == {(0, None), (0, 0), (0, 1), (1, 0), (1, 1)}
