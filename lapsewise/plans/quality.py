"""Data quality reports on the raw exports and the effects of cleaning."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lapsewise.cleaning import tables
from lapsewise.cleaning.categories import (
    TRANSLATED_ROW_COUNT,
    join_first_translation,
    find_untranslated_categories,
)
from lapsewise.cleaning.consistency import find_unreconciled_orders
from lapsewise.features.history import FEATURE_INPUTS
from lapsewise.functions.numbers import flag
from lapsewise.operators.columns import unpivot_values, stack_tables, union_all
from lapsewise.operators.duplicates import (
    find_conflicting_ids,
    duplicate_report,
    estimate_duplicates,
)
from lapsewise.operators.imputation import estimate_group_medians, with_group_medians
from lapsewise.operators.joins import join_coverage
from lapsewise.operators.missing import (
    imputation_report,
    incomplete_row_profile,
    missing_profile,
)
from lapsewise.operators.outliers import OutlierProfiler
from lapsewise.operators.profiling import (
    describe_columns,
    find_case_variants,
    unreadable_times,
)
from lapsewise.schema import (
    APPROVED_AT,
    CUSTOMER_ID,
    DELIVERY_TIMESTAMPS,
    ENGLISH_CATEGORY,
    EXPORT_COLUMNS,
    EXPORT_IDS,
    ITEM_TIMESTAMPS,
    ORDER_ID,
    ORDER_TIMESTAMPS,
    PURCHASED_AT,
    ROW_NO,
    STATUS,
)
from lapsewise.sources.parquet import ParquetFolder
from lapsewise.sources.scratch import materialize

_DEDUPLICATED_EXPORTS = [
    name for name in EXPORT_COLUMNS if name != "raw_category_translation"
]
_NUMERIC_EXPORTS = [
    name for name, types in EXPORT_COLUMNS.items() if set(types.values()) != {"string"}
]
_TIMESTAMP_COLUMNS = {
    "raw_orders": ORDER_TIMESTAMPS,
    "raw_order_items": ITEM_TIMESTAMPS,
}
_CITY_COLUMNS = {
    "raw_customers": "customer_city",
    "raw_sellers": "seller_city",
    "raw_geolocation": "geolocation_city",
}
# Relationship name -> (child export, parent export, join key).
_FOREIGN_KEYS = {
    "orders_customers": ("raw_orders", "raw_customers", CUSTOMER_ID),
    "items_orders": ("raw_order_items", "raw_orders", ORDER_ID),
    "payments_orders": ("raw_payments", "raw_orders", ORDER_ID),
    "reviews_orders": ("raw_reviews", "raw_orders", ORDER_ID),
    "items_products": ("raw_order_items", "raw_products", "product_id"),
    "items_sellers": ("raw_order_items", "raw_sellers", "seller_id"),
}


def _report_per_export(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str],
    report: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    exports = ParquetFolder(spark, data_dir).select(names)
    return stack_tables({name: report(name, df) for name, df in exports.items()})


def _deduplicated_deliveries(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Return deduplicated orders with only their status, delivery timestamps and ``extra_cols``."""
    raw_df = ParquetFolder(spark, data_dir)["raw_orders"]
    return tables.kept_orders(
        raw_df.select(ROW_NO, ORDER_ID, STATUS, *extra_cols, *DELIVERY_TIMESTAMPS)
    )


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's shape and the position and data type of its columns."""
    summary_df = _report_per_export(
        spark, data_dir, EXPORT_COLUMNS, lambda _, df: describe_columns(df)
    )
    return summary_df.drop("null_count")


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and rate of missing values for every column of every export."""
    return _report_per_export(
        spark, data_dir, EXPORT_COLUMNS, lambda _, df: missing_profile(df)
    )


def invalid_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the timestamps that cleaning cannot parse, so they can be corrected upstream."""
    return _report_per_export(
        spark,
        data_dir,
        _TIMESTAMP_COLUMNS,
        lambda name, df: unreadable_times(df, _TIMESTAMP_COLUMNS[name]),
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows, rows removed by cleaning and remaining rows per export.

    Products are counted after the translation join, so a category listed twice adds duplicates.
    """
    exports = ParquetFolder(spark, data_dir).select(EXPORT_COLUMNS)
    translations_df = exports.pop("raw_category_translation")
    products_df = join_first_translation(exports.pop("raw_products"), translations_df)
    reports = {
        name: duplicate_report(df, EXPORT_IDS.get(name)) for name, df in exports.items()
    }
    reports["raw_products"] = duplicate_report(
        products_df, "product_id", col(TRANSLATED_ROW_COUNT)
    )
    return stack_tables(reports)


def approx_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each export's row count after deduplication, in a single scan."""
    return _report_per_export(
        spark,
        data_dir,
        _DEDUPLICATED_EXPORTS,
        lambda name, df: estimate_duplicates(df, EXPORT_IDS.get(name)),
    )


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs with conflicting duplicates, where keeping the first row loses information."""
    return _report_per_export(
        spark,
        data_dir,
        EXPORT_IDS,
        lambda name, df: find_conflicting_ids(df, EXPORT_IDS[name]),
    )


def untranslated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List product categories without an English translation, with their product row counts."""
    exports = ParquetFolder(spark, data_dir)
    return find_untranslated_categories(
        exports["raw_products"], exports["raw_category_translation"]
    )


def outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, outlier bounds and outlier counts for every numeric column."""
    return OutlierProfiler(
        ParquetFolder(spark, data_dir).select(_NUMERIC_EXPORTS)
    ).summary()


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and outlier bounds per numeric column, with exact out-of-bounds counts."""
    return OutlierProfiler(
        ParquetFolder(spark, data_dir).select(_NUMERIC_EXPORTS)
    ).estimated_summary()


def outlier_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every numeric value outside its column's outlier bounds."""
    return OutlierProfiler(
        ParquetFolder(spark, data_dir).select(_NUMERIC_EXPORTS)
    ).outliers()


def city_spelling_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city name variants in customers, sellers and geolocation that normalize to one name."""
    cities_df = _report_per_export(
        spark,
        data_dir,
        _CITY_COLUMNS,
        lambda name, df: df.select(_CITY_COLUMNS[name]).toDF("city"),
    )
    return find_case_variants(cities_df, "city")


def fill_effect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the initial, filled, introduced and remaining nulls for each imputed column."""
    exports = ParquetFolder(spark, data_dir)
    products_df = tables.deduplicate_products(
        exports["raw_products"], exports["raw_category_translation"]
    )
    orders_df = materialize(
        _deduplicated_deliveries(spark, data_dir, PURCHASED_AT, APPROVED_AT).drop(
            ORDER_ID
        )
    )
    reviews_df = tables.deduplicate_rows(exports["raw_reviews"])
    return union_all(
        [
            imputation_report(products_df, tables.fill_category, [ENGLISH_CATEGORY]),
            imputation_report(
                orders_df, tables.fill_order_times, [APPROVED_AT, *DELIVERY_TIMESTAMPS]
            ),
            imputation_report(
                reviews_df, tables.fill_review_texts, list(tables.REVIEW_PLACEHOLDERS)
            ),
        ]
    )


def filled_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List median-imputed delivery timestamps, flagging those earlier than the purchase."""
    orders_df = materialize(_deduplicated_deliveries(spark, data_dir, PURCHASED_AT))
    imputed_exprs = {
        name: when(col(name).isNull(), col(f"filled_{name}"))
        for name in DELIVERY_TIMESTAMPS
    }
    imputed_value = col("value")
    return (
        unpivot_values(
            with_group_medians(orders_df, STATUS, DELIVERY_TIMESTAMPS),
            imputed_exprs,
            [ORDER_ID, STATUS, PURCHASED_AT],
        )
        .where(imputed_value.isNotNull())
        .select(
            ORDER_ID,
            "column_name",
            STATUS,
            PURCHASED_AT,
            imputed_value.alias("filled_time"),
            flag(imputed_value < col(PURCHASED_AT)).alias("before_purchase"),
        )
    )


def approx_status_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-status median delivery timestamps used for imputation, in a single pass."""
    medians_df = estimate_group_medians(
        _deduplicated_deliveries(spark, data_dir), STATUS, DELIVERY_TIMESTAMPS
    )
    return medians_df.withColumnRenamed("median", "median_time")


def incomplete_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned rows dropped for nulls before the join, and report the columns responsible."""
    cleaners = [tables.CLEANERS[table] for table in FEATURE_INPUTS]
    exports = ParquetFolder(spark, data_dir).select(
        cleaner.inputs[0] for cleaner in cleaners
    )
    profiles = {
        cleaner.function.__name__: incomplete_row_profile(cleaner(exports))
        for cleaner in cleaners
    }
    return stack_tables(profiles, "cleaner")


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned child rows (after deduplication) and unmatched parents per foreign key."""
    export_names = dict.fromkeys(
        name for relation in _FOREIGN_KEYS.values() for name in relation[:2]
    )
    exports = ParquetFolder(spark, data_dir).select(export_names)
    coverage = {
        relation: join_coverage(
            tables.deduplicate_rows(exports[child], EXPORT_IDS.get(child)),
            exports[parent],
            join_key,
        )
        for relation, (child, parent, join_key) in _FOREIGN_KEYS.items()
    }
    return stack_tables(coverage, "relation")


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose cleaned payment and item totals differ by over a cent or lack an amount."""
    exports = ParquetFolder(spark, data_dir)
    items_df, payments_df = (
        tables.CLEANERS[name](exports) for name in (tables.ITEMS, tables.PAYMENTS)
    )
    return find_unreconciled_orders(exports["raw_orders"], items_df, payments_df)
