"""Jobs that clean a single export or apply a single cleaning step.

Each ``clean_*`` job validates its columns, writes ``cleaned_<name>_table.parquet`` and a report,
overwriting any previous output, and returns the table read back from storage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsewise.cleaning import tables
from lapsewise.cleaning.categories import join_all_translations
from lapsewise.cleaning.run import run_cleaning, write_deduplicated
from lapsewise.functions.times import STANDARD_TIME_FORMAT
from lapsewise.operators.imputation import with_group_medians
from lapsewise.operators.missing import normalize_nulls
from lapsewise.operators.outliers import remove_outliers
from lapsewise.operators.profiling import unreadable_times, with_timestamp_parse_counts
from lapsewise.schema import (
    CATEGORY,
    CUSTOMER_ID,
    ENGLISH_CATEGORY,
    ORDER_ID,
    ORDER_TIMESTAMPS,
    ROW_NO,
)
from lapsewise.sources.parquet import ParquetFolder, write_table
from lapsewise.sources.scratch import resolve_output_path

COMMON_TIMESTAMP_FORMATS = (
    STANDARD_TIME_FORMAT,
    "yyyy-MM-dd'T'HH:mm:ss",
    "dd/MM/yyyy HH:mm",
    "yyyy-MM-dd",
)


def _clean(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: str
) -> DataFrame:
    output_path = resolve_output_path(spark, output_dir)
    run_cleaning(ParquetFolder(spark, data_dir), output_path, [table])
    return ParquetFolder(spark, output_path)[table]


def clean_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign one English category per product, with fallbacks if untranslated or missing."""
    return _clean(spark, data_dir, output_dir, tables.PRODUCTS)


def clean_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the first record per customer ID and normalize city and state casing."""
    return _clean(spark, data_dir, output_dir, tables.CUSTOMERS)


def clean_geolocation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate geolocation records and normalize city and state casing."""
    return _clean(spark, data_dir, output_dir, tables.GEOLOCATION)


def clean_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate order items and parse the shipping deadline as a timestamp."""
    return _clean(spark, data_dir, output_dir, tables.ITEMS)


def clean_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate payments and convert the payment type to title case."""
    return _clean(spark, data_dir, output_dir, tables.PAYMENTS)


def clean_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate reviews and fill missing titles and messages with placeholders."""
    return _clean(spark, data_dir, output_dir, tables.REVIEWS)


def clean_sellers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the first record per seller and normalize city and state casing."""
    return _clean(spark, data_dir, output_dir, tables.SELLERS)


def clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the first row per order, parse timestamps and impute approval and delivery times."""
    return _clean(spark, data_dir, output_dir, tables.ORDERS)


def clean_with_time_layouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layouts: Sequence[str] = COMMON_TIMESTAMP_FORMATS,
) -> DataFrame:
    """Clean orders like :func:`clean_orders`, accepting any timestamp format in ``layouts``.

    Each order includes counts of timestamps that needed a fallback format and of those that
    failed to parse. Parse failures are written to the ``unreadable_times`` table.
    """
    raw_df = tables.read_validated_export(ParquetFolder(spark, data_dir), "raw_orders")
    with_counts_df = with_timestamp_parse_counts(raw_df, ORDER_TIMESTAMPS, layouts)
    output_path = resolve_output_path(spark, output_dir)
    orders_df = write_table(
        tables.clean_orders(with_counts_df, layouts=layouts), output_path, tables.ORDERS
    )
    write_table(
        unreadable_times(raw_df, ORDER_TIMESTAMPS, layouts),
        output_path,
        "unreadable_times",
    )
    return orders_df


def dedup_keep_last(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate customers by ID, keeping the last row in file order unchanged."""
    customers_df = ParquetFolder(spark, data_dir)["raw_customers"]
    output_path = resolve_output_path(spark, output_dir)
    return write_deduplicated(
        customers_df, CUSTOMER_ID, "last", output_path, "newest_customers"
    )


def dedup_keep_none(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep only the order items whose ``(order_id, order_item_id)`` key occurs exactly once."""
    items_df = ParquetFolder(spark, data_dir)["raw_order_items"]
    output_path = resolve_output_path(spark, output_dir)
    return write_deduplicated(
        items_df, [ORDER_ID, "order_item_id"], "none", output_path, "undisputed_items"
    )


def translate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join raw products to every English translation of their category."""
    exports = ParquetFolder(spark, data_dir)
    return join_all_translations(
        exports["raw_products"], exports["raw_category_translation"]
    ).select(
        "product_row_no", "translation_row_no", "product_id", CATEGORY, ENGLISH_CATEGORY
    )


def trim_payment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw payments whose amount is missing or outside the outlier bounds."""
    return remove_outliers(
        ParquetFolder(spark, data_dir)["raw_payments"], "payment_value"
    )


def fill_price_by_seller_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the seller's exact median price to each raw item and use it to impute missing prices."""
    items_df = ParquetFolder(spark, data_dir)["raw_order_items"].select(
        ROW_NO, "seller_id", "price"
    )
    return with_group_medians(normalize_nulls(items_df), "seller_id", ["price"])
