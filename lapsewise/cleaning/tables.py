"""Transformations that build the eight cleaned tables from the raw exports.

Deduplication always compares raw values, before normalization or imputation, so rows that differ
only in case or in a null that is later filled are all retained. Extra columns pass through.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, upper

from lapsewise.cleaning.audit import NO_AUDIT, Audit
from lapsewise.cleaning.categories import (
    TRANSLATED_ROW_COUNT,
    join_first_translation,
    find_untranslated_categories,
)
from lapsewise.functions.text import title_case
from lapsewise.functions.times import DEFAULT_TIME_FORMATS, from_nanoseconds, parse_time
from lapsewise.operators.columns import require_columns
from lapsewise.operators.duplicates import group_duplicates, select_deduplicated_rows
from lapsewise.operators.imputation import fill_with_group_medians
from lapsewise.operators.profiling import unreadable_times
from lapsewise.schema import (
    APPROVED_AT,
    CATEGORY,
    CUSTOMER_ID,
    DELIVERY_TIMESTAMPS,
    ENGLISH_CATEGORY,
    EXPORT_COLUMNS,
    ITEM_TIMESTAMPS,
    ORDER_ID,
    ORDER_TIMESTAMPS,
    PERSON_ID,
    PURCHASED_AT,
    ROW_NO,
    STATUS,
)
from lapsewise.sources.scratch import materialize

# Placeholders for null strings.
UNKNOWN_CATEGORY = "Unknown"
REVIEW_PLACEHOLDERS = {
    "review_comment_title": "No Title",
    "review_comment_message": "No Message",
}


def deduplicate_rows(
    raw_df: DataFrame,
    key: str | None = None,
    audit: Audit = NO_AUDIT,
    weight: Column | None = None,
) -> DataFrame:
    """Keep the first row per key, or distinct rows if no key is given, and drop the row number."""
    groups_df = group_duplicates(
        raw_df if key else raw_df.drop(ROW_NO), key, weight=weight
    )
    return select_deduplicated_rows(audit.count_duplicates(groups_df.drop(ROW_NO)))


def with_parsed_timestamps(
    df: DataFrame, columns: Sequence[str], layouts: Sequence[str] = DEFAULT_TIME_FORMATS
) -> DataFrame:
    """Convert the given columns to ``timestamp_ntz``, skipping any that are absent.

    Unparseable strings become null. Bigint columns are treated as nanosecond timestamps, which
    Spark reads as that type.
    """
    dtypes = dict(df.dtypes)

    def to_timestamp_ntz(name: str) -> Column:
        if dtypes[name] == "string":
            return parse_time(col(name), layouts)
        if dtypes[name] == "bigint":
            return from_nanoseconds(col(name))
        return col(name).cast("timestamp_ntz")

    return df.withColumns(
        {name: to_timestamp_ntz(name) for name in columns if name in dtypes}
    )


def normalize_location(df: DataFrame, prefix: str) -> DataFrame:
    """Convert ``<prefix>_city`` to title case and ``<prefix>_state`` to upper case."""
    city_col = f"{prefix}_city"
    state_col = f"{prefix}_state"
    return df.withColumns(
        {city_col: title_case(col(city_col)), state_col: upper(state_col)}
    )


def normalize_payment_type(payments: DataFrame) -> DataFrame:
    """Convert the payment type to title case."""
    return payments.withColumn("payment_type", title_case(col("payment_type")))


def deduplicate_products(
    raw_df: DataFrame, translations: DataFrame, audit: Audit = NO_AUDIT
) -> DataFrame:
    """Keep the first row per product and add its English category name where available."""
    joined_df = join_first_translation(raw_df, translations)
    return deduplicate_rows(
        joined_df, "product_id", audit, col(TRANSLATED_ROW_COUNT)
    ).drop(TRANSLATED_ROW_COUNT)


def fill_category(products: DataFrame) -> DataFrame:
    """Fill null English categories with the untranslated name, falling back to a placeholder."""
    category = coalesce(ENGLISH_CATEGORY, CATEGORY, lit(UNKNOWN_CATEGORY))
    return products.withColumn(ENGLISH_CATEGORY, category)


def fill_review_texts(reviews: DataFrame) -> DataFrame:
    """Fill null titles and messages with placeholders. Blank strings are left unchanged."""
    return reviews.fillna(REVIEW_PLACEHOLDERS)


def kept_orders(
    raw_df: DataFrame,
    audit: Audit = NO_AUDIT,
    layouts: Sequence[str] = DEFAULT_TIME_FORMATS,
) -> DataFrame:
    """Keep the first row per order, with parsed timestamps and no imputation.

    Deduplication compares only the key, so timestamps are parsed first and take just eight bytes
    each in the shuffle.
    """
    return deduplicate_rows(
        with_parsed_timestamps(raw_df, ORDER_TIMESTAMPS, layouts), ORDER_ID, audit
    )


def fill_order_times(orders: DataFrame) -> DataFrame:
    """Impute approval time from purchase time, and delivery times from the median per status.

    The median is taken over timestamps, not durations, so it may precede the order's purchase time.
    Delivery times are set to null for orders with a null status. The input is scanned twice.
    """
    imputed_df = fill_with_group_medians(orders, STATUS, DELIVERY_TIMESTAMPS)
    return imputed_df.withColumn(APPROVED_AT, coalesce(APPROVED_AT, PURCHASED_AT))


def clean_products(
    raw_df: DataFrame, translations: DataFrame, audit: Audit = NO_AUDIT
) -> DataFrame:
    """Deduplicate products, add a title-cased English category, and drop measurement columns."""
    audit.add_finding(
        "untranslated_categories", find_untranslated_categories(raw_df, translations)
    )
    unused_columns = [
        name for name in EXPORT_COLUMNS["raw_products"] if name != "product_id"
    ]
    return (
        deduplicate_products(raw_df, translations, audit)
        .transform(audit.count_missing, "before_filling")
        .transform(fill_category)
        .withColumn(ENGLISH_CATEGORY, title_case(col(ENGLISH_CATEGORY)))
        .drop(*unused_columns)
        .transform(audit.count_missing, "cleaned")
    )


def clean_customers(raw_df: DataFrame, audit: Audit = NO_AUDIT) -> DataFrame:
    """Keep the first row per customer ID and normalize city and state casing."""
    customers = normalize_location(
        deduplicate_rows(raw_df, CUSTOMER_ID, audit), "customer"
    )
    return audit.count_missing(customers, "cleaned")


def clean_geolocation(raw_df: DataFrame, audit: Audit = NO_AUDIT) -> DataFrame:
    """Drop exact duplicate geolocation rows and normalize city and state casing."""
    locations = normalize_location(deduplicate_rows(raw_df, audit=audit), "geolocation")
    return audit.count_missing(locations, "cleaned")


def clean_order_items(
    raw_df: DataFrame,
    audit: Audit = NO_AUDIT,
    layouts: Sequence[str] = DEFAULT_TIME_FORMATS,
) -> DataFrame:
    """Drop exact duplicate order items and parse the shipping deadline as a timestamp."""
    audit.add_finding(
        "unreadable_times", unreadable_times(raw_df, ITEM_TIMESTAMPS, layouts)
    )
    items = with_parsed_timestamps(
        deduplicate_rows(raw_df, audit=audit), ITEM_TIMESTAMPS, layouts
    )
    return audit.count_missing(items, "cleaned")


def clean_payments(raw_df: DataFrame, audit: Audit = NO_AUDIT) -> DataFrame:
    """Drop exact duplicate payments and convert the payment type to title case."""
    return audit.count_missing(
        normalize_payment_type(deduplicate_rows(raw_df, audit=audit)), "cleaned"
    )


def clean_reviews(raw_df: DataFrame, audit: Audit = NO_AUDIT) -> DataFrame:
    """Drop exact duplicate reviews and fill null titles and messages. Timestamps remain strings."""
    return (
        deduplicate_rows(raw_df, audit=audit)
        .transform(audit.count_missing, "before_filling")
        .transform(fill_review_texts)
        .transform(audit.count_missing, "cleaned")
    )


def clean_sellers(raw_df: DataFrame, audit: Audit = NO_AUDIT) -> DataFrame:
    """Keep the first row per seller and normalize city and state casing."""
    sellers = normalize_location(deduplicate_rows(raw_df, "seller_id", audit), "seller")
    return audit.count_missing(sellers, "cleaned")


def clean_orders(
    raw_df: DataFrame,
    audit: Audit = NO_AUDIT,
    layouts: Sequence[str] = DEFAULT_TIME_FORMATS,
) -> DataFrame:
    """Keep the first row per order, parse timestamps, and impute approval and delivery times."""
    audit.add_finding(
        "unreadable_times", unreadable_times(raw_df, ORDER_TIMESTAMPS, layouts)
    )
    return (
        kept_orders(raw_df, audit, layouts)
        .transform(audit.count_missing, "before_filling")
        .transform(materialize)
        .transform(fill_order_times)
        .transform(audit.count_missing, "cleaned")
    )


# Columns each export needs for cleaning or for downstream joins.
REQUIRED_COLUMNS = {
    "raw_products": ("product_id", CATEGORY),
    "raw_category_translation": (CATEGORY, ENGLISH_CATEGORY),
    "raw_customers": (CUSTOMER_ID, PERSON_ID, "customer_city", "customer_state"),
    "raw_geolocation": ("geolocation_city", "geolocation_state"),
    "raw_order_items": (ORDER_ID, *ITEM_TIMESTAMPS),
    "raw_payments": (ORDER_ID, "payment_type", "payment_installments", "payment_value"),
    "raw_reviews": ("review_id", ORDER_ID, "review_score", *REVIEW_PLACEHOLDERS),
    "raw_sellers": ("seller_id", "seller_city", "seller_state"),
    "raw_orders": (ORDER_ID, CUSTOMER_ID, STATUS, *ORDER_TIMESTAMPS),
}


def read_validated_export(exports: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Return the named export after validating that it has the required columns."""
    require_columns(exports[name], [ROW_NO, *REQUIRED_COLUMNS[name]], name)
    return exports[name]


@dataclass(frozen=True)
class Cleaner:
    """A cleaning function and the names of its input exports, in argument order."""

    function: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    reads_times: bool = False

    def __call__(
        self,
        exports: Mapping[str, DataFrame],
        audit: Audit = NO_AUDIT,
        layouts: Sequence[str] = DEFAULT_TIME_FORMATS,
    ) -> DataFrame:
        input_dfs = (read_validated_export(exports, name) for name in self.inputs)
        return self.function(
            *input_dfs, audit, *([layouts] if self.reads_times else [])
        )


PRODUCTS = "cleaned_product_table"
CUSTOMERS = "cleaned_customer_table"
GEOLOCATION = "cleaned_geolocation_table"
ITEMS = "cleaned_order_items_table"
PAYMENTS = "cleaned_order_payments_table"
REVIEWS = "cleaned_reviews_table"
SELLERS = "cleaned_sellers_table"
ORDERS = "cleaned_orders_table"

CLEANERS = {
    PRODUCTS: Cleaner(clean_products, ("raw_products", "raw_category_translation")),
    CUSTOMERS: Cleaner(clean_customers, ("raw_customers",)),
    GEOLOCATION: Cleaner(clean_geolocation, ("raw_geolocation",)),
    ITEMS: Cleaner(clean_order_items, ("raw_order_items",), reads_times=True),
    PAYMENTS: Cleaner(clean_payments, ("raw_payments",)),
    REVIEWS: Cleaner(clean_reviews, ("raw_reviews",)),
    SELLERS: Cleaner(clean_sellers, ("raw_sellers",)),
    ORDERS: Cleaner(clean_orders, ("raw_orders",), reads_times=True),
}
