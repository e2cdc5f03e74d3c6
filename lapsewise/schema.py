"""Schemas of the marketplace exports and column names shared across jobs."""

from collections.abc import Mapping

# Metadata column: the row's position in its export, used to choose which duplicate to keep.
ROW_NO = "row_no"

ORDER_ID = "order_id"
CUSTOMER_ID = "customer_id"
# One person can have many customer records; labels and features are keyed by this ID.
PERSON_ID = "customer_unique_id"
STATUS = "order_status"
CATEGORY = "product_category_name"
ENGLISH_CATEGORY = "product_category_name_english"

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
ORDER_TIMESTAMPS = (
    PURCHASED_AT,
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
)
DELIVERY_TIMESTAMPS = (SHIPPED_AT, DELIVERED_AT)
ITEM_TIMESTAMPS = ("shipping_limit_date",)

LABEL = "is_churned"
ORDER_COUNT = "customer_lifetime_orders"
SPENDING = "customer_avg_order_value"
RECENCY = "customer_days_since_last_order"
INSTALLMENTS = "customer_avg_installments"
REVIEW_SCORE = "avg_review_score"
REVIEW_COUNT = "total_reviews"
CUSTOMER_FEATURES = (
    ORDER_COUNT,
    SPENDING,
    RECENCY,
    INSTALLMENTS,
    REVIEW_SCORE,
    REVIEW_COUNT,
)
FEATURE_COLUMNS = {
    PERSON_ID: "string",
    ORDER_COUNT: "bigint",
    SPENDING: "double",
    RECENCY: "bigint",
    INSTALLMENTS: "double",
    REVIEW_SCORE: "double",
    REVIEW_COUNT: "bigint",
    LABEL: "int",
}
# Recency is excluded to avoid target leakage: the label is derived from it.
MODEL_FEATURES = (ORDER_COUNT, SPENDING, INSTALLMENTS, REVIEW_SCORE)

# Columns and types of each export as loaded. Timestamps are strings until parsed during cleaning.
EXPORT_COLUMNS = {
    "raw_orders": {
        ORDER_ID: "string",
        CUSTOMER_ID: "string",
        STATUS: "string",
        **dict.fromkeys(ORDER_TIMESTAMPS, "string"),
    },
    "raw_customers": {
        CUSTOMER_ID: "string",
        PERSON_ID: "string",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
    },
    "raw_order_items": {
        ORDER_ID: "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "string",
        "price": "double",
        "freight_value": "double",
    },
    "raw_payments": {
        ORDER_ID: "string",
        "payment_sequential": "bigint",
        "payment_type": "string",
        "payment_installments": "bigint",
        "payment_value": "double",
    },
    "raw_reviews": {
        "review_id": "string",
        ORDER_ID: "string",
        "review_score": "bigint",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "string",
        "review_answer_timestamp": "string",
    },
    "raw_products": {
        "product_id": "string",
        CATEGORY: "string",
        "product_name_lenght": "bigint",
        "product_description_lenght": "bigint",
        "product_photos_qty": "bigint",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
    "raw_sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "bigint",
        "seller_city": "string",
        "seller_state": "string",
    },
    "raw_geolocation": {
        "geolocation_zip_code_prefix": "bigint",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "raw_category_translation": {CATEGORY: "string", ENGLISH_CATEGORY: "string"},
}

TYPED_ORDER_COLUMNS = EXPORT_COLUMNS["raw_orders"] | dict.fromkeys(
    ORDER_TIMESTAMPS, "timestamp_ntz"
)

# Deduplication key for each export. Unlisted exports are deduplicated on all columns.
EXPORT_IDS = {
    "raw_orders": ORDER_ID,
    "raw_customers": CUSTOMER_ID,
    "raw_products": "product_id",
    "raw_sellers": "seller_id",
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def export_schema(export_name: str) -> str:
    """Return the DDL schema of a loaded export, including the row number column."""
    return to_ddl({ROW_NO: "bigint", **EXPORT_COLUMNS[export_name]})
