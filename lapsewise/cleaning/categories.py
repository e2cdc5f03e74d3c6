"""Translate product categories using an exact, null-safe join on the category name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count

from lapsewise.operators.duplicates import GROUP_SIZE, group_duplicates
from lapsewise.operators.joins import lookup
from lapsewise.schema import CATEGORY, ENGLISH_CATEGORY, ROW_NO

TRANSLATED_ROW_COUNT = "_translated_rows"


def join_all_translations(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Left join products to translations, with one row per match, or nulls if none matches."""
    return lookup(
        products.withColumnRenamed(ROW_NO, "product_row_no"),
        translations.withColumnRenamed(ROW_NO, "translation_row_no"),
        CATEGORY,
    )


def join_first_translation(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Left join each product row to the first translation listed for its category.

    ``TRANSLATED_ROW_COUNT`` holds the number of rows it would produce in :func:`join_all_translations`.
    """
    deduplicated = group_duplicates(translations, CATEGORY).drop(ROW_NO)
    return lookup(
        products,
        deduplicated.withColumnRenamed(GROUP_SIZE, TRANSLATED_ROW_COUNT),
        CATEGORY,
    ).fillna({TRANSLATED_ROW_COUNT: 1})


def find_untranslated_categories(
    products: DataFrame, translations: DataFrame
) -> DataFrame:
    """Return categories in use that have a missing or null translation, with product row counts."""
    translated = (
        translations.groupBy(CATEGORY)
        .agg(bool_and(col(ENGLISH_CATEGORY).isNotNull()).alias("is_complete"))
        .where("is_complete")
    )
    category_counts = products.groupBy(CATEGORY).agg(count("*").alias("product_rows"))
    return lookup(category_counts, translated, CATEGORY, "left_anti")
