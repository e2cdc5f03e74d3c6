"""Consistency checks for values that parse correctly and pass cleaning but contradict each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, when

from lapsewise.functions.aggregates import total
from lapsewise.operators.columns import union_all
from lapsewise.schema import ORDER_ID

# Allow a one-cent difference, plus half a cent for rounding error in the sums.
AMOUNT_TOLERANCE = 0.015


def find_unreconciled_orders(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    tolerance: float = AMOUNT_TOLERANCE,
) -> DataFrame:
    """Return orders whose payments do not match the total price and freight of their items.

    ``problem`` is 'missing_amount' if a null price, freight or payment prevents reconciliation,
    and otherwise 'no_items', 'no_payment', 'overpaid' or 'underpaid'. A mistyped amount propagates
    to the buyer's spend and may cause them to be dropped from the training set as an outlier.
    """
    amounts = union_all(
        [
            orders.select(ORDER_ID, lit(True).alias("is_order")),
            items.select(
                ORDER_ID, (col("price") + col("freight_value")).alias("billed")
            ),
            payments.select(ORDER_ID, col("payment_value").alias("paid")),
        ]
    )
    billed = total(col("billed"))
    paid = total(col("paid"))
    has_missing_amount = expr(
        "bool_or(is_order IS NULL AND billed IS NULL AND paid IS NULL)"
    )
    is_unreconciled = has_missing_amount | (F.abs(paid - billed) > tolerance)
    problem = (
        when(has_missing_amount, "missing_amount")
        .when(count("billed") == 0, "no_items")
        .when(count("paid") == 0, "no_payment")
        .when(paid > billed, "overpaid")
        .otherwise("underpaid")
    )
    return (
        amounts.where(col(ORDER_ID).isNotNull())
        .groupBy(ORDER_ID)
        .agg(
            billed.alias("billed_total"),
            paid.alias("paid_total"),
            problem.alias("problem"),
            (bool_or("is_order") & is_unreconciled).alias("is_unbalanced"),
        )
        .where("is_unbalanced")
        .drop("is_unbalanced")
    )
