"""Payment method and reconciliation reports. Cancelled orders are included."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from tillbook.functions.numbers import percent, total_if
from tillbook.schemas import MONEY

SUCCESS = "Success"
FAILED = "Failed"

# Largest difference between the charged amount and order revenue that still reconciles.
TOLERANCE = Decimal("0.05")


def payment_method_performance(orders: DataFrame) -> DataFrame:
    """Aggregate order count and revenue per payment method."""
    return (
        orders.where(isnotnull("payment_method"))
        .groupBy("payment_method")
        .agg(
            count("*").alias("orders"), F.sum("revenue").cast("double").alias("revenue")
        )
    )


def payment_status_breakdown(orders: DataFrame) -> DataFrame:
    """Count orders per payment method and status, excluding rows where either is null."""
    group_cols = ["payment_method", "payment_status"]
    return orders.dropna(subset=group_cols).groupBy(*group_cols).count()


def payment_channel_health(payments: DataFrame) -> DataFrame:
    """Compute each payment method's share of collected revenue and its failure rate."""
    is_successful = col("payment_status") == SUCCESS
    per_method = payments.groupBy("payment_method").agg(
        count("*").alias("total_transactions"),
        count_if(is_successful).alias("successful_transactions"),
        count_if(col("payment_status") == FAILED).alias("failed_transactions"),
        total_if(is_successful, "payment_amount").alias("takings"),
    )
    return per_method.withColumns(
        {
            "revenue": col("takings").cast("double"),
            "pct_of_revenue": percent(
                "takings", F.sum("takings").over(Window.partitionBy())
            ),
            "failed_rate_pct": percent("failed_transactions", "total_transactions"),
        }
    ).drop("takings")


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders with no payment, or whose payments differ from revenue beyond `TOLERANCE`."""
    charges = payments.groupBy("order_id").agg(
        count("*").alias("payment_count"),
        F.sum("payment_amount").alias("charged_amount"),
    )
    difference = col("charged_amount") - col("revenue")
    discrepancy_type = (
        when(col("payment_count") == 0, "no_payment")
        .when(difference > TOLERANCE, "overcharged")
        .when(difference < -TOLERANCE, "undercharged")
    )
    return (
        orders.join(charges, "order_id", "left")
        .fillna(0, ["payment_count", "charged_amount"])
        .select(
            "order_id",
            discrepancy_type.alias("finding"),
            "payment_count",
            col("charged_amount").cast(MONEY),
            col("revenue").alias("order_revenue"),
            difference.cast(MONEY).alias("difference"),
        )
        .where(isnotnull("finding"))
    )
