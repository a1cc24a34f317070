"""Customer-level features aggregated from purchase history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, datediff, lit, when

from tillbook import schemas
from tillbook.features.orders import filter_sales
from tillbook.functions.numbers import (
    round_to_cents,
    try_cast_money,
    decimal_divide,
    sum_money,
)

ZERO_FILL_COLUMNS = (
    "order_count",
    "total_revenue",
    "total_profit",
    "average_order_value",
    "customer_tenure_days",
)

# Input features for customer scoring and lifetime value.
PURCHASE_HISTORY_COLUMNS = (
    "customer_id",
    "order_count",
    "total_revenue",
    "last_order_date",
    "average_order_value",
    "customer_tenure_days",
)


def aggregate_purchases(
    orders: DataFrame, *extra_aggs: Column, only: Column | None = None
) -> DataFrame:
    """Aggregate sales per customer: order count, revenue, order dates and any `extra_aggs`.

    The optional `only` condition filters the built-in aggregates; `extra_aggs` still cover all sales.
    """
    is_included = lit(True) if only is None else only
    order_date = when(is_included, col("order_date"))
    totals = (
        filter_sales(orders)
        .groupBy("customer_id")
        .agg(
            count_if(is_included).alias("order_count"),
            sum_money(orders, "revenue", is_included).alias("total_revenue"),
            F.min(order_date).alias("first_order_date"),
            F.max(order_date).alias("last_order_date"),
            *extra_aggs,
        )
    )
    tenure = datediff("last_order_date", "first_order_date")
    return totals.withColumns(
        {
            "average_order_value": round_to_cents(
                decimal_divide(try_cast_money("total_revenue"), "order_count")
            ),
            "customer_tenure_days": coalesce(tenure, lit(0)),
        }
    )


def build_customer_features(
    customers: DataFrame, orders: DataFrame, num_buckets: int = 0
) -> DataFrame:
    """Return every registered customer with their sales aggregates, zero-filled if they have none.

    If `customers` is bucketed, pass `num_buckets` so that only the narrower aggregates are shuffled.
    """
    totals = aggregate_purchases(
        orders,
        sum_money(orders, "profit").alias("total_profit"),
        avg("delivery_days").alias("avg_delivery_days"),
    )
    if num_buckets:
        totals = totals.repartition(num_buckets, "customer_id")
    return (
        customers.join(totals, "customer_id", "left")
        .withColumns({name: coalesce(name, lit(0)) for name in ZERO_FILL_COLUMNS})
        .withColumn("is_repeat_customer", col("order_count") > 1)
        .to(schemas.CUSTOMER_FEATURES)
    )


def filter_active_customers(customer_features: DataFrame) -> DataFrame:
    """Return the customers with at least one sale."""
    return customer_features.where(col("order_count") > 0)
