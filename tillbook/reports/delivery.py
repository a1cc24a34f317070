"""Delivery performance and customer rating reports.

Delivery time is measured from order to delivery, using the order's dates. Transit time is measured
from shipping to delivery, using the shipment's dates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    percentile,
    when,
)

from tillbook.features.orders import LATE_AFTER_DAYS, delivery_days, filter_sales
from tillbook.functions.bands import DELIVERY_BANDS
from tillbook.functions.numbers import mean, percent_of_rows, decimal_divide, ratio
from tillbook.operators.joins import lookup_join

# The dashboard treats longer delivery times as data errors.
MAX_CHARTED_DAYS = 100

# Box plot whiskers extend at most this many interquartile ranges beyond Q1 and Q3.
WHISKER_IQR_MULTIPLIER = 1.5


def shipping_performance(shipping: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute cost, delivery time and late rate per method; undelivered counts as not late."""
    return (
        _with_delivery_days(shipping, orders)
        .groupBy("shipping_method")
        .agg(
            count("*").alias("shipments"),
            mean("shipping_cost").alias("avg_shipping_cost"),
            mean("delivery_days").alias("avg_delivery_days"),
            percent_of_rows(col("delivery_days") > LATE_AFTER_DAYS).alias(
                "late_delivery_rate_pct"
            ),
        )
    )


def shipping_speed_bands(shipping: DataFrame, orders: DataFrame) -> DataFrame:
    """Bucket each shipping method by its mean delivery time."""
    return shipping_performance(shipping, orders).select(
        "shipping_method",
        "shipments",
        "avg_delivery_days",
        DELIVERY_BANDS.label("avg_delivery_days").alias("delivery_bucket"),
    )


def transit_time_by_method(shipping: DataFrame) -> DataFrame:
    """Compute transit time, cost and late rate of delivered shipments per shipping method."""
    transit_days = datediff("delivery_date", "shipping_date")
    is_late = transit_days > LATE_AFTER_DAYS
    return (
        shipping.where(isnotnull("delivery_date"))
        .groupBy("shipping_method")
        .agg(
            count("*").alias("shipments"),
            mean(transit_days).alias("avg_transit_days"),
            mean("shipping_cost").alias("avg_shipping_cost"),
            count_if(is_late).alias("late_shipments"),
            percent_of_rows(is_late).alias("late_delivery_rate_pct"),
        )
    )


def delivery_days_box_stats(shipping: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute delivery time quartiles, whiskers and outlier counts per shipping method.

    Shipments are first counted per number of delivery days, so the exact quartiles are computed
    on a small frequency table with one row per method and day count.
    """
    days = col("delivery_days")
    shipment_count = col("count")
    counts = (
        _with_delivery_days(shipping, orders)
        .where(days.isNotNull())
        .groupBy("shipping_method", "delivery_days")
        .count()
    )
    quartiles = percentile(days, [0.25, 0.5, 0.75], shipment_count)
    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    fence_offset = (q3 - q1) * WHISKER_IQR_MULTIPLIER
    is_inlier = days.between(q1 - fence_offset, q3 + fence_offset)
    return (
        counts.withColumn(
            "quartiles", quartiles.over(Window.partitionBy("shipping_method"))
        )
        .groupBy("shipping_method")
        .agg(
            F.sum(shipment_count).alias("shipments"),
            F.min(days).alias("min_days"),
            F.max(q1).alias("q1_days"),
            F.max(median).alias("median_days"),
            F.max(q3).alias("q3_days"),
            F.max(days).alias("max_days"),
            F.min(when(is_inlier, days)).alias("lower_whisker"),
            F.max(when(is_inlier, days)).alias("upper_whisker"),
            F.sum(when(is_inlier, 0).otherwise(shipment_count)).alias("outliers"),
        )
    )


def state_delivery_review(orders: DataFrame) -> DataFrame:
    """Compute delivery time per state, flagging those above average in both volume and time.

    Flagged states are where more fulfilment capacity would help the most customers.
    """
    global_window = Window.partitionBy()
    per_state = (
        filter_sales(orders)
        .groupBy("state")
        .agg(
            count("*").alias("orders"),
            count("delivery_days").alias("delivered_orders"),
            F.sum("delivery_days").alias("days"),
        )
    )
    total_days, total_delivered = (
        F.sum(name).over(global_window) for name in ("days", "delivered_orders")
    )
    is_high_volume = col("orders") > avg("orders").over(global_window)
    is_slow = decimal_divide("days", "delivered_orders") > decimal_divide(
        total_days, total_delivered
    )
    return per_state.select(
        "state",
        "orders",
        "delivered_orders",
        ratio("days", "delivered_orders").alias("avg_delivery_days"),
        ratio(total_days, total_delivered).alias("overall_avg_delivery_days"),
        coalesce(is_high_volume & is_slow, lit(False)).alias("needs_capacity"),
    )


def rating_by_category(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the mean rating and review count per product category."""
    return (
        lookup_join(reviews, products.select("product_id", "category"), "product_id")
        .groupBy("category")
        .agg(mean("rating").alias("avg_rating"), count("*").alias("review_count"))
    )


def rating_vs_delivery_time(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate ratings per delivery time band, limited to the dashboard's charted range."""
    return (
        _with_delivery_days(reviews, orders)
        .where(col("delivery_days").between(0, MAX_CHARTED_DAYS))
        .groupBy(DELIVERY_BANDS.label("delivery_days").alias("delivery_bucket"))
        .agg(mean("rating").alias("avg_rating"), count("*").alias("review_count"))
    )


def rating_by_delivery_speed(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate ratings per delivery time band, including deliveries over `MAX_CHARTED_DAYS`."""
    return (
        _with_delivery_days(reviews, orders)
        .where(isnotnull("delivery_days"))
        .groupBy(DELIVERY_BANDS.label("delivery_days").alias("delivery_bucket"))
        .agg(
            F.min("delivery_days").alias("min_delivery_days"),
            count("*").alias("reviews"),
            mean("rating").alias("avg_rating"),
        )
    )


def _with_delivery_days(order_level_df: DataFrame, orders: DataFrame) -> DataFrame:
    delivery_times = orders.select("order_id", delivery_days().alias("delivery_days"))
    return order_level_df.join(delivery_times, "order_id")
