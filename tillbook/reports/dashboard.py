"""Dashboard KPI cards and pre-aggregated page measures for every filter combination."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from tillbook.features.customers import filter_active_customers
from tillbook.features.orders import LATE_AFTER_DAYS
from tillbook.functions.bands import DASHBOARD_SPEND_BANDS
from tillbook.functions.numbers import cast_to_doubles, fraction, sum_amounts, total_if
from tillbook.operators.joins import cross_join_summaries
from tillbook.operators.slices import (
    sum_by_keys,
    cube_additive_measures,
    expand_grouping_sets,
)
from tillbook.reports.payments import FAILED
from tillbook.segments.rfm import CHAMPIONS

GLOBAL_FILTERS = ("year_month", "category", "state", "segment")

# Limits partition size: each task holds an aggregate per customer, month and category.
CUSTOMERS_PER_TASK = 20_000


def dashboard_measures(
    kpis: DataFrame, segments: DataFrame, shipping: DataFrame
) -> DataFrame:
    """Compute the unrounded KPI card measures from the KPI, segment and shipping extracts.

    `average_delivery_days` is an unweighted mean across shipping methods, regardless of volume.
    """
    totals = kpis.select(
        "total_revenue",
        "total_profit",
        "total_orders",
        "total_customers",
        fraction("total_revenue", "total_orders").alias("average_order_value"),
        fraction("total_profit", "total_revenue").alias("profit_margin"),
    )
    champions_revenue = total_if(col("segment") == CHAMPIONS, "monetary")
    loyalty_metrics = segments.agg(
        fraction(count_if(col("frequency") > 1), count("*")).alias(
            "repeat_customer_rate"
        ),
        fraction(champions_revenue, F.sum("monetary")).alias("champions_revenue_share"),
    )
    delivery_metrics = shipping.agg(
        avg("avg_delivery_days").alias("average_delivery_days")
    )
    return cross_join_summaries(totals, loyalty_metrics, delivery_metrics)


def dashboard_slices(sales_lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate sales measures for every combination of month, category, state and segment.

    A cube with two distinct counts would expand every line into 48 rows. Instead, lines are
    aggregated by order, then by customer, then by filter combination, counting rows at each
    level. State and segment are customer attributes, so the counts are additive across them.
    """
    amount_aggs = [sum_amounts(name).alias(name) for name in ("revenue", "profit")]
    per_order = (
        expand_grouping_sets(sales_lines, "category")
        .groupBy("order_id", "customer_id", "state", "year_month", "category")
        .agg(*amount_aggs)
    )
    per_month = per_order.groupBy("customer_id", "state", "year_month", "category").agg(
        *amount_aggs, count("*").alias("orders")
    )
    # Pre-aggregation removed customer skew, so the join and next groupBy can share a shuffle.
    num_partitions = 2 + segments.count() // CUSTOMERS_PER_TASK
    segment_lookup = segments.select("customer_id", "segment").repartition(
        num_partitions, "customer_id"
    )
    segmented = per_month.repartition(num_partitions, "customer_id").join(
        segment_lookup, "customer_id", "left"
    )
    per_customer = (
        expand_grouping_sets(segmented, "year_month")
        .groupBy("customer_id", *GLOBAL_FILTERS)
        .agg(*amount_aggs, F.sum("orders").alias("orders"))
        .drop("customer_id")
    )
    base_slices = sum_by_keys(
        per_customer.withColumn("customers", lit(1)), *GLOBAL_FILTERS
    )
    return with_sales_ratios(
        sum_by_keys(
            expand_grouping_sets(base_slices, "state", "segment"), *GLOBAL_FILTERS
        )
    )


def customer_page_slices(customer_clv: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate customer count, revenue and CLV for every segment, tier and state combination."""
    slices = cube_additive_measures(
        customer_clv.join(
            segments.select("customer_id", "segment"), "customer_id", "left"
        ),
        ["segment", "clv_tier", "state"],
        count("*").alias("customers"),
        F.sum("total_revenue").alias("revenue"),
        F.sum("clv").alias("total_clv"),
    )
    slices = slices.withColumn("average_clv", fraction("total_clv", "customers"))
    return slices.withColumns(cast_to_doubles("revenue", "total_clv"))


def product_page_slices(sales_lines: DataFrame) -> DataFrame:
    """Aggregate units, revenue, profit and margin for every combination of category and brand."""
    slices = cube_additive_measures(
        sales_lines,
        ["category", "brand"],
        F.sum("quantity").alias("units_sold"),
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
    )
    slices = slices.withColumn("profit_margin", fraction("profit", "revenue"))
    return slices.withColumns(cast_to_doubles("revenue", "profit"))


def operations_page_slices(orders: DataFrame) -> DataFrame:
    """Aggregate failed payments and delivery times over a cube of shipping and payment method."""
    slices = cube_additive_measures(
        orders,
        ["shipping_method", "payment_method"],
        count("*").alias("orders"),
        F.sum("revenue").alias("revenue"),
        count_if(col("payment_status") == FAILED).alias("failed_payments"),
        count("delivery_days").alias("delivered_orders"),
        count_if(col("delivery_days") > LATE_AFTER_DAYS).alias("late_orders"),
        F.sum("delivery_days").alias("days"),
    )
    slices = slices.withColumn(
        "average_delivery_days", fraction("days", "delivered_orders")
    )
    return slices.withColumns(cast_to_doubles("revenue")).drop("days")


def place_page_slices(customer_features: DataFrame) -> DataFrame:
    """Aggregate sales measures for every combination of state and city."""
    slices = cube_additive_measures(
        filter_active_customers(customer_features),
        ["state", "city"],
        F.sum("total_revenue").alias("revenue"),
        F.sum("total_profit").alias("profit"),
        F.sum("order_count").alias("orders"),
        count("*").alias("customers"),
    )
    return with_sales_ratios(slices)


def customer_drill_through(customer_clv: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each active customer's RFM score, CLV and spend band for the segment drill-through."""
    scores = segments.select("customer_id", "recency", "rfm_score", "segment")
    return customer_clv.join(scores, "customer_id", "left").select(
        "customer_id",
        "customer_name",
        "city",
        "state",
        "segment",
        "rfm_score",
        "recency",
        "order_count",
        "total_revenue",
        DASHBOARD_SPEND_BANDS.label("total_revenue").alias("revenue_bucket"),
        "clv",
        "clv_tier",
    )


def with_sales_ratios(slices: DataFrame) -> DataFrame:
    """Add average order value and profit margin, derived from revenue, profit and orders."""
    ratios = {
        "average_order_value": fraction("revenue", "orders"),
        "profit_margin": fraction("profit", "revenue"),
    }
    return slices.withColumns(ratios).withColumns(cast_to_doubles("revenue", "profit"))
