"""Transformations that build the enriched orders table and define which orders count as sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    dayofmonth,
    isnotnull,
    lit,
    month,
    monthname,
    size,
    weekofyear,
    year,
)

from tillbook import schemas
from tillbook.features.lines import profit_margin
from tillbook.functions.dates import weekday_name, year_month
from tillbook.functions.numbers import round_to_cents, sum_money
from tillbook.operators.dedupe import first_per_key
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import add_row_numbers
from tillbook.operators.spread import spread

CANCELLED = "Cancelled"
LATE_AFTER_DAYS = 7
AMOUNT_COLUMNS = ("revenue", "cost", "profit", "discount_amount")


def is_sale() -> Column:
    """Return a predicate for non-cancelled orders, including those with returned or unknown status."""
    return col("order_status") != CANCELLED


def filter_sales(orders: DataFrame) -> DataFrame:
    """Return the orders that count toward revenue."""
    return orders.where(is_sale())


def filter_dated_sales(orders: DataFrame) -> DataFrame:
    """Return the sales with a non-null order date."""
    return orders.where(is_sale() & isnotnull("order_date"))


def sold_lines(
    lines: DataFrame, orders: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Return the lines that belong to sales, with their order's customer, state and month.

    If both inputs are `bucketed` by order ID, they have no hot key and are joined without a shuffle.
    """
    sales = filter_sales(orders).select(
        "order_id", "customer_id", "state", "year_month"
    )
    return (
        lines.join(sales, "order_id")
        if bucketed
        else lookup_join(lines, sales, "order_id")
    )


def delivery_days() -> Column:
    """Return the days from order date to delivery date, or null if either is missing."""
    return datediff("delivery_date", "order_date")


def aggregate_order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate lines per order into amounts, unit count and distinct product count.

    Products are counted with `collect_set`, whose size is bounded by the product catalogue.
    `count_distinct` would shuffle all amounts twice, first by order and product.
    """
    return lines.groupBy("order_id").agg(
        *(sum_money(lines, name).alias(name) for name in AMOUNT_COLUMNS),
        F.sum("quantity").alias("item_count"),
        size(collect_set("product_id")).cast("long").alias("distinct_products"),
    )


def add_order_totals(
    orders: DataFrame, lines: DataFrame, approx_count: int = 0
) -> DataFrame:
    """Add line totals (0 for orders without lines) and calendar fields to each order.

    Pass the orders' `approx_count` to bound the orders per task in this and later joins on order ID.
    """
    orders, totals = (
        spread(df, "order_id", approx_count)
        for df in (orders, aggregate_order_totals(lines))
    )
    order_date = col("order_date")
    return (
        orders.join(totals, "order_id", "left")
        .withColumns({name: coalesce(name, lit(0)) for name in totals.columns[1:]})
        .withColumns(
            {
                "profit_margin": profit_margin(),
                "order_year": year(order_date),
                "order_month": month(order_date),
                "order_month_name": monthname(order_date),
                "order_week": weekofyear(order_date),
                "order_day": dayofmonth(order_date),
                "day_of_week": weekday_name(order_date),
                "year_month": year_month(order_date),
                "delivery_days": delivery_days(),
            }
        )
    )


def with_fulfilment(
    orders: DataFrame, payments: DataFrame, shipping: DataFrame
) -> DataFrame:
    """Add payment and shipping details to each order, using the payment with the lowest ID."""
    first_payments = first_per_key(payments, "order_id", "payment_id")
    first_payments = first_payments.select(
        "order_id", "payment_method", "payment_status"
    )
    shipments = shipping.select("order_id", "shipping_method", "shipping_cost")
    return orders.join(first_payments, "order_id", "left").join(
        shipments, "order_id", "left"
    )


def with_customer_location(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's city and state and round amounts to cents, dropping unmatched orders."""
    matched = lookup_join(
        orders, customers.select("customer_id", "city", "state"), "customer_id"
    )
    return matched.withColumns({name: round_to_cents(name) for name in AMOUNT_COLUMNS})


def build_order_timeline(orders: DataFrame) -> DataFrame:
    """Assign each order a global row number, `position`, by customer, date (nulls last) and ID."""
    timeline, _ = add_row_numbers(
        orders.select("order_id", "customer_id", "order_date"),
        ["customer_id", asc_nulls_last("order_date"), "order_id"],
        "position",
    )
    return timeline


def enrich_orders(
    orders: DataFrame, timeline: DataFrame, customers: DataFrame
) -> DataFrame:
    """Add customer location and order sequence features to orders with totals and fulfilment details.

    One customer may place a large share of all orders, which would skew a per-customer window.
    Instead, the sequence number is derived from the offset to the customer's first order in
    `timeline`. Orders from unknown customers are dropped.
    """
    order_stats = timeline.groupBy("customer_id").agg(
        count("*").alias("customer_order_count"),
        F.min("position").alias("first_position"),
    )
    customer_lookup = customers.select("customer_id", "city", "state").join(
        order_stats, "customer_id"
    )
    order_seq = col("position") - col("first_position") + 1
    # Join customers to the narrow timeline so that the wide orders stay partitioned by order ID.
    order_features = lookup_join(timeline, customer_lookup, "customer_id").select(
        "order_id",
        "city",
        "state",
        "customer_order_count",
        order_seq.alias("customer_order_seq"),
    )
    return (
        orders.join(order_features, "order_id")
        .withColumns(
            {
                "is_repeat_customer": col("customer_order_count") > 1,
                "is_first_order": col("customer_order_seq") == 1,
            }
        )
        .to(schemas.ORDERS_ENRICHED)
    )
