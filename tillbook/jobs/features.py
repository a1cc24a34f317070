"""Refresh stage 2: build line, order and customer features from the clean tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tillbook.features.customers import build_customer_features
from tillbook.features.lines import make_line_enricher
from tillbook.features.orders import (
    enrich_orders,
    is_sale,
    build_order_timeline,
    add_order_totals,
    sold_lines,
    with_fulfilment,
)
from tillbook.functions.numbers import percent, percent_of_rows, total_if
from tillbook.operators.joins import cross_join_summaries
from tillbook.schemas import ORDER_ITEMS_ENRICHED, SOLD_LINES
from tillbook.session import changed_settings, run_concurrently
from tillbook.sources.warehouse import Warehouse

# Spark skips the bucketed scan unless a join needs it and reads file splits instead. The rows per
# split grow with the table and must be sorted back into buckets.
FORCE_BUCKETED_SCAN_CONF = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false"
}


def store_features(warehouse: Warehouse) -> None:
    """Write the three feature tables, each built from the previously stored one, and `sold_lines`.

    `sold_lines` is partitioned by month, so product reports need no join and date filters prune
    partitions. Without bucketing, lines are joined to orders before enrichment, so that only narrow
    rows are shuffled.
    """
    read = warehouse.read
    num_buckets = warehouse.buckets("clean_customers")
    customers = read("clean_customers")
    orders = read("clean_orders")
    items = read("clean_order_items")
    enrich_lines = make_line_enricher(items, read("clean_products"))
    with changed_settings(warehouse.spark, FORCE_BUCKETED_SCAN_CONF):
        lines, timeline = run_concurrently(
            warehouse.spark,
            lambda: warehouse.write(
                "order_items_enriched", enrich_lines(items).to(ORDER_ITEMS_ENRICHED)
            ),
            lambda: build_order_timeline(orders),
        )
    orders_with_fulfilment = with_fulfilment(
        add_order_totals(orders, lines), read("clean_payments"), read("clean_shipping")
    )
    enriched_orders = warehouse.write(
        "orders_enriched", enrich_orders(orders_with_fulfilment, timeline, customers)
    )
    if num_buckets:
        sales_lines = sold_lines(lines, enriched_orders, bucketed=True)
    else:
        sales_lines = enrich_lines(sold_lines(items, enriched_orders))
    customer_features = build_customer_features(customers, enriched_orders, num_buckets)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.write("customer_features", customer_features),
        lambda: warehouse.write("sold_lines", sales_lines.to(SOLD_LINES), "year_month"),
    )


def summarise_features(warehouse: Warehouse) -> DataFrame:
    """Return a single row with the row counts and key metrics of the stored feature tables."""
    revenue = total_if(is_sale(), "revenue")
    profit = total_if(is_sale(), "profit")
    repeat_count = count_if("is_repeat_customer")
    active_count = count_if(col("order_count") > 0)
    summary = cross_join_summaries(
        warehouse.read("order_items_enriched").agg(count("*").alias("line_rows")),
        warehouse.read("orders_enriched").agg(
            count("*").alias("order_rows"),
            revenue.cast("double").alias("total_revenue"),
            profit.cast("double").alias("total_profit"),
            percent(profit, revenue).alias("profit_margin_pct"),
        ),
        warehouse.read("customer_features").agg(
            count("*").alias("customer_rows"),
            percent_of_rows("is_repeat_customer").alias("repeat_rate_registered_pct"),
            percent(repeat_count, active_count).alias("repeat_rate_active_pct"),
        ),
    )
    count_cols = ["line_rows", "order_rows", "customer_rows"]
    return summary.select(
        *count_cols, *(name for name in summary.columns if name not in count_cols)
    )
