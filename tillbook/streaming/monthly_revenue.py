"""Aggregate revenue and profit by month and category from the order line stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from tillbook.cleaning.tables import clipped_discount, has_valid_quantity
from tillbook.features.lines import add_line_amounts
from tillbook.features.orders import filter_dated_sales
from tillbook.functions.dates import year_month
from tillbook.functions.numbers import cast_to_doubles
from tillbook.incremental.changes import apply_increments
from tillbook.operators.joins import build_key_filter, lookup_join
from tillbook.plans.shop import DerivedShop
from tillbook.schemas import LONG, MONEY_TOTAL, TEXT, build_schema
from tillbook.sources.exports import Exports
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import Pace, snapshot_lookups, run_stream

TOTALS_SCHEMA = build_schema(
    year_month=TEXT,
    category=TEXT,
    line_items=LONG,
    unpriced_lines=LONG,
    revenue=MONEY_TOTAL,
    profit=MONEY_TOTAL,
)


def compute_line_increments(
    raw_lines: DataFrame, order_months: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate valid order lines into increments per month and category.

    The median price requires the full dataset, so missing prices are counted rather than imputed.
    """
    valid_lines = raw_lines.where(has_valid_quantity()).withColumn(
        "discount", clipped_discount()
    )
    return (
        add_line_amounts(
            lookup_join(
                lookup_join(valid_lines, products, "product_id"),
                order_months,
                "order_id",
            )
        )
        .groupBy("year_month", "category")
        .agg(
            count("*").alias("line_items"),
            count_if(isnull("unit_price")).alias("unpriced_lines"),
            F.sum("revenue").alias("revenue"),
            F.sum("profit").alias("profit"),
        )
    )


def stream_monthly_revenue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trigger_config: Pace = Pace(),
) -> DataFrame:
    """Add each batch of order lines to the monthly totals table and return its rows."""
    shop = DerivedShop(Exports(spark, input_dir))
    table_path = Warehouse.at(spark, output_dir).path("monthly_revenue")
    table = KeyedTable(spark, table_path, ["year_month", "category"], TOTALS_SCHEMA)
    order_months, products = snapshot_lookups(
        table,
        order_months=filter_dated_sales(shop.clean_orders).select(
            "order_id", year_month(col("order_date")).alias("year_month")
        ),
        products=shop.clean_products.select("product_id", "category", "cost_price"),
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        increments = compute_line_increments(
            batch,
            build_key_filter(batch, "order_id")(order_months),
            build_key_filter(batch, "product_id")(products),
        )
        table.upsert(version, apply_increments(table, version, increments))

    line_stream = shop.exports.stream("raw_order_items", trigger_config.files_per_batch)
    return run_stream(line_stream, process_batch, table, trigger_config).withColumns(
        cast_to_doubles("revenue", "profit")
    )
