"""Refresh stage 4: compute customer lifetime value and write the dashboard's CSV extracts."""

from collections import ChainMap
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, lit

from tillbook.functions.bands import DELIVERY_BANDS
from tillbook.functions.numbers import total
from tillbook.operators.joins import union_all
from tillbook.plans.shop import StoredShop
from tillbook.reports import delivery, payments, places, products, revenue
from tillbook.schemas import DOUBLE, MONEY_TOTAL
from tillbook.segments.lifetime_value import estimate_lifetime_value
from tillbook.session import checkpoint, map_concurrently
from tillbook.sources.csv_files import write_csv
from tillbook.sources.warehouse import Warehouse

REVENUE_COLUMNS = ("revenue", "total_revenue", "monetary")

Extracts = dict[str, DataFrame]


def export_dashboard(warehouse: Warehouse) -> Extracts:
    """Store lifetime value, write each extract to `dashboard/<name>` and return the written extracts.

    Each extract is a directory of CSV files; reading them in file name order preserves row order.
    """
    spark = warehouse.spark
    shop = StoredShop(warehouse)

    def write_extract(extract: tuple[str, DataFrame]) -> DataFrame:
        name, df = extract
        return write_csv(
            _avoid_scientific_notation(df), warehouse.path(f"dashboard/{name}")
        )

    def export_page(build_extracts: Callable[[StoredShop], Extracts]) -> Extracts:
        extracts = build_extracts(shop)
        return dict(
            zip(extracts, map_concurrently(spark, write_extract, extracts.items()))
        )

    builders = (
        _build_overview_extracts,
        _build_product_extracts,
        _build_operations_extracts,
        _build_customer_extracts,
    )
    return dict(ChainMap(*map_concurrently(spark, export_page, builders)))


def summarise_extracts(extracts: Extracts) -> DataFrame:
    """Return the row count and total revenue of each extract, for reconciliation."""
    return union_all(
        df.agg(
            lit(name).alias("extract_name"),
            count("*").alias("row_count"),
            revenue_total(df),
        )
        for name, df in extracts.items()
    )


def revenue_total(df: DataFrame) -> Column:
    """Aggregate: sum the revenue column of `df`, returning null if it has no such column."""
    revenue_col = next((name for name in REVENUE_COLUMNS if name in df.columns), None)
    amount = total(col(revenue_col).cast(MONEY_TOTAL)) if revenue_col else lit(None)
    return amount.cast("double").alias("revenue_total")


def _build_overview_extracts(shop: StoredShop) -> Extracts:
    customers = shop.customer_features
    city_metrics = places.geographic_performance(customers)
    return {
        "kpi_summary": revenue.kpi_summary(customers),
        "monthly_trends": revenue.monthly_trends(shop.orders).orderBy("year_month"),
        "geographic_performance": _sort_by_revenue(city_metrics, "state", "city"),
    }


def _build_product_extracts(shop: StoredShop) -> Extracts:
    # Both extracts use only additive aggregates, so they share one scan of the largest table.
    product_totals = checkpoint(
        products.aggregate_lines_by_product(shop.sold_lines, shop.clean_products)
    )
    category_metrics = products.category_performance(product_totals)
    product_metrics = products.product_performance(product_totals, shop.clean_products)
    return {
        "category_performance": _sort_by_revenue(
            category_metrics, "category", "sub_category"
        ),
        "product_performance": _sort_by_revenue(product_metrics, "product_id"),
    }


def _build_operations_extracts(shop: StoredShop) -> Extracts:
    orders = shop.orders_enriched
    reviews = shop.clean_reviews
    payment_metrics = payments.payment_method_performance(orders)
    category_ratings = delivery.rating_by_category(reviews, shop.clean_products)
    delivery_ratings = delivery.rating_vs_delivery_time(reviews, orders)
    return {
        "payment_method_performance": _sort_by_revenue(
            payment_metrics, "payment_method"
        ),
        "payment_status_breakdown": payments.payment_status_breakdown(orders),
        "shipping_performance": delivery.shipping_performance(
            shop.clean_shipping, orders
        ),
        "rating_by_category": category_ratings.orderBy(desc("avg_rating"), "category"),
        "rating_vs_delivery_time": delivery_ratings.orderBy(
            DELIVERY_BANDS.place(col("delivery_bucket"))
        ),
    }


def _build_customer_extracts(shop: StoredShop) -> Extracts:
    lifetime_value = estimate_lifetime_value(shop.buyers, shop.clean_customers)
    summary = shop.warehouse.read("rfm_segment_summary")
    return {
        "customer_lifetime_value": shop.warehouse.write(
            "customer_lifetime_value", lifetime_value
        ),
        "rfm_customer_segments": shop.rfm_segments,
        "rfm_segment_summary": summary.orderBy("segment_order").drop("segment_order"),
    }


def _sort_by_revenue(df: DataFrame, *tie_breakers: str) -> DataFrame:
    return df.orderBy(desc("revenue"), *tie_breakers)


def _avoid_scientific_notation(df: DataFrame) -> DataFrame:
    """Cast doubles to decimals, since Spark writes large doubles in scientific notation.

    All doubles in the extracts have two decimal places.
    """
    double_cols = [field.name for field in df.schema if field.dataType == DOUBLE]
    return df.withColumns({name: col(name).cast(MONEY_TOTAL) for name in double_cols})
