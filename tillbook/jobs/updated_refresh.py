"""Run a refresh with order updates merged in and report the changes per customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, zeroifnull

from tillbook.functions.numbers import round_to_cents
from tillbook.jobs.refresh import STAGES, Refresh
from tillbook.plans.shop import DerivedShop, Shop, StoredShop
from tillbook.sources.exports import Exports


def refresh_with_updates_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Run all stages on the merged orders; compare each buyer with the export-only baseline."""
    refresh = Refresh.of(
        spark, input_dir, output_dir, namespace, with_updates=True
    ).run(*STAGES)
    updated_shop = StoredShop(refresh.warehouse)
    return compare_customers(
        build_baseline_shop(refresh.exports, updated_shop), updated_shop
    )


def build_baseline_shop(exports: Exports, updated_shop: Shop) -> Shop:
    """Build the shop from the exports alone, reusing the tables it shares with `updated_shop`.

    Updates only affect orders and never delete any, so `updated_shop` already has priced line
    items for every exported order.
    """
    baseline_shop = DerivedShop(exports)
    baseline_shop.clean_customers, baseline_shop.lines = (
        updated_shop.clean_customers,
        updated_shop.lines,
    )
    return baseline_shop


def compare_customers(before: Shop, after: Shop) -> DataFrame:
    """Return current and previous metrics for each customer with a sale in either snapshot."""

    def join_columns(
        left_df: DataFrame, right_df: DataFrame, *columns: str
    ) -> DataFrame:
        return left_df.join(
            right_df.selectExpr("customer_id", *columns), "customer_id", "left"
        )

    df = after.customer_features.select(
        "customer_id", "order_count", "total_revenue", "total_profit"
    )
    df = join_columns(df, after.rfm_segments, "rfm_score", "segment")
    df = join_columns(df, after.customer_lifetime_value, "clv", "clv_tier")
    df = join_columns(df, before.rfm_segments, "segment AS previous_segment")
    previous_cols = "clv_tier AS previous_clv_tier", "total_revenue AS previous_revenue"
    revenue_change = round_to_cents(
        col("total_revenue") - zeroifnull("previous_revenue")
    )
    return (
        join_columns(df, before.customer_lifetime_value, *previous_cols)
        .where((col("order_count") > 0) | isnotnull("previous_clv_tier"))
        .withColumn("revenue_change", revenue_change)
        .drop("previous_revenue")
    )
