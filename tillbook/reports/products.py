"""Sales and profitability reports by product, category and discount.

`sales_lines` is always the enriched line items of non-cancelled orders. Lines are aggregated per
product before joining product names, so best sellers don't skew the join. When an amount is null
on every line, dashboard tables report it as 0, while rankings keep it null.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    rank,
    when,
)

from tillbook.features.orders import is_sale
from tillbook.functions.bands import DISCOUNT_BANDS
from tillbook.functions.numbers import (
    CENT,
    cast_to_doubles,
    as_percent,
    round_to_cents,
    fraction,
    percent,
    percent_of_rows,
    decimal_divide,
    total,
    total_if,
)
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import top_n, top_n_per_group
from tillbook.session import checkpoint

# A category is flagged for pricing review above this revenue share and below this margin.
LARGE_CATEGORY_SHARE = Decimal("0.05")
THIN_MARGIN_PCT = 30

# Minimum units sold for a product to be ranked by margin; smaller samples are too noisy.
BEST_MARGIN_MIN_UNITS = 20
WORST_MARGIN_MIN_UNITS = 10

DEEP_DISCOUNT = Decimal("0.20")


def aggregate_lines_by_product(
    sales_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Pre-aggregate sales lines to one row per product.

    The result can be passed as `sales_lines` to `category_performance`, `product_performance` and
    `top_products`. Category columns are joined afterwards because, with a large catalogue, each
    task has few lines per product and partial aggregation does little to reduce the shuffle.
    """
    product_categories = products.select("product_id", "category", "sub_category")
    return _aggregate_totals(sales_lines, "product_id").join(
        product_categories, "product_id", "left"
    )


def category_performance(sales_lines: DataFrame) -> DataFrame:
    """Aggregate revenue, profit, units, discounts and margin per category and sub-category."""
    return (
        _aggregate_totals(sales_lines, "category", "sub_category")
        .withColumn("profit_margin_pct", percent("profit", "revenue"))
        .withColumns(cast_to_doubles("revenue", "profit", "discount_amount"))
    )


def product_performance(sales_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate revenue, profit, units and margin for every product sold."""
    totals = _aggregate_totals(sales_lines, "product_id")
    return totals.join(products, "product_id").select(
        "product_id",
        "product_name",
        "category",
        "brand",
        col("revenue").cast("double"),
        col("profit").cast("double"),
        col("quantity").alias("quantity_sold"),
        percent("profit", "revenue").alias("profit_margin_pct"),
    )


def top_products(
    sales_lines: DataFrame, products: DataFrame, limit: int = 15
) -> DataFrame:
    """Return the top `limit` rows of `product_performance` by revenue; ties go to the lower ID."""
    performance = product_performance(sales_lines, products)
    ranked = top_n(performance, limit, desc("revenue"), "product_id")
    return ranked.select("place", *performance.columns)


def category_pricing_review(sales_lines: DataFrame) -> DataFrame:
    """Compute revenue share and margin per category, flagging large, low-margin categories.

    Only categories with positive revenue are returned.
    """
    revenue = col("revenue")
    overall_revenue = col("overall")
    margin = percent("profit", revenue)
    needs_review = (revenue > overall_revenue * LARGE_CATEGORY_SHARE) & (
        margin < THIN_MARGIN_PCT
    )
    return (
        _sum_sales_measures(sales_lines, "category")
        .withColumn("overall", F.sum(revenue).over(Window.partitionBy()))
        .where(revenue > 0)
        .select(
            "category",
            revenue.cast("double"),
            col("profit").cast("double"),
            margin.alias("profit_margin_pct"),
            percent(revenue, overall_revenue).alias("pct_of_total_revenue"),
            when(needs_review, "Review Pricing").otherwise("OK").alias("pricing_flag"),
        )
    )


def top_sub_categories(sales_lines: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top `limit` sub-categories by revenue."""
    totals = _sum_sales_measures(sales_lines, "category", "sub_category")
    sort_order = (
        desc("revenue"),
        asc_nulls_last("category"),
        asc_nulls_last("sub_category"),
    )
    ranked = top_n(totals, limit, *sort_order).select("place", *totals.columns)
    return ranked.withColumns(cast_to_doubles("revenue", "profit"))


def product_leaderboards(
    sales_lines: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Rank the top products by revenue, units, best margin and worst margin in a single pass."""
    units = col("units_sold")
    margin = F.round(decimal_divide("profit", "revenue"), 4)
    ranking_metrics = {
        "revenue": col("revenue"),
        "units": units,
        "best_margin": when(units >= BEST_MARGIN_MIN_UNITS, margin),
        "worst_margin": when(units >= WORST_MARGIN_MIN_UNITS, -margin),
    }
    metric_map = map_from_arrays(
        lit(list(ranking_metrics)), array(*ranking_metrics.values())
    )
    candidates = _sum_sales_measures(sales_lines, "product_id").select(
        "*", explode(metric_map).alias("board", "merit")
    )
    ranked = top_n_per_group(
        candidates.where(isnotnull("merit")),
        limit,
        "board",
        desc("merit"),
        "product_id",
    )
    return ranked.join(products, "product_id").select(
        "board",
        "place",
        rank()
        .over(Window.partitionBy("board").orderBy(desc("merit")))
        .alias("shared_rank"),
        "product_id",
        "product_name",
        "category",
        "units_sold",
        col("revenue").cast("double").alias("total_revenue"),
        col("profit").cast("double").alias("total_profit"),
        percent("profit", "revenue").alias("profit_margin_pct"),
    )


def best_product_per_category(sales_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the highest-revenue product in each category; ties go to the lower ID."""
    totals = _sum_sales_measures(sales_lines, "product_id").join(products, "product_id")
    best_products = top_n_per_group(
        totals, 1, "category", desc("revenue"), "product_id"
    )
    return best_products.select(
        "category", "product_id", "product_name", col("revenue").cast("double")
    )


def high_revenue_low_margin_products(
    sales_lines: DataFrame, products: DataFrame, limit: int = 20
) -> DataFrame:
    """Filter the top `limit` products by revenue to those with a below-average margin.

    The average is the unweighted mean margin of all products sold.
    """
    totals = _sum_sales_measures(sales_lines, "product_id")
    margins = checkpoint(
        totals.select(
            "product_id", "revenue", decimal_divide("profit", "revenue").alias("margin")
        )
    )
    return (
        top_n(margins, limit, desc("revenue"), "product_id")
        .withColumn("average", margins.agg(avg("margin")).scalar())
        .where(col("margin") < col("average"))
        .join(products, "product_id")
        .select(
            "product_id",
            "product_name",
            "category",
            col("revenue").cast("double"),
            as_percent("margin").alias("margin_pct"),
            as_percent("average").alias("overall_avg_margin_pct"),
        )
    )


def discount_band_performance(sales_lines: DataFrame) -> DataFrame:
    """Aggregate line count, revenue, profit and margin per discount band."""
    return sales_lines.groupBy(
        DISCOUNT_BANDS.label("discount").alias("discount_band")
    ).agg(
        count("*").alias("line_items"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.sum("profit").cast("double").alias("profit"),
        percent(F.sum("profit"), F.sum("revenue")).alias("profit_margin_pct"),
    )


def deep_discount_audit(sales_lines: DataFrame) -> DataFrame:
    """Compute deep-discount frequency and margin impact for products with any deep discount."""
    is_deep = col("discount") >= DEEP_DISCOUNT
    audit = sales_lines.groupBy("product_id", "category").agg(
        count("*").alias("line_items"),
        count_if(is_deep).alias("deep_lines"),
        percent_of_rows(is_deep).alias("deep_line_pct"),
        total_if(is_deep, "discount_amount")
        .cast("double")
        .alias("deep_discount_amount"),
        percent(total_if(is_deep, "profit"), total_if(is_deep, "revenue")).alias(
            "deep_margin_pct"
        ),
        percent(total_if(~is_deep, "profit"), total_if(~is_deep, "revenue")).alias(
            "other_margin_pct"
        ),
    )
    return audit.where(col("deep_lines") > 0)


def discount_cap_scenarios(
    sales_lines: DataFrame, cap_pcts: Sequence[int] = (10, 15)
) -> DataFrame:
    """Estimate the revenue and profit impact per category of each discount cap in `cap_pcts`.

    `break_even_loss` is the share of affected sales that could be lost without reducing profit.
    """
    cap = col("cap_pct").cast("decimal(3,0)") * CENT
    exceeds_cap = col("discount") > cap
    revenue_gain = round_to_cents(
        col("quantity") * col("unit_price") * (1 - cap)
    ) - col("revenue")
    current_profit = total_if(exceeds_cap, "profit")
    capped_profit = total_if(exceeds_cap, col("profit") + revenue_gain)
    return (
        sales_lines.withColumn("cap_pct", explode(lit(list(cap_pcts))))
        .groupBy("cap_pct", "category")
        .agg(
            count("*").alias("line_items"),
            count_if(exceeds_cap).alias("affected_lines"),
            total_if(exceeds_cap, revenue_gain)
            .cast("double")
            .alias("recovered_revenue"),
            current_profit.cast("double").alias("current_profit"),
            capped_profit.cast("double").alias("capped_profit"),
            when(
                capped_profit > 0,
                fraction(capped_profit - current_profit, capped_profit),
            ).alias("break_even_loss"),
        )
    )


def cancellation_rate_by_category(
    order_lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute the cancellation rate of orders containing each category.

    `cancellation_rate_pct` divides cancelled lines by total orders, so it can exceed 100; it is
    kept for backward compatibility. `order_cancellation_rate_pct` divides cancelled orders by
    total orders.
    """
    line_counts = order_lines.groupBy("order_id", "category").agg(
        count("*").alias("lines")
    )
    return (
        lookup_join(line_counts, orders.select("order_id", "order_status"), "order_id")
        .groupBy("category")
        .agg(
            count("*").alias("total_orders"),
            count_if(~is_sale()).alias("cancelled_orders"),
            total_if(~is_sale(), "lines").alias("cancelled_lines"),
        )
        .withColumns(
            {
                "cancellation_rate_pct": percent("cancelled_lines", "total_orders"),
                "order_cancellation_rate_pct": percent(
                    "cancelled_orders", "total_orders"
                ),
            }
        )
    )


def _aggregate_totals(sales_lines: DataFrame, *group_cols: str) -> DataFrame:
    measure_cols = ("revenue", "profit", "quantity", "discount_amount")
    return sales_lines.groupBy(*group_cols).agg(
        *(total(name).alias(name) for name in measure_cols)
    )


def _sum_sales_measures(sales_lines: DataFrame, *group_cols: str) -> DataFrame:
    return sales_lines.groupBy(*group_cols).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("quantity").alias("units_sold"),
    )
