"""Overall and time-series revenue reports. Cancelled orders are excluded from all totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lag, min_by, struct, when

from tillbook.features.customers import filter_active_customers
from tillbook.features.orders import filter_dated_sales, is_sale
from tillbook.functions.dates import month_index
from tillbook.functions.numbers import (
    cast_to_doubles,
    fraction,
    mean,
    percent,
    percent_change,
    percent_of_rows,
    ratio,
    sum_amounts,
    total,
    total_if,
)
from tillbook.operators.ranking import top_n_per_group

ROLLING_MONTHS = 3


def kpi_summary(customer_features: DataFrame) -> DataFrame:
    """Return the overall KPIs in one row. Aggregating customer rows avoids a distinct count."""
    revenue = total("total_revenue")
    profit = total("total_profit")
    orders = total("order_count")
    return filter_active_customers(customer_features).agg(
        revenue.cast("double").alias("total_revenue"),
        profit.cast("double").alias("total_profit"),
        orders.alias("total_orders"),
        count("*").alias("total_customers"),
        ratio(revenue, orders).alias("average_order_value"),
        percent_of_rows("is_repeat_customer").alias("repeat_purchase_rate_pct"),
        percent(profit, revenue).alias("profit_margin_pct"),
    )


def monthly_totals(orders: DataFrame) -> DataFrame:
    """Return exact revenue, profit and order count for each month with sales.

    The result has one row per month, so it is small enough for unpartitioned windows.
    """
    return (
        filter_dated_sales(orders)
        .groupBy("year_month")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("profit").alias("profit"),
            count("*").alias("orders"),
        )
    )


def monthly_trends(orders: DataFrame) -> DataFrame:
    """Return monthly totals with the percent change from the previous month that had sales."""
    pct_changes = {
        f"{metric}_mom_pct": percent_change(metric, _lag_by_month(metric))
        for metric in ("revenue", "profit")
    }
    return (
        monthly_totals(orders)
        .withColumns(pct_changes)
        .withColumns(cast_to_doubles("revenue", "profit"))
    )


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Return revenue and order growth, with running total and rolling average revenue.

    Growth and the rolling average skip months without sales.
    """
    running_window = Window.orderBy("year_month")
    rolling_window = running_window.rowsBetween(1 - ROLLING_MONTHS, Window.currentRow)
    prior_revenue = _lag_by_month("revenue")
    prior_orders = _lag_by_month("orders")
    rolling_mean = ratio(
        F.sum("revenue").over(rolling_window), count("*").over(rolling_window)
    )
    return monthly_totals(orders).select(
        "year_month",
        col("revenue").cast("double").alias("monthly_revenue"),
        prior_revenue.cast("double").alias("prior_month_revenue"),
        percent_change("revenue", prior_revenue).alias("mom_growth_pct"),
        col("orders").alias("order_count"),
        prior_orders.alias("prior_month_orders"),
        percent_change("orders", prior_orders).alias("order_growth_pct"),
        F.sum("revenue").over(running_window).cast("double").alias("running_revenue"),
        rolling_mean.alias("rolling_3mo_avg_revenue"),
    )


def calendar_growth(orders: DataFrame) -> DataFrame:
    """Return calendar MoM and YoY revenue growth, or null if the baseline month had no sales."""
    revenue = col("revenue")
    month_window = Window.orderBy(month_index(col("year_month")))
    prior_month = F.max(revenue).over(month_window.rangeBetween(-1, -1))
    prior_year = F.max(revenue).over(month_window.rangeBetween(-12, -12))
    return (
        monthly_totals(orders)
        .select(
            "year_month",
            "revenue",
            prior_month.alias("prior_month_revenue"),
            prior_year.alias("prior_year_revenue"),
            fraction(revenue - prior_month, prior_month).alias("revenue_mom"),
            fraction(revenue - prior_year, prior_year).alias("revenue_yoy"),
        )
        .withColumns(
            cast_to_doubles("revenue", "prior_month_revenue", "prior_year_revenue")
        )
    )


def best_months(orders: DataFrame) -> DataFrame:
    """Return the top month by revenue and by profit, breaking ties by earliest month."""
    monthly_metrics = monthly_totals(orders).unpivot(
        "year_month", ["revenue", "profit"], "metric", "amount"
    )
    top_months = top_n_per_group(
        monthly_metrics, 1, "metric", desc("amount"), "year_month"
    )
    return top_months.select("metric", "year_month", col("amount").cast("double"))


def weekday_pattern(orders: DataFrame) -> DataFrame:
    """Return order count, revenue and average order value by day of the week."""
    return (
        filter_dated_sales(orders)
        .groupBy("day_of_week")
        .agg(
            count("*").alias("orders"),
            F.sum("revenue").cast("double").alias("revenue"),
            mean("revenue").alias("avg_order_value"),
        )
    )


def new_vs_returning_revenue(orders: DataFrame) -> DataFrame:
    """Split monthly revenue by new vs. returning customers and by first vs. later orders.

    A customer is new in their first month with a sale. A cancelled first order still counts as
    the first order but contributes no revenue. Orders are pre-aggregated by customer and month,
    so each window partition holds one row per month rather than one per order.
    """
    sale_revenue = when(is_sale(), col("revenue"))
    month = col("year_month")
    customer_window = Window.partitionBy("customer_id")
    customer_months = (
        orders.where(isnotnull("order_date"))
        .groupBy("customer_id", "year_month")
        .agg(
            sum_amounts(sale_revenue).alias("sold"),
            min_by(sale_revenue, struct("order_date", "order_id")).alias(
                "opening_order"
            ),
        )
        .withColumns(
            {
                "is_new": month
                == F.min(when(isnotnull("sold"), month)).over(customer_window),
                "is_first": month == F.min(month).over(customer_window),
            }
        )
    )
    new_customer_revenue = total_if(col("is_new"), "sold")
    first_order_revenue = total_if(col("is_first"), "opening_order")
    return (
        customer_months.where(isnotnull("sold"))
        .groupBy("year_month")
        .agg(
            new_customer_revenue.cast("double").alias("new_customer_revenue"),
            (total("sold") - new_customer_revenue)
            .cast("double")
            .alias("returning_customer_revenue"),
            first_order_revenue.cast("double").alias("first_order_revenue"),
            (total("sold") - first_order_revenue)
            .cast("double")
            .alias("later_order_revenue"),
        )
    )


def _lag_by_month(col_name: str) -> Column:
    return lag(col_name).over(Window.orderBy("year_month"))
