"""Reports on the distribution of customer lifetime value (CLV).

`customer_clv` is always the lifetime value table, with one row per active customer.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    when,
)

from tillbook.features.customers import filter_active_customers, aggregate_purchases
from tillbook.features.orders import filter_dated_sales
from tillbook.functions.numbers import cast_to_doubles, fraction, mean, total_if
from tillbook.operators.histogram import histogram
from tillbook.operators.quantiles import MEDIAN, SKETCH_ACCURACY, quantiles
from tillbook.operators.ranking import top_n_per_group
from tillbook.operators.slices import expand_grouping_sets
from tillbook.segments import rfm
from tillbook.segments.lifetime_value import with_value_tier
from tillbook.session import checkpoint, run_concurrently

ALL_CUSTOMERS_LABEL = "All"
METRICS = ["total_revenue", "clv"]
REPORTED_PERCENTILES = [50, 95, 98]


def clv_tier_summary(customer_clv: DataFrame) -> DataFrame:
    """Compute customer count and total, mean and exact median CLV per tier and overall."""
    tiers = customer_clv.withColumn(
        "clv_tier", explode(array("clv_tier", lit(ALL_CUSTOMERS_LABEL)))
    )
    totals = tiers.groupBy("clv_tier").agg(
        count("*").alias("customers"),
        F.sum("clv").alias("total_clv"),
        mean("clv").alias("avg_clv"),
    )
    medians = quantiles(tiers, "clv", {"median_clv": MEDIAN}, "clv_tier")
    return totals.join(medians, "clv_tier").withColumns(
        cast_to_doubles("total_clv", "median_clv")
    )


def customer_value_histograms(customer_clv: DataFrame, bins: int = 50) -> DataFrame:
    """Build histograms of lifetime revenue and CLV, both of which are long-tailed.

    CLV is capped at its 95th percentile. Revenue is not capped; its `trim_value` is the
    98th percentile, for use as the chart's upper axis limit.
    """
    metric_values = customer_clv.unpivot([], METRICS, "metric", "value")
    percentiles = quantiles(
        metric_values,
        "value",
        {"lowest": 0, "p95": 95, "p98": 98, "p100": 100},
        "metric",
    )
    clv_cap = when(col("metric") == "clv", col("p95"))
    ranges = percentiles.withColumns(
        {"highest": coalesce(clv_cap, "p100"), "trim_value": coalesce(clv_cap, "p98")}
    )
    # One row per metric, so it is safe to broadcast.
    return histogram(
        metric_values, "value", "metric", broadcast(checkpoint(ranges)), bins
    ).select(
        "metric",
        "bin",
        "lower_edge",
        "upper_edge",
        col("count").alias("customers"),
        col("trim_value").cast("double"),
    )


def clv_histogram_by_tier(customer_clv: DataFrame, bins: int = 20) -> DataFrame:
    """Build a CLV histogram for each tier, binned between that tier's minimum and maximum."""
    ranges = customer_clv.groupBy("clv_tier").agg(
        F.min("clv").alias("lowest"), F.max("clv").alias("highest")
    )
    # One row per tier, so it is safe to broadcast.
    return histogram(customer_clv, "clv", "clv_tier", broadcast(ranges), bins).select(
        "clv_tier", "bin", "lower_edge", "upper_edge", col("count").alias("customers")
    )


def top_clv_customers(
    customer_clv: DataFrame, segments: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the top `limit` customers by CLV per segment and overall."""
    candidates = (
        customer_clv.join(
            segments.select("customer_id", "segment"), "customer_id", "left"
        )
        .withColumn("segment", explode(array("segment", lit(ALL_CUSTOMERS_LABEL))))
        .where(isnotnull("segment"))
    )
    return top_n_per_group(
        candidates, limit, "segment", desc("clv"), "customer_id"
    ).select(
        "segment", "place", "customer_id", "customer_name", "state", "clv", "clv_tier"
    )


def approx_customer_value_percentiles(customer_clv: DataFrame) -> DataFrame:
    """Approximate lifetime revenue and CLV percentiles per state and overall in a single pass."""
    probabilities = [percentile / 100 for percentile in REPORTED_PERCENTILES]
    percentile_aggs = [
        percentile_approx(name, probabilities, SKETCH_ACCURACY).alias(name)
        for name in METRICS
    ]
    estimates = map_from_arrays(lit(REPORTED_PERCENTILES), "estimates")
    return (
        expand_grouping_sets(customer_clv, "state")
        .groupBy("state")
        .agg(count("*").alias("customers"), *percentile_aggs)
        .unpivot(["state", "customers"], METRICS, "metric", "estimates")
        .select("*", explode(estimates).alias("percentile", "estimate"))
        .select(
            "state", "metric", "percentile", "customers", col("estimate").cast("double")
        )
    )


def clv_backtest(orders: DataFrame, horizon_days: int = 365) -> DataFrame:
    """Backtest CLV tiers and RFM segments against purchases in a holdout period.

    Customers are scored as of a cutoff `horizon_days` before the latest sale. `revenue_lift` is a
    group's holdout revenue per customer relative to that of all customers active at the cutoff.
    """
    history = filter_dated_sales(orders)
    cutoff = history.agg(date_sub(F.max("order_date"), horizon_days)).scalar()
    in_calibration = col("order_date") <= col("cutoff")
    totals = aggregate_purchases(
        history.withColumn("cutoff", cutoff),
        bool_or(~in_calibration).alias("came_back"),
        total_if(~in_calibration, "revenue").alias("later_revenue"),
        only=in_calibration,
    )
    active_customers = checkpoint(filter_active_customers(totals))
    customer_clv, scores = run_concurrently(
        orders.sparkSession,
        lambda: with_value_tier(active_customers),
        lambda: rfm.score_customers(active_customers),
    )
    segments = scores.select("customer_id", rfm.segment_from_scores().alias("segment"))

    scheme_window = Window.partitionBy("scheme")
    baseline = fraction(
        F.sum("later_revenue").over(scheme_window),
        F.sum("customers").over(scheme_window),
    )
    return (
        customer_clv.join(segments, "customer_id")
        .unpivot(
            ["came_back", "clv", "later_revenue"],
            ["clv_tier", "segment"],
            "scheme",
            "label",
        )
        .groupBy("scheme", "label")
        .agg(
            count("*").alias("customers"),
            count_if("came_back").alias("returning_customers"),
            F.sum("clv").alias("estimated_clv"),
            F.sum("later_revenue").alias("later_revenue"),
        )
        .withColumn(
            "revenue_lift", fraction(fraction("later_revenue", "customers"), baseline)
        )
        .withColumns(cast_to_doubles("estimated_clv", "later_revenue"))
    )
