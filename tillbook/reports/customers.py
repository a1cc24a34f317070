"""Customer reports on spend, purchase frequency and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    dense_rank,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lead,
    lit,
    product,
    rank,
    sequence,
    when,
)

from tillbook.features.customers import filter_active_customers
from tillbook.features.orders import filter_dated_sales, filter_sales
from tillbook.functions.bands import SPEND_BANDS
from tillbook.functions.dates import month_index, year_month
from tillbook.functions.numbers import (
    cast_to_doubles,
    fraction,
    mean,
    percent,
    percent_of_rows,
)
from tillbook.operators.dedupe import first_per_key
from tillbook.operators.quantiles import MEDIAN, quantiles
from tillbook.operators.ranking import top_n, top_n_per_group, top_n_with_ties
from tillbook.operators.slices import expand_grouping_sets
from tillbook.session import checkpoint

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def customer_headline_metrics(customer_features: DataFrame) -> DataFrame:
    """Return total, active and repeat customer counts, and orders and revenue per active customer."""
    is_active = col("order_count") > 0
    active_revenue = when(is_active, col("total_revenue"))
    repeat_customer_count = count_if("is_repeat_customer")
    return customer_features.agg(
        count("*").alias("total_customers"),
        count_if(is_active).alias("active_customers"),
        repeat_customer_count.alias("repeat_customers"),
        percent_of_rows(is_active).alias("active_pct"),
        percent(repeat_customer_count, count_if(is_active)).alias(
            "repeat_purchase_rate_pct"
        ),
        mean(when(is_active, col("order_count"))).alias(
            "avg_orders_per_active_customer"
        ),
        mean(active_revenue).alias("avg_revenue_per_customer"),
        F.min(active_revenue).cast("double").alias("min_revenue"),
        F.max(active_revenue).cast("double").alias("max_revenue"),
    )


def top_customers(customer_features: DataFrame, n: int = 20) -> DataFrame:
    """Return the top `n` customers by lifetime revenue.

    A rank depends only on the rows above it, so ranks are computed after the limit.
    """
    revenue_window = Window.orderBy(desc("total_revenue"))
    return top_n(
        filter_active_customers(customer_features),
        n,
        desc("total_revenue"),
        "customer_id",
    ).select(
        "customer_id",
        "customer_name",
        "city",
        "state",
        col("total_revenue").alias("lifetime_revenue"),
        "order_count",
        "average_order_value",
        rank().over(revenue_window).alias("revenue_rank"),
        dense_rank().over(revenue_window).alias("revenue_dense_rank"),
        col("place").alias("revenue_row_number"),
    )


def top_customers_per_state(customer_features: DataFrame, n: int = 3) -> DataFrame:
    """Return the top `n` customers by lifetime revenue in each state, including ties."""
    active_customers = filter_active_customers(customer_features).select(
        "customer_id",
        "customer_name",
        "state",
        col("total_revenue").alias("lifetime_revenue"),
    )
    ranked_customers = top_n_with_ties(active_customers, n, "state", "lifetime_revenue")
    return ranked_customers.withColumnRenamed("place", "rank_within_state")


def customer_revenue_buckets(customer_features: DataFrame) -> DataFrame:
    """Return the active customer count and total revenue per lifetime spend bucket."""
    return (
        filter_active_customers(customer_features)
        .groupBy(SPEND_BANDS.label("total_revenue").alias("revenue_bucket"))
        .agg(
            count("*").alias("customer_count"),
            F.sum("total_revenue").cast("double").alias("bucket_total_revenue"),
        )
    )


def orders_per_customer_distribution(
    customer_features: DataFrame, n: int = 10
) -> DataFrame:
    """Count active customers by order count, for the `n` lowest order counts that occur."""
    counts = (
        filter_active_customers(customer_features)
        .groupBy("order_count")
        .agg(count("*").alias("customers"))
    )
    return counts.orderBy("order_count").limit(n)


def one_time_vs_repeat_buyers(buyers: DataFrame) -> DataFrame:
    """Return the mean and exact median lifetime revenue of one-time and repeat buyers."""
    buyer_type = when(col("order_count") > 1, "Repeat buyers").otherwise(
        "One-time buyers"
    )
    labelled_buyers = buyers.withColumn("buyer_type", buyer_type)
    summary = labelled_buyers.groupBy("buyer_type").agg(
        fraction(F.sum("total_revenue"), count("*")).alias("avg_revenue"),
        count("*").alias("customer_count"),
    )
    medians = quantiles(
        labelled_buyers, "total_revenue", {"median_revenue": MEDIAN}, "buyer_type"
    )
    return (
        summary.join(medians, "buyer_type")
        .select("buyer_type", "avg_revenue", "median_revenue", "customer_count")
        .withColumns(cast_to_doubles("median_revenue"))
    )


def declining_customers(orders: DataFrame, n: int = 20) -> DataFrame:
    """Return the `n` customers with the largest revenue drop between their last two sales."""
    newest_first = desc("order_date"), desc("order_id")
    previous_revenue = lead("revenue").over(
        Window.partitionBy("customer_id").orderBy(*newest_first)
    )
    revenue_drop = col("prev_order_revenue") - col("revenue")
    return (
        top_n_per_group(filter_dated_sales(orders), 2, "customer_id", *newest_first)
        .withColumn("prev_order_revenue", previous_revenue)
        .where((col("place") == 1) & (revenue_drop > 0))
        .orderBy(revenue_drop.desc(), "customer_id")
        .limit(n)
        .select(
            "customer_id", "order_id", "order_date", "revenue", "prev_order_revenue"
        )
    )


def second_purchase_candidates(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customers whose only sale has been delivered, to target with a second-purchase offer."""
    purchases = filter_sales(orders).select(
        "customer_id",
        "order_id",
        "order_status",
        "order_date",
        "delivery_date",
        "revenue",
    )
    return (
        first_per_key(
            purchases, "customer_id", "order_id", count("*").alias("purchases")
        )
        .where((col("purchases") == 1) & (col("order_status") == "Delivered"))
        .join(customers, "customer_id")
        .select(
            "customer_id",
            "customer_name",
            "email",
            "order_id",
            "order_date",
            "delivery_date",
            "revenue",
        )
    )


def second_purchase_curve(orders: DataFrame) -> DataFrame:
    """Return the Kaplan-Meier estimate of the second-purchase rate by days since the first sale.

    Customers with only one sale are right-censored at the latest sale date. The unpartitioned
    windows process only one row per distinct number of days.
    """
    sales = filter_dated_sales(orders)
    as_of_date = sales.agg(F.max("order_date")).scalar()
    durations = (
        top_n_per_group(sales, 2, "customer_id", "order_date")
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first"),
            F.max(when(col("place") == 2, col("order_date"))).alias("second"),
        )
        .withColumn("wait_days", datediff(coalesce("second", as_of_date), "first"))
    )
    at_risk_count = F.sum(count("*")).over(Window.orderBy(desc("wait_days")))
    survival_probability = product(1 - col("converted") / col("remaining"))
    return (
        durations.groupBy("wait_days")
        .agg(
            at_risk_count.alias("remaining"),
            count("second").alias("converted"),
            count_if(isnull("second")).alias("still_waiting"),
        )
        .withColumn(
            "conversion_rate",
            1 - survival_probability.over(Window.orderBy("wait_days")),
        )
    )


def cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the share of each monthly signup cohort that ordered in each month since signup."""
    customer_cohorts = customers.select(
        "customer_id", year_month(col("signup_date")).alias("cohort_month")
    )
    purchase_months = filter_dated_sales(orders).select(
        "customer_id", month_index(year_month(col("order_date"))).alias("month")
    )
    cohort_activity = checkpoint(
        purchase_months.distinct()
        .join(customer_cohorts, "customer_id")
        .groupBy("cohort_month", "month")
        .count()
    )
    cohort_month_index = month_index(col("cohort_month"))
    month_spine = (
        customer_cohorts.groupBy("cohort_month")
        .agg(count("*").alias("cohort_size"))
        .withColumn("latest", cohort_activity.agg(F.max("month")).scalar())
        .where(cohort_month_index <= col("latest"))
        .withColumn("month", explode(sequence(cohort_month_index, "latest")))
    )
    active_count = coalesce("count", lit(0))
    return month_spine.join(cohort_activity, ["cohort_month", "month"], "left").select(
        "cohort_month",
        (col("month") - cohort_month_index).alias("month_offset"),
        "cohort_size",
        active_count.alias("active_customers"),
        percent(active_count, "cohort_size").alias("retention_pct"),
    )


def approx_active_customers(orders: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month and state, merging the HLL sketches to get totals."""
    sketches = (
        filter_dated_sales(orders)
        .groupBy("year_month", "state")
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
        )
    )
    return (
        expand_grouping_sets(sketches, "year_month", "state")
        .groupBy("year_month", "state")
        .agg(
            F.sum("orders").alias("orders"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("customers_estimate"),
        )
    )
