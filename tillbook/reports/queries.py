"""Report entry points that run against a directory of raw exports or a refreshed warehouse."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.shop import open_shop
from tillbook.reports import (
    customers,
    dashboard,
    date_ranges,
    delivery,
    lifetime_value,
    payments,
    products,
    revenue,
    segments,
)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop's overall KPIs."""
    return revenue.kpi_summary(open_shop(spark, data_dir).customer_features)


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, profit and order trends."""
    return revenue.monthly_trends(open_shop(spark, data_dir).orders)


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and order growth, with cumulative revenue."""
    return revenue.monthly_growth(open_shop(spark, data_dir).orders)


def calendar_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year revenue growth."""
    return revenue.calendar_growth(open_shop(spark, data_dir).orders)


def best_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months with the highest revenue and the highest profit."""
    return revenue.best_months(open_shop(spark, data_dir).orders)


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order volume and revenue by day of the week, for staffing decisions."""
    return revenue.weekday_pattern(open_shop(spark, data_dir).orders)


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly revenue between new and returning customers."""
    return revenue.new_vs_returning_revenue(open_shop(spark, data_dir).orders)


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales metrics by category and sub-category."""
    return products.category_performance(open_shop(spark, data_dir).sold_lines)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales metrics by product."""
    shop = open_shop(spark, data_dir)
    return products.product_performance(shop.sold_lines, shop.clean_products)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 products for the dashboard's revenue chart."""
    shop = open_shop(spark, data_dir)
    return products.top_products(shop.sold_lines, shop.clean_products)


def category_pricing_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify large categories with low profit margins."""
    return products.category_pricing_review(open_shop(spark, data_dir).sold_lines)


def top_sub_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 sub-categories by revenue."""
    return products.top_sub_categories(open_shop(spark, data_dir).sold_lines)


def product_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by revenue, units sold, highest margin and lowest margin."""
    shop = open_shop(spark, data_dir)
    return products.product_leaderboards(shop.sold_lines, shop.clean_products)


def best_product_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top product in each category."""
    shop = open_shop(spark, data_dir)
    return products.best_product_per_category(shop.sold_lines, shop.clean_products)


def high_revenue_low_margin_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-revenue products with low profit margins."""
    shop = open_shop(spark, data_dir)
    return products.high_revenue_low_margin_products(
        shop.sold_lines, shop.clean_products
    )


def discount_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales volume and profitability across discount bands."""
    return products.discount_band_performance(open_shop(spark, data_dir).sold_lines)


def deep_discount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products routinely discounted by 20% or more, with the cost of those discounts."""
    return products.deep_discount_audit(open_shop(spark, data_dir).sold_lines)


def discount_cap_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the amount recovered and break-even sales loss for 10% and 15% discount caps."""
    return products.discount_cap_scenarios(open_shop(spark, data_dir).sold_lines)


def cancellation_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation rate for each category."""
    shop = open_shop(spark, data_dir)
    return products.cancellation_rate_by_category(shop.lines, shop.clean_orders)


def customer_headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for active and repeat customers."""
    return customers.customer_headline_metrics(
        open_shop(spark, data_dir).customer_features
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by spend."""
    return customers.top_customers(open_shop(spark, data_dir).customer_features)


def top_customers_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three customers by spend in each state."""
    return customers.top_customers_per_state(
        open_shop(spark, data_dir).customer_features
    )


def customer_revenue_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of lifetime spend across active customers."""
    return customers.customer_revenue_buckets(
        open_shop(spark, data_dir).customer_features
    )


def orders_per_customer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by number of orders placed."""
    return customers.orders_per_customer_distribution(
        open_shop(spark, data_dir).customer_features
    )


def one_time_vs_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spend between one-time and repeat buyers."""
    return customers.one_time_vs_repeat_buyers(open_shop(spark, data_dir).buyers)


def declining_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers whose latest order dropped the most in value."""
    return customers.declining_customers(open_shop(spark, data_dir).orders)


def second_purchase_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers to target with a second-purchase offer."""
    shop = open_shop(spark, data_dir)
    return customers.second_purchase_candidates(shop.orders, shop.clean_customers)


def second_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time-to-second-purchase curve, accounting for right-censored recent buyers."""
    return customers.second_purchase_curve(open_shop(spark, data_dir).clean_orders)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention by signup month cohort."""
    shop = open_shop(spark, data_dir)
    return customers.cohort_retention(shop.clean_customers, shop.order_headers)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of active customers by month and state."""
    return customers.approx_active_customers(open_shop(spark, data_dir).orders)


def clv_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customer lifetime value (CLV) by tier."""
    return lifetime_value.clv_tier_summary(
        open_shop(spark, data_dir).customer_lifetime_value
    )


def customer_value_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of lifetime revenue and CLV."""
    shop = open_shop(spark, data_dir)
    return lifetime_value.customer_value_histograms(shop.customer_lifetime_value)


def clv_histogram_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a CLV histogram for each tier."""
    return lifetime_value.clv_histogram_by_tier(
        open_shop(spark, data_dir).customer_lifetime_value
    )


def top_clv_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by CLV, overall and per segment."""
    shop = open_shop(spark, data_dir)
    return lifetime_value.top_clv_customers(
        shop.customer_lifetime_value, shop.rfm_segments
    )


def clv_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the CLV tiers and segments from a year ago against subsequent customer spend."""
    return lifetime_value.clv_backtest(open_shop(spark, data_dir).orders)


def approx_customer_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of customer value by state."""
    shop = open_shop(spark, data_dir)
    return lifetime_value.approx_customer_value_percentiles(
        shop.customer_lifetime_value
    )


def rfm_equal_tile_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by RFM score, using equal-sized (NTILE) buckets."""
    return segments.rfm_equal_tile_leaders(open_shop(spark, data_dir).buyers)


def rfm_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean spend by recency and frequency score."""
    return segments.rfm_heatmap(open_shop(spark, data_dir).rfm_segments)


def segment_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of customers and revenue in the top two segments."""
    return segments.segment_concentration(open_shop(spark, data_dir).rfm_segments)


def high_value_segments_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by revenue and customer count in the high-value segments."""
    return segments.high_value_segments_by_state(
        open_shop(spark, data_dir).rfm_segments
    )


def win_back_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prioritised win-back campaign targets with their last purchased category."""
    shop = open_shop(spark, data_dir)
    return segments.win_back_list(shop.rfm_segments, shop.clean_orders, shop.lines)


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between segments since the previous month end."""
    return segments.segment_transitions(open_shop(spark, data_dir).orders)


def payment_method_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order metrics by payment method."""
    return payments.payment_method_performance(
        open_shop(spark, data_dir).fulfilled_orders
    )


def payment_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment status breakdown for each payment method."""
    return payments.payment_status_breakdown(
        open_shop(spark, data_dir).fulfilled_orders
    )


def payment_channel_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise collected amounts and failures by payment method."""
    return payments.payment_channel_health(open_shop(spark, data_dir).clean_payments)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders against payments to find incorrect or missing charges."""
    shop = open_shop(spark, data_dir)
    return payments.payment_reconciliation(shop.orders, shop.payments)


def shipping_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost and late delivery rate for each shipping method."""
    shop = open_shop(spark, data_dir)
    return delivery.shipping_performance(shop.shipments, shop.clean_orders)


def shipping_speed_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery speed bands by shipping method, for setting delivery estimates."""
    shop = open_shop(spark, data_dir)
    return delivery.shipping_speed_bands(shop.shipments, shop.clean_orders)


def transit_time_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carrier transit time by shipping method."""
    return delivery.transit_time_by_method(open_shop(spark, data_dir).clean_shipping)


def delivery_days_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of delivery time for each shipping method."""
    shop = open_shop(spark, data_dir)
    return delivery.delivery_days_box_stats(shop.shipments, shop.clean_orders)


def state_delivery_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify high-volume states with above-average delivery times."""
    return delivery.state_delivery_review(open_shop(spark, data_dir).orders)


def rating_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise review ratings by product category."""
    shop = open_shop(spark, data_dir)
    return delivery.rating_by_category(shop.clean_reviews, shop.clean_products)


def rating_vs_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review ratings with delivery time, for deliveries within 100 days."""
    shop = open_shop(spark, data_dir)
    return delivery.rating_vs_delivery_time(shop.reviews, shop.clean_orders)


def rating_by_delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise review ratings by delivery speed, across all deliveries."""
    shop = open_shop(spark, data_dir)
    return delivery.rating_by_delivery_speed(shop.reviews, shop.clean_orders)


def dashboard_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard metrics for each combination of the four global filters."""
    shop = open_shop(spark, data_dir)
    return dashboard.dashboard_slices(shop.sold_lines, shop.rfm_segments)


def dashboard_date_ranges(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[tuple[str, str]] | None = None,
    selections: Mapping[str, date_ranges.Selection] = date_ranges.SAVED_SELECTIONS,
) -> DataFrame:
    """Return dashboard metrics for each month range and saved filter selection."""
    shop = open_shop(spark, data_dir)
    if ranges is None:
        ranges = date_ranges.list_month_ranges(shop.sold_lines)
    return date_ranges.range_measures(
        shop.sold_lines, shop.rfm_segments, ranges, selections
    )


def customer_page_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer page metrics by segment, tier and state."""
    shop = open_shop(spark, data_dir)
    return dashboard.customer_page_slices(
        shop.customer_lifetime_value, shop.rfm_segments
    )


def product_page_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product page metrics by category and brand."""
    return dashboard.product_page_slices(open_shop(spark, data_dir).sold_lines)


def operations_page_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operations page metrics by shipping method and payment method."""
    return dashboard.operations_page_slices(open_shop(spark, data_dir).fulfilled_orders)


def place_page_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map page metrics by state and city."""
    return dashboard.place_page_slices(open_shop(spark, data_dir).customer_features)


def customer_drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer-level drill-through rows for the segment chart."""
    shop = open_shop(spark, data_dir)
    return dashboard.customer_drill_through(
        shop.customer_lifetime_value, shop.rfm_segments
    )


def dashboard_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics shown on the dashboard's KPI cards."""
    shop = open_shop(spark, data_dir)
    return dashboard.dashboard_measures(
        revenue.kpi_summary(shop.customer_features),
        shop.rfm_segments,
        delivery.shipping_performance(shop.shipments, shop.clean_orders),
    )
