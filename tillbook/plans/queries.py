"""Entry points that load the shop's tables from raw exports or a refreshed warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.shop import open_shop
from tillbook.segments import rfm


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated customers with normalized text, a plausible age and an email."""
    return open_shop(spark, data_dir).clean_customers


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated products with imputed costs and prices above cost."""
    return open_shop(spark, data_dir).clean_products


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated orders of known customers, with parsed dates and normalized statuses."""
    return open_shop(spark, data_dir).clean_orders


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items of known orders and products, with imputed prices and bounded discounts."""
    return open_shop(spark, data_dir).clean_order_items


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, non-negative payments of known orders, with normalized labels."""
    return open_shop(spark, data_dir).clean_payments


def clean_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shipment per known order, with parsed dates and costs imputed by method."""
    return open_shop(spark, data_dir).clean_shipping


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one review per known order, with an integer rating from 1 to 5."""
    return open_shop(spark, data_dir).clean_reviews


def order_items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean line items with product attributes, revenue, discount, cost, profit and margin."""
    return open_shop(spark, data_dir).order_items_enriched


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean orders with totals, calendar, payment, shipping, location and customer history."""
    return open_shop(spark, data_dir).orders_enriched


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order, revenue, profit, date and tenure features for every registered customer."""
    return open_shop(spark, data_dir).customer_features


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RFM scores based on exact quintiles for every customer with a dated sale."""
    return rfm.score_customers(open_shop(spark, data_dir).buyers)


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `rfm_scores`, but use approximate quintiles to avoid a sort."""
    return rfm.score_approximately(open_shop(spark, data_dir).buyers)


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every scored customer, assigned to one of eight marketing segments."""
    return open_shop(spark, data_dir).rfm_segments


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated lifetime value and value tier of every active customer."""
    return open_shop(spark, data_dir).customer_lifetime_value
