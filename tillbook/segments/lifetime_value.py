"""Heuristic customer lifetime value (CLV): order value x purchase rate x lifespan."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit

from tillbook import schemas
from tillbook.functions.numbers import round_to_cents
from tillbook.functions.text import nth_label
from tillbook.operators.ranking import tile_by_rank

# Expected lifespan is 1.5 times the customer's current tenure, capped at three years.
DAYS_PER_MONTH = 30
LIFESPAN_FACTOR = Decimal("1.5")
MAX_LIFESPAN_MONTHS = 36

TIERS = ("Low", "Medium", "High", "Top")


def lifetime_value() -> Column:
    """Return spend to date, scaled from tenure (at least one month) to expected lifespan."""
    tenure = greatest("customer_tenure_days", lit(DAYS_PER_MONTH))
    lifespan = least(
        tenure * LIFESPAN_FACTOR, lit(MAX_LIFESPAN_MONTHS * DAYS_PER_MONTH)
    )
    spend = (col("average_order_value") * col("order_count")).cast("decimal(19,2)")
    # Limit operand precision and divide once at the end to keep the result exact to the cent.
    return round_to_cents(spend * lifespan.cast("decimal(5,1)") / tenure)


def with_value_tier(buyers: DataFrame) -> DataFrame:
    """Add each buyer's `clv` and quartile `clv_tier`, breaking ties by ascending customer ID.

    `buyers` is scanned more than once, so pass a stored or checkpointed DataFrame.
    """
    buyers_with_clv = buyers.withColumn("clv", lifetime_value())
    quartile = tile_by_rank(buyers_with_clv, "clv", "customer_id", len(TIERS))
    return buyers_with_clv.withColumn("clv_tier", nth_label(TIERS, quartile))


def estimate_lifetime_value(buyers: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each active customer's CLV and tier, with their name and location."""
    enriched = with_value_tier(buyers).join(customers, "customer_id", "left")
    return enriched.select(*schemas.CUSTOMER_LIFETIME_VALUE.names)
