"""Revenue, cost and profit features for order lines."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tillbook.functions.numbers import OPERAND_TYPE, try_cast_money, ratio
from tillbook.operators.joins import make_size_aware_lookup


def profit_margin() -> Column:
    """Return profit as a fraction of revenue, to four decimals, or 0 unless revenue is positive."""
    margin = ratio(try_cast_money("profit"), try_cast_money("revenue"), decimals=4)
    return when(col("revenue") > 0, margin).otherwise(0.0)


def add_line_amounts(lines: DataFrame) -> DataFrame:
    """Add revenue, discount, cost, profit and margin to lines that have a `cost_price` column.

    Amounts use a decimal type wide enough for any price, so lines filtered out later can't overflow.
    """
    gross = col("quantity") * col("unit_price")
    amounts = {
        "revenue": gross * (1 - col("discount")),
        "discount_amount": gross * col("discount"),
        "cost": col("quantity") * col("cost_price"),
    }
    return (
        lines.withColumns(
            {name: amount.cast(OPERAND_TYPE) for name, amount in amounts.items()}
        )
        .withColumn("profit", (col("revenue") - col("cost")).cast(OPERAND_TYPE))
        .withColumn("profit_margin", profit_margin())
    )


def make_line_enricher(
    order_items: DataFrame, products: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds product attributes and amounts to any subset of the clean lines."""
    join_products = make_size_aware_lookup(
        products.drop("product_name"), "product_id", order_items
    )
    return lambda lines: add_line_amounts(join_products(lines))
