"""Data quality checks on processed tables. Violations are returned for the caller to act on."""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillbook.cleaning.tables import AGE_RANGE, RATING_RANGE
from tillbook.functions.numbers import round_to_cents, total
from tillbook.operators.joins import flag_known_in_place, lookup_join, union_all
from tillbook.segments import rfm

# Maximum allowed difference between a stored amount and its recomputed value.
TOLERANCE = Decimal("0.05")
PLAUSIBLE_ORDER_DATES = (date(2020, 1, 1), date(2030, 1, 1))


def count_violations(
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    segments: DataFrame,
    order_date_range: tuple[date, date] = PLAUSIBLE_ORDER_DATES,
    bucketed: bool = False,
) -> DataFrame:
    """Count the rows that fail each uniqueness, range, referential integrity and formula check.

    A null in a checked value fails the check. Each table's checks run in a single pass. If orders
    and lines are `bucketed` by order, they have no skewed keys and are joined without a shuffle.
    """
    line_sums = lines.groupBy("order_id").agg(total("revenue").alias("line_sum"))
    flagged_orders = _with_parent_flag(orders, customers, "customer")
    if bucketed:
        checked_orders = flagged_orders.join(line_sums, "order_id", "left")
    else:
        checked_orders = lookup_join(flagged_orders, line_sums, "order_id", "left")
    checked_lines = _with_parent_flag(
        _with_parent_flag(lines, orders, "order"), products, "product", lines
    )
    revenue = col("revenue")
    recomputed_revenue = round_to_cents(
        col("quantity") * col("unit_price") * (1 - col("discount"))
    )
    r_in_range, f_in_range, m_in_range = (
        col(f"{name}_score").between(1, rfm.NUM_TILES) for name in "rfm"
    )

    violation_counts = [
        _count_table_violations(
            customers,
            "unique_customers",
            "customer_id",
            age=col("age").between(*AGE_RANGE),
        ),
        _count_table_violations(products, "unique_products", "product_id"),
        _count_table_violations(
            checked_orders,
            "unique_orders",
            "order_id",
            order_revenue=revenue >= 0,
            order_date=col("order_date").between(*order_date_range),
            delivery_date=coalesce(
                col("delivery_date") >= col("order_date"), lit(True)
            ),
            order_customer=col("has_customer"),
            order_total=isnull("line_sum")
            | _within_tolerance(revenue, col("line_sum")),
        ),
        _count_table_violations(
            checked_lines,
            line_revenue=revenue >= 0,
            quantity=col("quantity") > 0,
            line_order=col("has_order"),
            line_product=col("has_product"),
            revenue_formula=_within_tolerance(revenue, recomputed_revenue),
            profit_formula=_within_tolerance(col("profit"), revenue - col("cost")),
        ),
        _count_table_violations(
            _with_parent_flag(segments, customers, "customer"),
            "unique_rfm",
            "customer_id",
            scores=r_in_range & f_in_range & m_in_range,
            segment=col("segment").isin(*rfm.SEGMENTS),
            rfm_customer=col("has_customer"),
        ),
    ]
    return union_all(violation_counts).withColumn("passed", col("violations") == 0)


def find_failing_records(
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Return one row per failed sanity check and record. Comparisons with null are not failures."""
    failures = [
        _find_duplicate_keys(customers, "customer_id", "duplicate_customer"),
        _find_duplicate_keys(orders, "order_id", "duplicate_order"),
        _find(
            customers,
            "customer_id",
            {
                f"null_{name}": isnull(name)
                for name in ("customer_name", "email", "city")
            },
        ),
        _find(
            _with_parent_flag(orders, customers, "customer"),
            "order_id",
            {
                "order_without_customer": ~col("has_customer"),
                "delivery_before_order": col("delivery_date") < col("order_date"),
            },
        ),
        _find(
            _with_parent_flag(lines, orders, "order"),
            "order_item_id",
            {
                "line_without_order": ~col("has_order"),
                "bad_line_value": (col("revenue") < 0) | (col("quantity") <= 0),
            },
        ),
        _find(
            reviews,
            "review_id",
            {"rating_out_of_range": ~col("rating").between(*RATING_RANGE)},
        ),
        _find(
            products,
            "product_id",
            {"price_not_above_cost": col("selling_price") <= col("cost_price")},
        ),
    ]
    return union_all(failures).distinct()


def _with_parent_flag(
    df: DataFrame,
    parent_df: DataFrame,
    parent_name: str,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add a `has_<parent_name>` flag, without assuming that the parent keys are unique.

    Orphan keys are found by scanning only the key column, taken from `source` if `df` is derived
    from one.
    """
    key = f"{parent_name}_id"
    source = df if source is None else source
    return flag_known_in_place(
        df, parent_df.select(key).distinct(), key, f"has_{parent_name}", source
    )


def _within_tolerance(stored: Column, recomputed: Column) -> Column:
    return F.abs(stored - recomputed) <= TOLERANCE


def _count_table_violations(
    df: DataFrame,
    unique_check_name: str | None = None,
    key: str | None = None,
    **constraints: Column,
) -> DataFrame:
    pass_counts = {name: count_if(condition) for name, condition in constraints.items()}
    if unique_check_name:
        pass_counts[unique_check_name] = count_distinct(key)
    violation_counts = df.agg(
        *((F.count("*") - count).alias(name) for name, count in pass_counts.items())
    )
    return violation_counts.unpivot(
        [], violation_counts.columns, "check_name", "violations"
    )


def _find(
    df: DataFrame, key: str, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    failed_checks = array(
        *(when(condition, name) for name, condition in failure_conditions.items())
    )
    failures = df.select(
        explode(failed_checks).alias("check_name"), col(key).alias("record_id")
    )
    return failures.where(isnotnull("check_name"))


def _find_duplicate_keys(df: DataFrame, key: str, check_name: str) -> DataFrame:
    return _find(df.groupBy(key).count(), key, {check_name: col("count") > 1})
