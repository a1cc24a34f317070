"""Cleaning rules for the seven raw exports.

Deduplication keeps the earliest record per key in export order, even if a later rule drops it.
Medians are computed without filtering on foreign keys, so orphan rows still contribute to them.

Each cleaner builds a lazy plan, so Catalyst can prune whatever a report doesn't use. When all
columns are needed, `in_place` returns the same rows much more cheaply: duplicate and orphan keys
are detected eagerly from the key columns alone, and unaffected records are never shuffled.
"""

from collections.abc import Callable
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    greatest,
    isnan,
    isnotnull,
    isnull,
    least,
    lit,
    median,
    nullif,
    when,
)

from tillbook.cleaning.audit import CleaningResult
from tillbook.functions.dates import parse_date
from tillbook.functions.numbers import round_to_cents, clip
from tillbook.functions.text import standardise_label, trim_to_null
from tillbook.operators.dedupe import first_per_key, first_per_key_selective_shuffle
from tillbook.operators.impute import (
    fill_with_group_median,
    prefilter_groups_with_nulls,
    median_amounts,
    median_subquery,
)
from tillbook.operators.joins import (
    broadcast_if_small,
    flag_known,
    flag_known_in_place,
    lookup_join,
)
from tillbook.schemas import FRACTION, MONEY
from tillbook.session import checkpoint

# Valid ranges (inclusive).
AGE_RANGE = (13, 100)
QUANTITY_RANGE = (1, 50)
DISCOUNT_RANGE = (0, Decimal("0.9"))
RATING_RANGE = (1, 5)

# Fallbacks for a missing email, a missing status and a list price at or below cost.
UNKNOWN_EMAIL = "unknown@unknown.com"
UNKNOWN_STATUS = "Unknown"
FALLBACK_MARKUP = Decimal("1.25")


def clean_customers(raw: DataFrame, in_place: bool = False) -> CleaningResult:
    """Deduplicate and standardise customers, filling missing or invalid ages and missing emails."""
    standardised = raw.withColumns(
        {
            "customer_name": trim_to_null("customer_name"),
            "gender": standardise_label("gender"),
            "city": standardise_label("city"),
            "state": standardise_label("state"),
            "signup_date": parse_date("signup_date"),
        }
    )
    is_valid_age = col("age").between(*AGE_RANGE)
    customers = _keep_earliest_per_key(
        standardised, "customer_id", in_place
    ).withColumns(
        {
            "invalid_age": ~is_valid_age,
            "given_age": when(is_valid_age, col("age")),
            "given_email": nullif("email", lit("")),
        }
    )
    # There are only 88 valid ages, so the built-in median's aggregation buffer stays small.
    median_age = customers.agg(median("given_age").cast("int")).scalar()
    imputed = customers.withColumns(
        {
            "age": coalesce("given_age", median_age),
            "email": coalesce("given_email", lit(UNKNOWN_EMAIL)),
        }
    )
    rules = {
        "duplicates": col("copies") - 1,
        "invalid_age": col("invalid_age"),
        "missing_age": isnull("given_age"),
        "missing_email": isnull("given_email"),
    }
    return CleaningResult("customers", imputed, lit(True), rules)


def clean_products(raw: DataFrame, in_place: bool = False) -> CleaningResult:
    """Deduplicate and standardise products, impute costs and reprice those with no positive margin."""
    standardised = raw.withColumns(
        {
            "product_name": trim_to_null("product_name"),
            "category": standardise_label("category"),
            "sub_category": standardise_label("sub_category"),
            "brand": trim_to_null("brand"),
        }
    )
    products = _keep_earliest_per_key(standardised, "product_id", in_place)
    products = products.withColumn("no_cost", isnull("cost_price"))
    fallback_price = round_to_cents(col("cost_price") * FALLBACK_MARKUP)
    repaired = (
        fill_with_group_median(
            products, "cost_price", "category", "product_id", in_place=in_place
        )
        .withColumn("no_margin", col("selling_price") <= col("cost_price"))
        .withColumn(
            "selling_price",
            when(col("no_margin"), fallback_price).otherwise(col("selling_price")),
        )
    )
    rules = {
        "duplicates": col("copies") - 1,
        "missing_cost_price": col("no_cost"),
        "bad_margin": col("no_margin"),
    }
    return CleaningResult("products", repaired, lit(True), rules)


def standardise_orders(raw: DataFrame) -> DataFrame:
    """Parse order dates, standardise the status and null delivery dates before the order date.

    Also works on order updates and streaming DataFrames.
    """
    dates = {
        name: parse_date(name)
        for name in ("order_date", "shipping_date", "delivery_date")
    }
    parsed = raw.withColumns(
        dates | {"order_status": standardise_label("order_status")}
    )
    delivered_before_order = col("delivery_date") < col("order_date")
    return parsed.withColumns(
        {
            "no_status": isnull("order_status"),
            "early_delivery": delivered_before_order,
            "order_status": coalesce("order_status", lit(UNKNOWN_STATUS)),
            "delivery_date": when(delivered_before_order, None).otherwise(
                col("delivery_date")
            ),
        }
    )


def deduplicate_orders(raw: DataFrame, in_place: bool = False) -> DataFrame:
    """Return one standardised row per order, without checking the customer foreign key."""
    return _keep_earliest_per_key(standardise_orders(raw), "order_id", in_place)


def clean_orders(
    raw: DataFrame, customers: DataFrame, in_place: bool = False
) -> CleaningResult:
    """Deduplicate and standardise orders, dropping those with no matching customer."""
    check_fk = _make_foreign_key_check(raw, in_place)
    orders = check_fk(
        deduplicate_orders(raw, in_place), customers, "customer_id", "known_customer"
    )
    rules = {
        "duplicates": col("copies") - 1,
        "missing_order_status": col("no_status"),
        "early_delivery": col("early_delivery"),
        "orphans": ~col("known_customer"),
    }
    return CleaningResult("orders", orders, col("known_customer"), rules)


def has_valid_quantity() -> Column:
    """Return a condition that is true if the quantity is null or within `QUANTITY_RANGE`."""
    return isnull("quantity") | col("quantity").between(*QUANTITY_RANGE)


def clipped_discount() -> Column:
    """Return the discount clipped to `DISCOUNT_RANGE`, treating null as 0."""
    lower, upper = (lit(bound).cast(FRACTION) for bound in DISCOUNT_RANGE)
    return least(greatest("discount", lower), upper)


def build_price_catalogue(raw_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Flag products as `listed` and full outer join the median prices needed for imputation.

    Including the medians in the catalogue means order lines are joined on product only once.
    """
    medians = _compute_median_prices(raw_lines)
    return products.withColumn("listed", lit(True)).join(medians, "product_id", "full")


def repair_order_items(raw: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Left join raw order lines to the catalogue, impute missing prices and clip discounts.

    `usable` flags the lines that pass every check other than the order foreign key.
    """
    return repair_lines(lookup_join(raw, catalogue, "product_id", "left"))


def repair_lines(lines: DataFrame) -> DataFrame:
    """Like `repair_order_items`, for raw lines that already have `median_amount` and `listed`."""
    price = coalesce("unit_price", "median_amount")
    is_usable = has_valid_quantity() & price.isNotNull() & col("listed")
    return lines.withColumns(
        {
            "no_price": isnull("unit_price"),
            "unit_price": price,
            "discount": clipped_discount(),
            "usable": coalesce(is_usable, lit(False)),
        }
    )


def clean_order_items(
    raw: DataFrame, orders: DataFrame, products: DataFrame, in_place: bool = False
) -> CleaningResult:
    """Repair order lines, keeping those with a valid quantity, a price and valid foreign keys."""
    check_fk = _make_foreign_key_check(raw, in_place)
    if in_place:
        repaired = repair_lines(
            check_fk(_with_median_prices(raw), products, "product_id", "listed")
        )
    else:
        catalogue = checkpoint(
            build_price_catalogue(raw, products.select("product_id"))
        )
        repaired = repair_order_items(raw, broadcast_if_small(catalogue))
    lines = check_fk(repaired, orders, "order_id", "known_order")
    is_valid_quantity = has_valid_quantity()
    keep = col("usable") & col("known_order")
    rules = {
        "invalid_quantity": ~is_valid_quantity,
        "missing_unit_price": is_valid_quantity & col("no_price"),
        "unpriced": is_valid_quantity & isnull("unit_price"),
        "orphans": is_valid_quantity & isnotnull("unit_price") & ~keep,
    }
    return CleaningResult("order_items", lines, keep, rules)


def deduplicate_payments(raw: DataFrame, in_place: bool = False) -> DataFrame:
    """Return one standardised row per payment, without checking the order foreign key.

    Null and negative amounts become 0.
    """
    standardised = raw.withColumns(
        {
            "no_amount": isnull("payment_amount"),
            "payment_method": standardise_label("payment_method"),
            "payment_status": standardise_label("payment_status"),
            "payment_amount": greatest("payment_amount", lit(0)).cast(MONEY),
        }
    )
    return _keep_earliest_per_key(standardised, "payment_id", in_place)


def clean_payments(
    raw: DataFrame, orders: DataFrame, in_place: bool = False
) -> CleaningResult:
    """Deduplicate payments and drop orphans. An order may have multiple payments."""
    check_fk = _make_foreign_key_check(raw, in_place)
    flagged = check_fk(
        deduplicate_payments(raw, in_place), orders, "order_id", "known_order"
    )
    rules = {
        "duplicates": col("copies") - 1,
        "missing_payment_amount": col("no_amount"),
        "orphans": ~col("known_order"),
    }
    return CleaningResult("payments", flagged, col("known_order"), rules)


def standardise_shipping(raw: DataFrame) -> DataFrame:
    """Parse shipment dates and standardise the method. Also works on streaming DataFrames."""
    return raw.withColumns(
        {
            "shipping_date": parse_date("shipping_date"),
            "delivery_date": parse_date("delivery_date"),
            "shipping_method": standardise_label("shipping_method"),
        }
    )


def deduplicate_shipments(raw: DataFrame, in_place: bool = False) -> DataFrame:
    """Return one standardised shipment per order, without checking the order foreign key."""
    shipments = _keep_earliest_per_order(
        standardise_shipping(raw), "shipping_id", in_place
    )
    return shipments.withColumn("no_cost", isnull("shipping_cost"))


def fill_shipping_costs(
    shipments: DataFrame, among: DataFrame | None = None, in_place: bool = False
) -> DataFrame:
    """Impute missing shipping costs with the median cost per shipping method."""
    return fill_with_group_median(
        shipments, "shipping_cost", "shipping_method", "order_id", among, in_place
    )


def clean_shipping(
    raw: DataFrame, orders: DataFrame, in_place: bool = False
) -> CleaningResult:
    """Keep one shipment per order, drop orphans and impute missing costs by shipping method."""
    shipments = deduplicate_shipments(raw, in_place)
    # Check the foreign key first, while the shipments are still partitioned by order_id.
    flagged = _make_foreign_key_check(raw, in_place)(
        shipments, orders, "order_id", "known_order"
    )
    imputed = fill_shipping_costs(flagged, among=shipments, in_place=in_place)
    rules = {
        "duplicates": col("copies") - 1,
        "missing_shipping_cost": col("no_cost"),
        "orphans": ~col("known_order"),
    }
    return CleaningResult("shipping", imputed, col("known_order"), rules)


def clean_reviews(
    raw: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    in_place: bool = False,
) -> CleaningResult:
    """Keep one review per order, dropping those with no matching order, customer or product.

    Missing ratings are imputed with the median, then all are clipped and rounded to integers.
    """
    standardised = raw.withColumn("review_date", parse_date("review_date"))
    reviews = _keep_earliest_per_order(standardised, "review_id", in_place)
    reviews = reviews.withColumn("given_rating", when(~isnan("rating"), col("rating")))
    rating = coalesce("given_rating", median_subquery(reviews, "given_rating"))
    reviews = reviews.withColumn(
        "rating", bround(clip(rating, *RATING_RANGE)).cast("int")
    )
    check_fk = _make_foreign_key_check(raw, in_place)
    reviews = check_fk(reviews, orders, "order_id", "known_order")
    reviews = check_fk(reviews, customers, "customer_id", "known_customer")
    reviews = check_fk(reviews, products, "product_id", "known_product")
    keep = col("known_order") & col("known_customer") & col("known_product")
    rules = {
        "duplicates": col("copies") - 1,
        "missing_rating": isnull("given_rating"),
        "orphans": ~keep,
    }
    return CleaningResult("reviews", reviews, keep, rules)


def _keep_earliest_per_key(df: DataFrame, key: str, in_place: bool) -> DataFrame:
    """Keep the earliest record per key, with the key's original record count in `copies`."""
    if in_place:
        with_copies = df.withColumn("copies", lit(1).cast("long"))
        return first_per_key_selective_shuffle(
            with_copies, key, "export_row", "copies", df
        )
    return first_per_key(df, key, "export_row", count("*").alias("copies"))


def _keep_earliest_per_order(df: DataFrame, key: str, in_place: bool) -> DataFrame:
    """Deduplicate by `key` and then by `order_id`, keeping the earliest record each time."""
    deduplicated = _keep_earliest_per_key(df, key, in_place)
    if in_place:
        return first_per_key_selective_shuffle(
            deduplicated, "order_id", "export_row", "copies", df
        )
    deduplicated = deduplicated.withColumnRenamed("copies", "key_copies")
    return first_per_key(
        deduplicated, "order_id", "export_row", F.sum("key_copies").alias("copies")
    )


def _make_foreign_key_check(raw: DataFrame, in_place: bool) -> Callable[..., DataFrame]:
    """Return the `flag_known` variant to use for rows derived from `raw`."""
    return partial(flag_known_in_place, source=raw) if in_place else flag_known


def _compute_median_prices(raw_lines: DataFrame) -> DataFrame:
    valid_lines = raw_lines.where(has_valid_quantity())
    lines = prefilter_groups_with_nulls(valid_lines, "unit_price", "product_id")
    return median_amounts(lines, "unit_price", "product_id")


def _with_median_prices(raw_lines: DataFrame) -> DataFrame:
    """Add `median_amount` to lines with a null price; all other lines bypass the join."""
    no_price = isnull("unit_price")
    unpriced = lookup_join(
        raw_lines.where(no_price),
        _compute_median_prices(raw_lines),
        "product_id",
        "left",
    )
    return raw_lines.where(~no_price).unionByName(unpriced, allowMissingColumns=True)


CLEANERS = {
    "customers": clean_customers,
    "products": clean_products,
    "orders": clean_orders,
    "order_items": clean_order_items,
    "payments": clean_payments,
    "shipping": clean_shipping,
    "reviews": clean_reviews,
}

# The clean parent tables passed to each cleaner after its raw table, in argument order.
PARENT_TABLES = {
    "customers": (),
    "products": (),
    "orders": ("customers",),
    "order_items": ("orders", "products"),
    "payments": ("orders",),
    "shipping": ("orders",),
    "reviews": ("orders", "customers", "products"),
}
