"""Apply the order change feed to the stored orders and monthly totals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from tillbook import schemas
from tillbook.cleaning.tables import standardise_orders
from tillbook.features.orders import filter_dated_sales, aggregate_order_totals
from tillbook.functions.dates import year_month
from tillbook.functions.numbers import cast_to_doubles
from tillbook.incremental.changes import (
    upsert_rows,
    to_signed_deltas,
    apply_increments,
    with_replaced_field,
)
from tillbook.operators.dedupe import last_per_key
from tillbook.operators.joins import broadcast_if_small, build_key_filter, lookup_join
from tillbook.plans.shop import DerivedShop
from tillbook.schemas import LONG, MONEY_TOTAL, TEXT, TIMESTAMP, build_schema
from tillbook.session import checkpoint
from tillbook.sources.exports import Exports
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.warehouse import Warehouse

# `changed_at` and `update_id` are null for orders that have not been updated since the export.
CURRENT_ORDERS_SCHEMA = with_replaced_field(
    build_schema(
        *schemas.ORDERS, change_type=TEXT, changed_at=TIMESTAMP, update_id=LONG
    )
)
MONTHLY_TOTALS_SCHEMA = build_schema(
    year_month=TEXT, revenue=MONEY_TOTAL, profit=MONEY_TOTAL, orders=LONG
)

# The version of both tables that holds the exported data before any updates. Results are compared
# against it, so it must be retained even after it has been merged.
BASELINE_VERSION = 0

# Each stored table's path includes the fingerprint of the exports it was derived from.
ORDER_EXPORTS = ("raw_customers", "raw_orders")
LINE_EXPORTS = ("raw_products", "raw_order_items")


def merge_order_updates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each changed order into the stored clean orders.

    Returns the merged table; `change_type` compares each order with its exported version. Reruns
    with the same `output_dir` are idempotent and merge only new updates. If the exports have
    changed, the table is rebuilt from them and the whole feed is replayed.
    """
    orders_table = _merge_updates(
        DerivedShop(Exports(spark, input_dir)), Warehouse.at(spark, output_dir)
    )
    return orders_table.read().select(*schemas.ORDERS.names, "change_type")


def refresh_monthly_totals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge order updates, incrementally update the monthly totals and return the restatement.

    A changed order is subtracted from its previous month and added to its current one, so no
    month, however old, is recomputed unless the exports themselves have changed.
    """
    shop = DerivedShop(Exports(spark, input_dir))
    warehouse = Warehouse.at(spark, output_dir)
    orders_table = _merge_updates(shop, warehouse)
    # Includes orders that a later update will insert, since their lines are already exported.
    amounts = warehouse.write_once(
        f"order_amounts/{shop.exports.fingerprint(*LINE_EXPORTS)}",
        aggregate_order_totals(shop.lines).select("order_id", "revenue", "profit"),
    )
    fingerprint = shop.exports.fingerprint(*ORDER_EXPORTS, *LINE_EXPORTS)
    table_path = warehouse.path(f"monthly_totals/{fingerprint}")
    monthly_table = KeyedTable(spark, table_path, ["year_month"], MONTHLY_TOTALS_SCHEMA)
    last_applied_version = max(monthly_table.versions(), default=-1)
    for version in orders_table.versions():
        if version > last_applied_version:
            changes = orders_table.changes(version)
            changed_amounts = build_key_filter(changes, "order_id")(amounts)
            totals = apply_increments(
                monthly_table,
                version,
                _compute_monthly_increments(changes, changed_amounts),
            )
            monthly_table.upsert(version, totals, delete_where=col("orders") == 0)
    return _build_restatement(
        monthly_table.changes(BASELINE_VERSION), monthly_table.read()
    )


def get_latest_versions(updates: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each order's latest version, cleaned.

    If that version has an unknown customer, it is dropped with no fallback to an older one.
    """
    latest = last_per_key(standardise_orders(updates), "order_id", version_sort_key())
    customer_ids = build_key_filter(updates, "customer_id")(
        customers.select("customer_id")
    )
    return lookup_join(latest, customer_ids, "customer_id")


def apply_updates(
    orders: DataFrame, updates: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the clean orders with the latest version of each updated order upserted."""
    latest = checkpoint(
        get_latest_versions(updates, customers).select(*schemas.ORDERS.names)
    )
    changed_ids = broadcast_if_small(latest.select("order_id"))
    return orders.join(changed_ids, "order_id", "left_anti").unionByName(latest)


def version_sort_key(prefix: str = "") -> Column:
    """Return the sort key for an order's versions: change timestamp, then update ID."""
    return struct(f"{prefix}changed_at", f"{prefix}update_id")


def _merge_updates(shop: DerivedShop, warehouse: Warehouse) -> KeyedTable:
    table_path = warehouse.path(
        f"current_orders/{shop.exports.fingerprint(*ORDER_EXPORTS)}"
    )
    orders_table = KeyedTable(
        warehouse.spark, table_path, ["order_id"], CURRENT_ORDERS_SCHEMA
    )
    if not orders_table.versions():
        exported = shop.clean_orders.withColumn("change_type", lit("unchanged"))
        orders_table.upsert(BASELINE_VERSION, exported.to(CURRENT_ORDERS_SCHEMA))

    updates = shop.exports.read("order_updates")
    baseline = build_key_filter(updates, "order_id")(
        orders_table.changes(BASELINE_VERSION)
    )
    candidates = _classify_changes(
        get_latest_versions(updates, shop.clean_customers), baseline
    )
    is_newer = isnull("replaced.update_id") | (
        version_sort_key() > version_sort_key("replaced.")
    )
    upsert_rows(orders_table, orders_table.versions()[-1] + 1, candidates, is_newer)
    return orders_table


def _classify_changes(latest: DataFrame, baseline: DataFrame) -> DataFrame:
    order_struct = struct(*schemas.ORDERS.names)
    change_type = (
        when(isnull("exported"), "inserted")
        .when(col("exported") == order_struct, "unchanged")
        .otherwise("updated")
    )
    baseline_lookup = baseline.select("order_id", order_struct.alias("exported"))
    return latest.join(baseline_lookup, "order_id", "left").withColumn(
        "change_type", change_type
    )


def _compute_monthly_increments(changes: DataFrame, amounts: DataFrame) -> DataFrame:
    sign = col("sign")
    return (
        filter_dated_sales(to_signed_deltas(changes))
        .join(amounts, "order_id", "left")
        .select(
            year_month(col("order_date")).alias("year_month"),
            (sign * col("revenue")).alias("revenue"),
            (sign * col("profit")).alias("profit"),
            sign.alias("orders"),
        )
    )


def _build_restatement(baseline: DataFrame, current: DataFrame) -> DataFrame:
    measures = ("revenue", "profit", "orders")
    renamed_baseline = baseline.withColumnsRenamed(
        {name: f"{name}_before" for name in measures}
    )
    delta_cols = [
        (col(name) - col(f"{name}_before")).alias(f"{name}_change") for name in measures
    ]
    return (
        current.join(renamed_baseline, "year_month", "full")
        .fillna(0)
        .select("year_month", *measures, *delta_cols)
        .withColumns(
            cast_to_doubles("revenue", "profit", "revenue_change", "profit_change")
        )
    )
