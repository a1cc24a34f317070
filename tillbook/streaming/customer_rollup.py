"""Streaming aggregation of raw orders into per-customer order count, revenue and order dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tillbook.cleaning.tables import deduplicate_orders
from tillbook.features.customers import aggregate_purchases
from tillbook.features.orders import aggregate_order_totals
from tillbook.incremental.changes import to_signed_deltas, with_replaced_field
from tillbook.operators.joins import build_key_filter
from tillbook.plans.shop import DerivedShop
from tillbook.schemas import DATE, LONG, MONEY, MONEY_TOTAL, TEXT, build_schema
from tillbook.sources.exports import Exports
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import (
    Pace,
    snapshot_lookups,
    upsert_earliest_records,
    run_stream,
)

ORDERS_SCHEMA = with_replaced_field(
    build_schema(
        order_id=LONG,
        customer_id=LONG,
        order_date=DATE,
        order_status=TEXT,
        revenue=MONEY_TOTAL,
        export_row=LONG,
    )
)
ROLLUP_SCHEMA = build_schema(
    customer_id=LONG,
    order_count=LONG,
    total_revenue=MONEY,
    first_order_date=DATE,
    last_order_date=DATE,
)


def stream_customer_rollup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trigger: Pace = Pace(),
) -> DataFrame:
    """Incrementally maintain the rollup table of customers with purchases, and return it.

    A late-arriving duplicate can cancel an order or reassign it to another customer, and min/max
    dates can't be retracted. Each micro-batch therefore re-aggregates the affected customers from
    the stored orders.
    """
    shop = DerivedShop(Exports(spark, input_dir))
    table_dir = Warehouse.at(spark, output_dir).path("customer_rollup")
    rollup_table = KeyedTable(spark, table_dir, ["customer_id"], ROLLUP_SCHEMA)
    orders_table = KeyedTable(spark, f"{table_dir}/orders", ["order_id"], ORDERS_SCHEMA)
    order_revenues, customers = snapshot_lookups(
        rollup_table,
        order_revenues=aggregate_order_totals(shop.lines).select("order_id", "revenue"),
        customers=shop.clean_customers.select("customer_id"),
    )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        batch_revenues = build_key_filter(batch_df, "order_id")(order_revenues)
        orders_with_revenue = (
            deduplicate_orders(batch_df)
            .join(batch_revenues, "order_id", "left")
            .fillna({"revenue": 0})
        )
        changes = to_signed_deltas(
            upsert_earliest_records(orders_table, version, orders_with_revenue)
        )

        customer_filter = build_key_filter(changes, "customer_id")
        affected_customers = (
            changes.select("customer_id")
            .distinct()
            .join(customer_filter(customers), "customer_id")
        )
        totals = aggregate_purchases(orders_table.read(only=customer_filter))
        rollup = affected_customers.join(totals, "customer_id", "left")
        rollup_table.upsert(version, rollup, delete_where=isnull("order_count"))

    stream = shop.exports.stream("raw_orders", trigger.files_per_batch)
    return run_stream(stream, process_batch, rollup_table, trigger)
