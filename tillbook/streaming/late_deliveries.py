"""Identify late deliveries from the order and shipment streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, struct

from tillbook.cleaning.tables import deduplicate_orders, standardise_shipping
from tillbook.features.orders import LATE_AFTER_DAYS, delivery_days
from tillbook.incremental.changes import to_signed_deltas, with_replaced_field
from tillbook.operators.dedupe import first_per_key
from tillbook.operators.joins import flag_known, build_key_filter, union_all
from tillbook.plans.shop import DerivedShop
from tillbook.schemas import BOOLEAN, DATE, INT, LONG, TEXT, build_schema
from tillbook.session import map_concurrently
from tillbook.sources.exports import Exports
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import (
    Pace,
    snapshot_lookups,
    upsert_earliest_records,
    run_stream,
)

BASE_ORDER_SCHEMA = build_schema(
    order_id=LONG, customer_id=LONG, order_date=DATE, delivery_date=DATE
)
# Orders with an unknown customer are stored too, because they still take precedence over later duplicates.
ORDERS_SCHEMA = with_replaced_field(
    build_schema(*BASE_ORDER_SCHEMA, known=BOOLEAN, export_row=LONG)
)
SHIPMENTS_SCHEMA = with_replaced_field(
    build_schema(shipping_id=LONG, order_id=LONG, shipping_method=TEXT, export_row=LONG)
)
LATE_DELIVERIES_SCHEMA = build_schema(
    *BASE_ORDER_SCHEMA, delivery_days=INT, shipping_id=LONG, shipping_method=TEXT
)


def find_late_deliveries(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return late orders from known customers, each joined to its earliest exported shipment."""
    orders_with_days = orders.withColumn("delivery_days", delivery_days())
    late_orders = orders_with_days.where(
        col("known") & (col("delivery_days") > LATE_AFTER_DAYS)
    )
    first_shipments = first_per_key(shipments, "order_id", "export_row")
    return late_orders.join(first_shipments, "order_id").select(
        *LATE_DELIVERIES_SCHEMA.names
    )


def stream_late_deliveries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trigger_config: Pace = Pace(),
) -> DataFrame:
    """Incrementally update the late deliveries table and return its rows.

    A stream-stream join can't retract a match when a record on either side is superseded. Instead,
    both sides are persisted and the join is recomputed for the orders affected by each batch.
    """
    shop = DerivedShop(Exports(spark, input_dir))
    table_path = Warehouse.at(spark, output_dir).path("late_deliveries")
    table = KeyedTable(spark, table_path, ["order_id"], LATE_DELIVERIES_SCHEMA)
    orders_table = KeyedTable(
        spark, f"{table_path}/orders", ["order_id"], ORDERS_SCHEMA
    )
    shipments_table = KeyedTable(
        spark, f"{table_path}/shipments", ["shipping_id"], SHIPMENTS_SCHEMA
    )
    (customers,) = snapshot_lookups(
        table, customers=shop.clean_customers.select("customer_id")
    )

    def upsert_orders(batch: DataFrame, version: int) -> DataFrame:
        batch_orders = _select_export_records(batch, "raw_orders")
        batch_customers = build_key_filter(batch_orders, "customer_id")(customers)
        flagged_orders = flag_known(
            deduplicate_orders(batch_orders), batch_customers, "customer_id", "known"
        )
        return upsert_earliest_records(orders_table, version, flagged_orders).select(
            "order_id"
        )

    def upsert_shipments(batch: DataFrame, version: int) -> DataFrame:
        batch_shipments = standardise_shipping(
            _select_export_records(batch, "raw_shipping")
        )
        deduplicated = first_per_key(batch_shipments, "shipping_id", "export_row")
        return to_signed_deltas(
            upsert_earliest_records(shipments_table, version, deduplicated)
        ).select("order_id")

    def process_batch(batch: DataFrame, version: int) -> None:
        upsert_fns = upsert_orders, upsert_shipments
        affected_ids = union_all(
            map_concurrently(
                spark, lambda upsert_fn: upsert_fn(batch, version), upsert_fns
            )
        )
        key_filter = build_key_filter(affected_ids, "order_id")
        late_orders = find_late_deliveries(
            orders_table.read(only=key_filter), shipments_table.read(only=key_filter)
        )
        existing_ids = table.read(before=version, only=key_filter).select("order_id")
        changes = existing_ids.join(late_orders, "order_id", "full").join(
            affected_ids.distinct(), "order_id"
        )
        table.upsert(version, changes, delete_where=isnull("shipping_id"))

    order_stream, shipping_stream = (
        shop.exports.stream(name, trigger_config.files_per_batch).select(
            struct("*").alias(name)
        )
        for name in ("raw_orders", "raw_shipping")
    )
    combined_stream = order_stream.unionByName(
        shipping_stream, allowMissingColumns=True
    )
    return run_stream(combined_stream, process_batch, table, trigger_config)


def _select_export_records(batch: DataFrame, export_name: str) -> DataFrame:
    return batch.where(isnotnull(export_name)).select(f"{export_name}.*")
