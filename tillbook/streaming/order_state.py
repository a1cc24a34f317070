"""Maintain the current state of each updated order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillbook.cleaning.tables import standardise_orders
from tillbook.incremental.order_updates import version_sort_key
from tillbook.operators.dedupe import first_per_key, last_per_key
from tillbook.operators.joins import build_key_filter
from tillbook.schemas import DATE, LONG, TEXT, TIMESTAMP, build_schema
from tillbook.session import checkpoint
from tillbook.sources.exports import Exports
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.runner import Pace, run_stream

ORDER_STATE_SCHEMA = build_schema(
    order_id=LONG,
    versions=LONG,
    update_id=LONG,
    customer_id=LONG,
    order_date=DATE,
    order_status=TEXT,
    shipping_date=DATE,
    delivery_date=DATE,
    changed_at=TIMESTAMP,
)


def apply_order_updates(states: DataFrame, new_updates: DataFrame) -> DataFrame:
    """Merge new, deduplicated updates and return each order's latest version and version count."""
    new_versions = standardise_orders(new_updates).withColumn("versions", lit(1))
    combined = states.unionByName(new_versions.select(*ORDER_STATE_SCHEMA.names))
    latest = last_per_key(
        combined, "order_id", version_sort_key(), F.sum("versions").alias("total")
    )
    return latest.withColumn("versions", col("total")).drop("total")


def stream_order_state(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    trigger_config: Pace = Pace(),
) -> DataFrame:
    """Apply the order update stream to the order state table and return its rows.

    Each message is counted once. An aggregation removes any number of duplicates within a batch,
    and an anti-join against the stored `update_id` values removes duplicates across batches.
    """
    table_path = Warehouse.at(spark, output_dir).path("order_state")
    table = KeyedTable(spark, table_path, ["order_id"], ORDER_STATE_SCHEMA)
    seen_ids_table = KeyedTable(
        spark, f"{table_path}/messages", ["update_id"], build_schema(update_id=LONG)
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        seen_ids = seen_ids_table.read(
            before=version, only=build_key_filter(batch, "update_id")
        )
        deduplicated = first_per_key(batch, "update_id", "changed_at")
        new_updates = checkpoint(deduplicated.join(seen_ids, "update_id", "left_anti"))
        seen_ids_table.upsert(version, new_updates)
        previous_states = table.read(
            before=version, only=build_key_filter(new_updates, "order_id")
        )
        affected_states = previous_states.join(
            new_updates.select("order_id").distinct(), "order_id"
        )
        table.upsert(version, apply_order_updates(affected_states, new_updates))

    update_stream = Exports(spark, input_dir).stream(
        "order_updates", trigger_config.files_per_batch
    )
    return run_stream(update_stream, process_batch, table, trigger_config).drop(
        "changed_at"
    )
