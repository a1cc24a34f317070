"""Run streaming queries that write to keyed tables.

These jobs accept arbitrarily late data, so none of them uses a watermark. Spark's checkpoint
records which files belong to each batch, and each batch uses its batch ID as the table version.
Writes are therefore idempotent: a batch replayed after a restart overwrites its own output.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.incremental.changes import upsert_rows
from tillbook.session import map_concurrently
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger interval for a streaming query.

    With an `interval` such as "5 minutes", the query runs until it is stopped. Without one, it
    processes all available data and terminates.
    """

    files_per_batch: int = 1000
    interval: str | None = None


def run_stream(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    table: KeyedTable,
    trigger_config: Pace,
) -> DataFrame:
    """Call `process_batch` on each batch not yet committed for `table`, and return the table's rows."""
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.folder}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()


def snapshot_lookups(table: KeyedTable, **lookups: DataFrame) -> list[DataFrame]:
    """Snapshot lookup tables under the table's directory so every batch and restart sees the same rows."""
    warehouse = Warehouse(table.spark, f"{table.folder}/lookups")
    return map_concurrently(
        table.spark, lambda name: warehouse.write_once(name, lookups[name]), lookups
    )


def upsert_earliest_records(
    table: KeyedTable, version: int, records: DataFrame
) -> DataFrame:
    """Deduplicate across batches, keeping the lowest `export_row` per key, and return the upserted records."""
    return upsert_rows(
        table, version, records, col("export_row") < col("replaced.export_row")
    )
