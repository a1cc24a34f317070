"""Refresh stage 3: build customer segments from enriched orders. Also builds segment history."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.features.customers import aggregate_purchases
from tillbook.plans.shop import open_shop
from tillbook.segments import rfm
from tillbook.segments.history import segment_history
from tillbook.session import checkpoint, run_concurrently
from tillbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def store_segments(warehouse: Warehouse) -> None:
    """Write the RFM segments, their summary and the reference date used for recency."""
    purchase_totals_df = aggregate_purchases(warehouse.read("orders_enriched"))
    buyers_df = checkpoint(purchase_totals_df.select(*rfm.HISTORY_COLUMNS))
    run_concurrently(
        warehouse.spark,
        lambda: _store_scores(warehouse, buyers_df),
        lambda: _log_reference_date(warehouse, buyers_df),
    )


def segment_history_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each buyer's segments over time to `segment_history`, from exports or a warehouse."""
    history_df = segment_history(open_shop(spark, input_dir).orders)
    return Warehouse.at(spark, output_dir).write("segment_history", history_df)


def _store_scores(warehouse: Warehouse, buyers_df: DataFrame) -> None:
    segments_df = rfm.segment_customers(
        rfm.score_customers(buyers_df), warehouse.read("clean_customers")
    )
    stored_df = warehouse.write("rfm_segments", segments_df)
    warehouse.write("rfm_segment_summary", rfm.summarise_segments(stored_df))


def _log_reference_date(warehouse: Warehouse, buyers_df: DataFrame) -> None:
    stored_df = warehouse.write("rfm_reference_day", rfm.get_reference_date(buyers_df))
    (reference_date,) = stored_df.select(col("reference_day").cast("string")).first()
    log.info("recency counts from %s", reference_date)
