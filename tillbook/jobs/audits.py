"""Data quality jobs for the tables that a refresh stores and publishes."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.refresh import STAGES, Refresh
from tillbook.quality.checks import count_violations, find_failing_records
from tillbook.session import map_concurrently
from tillbook.sources.catalog import DEFAULT_NAMESPACE, read_published_tables
from tillbook.sources.warehouse import Warehouse

VALIDATED_TABLES = (
    "clean_customers",
    "clean_products",
    "orders_enriched",
    "order_items_enriched",
    "rfm_segments",
)


def validate_warehouse(warehouse: Warehouse) -> DataFrame:
    """Count the violations of each check. Raises only if a table or column is missing."""
    tables = map_concurrently(warehouse.spark, warehouse.read_checked, VALIDATED_TABLES)
    bucketed = all(map(warehouse.buckets, ("orders_enriched", "order_items_enriched")))
    return count_violations(*tables, bucketed=bucketed)


def check_published_tables(
    spark: SparkSession, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Return the records in the published tables that fail a sanity check."""
    tables = read_published_tables(spark, namespace)
    return find_failing_records(
        *(
            tables[name]
            for name in ("customers", "products", "orders", "order_items", "reviews")
        )
    )


def validation_job(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the refresh through the segments stage, then validate the stored tables."""
    refresh = Refresh.of(spark, input_dir, output_dir).run(
        "cleaning", "features", "segments"
    )
    return validate_warehouse(refresh.warehouse)


def warehouse_quality_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Run a full refresh and publish, then return the records that fail a data quality check."""
    refresh = Refresh.of(spark, input_dir, output_dir, namespace).run(*STAGES)
    return check_published_tables(spark, refresh.namespace)
