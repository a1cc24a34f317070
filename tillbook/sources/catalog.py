"""Publish warehouse tables to the SQL catalog for analysts to query."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.errors import TillbookError
from tillbook.sources.buckets import (
    BUCKET_KEYS,
    register_external_table,
    get_registered_bucket_count,
)
from tillbook.sources.files import glob_paths
from tillbook.sources.warehouse import Warehouse

DEFAULT_NAMESPACE = "tillbook"

# Maps each catalog table name to its underlying warehouse table.
PUBLISHED_TABLES = {
    "customers": "clean_customers",
    "products": "clean_products",
    "orders": "orders_enriched",
    "order_items": "order_items_enriched",
    "payments": "clean_payments",
    "shipping": "clean_shipping",
    "reviews": "clean_reviews",
    "rfm_segments": "rfm_segments",
}


def publish_tables(warehouse: Warehouse, namespace: str = DEFAULT_NAMESPACE) -> None:
    """Register warehouse tables in the session catalog, or update their locations if they exist.

    The tables are external: no data is copied, and dropping one does not delete its files. They are
    visible to other sessions if the cluster has a shared metastore. A managed table with the same
    name is never replaced, because that would delete its data. Bucketing is declared so that SQL
    joins can use it; a table is recreated if its schema or bucket count has changed.
    """
    spark = warehouse.spark
    schemas = {
        name: warehouse.read(source_table).schema
        for name, source_table in PUBLISHED_TABLES.items()
    }
    (root,) = glob_paths(spark, warehouse.folder)
    spark.sql(
        "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:namespace) LOCATION :location",
        {"namespace": namespace, "location": f"{root}/catalog"},
    )
    qualified_names = {name: f"{namespace}.{name}" for name in PUBLISHED_TABLES}
    existing_tables = [
        table for table in qualified_names.values() if spark.catalog.tableExists(table)
    ]
    for table in existing_tables:
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise TillbookError(
                f"{table} wasn't published by a refresh; use another namespace"
            )
    for name, table in qualified_names.items():
        source_table = PUBLISHED_TABLES[name]
        location = f"{root}/{source_table}"
        num_buckets = warehouse.buckets(source_table)
        sql_args = {"table": table, "location": location}
        if table in existing_tables:
            if get_registered_bucket_count(spark, table) == num_buckets:
                spark.sql(
                    "ALTER TABLE IDENTIFIER(:table) SET LOCATION :location", sql_args
                )
                spark.catalog.refreshTable(table)
                if spark.table(table).schema == schemas[name]:
                    continue
            spark.sql("DROP TABLE IDENTIFIER(:table)", sql_args)
        register_external_table(
            spark,
            table,
            location,
            schemas[name],
            num_buckets,
            BUCKET_KEYS.get(source_table),
        )


def read_published_tables(
    spark: SparkSession, namespace: str = DEFAULT_NAMESPACE
) -> dict[str, DataFrame]:
    """Return the published tables as DataFrames, keyed by table name."""
    return {name: spark.table(f"{namespace}.{name}") for name in PUBLISHED_TABLES}
