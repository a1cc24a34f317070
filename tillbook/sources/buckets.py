"""Bucketing for large tables, so that joins and aggregations on the bucket key avoid a shuffle.

Spark gets bucketing metadata only from its catalog, so a directory is temporarily registered as an
external table for each read or write. Dropping that table does not delete the data files.
"""

import math
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from tillbook.session import map_concurrently

# Bucket key for each warehouse table that is bucketed when the dataset is large.
BUCKET_KEYS = {
    "clean_customers": "customer_id",
    "customer_features": "customer_id",
    "rfm_segments": "customer_id",
    "customer_lifetime_value": "customer_id",
    "clean_orders": "order_id",
    "clean_order_items": "order_id",
    "clean_payments": "order_id",
    "clean_shipping": "order_id",
    "clean_reviews": "order_id",
    "order_items_enriched": "order_id",
    "orders_enriched": "order_id",
}

ROWS_PER_BUCKET = 1_000_000

# Maximum rows per bucket, as a multiple of the largest table's average bucket size.
MAX_SKEW_FACTOR = 2


def choose_bucket_count(spark: SparkSession, tables: Mapping[str, DataFrame]) -> int:
    """Return the bucket count for tables built from these DataFrames, or 0 to skip bucketing.

    Small datasets don't need bucketing. Skewed datasets skip it too: each bucket is joined by a
    single task, whereas Spark can split a skewed shuffle partition.
    """
    table_names = tables.keys() & BUCKET_KEYS.keys()
    key_dfs = [tables[name].select(BUCKET_KEYS[name]).dropna() for name in table_names]
    max_rows = max(map_concurrently(spark, lambda df: df.count(), key_dfs))
    if max_rows <= ROWS_PER_BUCKET:
        return 0
    num_buckets = max(
        math.ceil(max_rows / ROWS_PER_BUCKET), spark.sparkContext.defaultParallelism
    )

    def is_balanced(df: DataFrame) -> bool:
        bucket_sizes = df.groupBy(pmod(F.hash(*df.columns), lit(num_buckets))).count()
        return bucket_sizes.where(
            col("count") > MAX_SKEW_FACTOR * max_rows / num_buckets
        ).isEmpty()

    return num_buckets if all(map_concurrently(spark, is_balanced, key_dfs)) else 0


def register_external_table(
    spark: SparkSession,
    table: str,
    location: str,
    schema: StructType,
    num_buckets: int,
    bucket_key: str | None,
) -> None:
    """Register a Parquet directory as an external table, bucketed unless `num_buckets` is 0."""
    bucket_clause = (
        f"CLUSTERED BY (`{bucket_key}`) INTO {num_buckets:d} BUCKETS"
        if num_buckets
        else ""
    )
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:table) ({schema.toDDL()}) USING parquet {bucket_clause} LOCATION :at",
        {"table": table, "at": location},
    )


def get_registered_bucket_count(spark: SparkSession, table: str) -> int:
    """Return a table's bucket count from the catalog, or 0 if it is not bucketed."""
    details = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:table)", {"table": table}
    ).collect()
    return next(
        (int(row.data_type) for row in details if row.col_name == "Num Buckets"), 0
    )


@contextmanager
def passing_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for a temporary external table, and drop the table on exit."""
    table = f"spark_catalog.default.tillbook_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", {"table": table})
