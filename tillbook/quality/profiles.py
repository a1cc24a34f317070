"""Table profiling: row counts, nulls, duplicate keys, orphan keys and value distributions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tillbook.functions.numbers import percent, ratio, total
from tillbook.operators.joins import union_all
from tillbook.operators.spread import aggregate_high_cardinality
from tillbook.schemas import TEXT

# Maps each key to the raw export where it is the primary key, then those where it is a foreign key.
RAW_KEYS = {
    "customer_id": ("raw_customers", "raw_orders", "raw_reviews"),
    "product_id": ("raw_products", "raw_order_items", "raw_reviews"),
    "order_id": (
        "raw_orders",
        "raw_order_items",
        "raw_payments",
        "raw_shipping",
        "raw_reviews",
    ),
    "order_item_id": ("raw_order_items",),
    "payment_id": ("raw_payments",),
    "shipping_id": ("raw_shipping",),
    "review_id": ("raw_reviews",),
}


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts per table and column, plus total string length."""
    return union_all(_profile_columns(name, df) for name, df in tables.items())


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows, duplicates (rows beyond the first per key) and null cells."""
    return union_all(_profile_table(name, df) for name, df in tables.items())


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row and column count of each table."""
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    )


def audit_keys(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return every duplicate primary key and orphan foreign key in the raw exports."""
    return union_all(
        _audit_key(raw_tables, key, *table_names)
        for key, table_names in RAW_KEYS.items()
    )


def value_distributions(dfs_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count and share of each value in the named columns, plus the mean for ratings."""
    values = union_all(
        df.select(
            lit(name).alias("column_name"), col(name).cast("string").alias("label")
        )
        for name, df in dfs_by_column.items()
    )
    column_window = Window.partitionBy("column_name")
    row_count = col("row_count")
    rating = when(col("column_name") == "rating", col("label").try_cast("int"))
    rating_count = F.sum(when(rating.isNotNull(), row_count)).over(column_window)
    return (
        values.groupBy("column_name", "label")
        .agg(count("*").alias("row_count"))
        .withColumns(
            {
                "pct_of_rows": percent(row_count, F.sum(row_count).over(column_window)),
                "avg_rating": ratio(
                    F.sum(rating * row_count).over(column_window), rating_count
                ),
            }
        )
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    """Profile one table, summing nulls per row to avoid shuffling per-column counters with every key."""
    nulls_per_row = sum(isnull(column).cast("int") for column in df.columns)
    return df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        (count("*") - count_distinct(df.columns[0])).alias("duplicate_keys"),
        total(nulls_per_row).alias("total_nulls"),
    )


def _profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    profiles = [
        struct(
            lit(table_name).alias("table_name"),
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(field.name)).alias("null_count"),
            count_distinct(field.name).alias("distinct_count"),
            (total(length(field.name)) if field.dataType == TEXT else lit(None))
            .cast("long")
            .alias("total_length"),
        )
        for field in df.schema
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def _audit_key(
    raw_tables: Mapping[str, DataFrame], key: str, parent_table: str, *child_tables: str
) -> DataFrame:
    """Find duplicate and orphan values of `key` across all exports, with one shuffle and no join."""
    table_names = [parent_table, *child_tables]
    key_values = union_all(
        raw_tables[name].select(col(key).alias("key_value"), lit(index).alias("export"))
        for index, name in enumerate(table_names)
    )
    counts = [
        count_if(col("export") == index).alias(name)
        for index, name in enumerate(table_names)
    ]
    parent_count = col("owned")
    problem = when(
        (col("table_name") == parent_table) & (parent_count > 1), "duplicate"
    ).when((parent_count == 0) & (col("occurrences") > 0), "orphan")
    return (
        aggregate_high_cardinality(key_values, "key_value", *counts)
        .withColumn("owned", col(parent_table))
        .where(parent_count != 1)
        .unpivot(["key_value", "owned"], table_names, "table_name", "occurrences")
        .withColumns({"column_name": lit(key), "problem": problem})
        .where(isnotnull("problem"))
        .select("table_name", "column_name", "key_value", "problem", "occurrences")
    )
