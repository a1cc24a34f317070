"""Deduplication to one row per key.

These operators use aggregates instead of windows. Partial aggregation runs before the shuffle, so
even a key with billions of duplicates shuffles only one row per task, and unused columns are pruned.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
)

from tillbook.operators.joins import is_broadcastable
from tillbook.session import checkpoint


def first_per_key(
    df: DataFrame, key: str, order: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the lowest `order` per key, plus any `extra_aggs` over the key's rows.

    Rows with the same key and `order` must be exact duplicates. Null keys form a single group.
    """
    return _deduplicate_by_key(df, key, order, min_by, extra_aggs)


def first_per_key_selective_shuffle(
    df: DataFrame, key: str, order: str, count_col: str, source: DataFrame
) -> DataFrame:
    """Like `first_per_key`, but sum `count_col` and skip the shuffle for rows with a unique key.

    Duplicate keys are detected in `source`, which must contain each key at least as often as `df`
    and be cheap to scan. If they are too large to broadcast, all rows are shuffled.
    """

    def deduplicate(input_df: DataFrame) -> DataFrame:
        deduped_df = first_per_key(
            input_df, key, order, F.sum(count_col).alias("_count")
        )
        return deduped_df.drop(count_col).withColumnRenamed("_count", count_col)

    key_flags = source.groupBy(key).agg((count("*") > 1).alias("_repeated"))
    duplicate_keys = checkpoint(key_flags.where("_repeated").select(key))
    if not is_broadcastable(duplicate_keys):
        return deduplicate(df)
    flagged_df = df.join(
        broadcast(duplicate_keys.withColumn("_repeated", lit(True))), key, "left"
    )
    is_unique = isnull("_repeated") & isnotnull(key) & isnotnull(order)
    unique_df, duplicates_df = (
        flagged_df.where(cond).drop("_repeated") for cond in (is_unique, ~is_unique)
    )
    return unique_df.unionByName(deduplicate(duplicates_df))


def last_per_key(
    df: DataFrame, key: str, order: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Like `first_per_key`, but return the row with the highest `order`."""
    return _deduplicate_by_key(df, key, order, max_by, extra_aggs)


def _deduplicate_by_key(
    df: DataFrame,
    key: str,
    order: Column | str,
    agg_fn: Callable[..., Column],
    extra_aggs: tuple[Column, ...],
) -> DataFrame:
    column_aggs = [
        agg_fn(name, order).alias(name) for name in df.columns if name != key
    ]
    return df.groupBy(key).agg(*column_aggs, *extra_aggs)
