"""Shuffle partition sizing by row count, to keep per-task memory bounded as tables grow.

Adaptive query execution coalesces partitions by compressed size, so millions of keys can look
small, and it never gives an aggregate more partitions than the session setting.
"""

import math
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tillbook.session import changed_settings

ROWS_PER_TASK = 250_000
KEYS_PER_TASK = 1_000_000

# Rows take over ten times their Parquet size in a sort, so Spark's default 128 MB split would spill.
MAX_SPLIT_BYTES = 32 * 2**20

# Expected number of sampled rows for a key that is frequent enough to fill a task by itself.
HOT_KEY_SAMPLE_HITS = 40


def spread(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Repartition on the unique join `key` if the session has too few partitions for `row_count`."""
    num_partitions = math.ceil(row_count / ROWS_PER_TASK)
    has_enough_partitions = num_partitions <= int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return df if has_enough_partitions else df.repartition(num_partitions, key)


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the file split size so that each task can sort or aggregate in memory."""
    split_bytes = min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        MAX_SPLIT_BYTES,
    )
    return changed_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes})


def use_shuffle_partitions_for(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily raise the shuffle partition count as needed for about `row_count` rows."""
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = max(
        math.ceil(row_count / ROWS_PER_TASK), int(spark.conf.get(conf_key))
    )
    return changed_settings(spark, {conf_key: num_partitions})


def aggregate_high_cardinality(
    df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate a narrow, cheap-to-scan DataFrame by non-null `key`, bounding the load per task.

    Hot keys are detected by sampling and partially aggregated before the shuffle. The result is
    exact regardless of the sample.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(df.count() / KEYS_PER_TASK), parallelism)
    non_null_df = df.where(isnotnull(key))
    sample_counts = (
        non_null_df.sample(HOT_KEY_SAMPLE_HITS / KEYS_PER_TASK, seed=0)
        .groupBy(key)
        .count()
    )
    hot_keys = [
        row[key]
        for row in sample_counts.where(
            col("count") >= HOT_KEY_SAMPLE_HITS / 2
        ).collect()
    ]
    is_hot = col(key).isin(hot_keys)
    non_hot_agg = (
        non_null_df.where(~is_hot)
        .repartition(num_partitions, key)
        .groupBy(key)
        .agg(*aggregates)
    )
    return non_hot_agg.unionByName(
        non_null_df.where(is_hot).groupBy(key).agg(*aggregates)
    )
