"""Skew-tolerant many-to-one joins, and helpers for combining results."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    floor,
    isnotnull,
    lit,
    log,
    octet_length,
    to_json,
    zeroifnull,
)

from tillbook.session import checkpoint

MAX_PARTITIONS = 2**31 - 1

# Size limit for explicit broadcasts, and the per-row and per-value cost in a broadcast hash table.
MAX_BROADCAST_BYTES = 100 * 2**20
BYTES_PER_ROW = 40
BYTES_PER_VALUE = 12
# Nested values are sized as JSON, which underestimates them by at most this factor.
BYTES_PER_JSON_BYTE = 4

# Keys are bucketed by frequency, with this many buckets per natural log unit.
KEY_FREQUENCY_BUCKETS = 8


def lookup_join(
    rows: DataFrame, parents: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to `parents`, which must be unique on `key`, tolerating key skew in `rows`.

    Spark broadcasts `parents` if it is small. Otherwise adaptive query execution (AQE) splits a hot
    key across tasks, but only if the join shares its partitioning with neither the upstream nor the
    downstream operator. An aggregate on the same key before or after would pin it to one task.
    """
    return _reset_output_partitioning(
        rows.join(_reset_output_partitioning(parents), key, how)
    )


def flag_known(
    rows: DataFrame, parents: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true where `key` exists in `parents`, which must be unique on `key`."""
    parent_keys = parents.select(key, lit(True).alias(flag_col))
    return lookup_join(rows, parent_keys, key, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def flag_known_in_place(
    rows: DataFrame, parents: DataFrame, key: str, flag_col: str, source: DataFrame
) -> DataFrame:
    """Like `flag_known`, but shuffle only keys if the unmatched ones are small enough to broadcast.

    `source` must contain every key in `rows` and be cheap to scan, such as their source table.
    """
    referenced_keys = source.select(key).dropna().distinct()
    unmatched_keys = checkpoint(
        referenced_keys.join(parents.select(key), key, "left_anti")
    )
    if not is_broadcastable(unmatched_keys):
        return flag_known(rows, parents, key, flag_col)
    flagged_keys = broadcast(unmatched_keys.withColumn(flag_col, lit(False)))
    return rows.join(flagged_keys, key, "left").withColumn(
        flag_col, coalesce(flag_col, isnotnull(key))
    )


def broadcast_if_small(rows: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint if `rows`, or the cheaper upper `bound` if given, is small enough.

    Without the hint, Spark learns the size of a derived table only after it has shuffled the large
    side of the join.
    """
    return (
        broadcast(rows) if is_broadcastable(rows if bound is None else bound) else rows
    )


def can_broadcast(spark: SparkSession) -> bool:
    """Return whether broadcast joins are enabled for the session."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast. Triggers a full scan."""
    count, variable_bytes = rows.agg(
        F.count("*"), F.sum(_variable_length_bytes(rows))
    ).first()
    return _fits_broadcast(rows, count, variable_bytes or 0)


def make_size_aware_lookup(
    parents: DataFrame, key: str, source: DataFrame, bound: DataFrame | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Build a left `lookup_join` from rows of `source` to `parents`, broadcasting where possible.

    Size is measured on `parents`, or on the cheaper upper `bound` if given. If it is too large,
    parents with hot keys are broadcast and only the rows with other keys are shuffled.
    """
    sizing_df = parents if bound is None else bound
    if is_broadcastable(sizing_df):
        return lambda rows: lookup_join(rows, broadcast(parents), key, "left")
    hot_keys = _find_hot_keys(sizing_df, key, source)
    if hot_keys is None:
        return lambda rows: lookup_join(rows, parents, key, "left")
    hot_parents = broadcast(parents.join(hot_keys, key, "left_semi"))
    return lambda rows: union_all(
        lookup_join(rows.join(hot_keys, key, join_type), lookup_df, key, "left")
        for join_type, lookup_df in (("left_semi", hot_parents), ("left_anti", parents))
    )


@dataclass(frozen=True)
class KeyFilter:
    """Prefilter that keeps rows whose `column` value is in a batch. May return false positives."""

    column: str
    in_range: Column
    few_keys: DataFrame | None

    def __call__(self, table: DataFrame) -> DataFrame:
        rows = table.where(self.in_range)
        if self.few_keys is None:
            return rows
        return rows.join(broadcast(self.few_keys), self.column, "left_semi").select(
            table.columns
        )


def build_key_filter(batch: DataFrame, key: str) -> KeyFilter:
    """Build a filter that prunes a large table to reduce the shuffle in a join to a small `batch`.

    The batch's key range lets Parquet skip row groups. If there are few enough keys, they are also
    broadcast for a semi join.
    """
    keys = batch.select(key)
    count, min_key, max_key = keys.agg(F.count("*"), F.min(key), F.max(key)).first()
    broadcast_keys = keys if _fits_broadcast(keys, count) else None
    return KeyFilter(key, F.col(key).between(min_key, max_key), broadcast_keys)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row summaries into one row."""
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), summaries)
    return rows.agg(*(F.max(name).alias(name) for name in rows.columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def _find_hot_keys(parents: DataFrame, key: str, source: DataFrame) -> DataFrame | None:
    """Return the most frequent keys in `source` whose parent rows fit in a broadcast.

    Returns None unless they cover more than half of the `source` rows that have a parent.
    """
    bucket = floor(log("count") * KEY_FREQUENCY_BUCKETS).alias("band")
    sizes = parents.groupBy(key).agg(
        F.max(_variable_length_bytes(parents)).alias("text_bytes")
    )
    key_stats = checkpoint(source.groupBy(key).count().join(sizes, key))
    buckets = (
        key_stats.groupBy(bucket)
        .agg(F.count("*"), F.sum("text_bytes"), F.sum("count"))
        .collect()
    )
    min_bucket = None
    count = 0
    variable_bytes = 0
    covered_rows = 0
    for bucket_id, num_keys, num_bytes, num_rows in sorted(buckets, reverse=True):
        count = count + num_keys
        variable_bytes = variable_bytes + num_bytes
        if not _fits_broadcast(parents, count, variable_bytes):
            break
        min_bucket = bucket_id
        covered_rows = covered_rows + num_rows
    if 2 * covered_rows <= sum(num_rows for *_, num_rows in buckets):
        return None
    return broadcast(key_stats.where(bucket >= min_bucket).select(key))


def _variable_length_bytes(rows: DataFrame) -> Column:
    """Estimate the size in bytes of each row's variable-length values."""
    byte_cols = [
        F.col(name) for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    sizes = [octet_length(col) for col in byte_cols] + [
        BYTES_PER_JSON_BYTE * octet_length(to_json(name)).cast("long")
        for name, dtype in rows.dtypes
        if dtype.startswith(("array", "map", "struct"))
    ]
    return sum(map(zeroifnull, sizes), lit(0).cast("long"))


def _fits_broadcast(rows: DataFrame, count: int, variable_bytes: int = 0) -> bool:
    estimated_bytes = (
        count * (BYTES_PER_ROW + BYTES_PER_VALUE * len(rows.columns)) + variable_bytes
    )
    return can_broadcast(rows.sparkSession) and estimated_bytes <= MAX_BROADCAST_BYTES


def _reset_output_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner, using a coalesce that moves no data."""
    return rows.coalesce(MAX_PARTITIONS)
