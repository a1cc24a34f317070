"""K-means clustering of all customers, used to cross-check the rule-based segments."""

import re

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    struct,
)

from tillbook.functions.numbers import mean
from tillbook.operators.kmeans import assign_clusters, fit_kmeans
from tillbook.segments.rfm import MEASURES, SEGMENTS

NUM_CLUSTERS = 4
SEEDS = range(42, 52)


def cluster_customers(
    customers: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Add a `cluster` column by running k-means on the three standardised RFM measures.

    Clusters are numbered from 0 by mean recency, then mean spend. Fewer than `num_clusters` are
    produced only if there are fewer distinct points. `customers` is scanned more than once, so it
    should be materialised or checkpointed.
    """
    stats = customers.agg(
        count("*").alias("size"), *map(_mean_and_stddev, MEASURES)
    ).first()
    features = [
        _standardise(name, stats[name]) for name in MEASURES if stats[name].spread
    ]
    if not features:
        return customers.withColumn("cluster", lit(0))

    points = customers.withColumn("point", array(*features))
    model = fit_kmeans(
        points.groupBy("point").agg(count("*").alias("weight")), num_clusters, SEEDS
    )
    assigned_df = assign_clusters(points, model.centres)
    means = (
        assigned_df.groupBy("cluster").agg(avg("recency"), avg("monetary")).collect()
    )
    sorted_ids = [row.cluster for row in sorted(means, key=lambda row: row[1:])]
    cluster_id = array_position(lit(sorted_ids), col("cluster")) - 1
    return assigned_df.select(
        *customers.columns, cluster_id.cast("int").alias("cluster")
    )


def cluster_profiles(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's size and mean RFM measures in their original units."""
    means = [mean(name).alias(f"avg_{name}") for name in MEASURES]
    return clustered_df.groupBy("cluster").agg(count("*").alias("customers"), *means)


def cluster_segment_crosstab(clustered_df: DataFrame) -> DataFrame:
    """Count customers, with one row per cluster and one column per segment."""
    counts = [
        count_if(col("segment") == segment).alias(_segment_column_name(segment))
        for segment in SEGMENTS
    ]
    return clustered_df.groupBy("cluster").agg(*counts)


def _mean_and_stddev(name: str) -> Column:
    value = col(name).cast("double")
    return struct(avg(value).alias("mean"), stddev_pop(value).alias("spread")).alias(
        name
    )


def _standardise(name: str, stats: Row) -> Column:
    return (col(name).cast("double") - stats.mean) / stats.spread


def _segment_column_name(segment: str) -> str:
    return re.sub(r"\W", "", segment.lower().replace(" ", "_"))
