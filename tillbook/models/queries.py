"""Customer model queries over a directory of raw exports or a refreshed warehouse."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import churn, clusters
from tillbook.plans.shop import open_shop
from tillbook.segments import rfm

log = logging.getLogger(__name__)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to four clusters by recency, frequency and spend."""
    return clusters.cluster_customers(
        rfm.compute_rfm_measures(open_shop(spark, data_dir).buyers)
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and mean RFM measures of each customer cluster."""
    return clusters.cluster_profiles(customer_clusters(spark, data_dir))


def cluster_segment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the k-means clusters against the rule-based segments."""
    segments = open_shop(spark, data_dir).rfm_segments.select(*rfm.MEASURES, "segment")
    return clusters.cluster_segment_crosstab(clusters.cluster_customers(segments))


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score churn for customers who ordered by the cutoff, and log the holdout metrics."""
    scores = _compute_churn_scores(spark, data_dir)
    log.info(
        "churn model on the holdout: %s",
        churn.evaluate_holdout(scores).first().asDict(),
    )
    return scores


def churn_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the churn model's calibration and compare its AUC with a recency-only baseline."""
    return churn.evaluate_holdout(_compute_churn_scores(spark, data_dir))


def _compute_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.score_churn(churn.churn_examples(open_shop(spark, data_dir).orders))
