"""Recency, frequency and monetary value (RFM) scores from 1 to 5, and rule-based segmentation.

Scoring scans its input more than once, so pass a stored or checkpointed DataFrame.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    date_add,
    datediff,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    unix_date,
    when,
)

from tillbook import schemas
from tillbook.functions.numbers import cast_to_doubles, mean, percent
from tillbook.operators.quantiles import SKETCH_ACCURACY
from tillbook.operators.ranking import (
    equal_size_ends,
    tile_from_cut_points,
    tile_by_rank,
    tile_by_value,
)
from tillbook.session import run_concurrently, map_concurrently

NUM_TILES = 5
MEASURES = ("recency", "frequency", "monetary")

# Purchase history columns required for scoring.
HISTORY_COLUMNS = ("customer_id", "last_order_date", "order_count", "total_revenue")

# Segment names and descriptions, in report display order.
SEGMENTS = {
    "Champions": "Ordered lately, order often and are among the biggest spenders.",
    "Loyal Customers": "Keep coming back and spend a solid amount.",
    "Potential Loyalists": "Ordered lately and are on their way to a habit.",
    "New Customers": "Ordered lately, with hardly any history yet.",
    "At Risk": "Were good customers, but have been quiet for a while.",
    "Can't Lose Them": "Were among the very best, and have been away the longest.",
    "Hibernating": "Show little or uneven activity; worth a low-cost nudge.",
    "Lost": "Rank lowest on recency, frequency and spend alike.",
}
CHAMPIONS = "Champions"
BEST_SEGMENTS = ("Champions", "Loyal Customers")
WIN_BACK_SEGMENTS = ("At Risk", "Can't Lose Them")


class SegmentRule(NamedTuple):
    """The inclusive (min, max) score ranges that define a segment."""

    segment: str
    r_score: tuple[int, int]
    f_score: tuple[int, int]
    m_score: tuple[int, int]


# The first matching rule applies; customers matching none fall back to DEFAULT_SEGMENT.
SEGMENT_RULES = (
    SegmentRule("Champions", (4, 5), (4, 5), (4, 5)),
    SegmentRule("Loyal Customers", (2, 5), (4, 5), (3, 5)),
    SegmentRule("Potential Loyalists", (4, 5), (2, 3), (1, 5)),
    SegmentRule("New Customers", (4, 5), (1, 1), (1, 5)),
    SegmentRule("Can't Lose Them", (1, 1), (4, 5), (4, 5)),
    SegmentRule("At Risk", (1, 2), (3, 5), (3, 5)),
    SegmentRule("Lost", (1, 1), (1, 1), (1, 1)),
)
DEFAULT_SEGMENT = "Hibernating"


def get_reference_date(buyers: DataFrame) -> DataFrame:
    """Return one row with the reference date for recency: the day after the latest sale."""
    return buyers.agg(date_add(F.max("last_order_date"), 1).alias("reference_day"))


def compute_rfm_measures(buyers: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value for each customer with a dated sale."""
    return buyers.where(isnotnull("last_order_date")).select(
        "customer_id",
        datediff(get_reference_date(buyers).scalar(), "last_order_date").alias(
            "recency"
        ),
        col("order_count").alias("frequency"),
        col("total_revenue").alias("monetary"),
    )


def score_customers(buyers: DataFrame) -> DataFrame:
    """Score by exact quintiles. Recency ties share a score; customer ID breaks other ties."""
    return _with_quintiles(compute_rfm_measures(buyers)).withColumns(
        {
            "rfm_score": concat_ws("", "r_score", "f_score", "m_score"),
            "rfm_sum": _score_sum(),
        }
    )


def segment_snapshots(histories: DataFrame) -> DataFrame:
    """Score each snapshot independently and return `customer_id`, `snapshot` and `segment`.

    Snapshots are numbered from 0. A snapshot's reference date offsets all its recency values
    equally and does not affect the scores, so recency is measured from the Unix epoch instead.
    """
    measures = histories.where(isnotnull("last_order_date")).select(
        "customer_id",
        "snapshot",
        (-unix_date("last_order_date")).alias("recency"),
        col("order_count").alias("frequency"),
        col("total_revenue").alias("monetary"),
    )
    scored = _with_quintiles(measures, "snapshot")
    return scored.select(
        "customer_id", "snapshot", segment_from_scores().alias("segment")
    )


def score_by_equal_tiles(buyers: DataFrame) -> DataFrame:
    """Score using SQL NTILE semantics, with recency measured from the latest sale date."""
    measures = compute_rfm_measures(buyers).withColumn("recency", col("recency") - 1)

    def compute_tile(measure: str) -> Column:
        return tile_by_rank(
            measures, measure, "customer_id", NUM_TILES, equal_size_ends
        )

    tiles = map_concurrently(buyers.sparkSession, compute_tile, MEASURES)
    return _with_scores(measures, *tiles).withColumn("rfm_sum", _score_sum())


def score_approximately(buyers: DataFrame) -> DataFrame:
    """Score by approximate quintiles, avoiding a sort. Equal values always share a score."""
    measures = compute_rfm_measures(buyers)
    percentiles = [tile / NUM_TILES for tile in range(1, NUM_TILES)]
    cut_points = measures.agg(
        *(
            percentile_approx(name, percentiles, SKETCH_ACCURACY).alias(name)
            for name in MEASURES
        )
    ).first()
    tiles = (
        tile_from_cut_points([col(name) > cut for cut in cut_points[name] or ()])
        for name in MEASURES
    )
    return _with_scores(measures, *tiles)


def segment_from_scores() -> Column:
    """Return an expression that maps a row's R, F and M scores to its segment."""
    rule_matches = (
        when(
            col("r_score").between(*rule.r_score)
            & col("f_score").between(*rule.f_score)
            & col("m_score").between(*rule.m_score),
            rule.segment,
        )
        for rule in SEGMENT_RULES
    )
    return coalesce(*rule_matches, lit(DEFAULT_SEGMENT))


def segment_customers(scores: DataFrame, customers: DataFrame) -> DataFrame:
    """Enrich each scored customer with their name, location, segment and segment description."""
    descriptions = map_from_arrays(lit(list(SEGMENTS)), lit(list(SEGMENTS.values())))
    return (
        scores.join(customers, "customer_id", "left")
        .withColumn("segment", segment_from_scores())
        .withColumn("segment_description", descriptions[col("segment")])
        .select(*schemas.RFM_SEGMENTS.names)
    )


def summarise_segments(segments: DataFrame) -> DataFrame:
    """Return each segment's customer count, revenue, mean RFM measures and share of the totals."""
    global_window = Window.partitionBy()
    summary = segments.groupBy("segment").agg(
        count("*").alias("customer_count"),
        F.sum("monetary").alias("total_revenue"),
        mean("monetary").alias("avg_revenue"),
        mean("frequency").alias("avg_frequency"),
        mean("recency", decimals=1).alias("avg_recency"),
    )
    derived_columns = {
        "segment_order": array_position(lit(list(SEGMENTS)), col("segment")).cast(
            "int"
        ),
        "pct_of_customers": percent(
            "customer_count", F.sum("customer_count").over(global_window)
        ),
        "pct_of_revenue": percent(
            "total_revenue", F.sum("total_revenue").over(global_window)
        ),
    }
    return (
        summary.withColumns(derived_columns)
        .withColumns(cast_to_doubles("total_revenue"))
        .select(*schemas.RFM_SEGMENT_SUMMARY.names)
        .orderBy("segment_order")
    )


def _with_quintiles(measures: DataFrame, group_col: str | None = None) -> DataFrame:
    tiles = run_concurrently(
        measures.sparkSession,
        lambda: tile_by_value(measures, "recency", NUM_TILES, group_col),
        lambda: tile_by_rank(
            measures, "frequency", "customer_id", NUM_TILES, group=group_col
        ),
        lambda: tile_by_rank(
            measures, "monetary", "customer_id", NUM_TILES, group=group_col
        ),
    )
    return _with_scores(measures, *tiles)


def _with_scores(
    df: DataFrame, r_tile: Column, f_tile: Column, m_tile: Column
) -> DataFrame:
    """Add score columns from the three tiles, inverting recency so recent buyers score highest."""
    scores = {"r_score": NUM_TILES + 1 - r_tile, "f_score": f_tile, "m_score": m_tile}
    return df.withColumns(scores)


def _score_sum() -> Column:
    return col("r_score") + col("f_score") + col("m_score")
