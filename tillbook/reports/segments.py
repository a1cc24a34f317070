"""Reports on RFM scores and segments, used to target retention spend."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    concat,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    trunc,
    when,
)

from tillbook.features.orders import filter_dated_sales, filter_sales
from tillbook.functions.numbers import (
    fraction,
    percent,
    percent_of_rows,
    sum_amounts,
    total_if,
)
from tillbook.operators.dedupe import last_per_key
from tillbook.operators.joins import lookup_join
from tillbook.operators.ranking import add_row_numbers, top_n_per_group
from tillbook.segments import rfm
from tillbook.session import checkpoint


def rfm_equal_tile_leaders(buyers: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top customers by total RFM score, using equal-sized (NTILE) buckets."""
    return (
        rfm.score_by_equal_tiles(buyers)
        .orderBy(desc("rfm_sum"), "customer_id")
        .limit(top_n)
    )


def rfm_heatmap(scores: DataFrame) -> DataFrame:
    """Pivot mean spend into one row per frequency score and one column per recency score."""
    pivot_values = [f"r{score}" for score in range(1, rfm.NUM_TILES + 1)]
    return (
        scores.withColumn(
            "recency_column", concat(lit("r"), col("r_score").cast("string"))
        )
        .groupBy("f_score")
        .pivot("recency_column", pivot_values)
        .agg(fraction(F.sum("monetary"), count("monetary")))
        .orderBy(desc("f_score"))
    )


def segment_concentration(segments: DataFrame) -> DataFrame:
    """Return the share of customers and revenue in the top segment and the top two segments."""
    group_conditions = {
        "champions": col("segment") == rfm.CHAMPIONS,
        "top2": col("segment").isin(*rfm.BEST_SEGMENTS),
    }
    share_exprs = []
    for name, condition in group_conditions.items():
        revenue_share = percent(total_if(condition, "monetary"), F.sum("monetary"))
        share_exprs.append(percent_of_rows(condition).alias(f"{name}_pct_customers"))
        share_exprs.append(revenue_share.alias(f"{name}_pct_revenue"))
    return segments.agg(*share_exprs)


def high_value_segments_by_state(
    segments: DataFrame, revenue_limit: int = 15, count_limit: int = 10
) -> DataFrame:
    """For the top segments, rank (segment, state) pairs by revenue and states by customer count."""
    is_state_total = isnull("segment")
    aggregates = (
        segments.where(col("segment").isin(*rfm.BEST_SEGMENTS))
        .groupingSets([["segment", "state"], ["state"]], "segment", "state")
        .agg(count("*").alias("customer_count"), F.sum("monetary").alias("revenue"))
        .where(~is_state_total | isnotnull("state"))
        .withColumn(
            "ranking", when(is_state_total, "by_customers").otherwise("by_revenue")
        )
    )
    rank_metric = when(is_state_total, col("customer_count")).otherwise(col("revenue"))
    sort_keys = rank_metric.desc(), asc_nulls_last("state"), "segment"
    return (
        top_n_per_group(
            aggregates, max(revenue_limit, count_limit), "ranking", *sort_keys
        )
        .where(
            col("place") <= when(is_state_total, count_limit).otherwise(revenue_limit)
        )
        .withColumn("revenue", col("revenue").cast("double"))
        .select("ranking", "place", "segment", "state", "customer_count", "revenue")
    )


def win_back_list(
    segments: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return lapsed high-value customers ranked by spend, with their last purchased category.

    `last_category` comes from the highest-revenue line item in the customer's latest sale.
    """
    columns = [
        "customer_id",
        "customer_name",
        "city",
        "state",
        *rfm.MEASURES,
        "segment",
    ]
    lapsed = segments.where(col("segment").isin(*rfm.WIN_BACK_SEGMENTS)).select(
        *columns
    )
    ranked, _ = add_row_numbers(lapsed, [desc("monetary"), "customer_id"], "priority")

    last_orders = (
        last_per_key(
            filter_dated_sales(orders), "customer_id", struct("order_date", "order_id")
        )
        .join(ranked, "customer_id")
        .select("order_id", "customer_id")
    )
    last_lines = lookup_join(lines, last_orders, "order_id")
    top_lines = top_n_per_group(
        last_lines, 1, "customer_id", desc("revenue"), "order_item_id"
    )
    return ranked.join(top_lines, "customer_id", "left").select(
        *columns,
        "priority",
        col("category").alias("last_category"),
        ranked.agg(F.sum("monetary").cast("double")).scalar().alias("revenue_at_stake"),
    )


def segment_transitions(orders: DataFrame) -> DataFrame:
    """Count customer transitions between segments since the start of the latest month with sales.

    The previous segments are recomputed using only the sales before that month.
    """
    cutoff = filter_sales(orders).agg(trunc(F.max("order_date"), "month")).scalar()
    before_cutoff = col("order_date") < col("cutoff")
    histories = (
        filter_sales(orders)
        .withColumn("cutoff", cutoff)
        .groupBy("customer_id")
        .agg(
            array(
                _aggregate_history_if(before_cutoff), _aggregate_history_if(lit(True))
            ).alias("both")
        )
    )
    snapshots = checkpoint(histories).select("customer_id", posexplode("both"))
    segments = rfm.segment_snapshots(
        snapshots.select("customer_id", col("pos").alias("snapshot"), "col.*")
    )
    from_segment_total = F.sum("customers").over(Window.partitionBy("from_segment"))
    return (
        segments.groupBy("customer_id")
        .pivot("snapshot", [0, 1])
        .agg(F.max("segment"))
        .toDF("customer_id", "from_segment", "to_segment")
        .fillna({"from_segment": "None"})
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("customers"))
        .withColumn("transition_rate_pct", percent("customers", from_segment_total))
    )


def _aggregate_history_if(condition: Column) -> Column:
    """Aggregate the sales matching `condition` into a struct of RFM scoring inputs."""
    return struct(
        count_if(condition).alias("order_count"),
        sum_amounts(when(condition, col("revenue"))).alias("total_revenue"),
        F.max(when(condition, col("order_date"))).alias("last_order_date"),
    )
