"""Customer segment history (SCD Type 2), reconstructed from monthly RFM snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    explode,
    get,
    lag,
    lead,
    lit,
    sequence,
)

from tillbook.features.orders import filter_dated_sales
from tillbook.functions.numbers import sum_amounts
from tillbook.segments.rfm import segment_snapshots
from tillbook.session import checkpoint


def segment_history(orders: DataFrame) -> DataFrame:
    """Return one row per customer and run of consecutive monthly snapshots in the same segment.

    Each month with sales has a cumulative snapshot as of month end. All snapshots are scored
    together. Orders are pre-aggregated by customer and month, so the windows operate on monthly
    rows rather than individual orders.
    """
    customer_months = checkpoint(
        filter_dated_sales(orders)
        .groupBy("customer_id", "year_month")
        .agg(
            count("*").alias("orders"),
            sum_amounts("revenue").alias("revenue"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    months = sorted(
        month for (month,) in customer_months.select("year_month").distinct().collect()
    )
    month_array = lit(months).cast("array<string>")
    snapshot = col("snapshot")
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot")
    next_snapshot = lead("snapshot", default=len(months)).over(customer_window)

    snapshot_index = array_position(month_array, col("year_month")).cast("int") - 1
    running_totals = customer_months.withColumn("snapshot", snapshot_index).withColumns(
        {
            "order_count": F.sum("orders").over(customer_window),
            "total_revenue": F.sum("revenue").over(customer_window),
            "until": next_snapshot,
        }
    )
    forward_filled_snapshot = explode(sequence(snapshot, col("until") - 1))
    return (
        segment_snapshots(
            running_totals.withColumn("snapshot", forward_filled_snapshot)
        )
        .withColumn("previous_segment", lag("segment").over(customer_window))
        .where(~col("segment").eqNullSafe(col("previous_segment")))
        .select(
            "customer_id",
            get(month_array, snapshot).alias("valid_from"),
            get(month_array, next_snapshot).alias("valid_to"),
            "segment",
            "previous_segment",
            (next_snapshot - snapshot).alias("snapshots"),
        )
    )
