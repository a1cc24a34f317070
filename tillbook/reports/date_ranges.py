"""Dashboard measures for arbitrary month ranges and multi-select filters."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lag,
    lit,
    when,
    zeroifnull,
)

from tillbook.functions.numbers import sum_amounts, total, total_if
from tillbook.operators.slices import MISSING_LABEL
from tillbook.reports.dashboard import with_sales_ratios
from tillbook.segments.rfm import BEST_SEGMENTS

AMOUNT_COLUMNS = ("revenue", "profit")
MEASURES = (*AMOUNT_COLUMNS, "orders", "customers")


@dataclass(frozen=True)
class Selection:
    """Allowed values for each filter. None disables the filter and "(none)" matches nulls."""

    categories: Sequence[str] | None = None
    states: Sequence[str] | None = None
    segments: Sequence[str] | None = None


SAVED_SELECTIONS = {
    "all": Selection(),
    "high_value": Selection(segments=BEST_SEGMENTS),
    "campaign": Selection(
        ("Wardrobe", "Kitchen & Table"), ("Velmarra", "North Quessia"), BEST_SEGMENTS
    ),
}


def list_month_ranges(sales_lines: DataFrame) -> list[tuple[str, str]]:
    """Return all (start, end) month ranges whose start and end months both have sales."""
    months = sorted(
        month
        for (month,) in sales_lines.select("year_month").dropna().distinct().collect()
    )
    return list(combinations_with_replacement(months, 2))


def range_measures(
    sales_lines: DataFrame,
    segments: DataFrame,
    ranges: Sequence[tuple[str, str]],
    selections: Mapping[str, Selection],
) -> DataFrame:
    """Compute sales measures per named selection and inclusive range of yyyy-MM months.

    Every selection and range gets a row, even if no sales match.

    Distinct customer counts are not additive across months, so each customer is counted only in
    their first active month of a range, i.e. when they have no previous active month within it.
    Lines are therefore aggregated once, by month and previous active month, regardless of how
    many ranges are requested.
    """
    start_months = sorted({start for start, _ in ranges})
    month_bounds = min(start_months, default=None), max(
        (end for _, end in ranges), default=None
    )
    activity = _aggregate_by_previous_active_month(
        sales_lines.where(col("year_month").between(*month_bounds)),
        segments,
        selections,
    )
    is_first_in_range = isnull("previous_month") | (
        col("previous_month") < col("from_month")
    )
    per_month = (
        activity.withColumn(
            "from_month", explode(lit(start_months).cast("array<string>"))
        )
        .where(col("from_month") <= col("year_month"))
        .groupBy("selection", "from_month", col("year_month").alias("to_month"))
        .agg(
            *(total(name).alias(name) for name in (*AMOUNT_COLUMNS, "orders")),
            total_if(is_first_in_range, "customers").alias("customers"),
        )
    )

    key_schema = pa.schema(
        dict.fromkeys(("selection", "from_month", "to_month"), pa.string())
    )
    key_rows = [
        dict(zip(key_schema.names, (name, *bounds)))
        for name in selections
        for bounds in set(ranges)
    ]
    requested_keys = sales_lines.sparkSession.createDataFrame(
        pa.Table.from_pylist(key_rows, key_schema)
    )
    cumulative_window = Window.partitionBy("selection", "from_month").orderBy(
        "to_month"
    )
    totals = (
        requested_keys.withColumn("asked", lit(True))
        .join(per_month, key_schema.names, "full")
        .withColumns(
            {name: F.sum(zeroifnull(name)).over(cumulative_window) for name in MEASURES}
        )
    )
    return with_sales_ratios(totals.where("asked").drop("asked"))


def _aggregate_by_previous_active_month(
    sales_lines: DataFrame, segments: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    """Aggregate by selection, month and the customer's previous active month in that selection."""
    line_matches = [
        when(
            _matches_filter("category", selection.categories)
            & _matches_filter("state", selection.states),
            name,
        )
        for name, selection in selections.items()
    ]
    segment_matches = [
        when(_matches_filter("segment", selection.segments), name)
        for name, selection in selections.items()
    ]
    amount_aggs = [sum_amounts(name).alias(name) for name in AMOUNT_COLUMNS]
    customer_months = (
        sales_lines.withColumn(
            "selection", explode(array_compact(array(*line_matches)))
        )
        .groupBy("selection", "customer_id", "year_month")
        .agg(*amount_aggs, count_distinct("order_id").alias("orders"))
    )
    customer_window = Window.partitionBy("selection", "customer_id").orderBy(
        "year_month"
    )
    # Pre-aggregation removed customer skew, so the join and the window can share a shuffle.
    return (
        customer_months.join(
            segments.select("customer_id", "segment"), "customer_id", "left"
        )
        .where(col("selection").isin(segment_matches))
        .withColumn("previous_month", lag("year_month").over(customer_window))
        .groupBy("selection", "year_month", "previous_month")
        .agg(
            *(F.sum(name).alias(name) for name in (*AMOUNT_COLUMNS, "orders")),
            count("*").alias("customers"),
        )
    )


def _matches_filter(col_name: str, values: Sequence[str] | None) -> Column:
    return (
        lit(True)
        if values is None
        else coalesce(col_name, lit(MISSING_LABEL)).isin(list(values))
    )
