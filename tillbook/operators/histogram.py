"""Histograms with equal-width bins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    when,
)

from tillbook.operators.joins import lookup_join


def histogram(
    df: DataFrame, value_col: str, group_col: str, ranges: DataFrame, bins: int
) -> DataFrame:
    """Return the edges, `count` and `ranges` columns for each group and bin, including empty bins.

    `ranges` gives each group's `lowest` and `highest` edge. Upper edges are exclusive, but the last
    bin also includes all values at or above `highest`. Decimal values are binned exactly.
    """
    lowest = col("lowest")
    highest = col("highest")
    bin_number = col("bin")
    bin_index = call_function("div", (col(value_col) - lowest) * bins, highest - lowest)
    assigned_bin = (
        when(col(value_col) >= highest, bins).otherwise(bin_index + 1).cast("int")
    )
    counts = (
        lookup_join(df, ranges, group_col)
        .groupBy(group_col, assigned_bin.alias("bin"))
        .count()
    )
    return (
        ranges.withColumn("bin", explode(sequence(lit(1), lit(bins))))
        .join(counts, [group_col, "bin"], "left")
        .withColumns(
            {
                "lower_edge": (
                    lowest + (highest - lowest) * (bin_number - 1) / bins
                ).cast("double"),
                "upper_edge": (lowest + (highest - lowest) * bin_number / bins).cast(
                    "double"
                ),
                "count": coalesce("count", lit(0)),
            }
        )
    )
