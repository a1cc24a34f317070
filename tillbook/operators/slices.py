"""Cube-style totals for every combination of a report's filter values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, explode, lit

from tillbook.functions.numbers import total

# Labels for a rolled-up (unfiltered) dimension and for a null dimension value.
ALL_LABEL = "(all)"
MISSING_LABEL = "(none)"


def expand_grouping_sets(df: DataFrame, *dimensions: str) -> DataFrame:
    """Replicate each row per grouping set, setting rolled-up `dimensions` to `ALL_LABEL`."""
    for name in dimensions:
        labels = array(coalesce(name, lit(MISSING_LABEL)), lit(ALL_LABEL))
        df = df.withColumn(name, explode(labels))
    return df


def sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and sum every other column."""
    measure_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*(total(name).alias(name) for name in measure_cols))


def cube_additive_measures(
    df: DataFrame, dimensions: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute additive `aggregates` for every grouping set of `dimensions`.

    Unlike `cube`, which expands every input row, this pre-aggregates at the finest grain and
    expands only those totals.
    """
    preaggregated_df = df.groupBy(*dimensions).agg(*aggregates)
    return sum_by_keys(expand_grouping_sets(preaggregated_df, *dimensions), *dimensions)
