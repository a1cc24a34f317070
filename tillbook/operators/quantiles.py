"""Exact quantiles without collecting a group's values in a single task.

Spark's `percentile` and `median` keep all distinct values of a group in one task's memory. Here
values are first counted in logarithmic buckets (bands). The counts identify the band containing
each target position, and only the distinct values in that band are sorted.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DoubleType, FloatType

MEDIAN = 50

# Accuracy for `percentile_approx` where an estimate is enough. Relative rank error is 1 / accuracy.
SKETCH_ACCURACY = 10_000

# Bands per natural log unit. Amounts are whole cents, so even a wide band has few distinct values.
# Floating-point values have no fixed scale and need narrow bands.
FIXED_POINT_BANDS = 16
FLOATING_POINT_BANDS = 4096

# `before` counts a group's rows in lower bands; `through` counts those up to and including a value.
QUANTILES_SQL = """
    WITH counts AS (
        SELECT /*+ REPARTITION(grp, band) */
            `{by}` AS grp, `{value}` AS value, {band} AS band, count(*) AS copies
        FROM {{rows}}
        WHERE `{by}` IS NOT NULL AND `{value}` IS NOT NULL
        GROUP BY `{by}`, `{value}`
    ),
    bands AS (
        SELECT
            grp,
            band,
            size,
            sum(size) OVER (PARTITION BY grp ORDER BY band ROWS UNBOUNDED PRECEDING) - size
                AS before,
            sum(size) OVER (
                PARTITION BY grp ORDER BY band
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
            ) AS n
        FROM (SELECT grp, band, sum(copies) AS size FROM counts GROUP BY grp, band)
    ),
    candidates AS (
        SELECT grp, value, n, before + sum(copies) OVER in_band AS through
        FROM counts JOIN bands USING (grp, band)
        WHERE {band_is_wanted}
        WINDOW in_band AS (PARTITION BY grp, band ORDER BY value ROWS UNBOUNDED PRECEDING)
    )
    SELECT grp AS `{by}`, {results} FROM candidates GROUP BY grp
"""


def quantiles(
    df: DataFrame,
    value_col: str,
    percentiles: Mapping[str, int],
    group_col: str | None = None,
) -> DataFrame:
    """Compute one column per integer percentile for each group, interpolating at p * (n - 1).

    Rows with a null value or group are skipped, and groups without values are omitted. Decimal
    and integer inputs produce exact decimal results.
    """
    if group_col is None:
        single_group_df = df.withColumn("_all", lit(0))
        return quantiles(single_group_df, value_col, percentiles, "_all").drop("_all")

    is_floating_point = isinstance(
        df.schema[value_col].dataType, (DoubleType, FloatType)
    )
    band_scale = FLOATING_POINT_BANDS if is_floating_point else FIXED_POINT_BANDS
    # Positions are zero-based and scaled by 100 to keep them integers.
    positions = {
        name: f"((n - 1) * {percentile:d})" for name, percentile in percentiles.items()
    }
    query = QUANTILES_SQL.format(
        by=group_col,
        value=value_col,
        band=f"coalesce(floor(signum(`{value_col}`) * log1p(abs(double(`{value_col}`))) * {band_scale}), 0)",
        band_is_wanted=" OR ".join(map(_band_covers_position, positions.values())),
        results=", ".join(
            f"{_interpolate_at(pos)} AS `{name}`" for name, pos in positions.items()
        ),
    )
    return df.sparkSession.sql(query, rows=df.select(group_col, value_col))


def _band_covers_position(position: str) -> str:
    """Build a SQL predicate for bands containing the row at `position` or a row it lies between."""
    return f"((before - 1) * 100 < {position} AND {position} < (before + size) * 100)"


def _interpolate_at(position: str) -> str:
    lower = f"min(if(through * 100 > {position}, value, NULL))"
    upper = f"min(if((through - 1) * 100 >= {position}, value, NULL))"
    weight = f"CAST(max({position} % 100) / 100 AS DECIMAL(2, 2))"
    return (
        f"if({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )
