"""The shuffle size of a table profile does not grow with the number of columns."""

from tests.test_scale import get_executed_plan
from tillbook.quality.profiles import table_profile


def test_null_count_uses_single_aggregate(spark):
    columns = [f"nullif(id, {i}) AS c{i}" for i in range(10)]
    wide_df = spark.range(6).selectExpr("id % 4 AS key", *columns)
    wide_profile, narrow_profile = (
        table_profile({"t": df}) for df in (wide_df, wide_df.select("key", "c0"))
    )
    assert get_executed_plan(wide_profile).count("partial_") == get_executed_plan(
        narrow_profile
    ).count("partial_")
    assert wide_profile.collect() == [("t", 6, 2, 6)]
