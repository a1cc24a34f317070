"""Dashboard rollups shuffle once per aggregation level."""

import pytest

from tests.stages import watch_stages
from tillbook.reports.dashboard import dashboard_slices
from tillbook.reports.date_ranges import Selection, range_measures

NUM_CUSTOMERS = 2000


@pytest.fixture
def sold_and_segments(spark, configure):
    """Return one sold line and one segment per customer, with auto-broadcast joins disabled."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    customers_df = spark.range(NUM_CUSTOMERS).selectExpr("id * 2 AS customer_id")
    sold_lines_df = customers_df.selectExpr(
        "customer_id",
        "customer_id + 1 AS order_id",
        "'North' AS state",
        "'2024-01' AS year_month",
        "'Toys' AS category",
        "CAST(3 AS DECIMAL(18, 2)) AS revenue",
        "CAST(1 AS DECIMAL(18, 2)) AS profit",
    )
    return sold_lines_df, customers_df.selectExpr(
        "customer_id", "'Champions' AS segment"
    )


def test_month_dimension_is_rolled_up_after_last_large_shuffle(
    spark, sold_and_segments
):
    with watch_stages(spark) as stages:
        actual = (
            dashboard_slices(*sold_and_segments)
            .select("revenue", "customers")
            .collect()
        )
    assert actual == [(3 * NUM_CUSTOMERS, NUM_CUSTOMERS)] * 16
    assert max(stage.shuffled_rows for stage in stages) == 2 * NUM_CUSTOMERS


def test_segment_join_and_previous_month_lookup_share_shuffle(spark, sold_and_segments):
    measures_df = range_measures(
        *sold_and_segments, [("2024-01", "2024-01")], {"all": Selection()}
    )
    with watch_stages(spark) as stages:
        (row,) = measures_df.collect()
    assert (row.orders, row.customers) == (NUM_CUSTOMERS, NUM_CUSTOMERS)
    assert sum(stage.shuffled_rows == NUM_CUSTOMERS for stage in stages) == 4
