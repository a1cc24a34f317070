"""The SQL for equal-size tiles ranks only the customers near a tile boundary."""

from importlib.resources import files

import pytest

from tests.compare import assert_same_rows
from tests.stages import watch_stages
from tillbook.questions.library import open_session

BUYERS_SQL = """
    SELECT
        id AS customer_id,
        1 + pmod(hash(id, 1), 400)::BIGINT AS order_count,
        (hash(id, 2) % 100000 / 100)::DECIMAL(18, 2) AS total_revenue,
        date_add(DATE '2023-01-01', pmod(hash(id, 3), 1000)) AS last_order_date
    FROM range({count})
"""
NTILE_SQL = """
    SELECT
        customer_id,
        6 - ntile(5) OVER (ORDER BY last_order_date DESC, customer_id) AS r_score,
        ntile(5) OVER (ORDER BY order_count, customer_id) AS f_score,
        ntile(5) OVER (ORDER BY total_revenue, customer_id) AS m_score
    FROM customer_sales
"""


@pytest.mark.parametrize("count", [3, 7, 50_003])
def test_tile_scores_match_ntile_with_bounded_shuffle(spark, no_broadcast, count):
    session = open_session(spark, "default")
    session.sql(BUYERS_SQL.format(count=count)).createTempView("customer_sales")
    statement = (files("tillbook.questions") / "shared" / "tile_scores.sql").read_text(
        "utf-8"
    )
    with watch_stages(spark) as stages:
        actual = session.sql(statement).toArrow()
    expected_df = session.sql(NTILE_SQL)
    assert_same_rows(actual.select(expected_df.columns), expected_df)
    assert sum(stage.shuffled_rows for stage in stages) < 3 * count + 500
