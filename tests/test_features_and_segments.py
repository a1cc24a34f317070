"""Tests for line amounts, RFM scores, segments and lifetime value against hand-computed results."""

import itertools
from datetime import date, timedelta
from decimal import Decimal

from tests.shops import make_df
from tillbook.features.lines import add_line_amounts
from tillbook.segments import rfm
from tillbook.segments.lifetime_value import lifetime_value

BUYERS_SCHEMA = "customer_id long, last_order_date date, order_count long, total_revenue decimal(18,2)"


def test_add_line_amounts_computes_revenue_discount_and_profit(spark):
    order_items = make_df(
        spark,
        "quantity int, unit_price decimal(18,2), discount decimal(4,2), cost_price decimal(18,2)",
        [
            (3, Decimal("19.99"), Decimal("0.15"), 12),
            (1, Decimal("-0.05"), Decimal("0.5"), 1),
            (1, 5, 0, None),
            (None, 5, 0, 1),
        ],
    )
    amounts_df = add_line_amounts(order_items).select(
        "revenue", "discount_amount", "profit", "profit_margin"
    )
    assert amounts_df.collect() == [
        (Decimal("50.97"), 9, Decimal("14.97"), 0.2937),
        (Decimal("-0.03"), Decimal("-0.03"), Decimal("-1.03"), 0),
        (5, 0, None, None),
        (None, None, None, 0),
    ]


def test_quintile_and_ntile_scores_differ_on_seven_tied_customers(spark):
    buyers = make_df(
        spark, BUYERS_SCHEMA, [(id_, date(2024, 1, 1), 1, 10) for id_ in range(7)]
    )
    quintile_scores = sorted(rfm.score_customers(buyers).collect())
    ntile_scores = sorted(rfm.score_by_equal_tiles(buyers).collect())
    assert [row.f_score for row in quintile_scores] == [1, 1, 2, 3, 4, 5, 5]
    assert [row.f_score for row in ntile_scores] == [1, 1, 2, 2, 3, 4, 5]
    assert {(row.recency, row.r_score) for row in quintile_scores} == {(1, 5)}
    assert [(row.recency, row.r_score) for row in ntile_scores] == [
        (0, r) for r in (5, 5, 4, 4, 3, 2, 1)
    ]


def test_duplicate_recency_cut_points_are_counted_separately(spark):
    days_ago = [0, 0, 0, 0, 9, 30]
    rows = [
        (id_, date(2024, 6, 1) - timedelta(days), 1, 1)
        for id_, days in enumerate(days_ago)
    ]
    scores = rfm.score_customers(
        make_df(spark, BUYERS_SCHEMA, rows + [(99, None, 5, 5)])
    )
    assert [row.r_score for row in sorted(scores.collect())] == [5, 5, 5, 5, 2, 1]


def test_every_score_combination_maps_to_expected_segment(spark):
    # One row per recency score, one group per frequency and one letter per monetary, each 1 to 5.
    expected_grid = [
        "XHHHH HHHHH HHAAA HHAKK HHAKK",
        "HHHHH HHHHH HHAAA HHLLL HHLLL",
        "HHHHH HHHHH HHHHH HHLLL HHLLL",
        "NNNNN PPPPP PPPPP HHLCC HHLCC",
        "NNNNN PPPPP PPPPP HHLCC HHLCC",
    ]
    segment_by_code = dict(zip("CLPNAKHX", rfm.SEGMENTS))
    score_combinations = list(itertools.product(range(1, 6), repeat=3))
    scores = make_df(spark, "r_score int, f_score int, m_score int", score_combinations)
    segments = [row[0] for row in scores.select(rfm.segment_from_scores()).collect()]
    assert segments == [
        segment_by_code[code] for code in "".join(expected_grid).replace(" ", "")
    ]
    assert len(set(rfm.SEGMENTS.values())) == 8


def test_lifetime_value_applies_tenure_floor_and_lifespan_cap(spark):
    customers = make_df(
        spark,
        "average_order_value decimal(18,2), order_count long, customer_tenure_days int",
        [
            (100, 1, 0),
            (100, 10, 720),
            (100, 10, 900),
            (Decimal("-0.01"), 1, 5),
            (100, 1, 721),
        ],
    )
    estimates = [row[0] for row in customers.select(lifetime_value()).collect()]
    assert estimates == [150, 1500, 1200, Decimal("-0.02"), Decimal("149.79")]
