"""Test reports on small synthetic datasets with hand-computed results: ties, nulls, month gaps."""

from decimal import Decimal

import pytest

from tests.compare import assert_same_rows
from tests.shops import make_simple_exports, values, write_exports
from tillbook.incremental.order_updates import refresh_monthly_totals
from tillbook.jobs.segments import segment_history_job
from tillbook.plans import queries as tables
from tillbook.reports import queries as reports
from tillbook.reports.date_ranges import Selection
from tillbook.session import map_concurrently
from tillbook.streaming.customer_rollup import stream_customer_rollup

# March 2024 has no sales, two months tie at 200, and customers 2 and 3 tie at 100.
SALES = [
    (1, "2023-02-10", 50),
    (1, "2024-01-10", 100),
    (1, "2024-02-10", 100),
    (2, "2024-02-20", 125, "0.2"),
    (3, "2024-04-01", 60),
    (3, "2024-04-01", 40),
    (1, "2024-04-30", 100),
    (4, None, 7),
]


@pytest.fixture(scope="module")
def shop(refreshed, tmp_path_factory):
    data_dir = write_exports(
        tmp_path_factory.mktemp("small"), make_simple_exports(SALES)
    )
    return refreshed(data_dir).output_dir


def test_monthly_growth_skips_months_without_sales(spark, shop):
    growth = values(reports.monthly_growth(spark, shop), "year_month", "mom_growth_pct")
    assert growth == {"2023-02": None, "2024-01": 100, "2024-02": 100, "2024-04": 0}


def test_null_date_order_counts_in_total_but_not_monthly_trends(spark, shop):
    assert reports.kpi_summary(spark, shop).first().total_revenue == 557
    assert (
        sum(row.revenue for row in reports.monthly_trends(spark, shop).collect()) == 550
    )


def test_best_months_breaks_ties_by_earliest_month(spark, shop):
    assert (
        values(reports.best_months(spark, shop), "metric", "year_month")["revenue"]
        == "2024-02"
    )


def test_tied_customers_share_rank_and_are_numbered_by_id(spark, shop):
    ranks = {
        row.customer_id: row[-3:]
        for row in reports.top_customers(spark, shop).collect()
    }
    assert ranks == {1: (1, 1, 1), 2: (2, 2, 2), 3: (2, 2, 3), 4: (4, 3, 4)}
    top_customers_df = reports.top_customers_per_state(spark, shop)
    assert values(top_customers_df, "customer_id", "rank_within_state") == {
        1: 1,
        2: 2,
        3: 2,
    }


def test_same_day_orders_are_sequenced_by_order_id(spark, shop):
    assert [row[:2] for row in reports.declining_customers(spark, shop).collect()] == [
        (3, 6)
    ]


def test_date_ranges_count_distinct_customers(spark, shop):
    ranges = [("2023-06", "2024-03"), ("2024-03", "2024-03"), ("2024-02", "2025-01")]
    selections = {
        "north": Selection(["Toys"], ["North"]),
        "nobody": Selection(segments=[]),
    }
    actual_df = reports.dashboard_date_ranges(spark, shop, ranges, selections)
    assert sorted(row[:7] for row in actual_df.collect()) == [
        *(("nobody", *bounds, 0, 0, 0, 0) for bounds in sorted(ranges)),
        ("north", "2023-06", "2024-03", 300, 285, 3, 2),
        ("north", "2024-02", "2025-01", 400, 375, 5, 3),
        ("north", "2024-03", "2024-03", 0, 0, 0, 0),
    ]


def test_second_purchase_curve_ignores_third_purchase(spark, tmp_path):
    sales = [(1, "2024-01-01", 10), (1, "2024-01-06", 10), (1, "2024-03-01", 10)]
    curve_df = reports.second_purchase_curve(
        spark, write_exports(tmp_path, make_simple_exports(sales))
    )
    assert curve_df.collect() == [(5, 1, 1, 0, 1)]


def test_censored_customer_leaves_risk_set_without_changing_estimate(spark, shop):
    assert sorted(reports.second_purchase_curve(spark, shop).collect()) == [
        (0, 3, 1, 0, pytest.approx(1 / 3)),
        (70, 2, 0, 1, pytest.approx(1 / 3)),
        (334, 1, 1, 0, 1),
    ]


def test_discount_cap_recovers_only_excess_discount(spark, shop):
    assert sorted(reports.discount_cap_scenarios(spark, shop).collect()) == [
        (10, "Toys", 8, 1, 12.5, 95, 107.5, 12.5 / 107.5),
        (15, "Toys", 8, 1, 6.25, 95, 101.25, 6.25 / 101.25),
    ]


def test_clv_backtest_includes_only_buyers_as_of_one_year_ago(spark, shop):
    assert sorted(reports.clv_backtest(spark, shop).collect()) == [
        ("clv_tier", "Low", 1, 1, 75, 300, 1),
        ("segment", "New Customers", 1, 1, 75, 300, 1),
    ]


def test_segment_history_has_one_row_per_validity_period(spark, shop):
    assert sorted(
        segment_history_job(spark, shop).where("customer_id = 1").collect()
    ) == [
        (1, "2023-02", "2024-02", "New Customers", None, 2),
        (1, "2024-02", "2024-04", "Can't Lose Them", "New Customers", 1),
        (1, "2024-04", None, "Champions", "Can't Lose Them", 1),
    ]


def test_outlier_items_dropped_by_cleaning_do_not_affect_results(spark, tmp_path):
    outlier_sales = [(9, "2024-01-01", Decimal("9999999999999999.99"))] * 2
    exports = make_simple_exports(SALES + outlier_sales)
    # Orphan the outlier items: delete the first order's customer and the second order itself.
    del exports["raw_customers"][-1], exports["raw_orders"][-1]
    exports["raw_order_items"] += [
        item | {"order_item_id": 100 + i, "quantity": 50}
        for i, item in enumerate(exports["raw_order_items"][-2:] * 300)
    ]
    outlier_dir = write_exports(tmp_path / "with", exports)
    baseline_dir = write_exports(tmp_path / "without", make_simple_exports(SALES))
    map_concurrently(
        spark,
        lambda query: assert_same_rows(
            query(spark, outlier_dir), query(spark, baseline_dir)
        ),
        [
            tables.order_items_enriched,
            tables.orders_enriched,
            tables.customer_features,
            reports.monthly_trends,
            reports.dashboard_slices,
            reports.payment_reconciliation,
            refresh_monthly_totals,
            stream_customer_rollup,
        ],
    )


def test_declining_customers_compares_only_last_two_orders(spark, tmp_path):
    sales = [(1, "2024-01-01", 90), (1, "2024-02-01", 10), (1, "2024-03-01", 20)]
    sales += [(2, "2024-01-01", 10), (2, "2024-02-01", 50), (2, "2024-03-01", 30)]
    actual_df = reports.declining_customers(
        spark, write_exports(tmp_path, make_simple_exports(sales))
    )
    assert values(actual_df, "customer_id", "prev_order_revenue") == {2: 50}
