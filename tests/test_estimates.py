"""Approximate (sketch-based) reports stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tests.compare import run_duckdb_query, assert_same_rows
from tillbook.expected import expected_sql
from tillbook.plans.queries import approx_rfm_scores
from tillbook.reports.queries import (
    approx_active_customers,
    approx_customer_value_percentiles,
)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def shop(request, refreshed):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, refreshed(data_dir).warehouse.folder


def is_within_rank_tolerance(sorted_values, value, quantile):
    """Return whether `value` occurs within 0.1% of the row count, plus one, of the target rank."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    target_rank = quantile * len(sorted_values)
    tolerance = 0.001 * len(sorted_values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def test_approx_percentiles_are_within_rank_tolerance(spark, shop):
    data_dir, warehouse_dir = shop
    customers = run_duckdb_query(
        data_dir, expected_sql("customer_lifetime_value")
    ).to_pylist()
    customers_by_state = {}
    for customer in customers:
        for state in ("(all)", customer["state"] or "(none)"):
            customers_by_state.setdefault(state, []).append(customer)
    estimates = approx_customer_value_percentiles(spark, warehouse_dir).collect()
    assert (
        len({row[:3] for row in estimates})
        == len(estimates)
        == 6 * len(customers_by_state)
    )
    for row in estimates:
        amounts = sorted(
            float(customer[row.metric]) for customer in customers_by_state[row.state]
        )
        assert row.customers == len(amounts)
        assert is_within_rank_tolerance(
            amounts, row.estimate, row.percentile / 100
        ), row


def test_approx_active_customers_are_within_five_percent(spark, shop):
    data_dir, warehouse_dir = shop
    exact_rows = run_duckdb_query(
        data_dir, expected_sql("exact_active_customers")
    ).to_pylist()
    expected_by_key = {
        (expected["year_month"], expected["state"]): expected for expected in exact_rows
    }
    estimates = approx_active_customers(spark, warehouse_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(expected_by_key)
    for row in estimates:
        expected = expected_by_key[row[:2]]
        assert row.orders == expected["orders"]
        assert (
            abs(row.customers_estimate - expected["customers"])
            <= 0.05 * expected["customers"]
        )


def test_approx_rfm_scores_split_near_quintiles_and_score_ties_equally(spark, shop):
    data_dir, warehouse_dir = shop
    scores = approx_rfm_scores(spark, warehouse_dir)
    measures = run_duckdb_query(data_dir, expected_sql("rfm_measures"))
    assert_same_rows(scores.select(*measures.column_names), measures)
    rows = scores.collect()
    for pairs in (
        sorted((row.recency, 6 - row.r_score) for row in rows),
        sorted((row.frequency, row.f_score) for row in rows),
        sorted((row.monetary, row.m_score) for row in rows),
    ):
        sorted_values = [value for value, _ in pairs]
        quintiles = [quintile for _, quintile in pairs]
        assert quintiles == sorted(quintiles) and set(quintiles) <= {1, 2, 3, 4, 5}
        assert len(set(pairs)) == len(set(sorted_values))
        for boundary in range(1, 5) if rows else ():
            assert is_within_rank_tolerance(
                sorted_values,
                sorted_values[bisect_right(quintiles, boundary) - 1],
                boundary / 5,
            )
