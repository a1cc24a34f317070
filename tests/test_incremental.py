"""Tests for incrementally merging order updates and refreshing monthly totals."""

from datetime import datetime, timezone
from pathlib import Path

import pytest

from tests.compare import run_duckdb_query, assert_same_rows
from tests.shops import add_export_file, make_edge_case_exports, values, write_exports
from tillbook.expected import expected_sql
from tillbook.incremental.order_updates import (
    merge_order_updates,
    refresh_monthly_totals,
)

parametrize_jobs = pytest.mark.parametrize(
    "job", [merge_order_updates, refresh_monthly_totals], ids=lambda job: job.__name__
)


@parametrize_jobs
@pytest.mark.parametrize("shop", ["sample_dir", "empty_dir"])
def test_result_matches_full_recomputation(spark, request, shop, job):
    data_dir = request.getfixturevalue(shop)
    assert_same_rows(
        job(spark, data_dir), run_duckdb_query(data_dir, expected_sql(job.__name__))
    )


@parametrize_jobs
def test_rerun_is_idempotent_after_completed_or_interrupted_run(
    spark, odd_dir, tmp_path, job
):
    expected = run_duckdb_query(odd_dir, expected_sql(job.__name__))
    assert_same_rows(job(spark, odd_dir, str(tmp_path)), expected)
    success_markers = list(Path(tmp_path).glob("*/*/changes/1/_SUCCESS"))
    assert success_markers
    for marker in success_markers:
        marker.unlink()
    assert_same_rows(job(spark, odd_dir, str(tmp_path)), expected)
    assert_same_rows(job(spark, odd_dir, str(tmp_path)), expected)


def test_rerun_after_new_export_files_matches_full_recomputation(spark, tmp_path):
    exports = make_edge_case_exports(seed=4)
    incremental_tables = ("raw_order_items", "raw_orders", "order_updates")
    data_dir = write_exports(
        tmp_path / "in", exports | {n: exports[n][::2] for n in incremental_tables}
    )
    for tables_to_append in ((), incremental_tables[:1], incremental_tables[1:]):
        for name in tables_to_append:
            add_export_file(data_dir, name, exports[name][1::2])
        totals_df = refresh_monthly_totals(spark, data_dir, str(tmp_path / "out"))
        assert_same_rows(
            totals_df,
            run_duckdb_query(data_dir, expected_sql("refresh_monthly_totals")),
        )
    merged_df = merge_order_updates(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(
        merged_df, run_duckdb_query(data_dir, expected_sql("merge_order_updates"))
    )


def test_later_runs_apply_only_newer_versions(spark, tmp_path):
    order = {"order_id": 1, "customer_id": 1, "order_date": "2024-01-31"}

    def make_update(update_id, changed_day, order_date):
        changed_at = datetime(2026, 1, changed_day, tzinfo=timezone.utc)
        return order | {
            "update_id": update_id,
            "changed_at": changed_at,
            "order_date": order_date,
        }

    order_item = {
        "order_item_id": 1,
        "order_id": 1,
        "product_id": 1,
        "quantity": 1,
        "unit_price": 10,
    }
    data_dir = write_exports(
        tmp_path / "in",
        {
            "raw_customers": [{"customer_id": 1, "export_row": 1}],
            "raw_products": [{"product_id": 1, "export_row": 1}],
            "raw_orders": [order | {"export_row": 1}],
            "raw_order_items": [order_item],
        },
    )

    def apply_updates(*updates):
        add_export_file(data_dir, "order_updates", updates)
        totals_df = refresh_monthly_totals(spark, data_dir, str(tmp_path / "out"))
        return values(totals_df, "year_month", "revenue_change")

    assert apply_updates(make_update(1, 10, "2024-02-01")) == {
        "2024-01": -10,
        "2024-02": 10,
    }
    assert apply_updates(make_update(2, 5, "2024-03-01")) == {
        "2024-01": -10,
        "2024-02": 10,
    }
    assert apply_updates(make_update(3, 10, "2024-01-31")) == {"2024-01": 0}
    merged_df = merge_order_updates(spark, data_dir, str(tmp_path / "out"))
    assert values(merged_df, "order_id", "change_type") == {1: "unchanged"}
