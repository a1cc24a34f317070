"""Tests for batch job results, stored outputs, failure handling and restarts."""

import csv
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.compare import run_duckdb_query, assert_same_rows
from tests.shops import make_simple_exports, values, write_exports
from tillbook import schemas
from tillbook.errors import (
    MissingColumnsError,
    MissingTableError,
    StageFailedError,
    TillbookError,
)
from tillbook.expected import expected_sql
from tillbook.jobs import audits, refresh
from tillbook.jobs.segments import segment_history_job
from tillbook.jobs.signups import ingest_signup_csv
from tillbook.jobs.sql_report import publish_sql_views
from tillbook.jobs.updated_refresh import refresh_with_updates_job
from tillbook.reports.queries import kpi_summary
from tillbook.sources.catalog import publish_tables
from tillbook.sources.csv_files import write_csv
from tillbook.sources.exports import Exports
from tillbook.sources.runs import require_published_run
from tillbook.sources.warehouse import Warehouse


def get_expected_result(data_dir, name):
    return run_duckdb_query(data_dir, expected_sql(name))


def read_extract(warehouse, name):
    records = []
    for path in sorted(Path(warehouse.path(f"dashboard/{name}")).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def test_rfm_reference_day_is_day_after_latest_sale(refreshed, odd_dir):
    warehouse = refreshed(odd_dir).warehouse
    (latest_date,) = (
        warehouse.read("customer_features").agg(F.max("last_order_date")).first()
    )
    assert warehouse.read("rfm_reference_day").collect() == [
        (latest_date + timedelta(1),)
    ]


def test_extracts_are_sorted_and_avoid_scientific_notation(refreshed, sample_dir):
    warehouse = refreshed(sample_dir).warehouse

    def read_column(extract, name):
        return [record[name] for record in read_extract(warehouse, extract)]

    descending_columns = [("rating_by_category", "avg_rating")] + [
        (f"{dimension}_performance", "revenue")
        for dimension in ("category", "product", "geographic")
    ]
    for extract, name in descending_columns:
        assert read_column(extract, name) == sorted(
            read_column(extract, name), key=float, reverse=True
        )
    months = read_column("monthly_trends", "year_month")
    assert months == sorted(months)
    assert read_column("rating_vs_delivery_time", "delivery_bucket")[-2:] == [
        "8-10 days",
        "10+ days",
    ]
    assert read_column("rfm_segment_summary", "segment")[::7] == ["Champions", "Lost"]
    assert "E" not in read_column("kpi_summary", "total_revenue")[0]


def test_cancellation_updates_kpis_and_segments(spark, tmp_path):
    sales = [(1, "2024-03-01", 500), (1, "2024-01-01", 10), (2, "2024-02-01", 20)]
    exports = make_simple_exports(sales)
    cancellation = {
        "order_status": "Cancelled",
        "update_id": 1,
        "changed_at": datetime(2026, 1, 1),
    }
    exports["order_updates"] = [exports["raw_orders"][0] | cancellation]
    data_dir = write_exports(tmp_path / "in", exports)
    output_dir = str(tmp_path / "out")
    changes_df = refresh_with_updates_job(spark, data_dir, output_dir, "cancelled")
    assert sorted(
        changes_df.select("revenue_change", "previous_segment", "segment").collect()
    ) == [
        (-500, "Champions", "Lost"),
        (0, "Lost", "Champions"),
    ]
    assert (
        read_extract(require_published_run(spark, output_dir), "kpi_summary")[0][
            "total_revenue"
        ]
        == "30.00"
    )


def test_published_run_cannot_be_overwritten(refreshed, odd_dir):
    with pytest.raises(TillbookError, match="is published"):
        refreshed(odd_dir).run("features")


def test_publish_does_not_drop_managed_table(spark, refreshed, odd_dir):
    spark.sql("CREATE NAMESPACE occupied")
    spark.range(3).write.saveAsTable("occupied.orders")
    with pytest.raises(TillbookError, match="occupied.orders"):
        publish_tables(refreshed(odd_dir).warehouse, "occupied")
    assert spark.table("occupied.orders").count() == 3


def test_csv_exports_produce_same_cleaned_tables(spark, odd_dir, tmp_path):
    for table in schemas.SHOP_TABLES:
        write_csv(
            Exports(spark, odd_dir).read(f"raw_{table}"),
            f"{tmp_path}/in/raw_{table}.csv",
        )
    run = refresh.Refresh.of(spark, f"{tmp_path}/in", f"{tmp_path}/out").run("cleaning")
    for table in refresh.STAGES["cleaning"]:
        assert_same_rows(run.warehouse.read(table), get_expected_result(odd_dir, table))


def test_missing_export_fails_refresh_before_any_write(spark, odd_dir, tmp_path):
    shutil.copytree(
        odd_dir, tmp_path / "in", ignore=shutil.ignore_patterns("raw_reviews*")
    )
    with pytest.raises(StageFailedError, match="cleaning.*raw_reviews"):
        refresh.full_refresh_job(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_validation_fails_on_missing_table_or_column(
    spark, refreshed, odd_dir, tmp_path
):
    valid = refreshed(odd_dir).warehouse
    invalid = Warehouse(spark, str(tmp_path / "damaged"))
    shutil.copytree(
        valid.folder, invalid.folder, ignore=shutil.ignore_patterns("rfm_segments")
    )
    with pytest.raises(MissingTableError, match="rfm_segments"):
        audits.validate_warehouse(invalid)
    invalid.write("rfm_segments", valid.read("rfm_segments").drop("m_score"))
    with pytest.raises(MissingColumnsError, match="m_score"):
        audits.validate_warehouse(invalid)


def test_quarantined_signups_preserve_raw_text(spark, sample_dir, tmp_path):
    result_df = ingest_signup_csv(spark, sample_dir, str(tmp_path))
    assert_same_rows(result_df, get_expected_result(sample_dir, "ingest_signup_csv"))
    lines_df = Exports(spark, sample_dir).read("signup_csv_lines")
    rejected_df = lines_df.join(result_df.where(~col("accepted")), "line_id", "semi")
    assert not rejected_df.isEmpty()
    assert_same_rows(
        Warehouse(spark, str(tmp_path)).read("signups_quarantine"), rejected_df
    )
