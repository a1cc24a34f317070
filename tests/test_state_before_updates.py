"""Test that the pre-update snapshot reuses the order lines already priced by the refresh."""

from tests.compare import run_duckdb_query, assert_same_rows
from tillbook.expected import expected_sql
from tillbook.jobs.updated_refresh import refresh_with_updates_job
from tillbook.sources.exports import Exports


def test_only_orders_are_cleaned_twice(spark, odd_dir, monkeypatch):
    original_read, tables_read = Exports.read, []

    def read_spy(reader, name):
        tables_read.append(name)
        return original_read(reader, name)

    monkeypatch.setattr(Exports, "read", read_spy)
    changes_df = refresh_with_updates_job(spark, odd_dir)
    assert {name for name in tables_read if tables_read.count(name) > 1} == {
        "raw_orders"
    }
    assert_same_rows(
        changes_df, run_duckdb_query(odd_dir, expected_sql("refresh_with_updates_job"))
    )
