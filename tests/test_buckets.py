"""Large tables are bucketed to avoid shuffles in joins, without changing their rows."""

import pytest

from tests.compare import assert_same_rows
from tillbook import schemas
from tillbook.features.orders import add_order_totals, sold_lines, with_fulfilment
from tillbook.sources.buckets import choose_bucket_count
from tillbook.sources.warehouse import Warehouse


@pytest.mark.parametrize(
    "rows, key, is_bucketed",
    [
        (100, "id", False),
        (30_000, "id", True),
        (30_000, "if(id % 3 = 0, 0, id)", False),
    ],
)
def test_only_large_tables_without_a_hot_key_are_bucketed(
    spark, monkeypatch, rows, key, is_bucketed
):
    monkeypatch.setattr("tillbook.sources.buckets.ROWS_PER_BUCKET", 100)
    order_items = spark.range(rows).selectExpr(f"{key} AS order_id")
    assert choose_bucket_count(spark, {"clean_order_items": order_items}) == (
        300 if is_bucketed else 0
    )


def test_high_bucket_count_writes_one_file_per_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillbook.sources.warehouse.MAX_FILES_PER_TASK", 2)
    orders = spark.range(100, numPartitions=4).toDF("order_id")
    written_df = Warehouse(spark, str(tmp_path)).write(
        "clean_orders", orders, buckets=3
    )
    assert len(written_df.inputFiles()) == 3
    assert_same_rows(written_df, orders)


def test_overwrite_resets_bucketing_and_leaves_no_catalog_entry(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/a b")
    orders = spark.range(100).toDF("order_id")
    tables_before = spark.catalog.listTables("default")
    for num_buckets in (3, 5, 0):
        warehouse.write("clean_orders", orders, buckets=num_buckets)
        assert warehouse.buckets("clean_orders") == num_buckets
        assert_same_rows(warehouse.read("clean_orders").select("order_id"), orders)
    assert spark.catalog.listTables("default") == tables_before


def test_empty_table_preserves_schema(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write(
        "clean_orders", spark.createDataFrame([], schemas.ORDERS), buckets=3
    )
    assert warehouse.read_checked("clean_orders").schema == schemas.ORDERS
