"""Cleaning caps the input split size so each task can sort its rows into buckets in memory."""

from tests.compare import assert_same_rows
from tillbook.jobs.refresh import Refresh
from tillbook.sources.warehouse import Warehouse

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_exports_are_cleaned_in_small_splits(
    spark, odd_dir, refreshed, configure, monkeypatch
):
    expected_warehouse = refreshed(odd_dir).warehouse
    original_write = Warehouse.write
    split_sizes = {}

    def spy_write(warehouse, name, *args, **kwargs):
        split_sizes[name] = int(spark.conf.get(MAX_PARTITION_BYTES_KEY))
        return original_write(warehouse, name, *args, **kwargs)

    configure({MAX_PARTITION_BYTES_KEY: str(2**30)})
    monkeypatch.setattr(Warehouse, "write", spy_write)
    actual_warehouse = Refresh.of(spark, odd_dir, None).run("cleaning").warehouse
    assert (
        split_sizes["clean_order_items"] == split_sizes["clean_customers"] == 32 * 2**20
    )
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(2**30)
    assert_same_rows(
        actual_warehouse.read("clean_order_items"),
        expected_warehouse.read("clean_order_items"),
    )
