"""Buyers are derived from the exports with a bounded number of rows per task."""

import math

import pytest

from tests.compare import assert_same_rows
from tests.stages import watch_stages
from tillbook.plans.shop import StoredShop, open_shop
from tillbook.session import changed_settings


def test_task_count_scales_with_order_count(
    spark, odd_dir, refreshed, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    shop = open_shop(spark, odd_dir)
    num_orders = shop.exports.read("raw_orders").count()
    monkeypatch.setattr("tillbook.operators.spread.ROWS_PER_TASK", num_orders // 20)
    with watch_stages(spark) as stages:
        buyers_df = shop.buyers
    assert math.ceil(num_orders / (num_orders // 20)) in {
        stage.tasks for stage in stages
    }
    assert_same_rows(buyers_df, StoredShop(refreshed(odd_dir).warehouse).buyers)


def test_changed_settings_restores_conf_after_exception(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.files.maxPartitionBytes": 1000,
    }
    with pytest.raises(ZeroDivisionError), changed_settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise ZeroDivisionError
    assert spark.conf.getAll == original_conf
