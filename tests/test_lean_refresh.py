"""A refresh shuffles only keys and narrow projections instead of full records."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, expr, lit, when

from tests.compare import assert_same_rows
from tests.stages import watch_stages
from tests.test_scale import get_executed_plan
from tillbook.cleaning.tables import CLEANERS, PARENT_TABLES
from tillbook.features.orders import aggregate_order_totals
from tillbook.operators.dedupe import first_per_key, first_per_key_selective_shuffle
from tillbook.operators.joins import (
    flag_known,
    flag_known_in_place,
    lookup_join,
    make_size_aware_lookup,
)
from tillbook.sources.exports import Exports

ROWS = 10_000
BROADCAST_LIMIT_TARGET = "tillbook.operators.joins.MAX_BROADCAST_BYTES"
parametrize_broadcast_limits = pytest.mark.parametrize(
    "budget, in_place", [(2**20, True), (0, False)]
)


def has_small_shuffle(df):
    with watch_stages(df.sparkSession) as stages:
        df.write.format("noop").mode("overwrite").save()
    return sum(stage.shuffled_rows for stage in stages) < ROWS / 2


@pytest.fixture
def records(spark, configure):
    """Return rows with mostly distinct keys, plus a few duplicates and nulls."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    key = when(col("id") % 1000 > 0, col("id") % (ROWS - 50))
    return spark.range(ROWS).withColumns({"key": key, "copies": lit(2).cast("long")})


@parametrize_broadcast_limits
def test_dedupe_shuffles_only_duplicates_within_broadcast_limit(
    records, monkeypatch, budget, in_place
):
    monkeypatch.setattr(BROADCAST_LIMIT_TARGET, budget)
    actual_df = first_per_key_selective_shuffle(records, "key", "id", "copies", records)
    copies = (count("*") * 2).alias("copies")
    assert_same_rows(
        actual_df, first_per_key(records.drop("copies"), "key", "id", copies)
    )
    assert has_small_shuffle(actual_df) == in_place


@parametrize_broadcast_limits
def test_foreign_key_check_avoids_shuffle_within_broadcast_limit(
    records, monkeypatch, budget, in_place
):
    monkeypatch.setattr(BROADCAST_LIMIT_TARGET, budget)
    parent_df = records.sparkSession.range(20, ROWS).toDF("key")
    actual_df = flag_known_in_place(records, parent_df, "key", "known", records)
    assert_same_rows(actual_df, flag_known(records, parent_df, "key", "known"))
    assert has_small_shuffle(actual_df) == in_place


@pytest.mark.parametrize(
    "budget, in_place", [(2**20, True), (1000, True), (100, False)]
)
def test_lookup_broadcasts_most_referenced_parent_rows(
    records, monkeypatch, budget, in_place
):
    monkeypatch.setattr(BROADCAST_LIMIT_TARGET, budget)
    skewed_df = records.withColumn("key", col("key") % expr("if(id % 10 = 0, 1009, 7)"))
    parent_df = records.sparkSession.range(1, 900).selectExpr(
        "id AS key", "string(id) AS name"
    )
    actual_df = make_size_aware_lookup(parent_df, "key", skewed_df)(skewed_df)
    assert_same_rows(actual_df, lookup_join(skewed_df, parent_df, "key", "left"))
    assert has_small_shuffle(actual_df) == in_place


@pytest.mark.parametrize("table", CLEANERS)
def test_low_shuffle_cleaning_matches_default_cleaning(
    spark, refreshed, odd_dir, table
):
    read_table = refreshed(odd_dir).warehouse.read
    parent_dfs = [read_table(f"clean_{parent}") for parent in PARENT_TABLES[table]]
    cleaning_plan = CLEANERS[table](
        Exports(spark, odd_dir).read(f"raw_{table}"), *parent_dfs
    )
    assert_same_rows(read_table(f"clean_{table}"), cleaning_plan.rows())


def test_order_totals_use_single_shuffle(refreshed, odd_dir):
    order_items_df = refreshed(odd_dir).warehouse.read("order_items_enriched")
    assert (
        get_executed_plan(aggregate_order_totals(order_items_df)).count("Exchange") == 1
    )


def test_tables_use_zstd_compression(refreshed, odd_dir):
    files = Path(refreshed(odd_dir).warehouse.path("sold_lines")).rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
