"""Plans keep the properties that let them scale: hot keys are split and unused work is dropped."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, xxhash64

from tests.compare import assert_same_rows
from tillbook.errors import TillbookError
from tillbook.features.orders import build_order_timeline
from tillbook.jobs.segments import segment_history_job
from tillbook.models import queries as models
from tillbook.operators.dedupe import first_per_key
from tillbook.operators.impute import fill_with_group_median
from tillbook.operators.joins import lookup_join
from tillbook.operators.quantiles import MEDIAN, quantiles
from tillbook.plans import queries as tables
from tillbook.plans.shop import open_shop
from tillbook.reports import queries as reports
from tillbook.session import checkpoint, get_shared_dir

ROWS = 300_000


@pytest.fixture
def hot_rows(spark, configure):
    """A third of the rows on one key, in a session that treats them as too large to broadcast."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    amount = (xxhash64("id") % 10**9 / 100).cast("decimal(18,2)")
    return spark.range(ROWS, numPartitions=16).withColumns(
        {"key": key, "amount": amount}
    )


def get_executed_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def get_broadcast_join_keys(rows):
    return set(re.findall(r"BroadcastHashJoin \[(\w+)", get_executed_plan(rows)))


def max_partition_fraction(rows):
    sizes = (
        rows.groupBy(spark_partition_id()).agg(count("*"), F.max(F.hash("*"))).collect()
    )
    return max(size for _, size, _ in sizes) / ROWS


def test_a_hot_key_is_split_between_two_aggregates_on_that_key(hot_rows):
    parents = first_per_key(
        hot_rows.select("key", col("id").alias("first")), "key", "first"
    )
    totals = (
        lookup_join(hot_rows, parents, "key")
        .groupBy("key")
        .agg(F.sum("amount"), F.max("first"))
    )
    assert len(totals.collect()) == 5000
    assert "skew=true" in get_executed_plan(totals)


def test_filling_by_two_labels_still_uses_every_task(hot_rows):
    gaps = {
        "label": col("key") == 0,
        "amount": when(col("id") % 100 > 0, col("amount")),
    }
    filled = fill_with_group_median(hot_rows.withColumns(gaps), "amount", "label", "id")
    assert max_partition_fraction(filled) < 0.1


def test_one_customers_orders_of_one_day_are_numbered_by_many_tasks(hot_rows):
    orders = hot_rows.select(
        col("id").alias("order_id"),
        col("key").alias("customer_id"),
        lit("2024-01-01").cast("date").alias("order_date"),
    )
    assert max_partition_fraction(build_order_timeline(orders)) < 0.1


def test_the_catalogue_is_broadcast_only_while_it_is_small(
    spark, odd_dir, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    with_broadcast = open_shop(spark, odd_dir).lines
    monkeypatch.setattr("tillbook.operators.joins.MAX_BROADCAST_BYTES", 1000)
    with_shuffle = open_shop(spark, odd_dir).lines
    assert get_broadcast_join_keys(with_broadcast) == {"product_id", "_slot"}
    assert get_broadcast_join_keys(with_shuffle) == {"_slot"}
    assert_same_rows(with_broadcast, with_shuffle)


def test_quantiles_read_their_input_once(hot_rows):
    medians = quantiles(hot_rows, "amount", {"median": MEDIAN}, "key")
    medians.collect()
    assert (
        get_executed_plan(medians).partition("== Initial Plan ==")[0].count("Range (")
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        tables.orders_enriched,
        tables.rfm_segments,
        tables.customer_lifetime_value,
        reports.win_back_list,
        reports.dashboard_slices,
        reports.dashboard_date_ranges,
        models.churn_model_quality,
        segment_history_job,
    ],
    ids=lambda query: query.__name__,
)
def test_no_step_needs_a_global_window_cross_join_or_python(
    spark, odd_dir, query, monkeypatch
):
    frame_type, plans = type(spark.range(0)), []
    store = frame_type.checkpoint

    def record_and_store(rows):
        plans.append(get_executed_plan(rows))
        return store(rows)

    monkeypatch.setattr(frame_type, "checkpoint", record_and_store)
    plan = "\n".join([get_executed_plan(query(spark, odd_dir)), *plans])
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)


@pytest.mark.parametrize(
    "query, unread",
    [
        (reports.approx_active_customers, "unit_price"),
        (reports.payment_status_breakdown, "unit_price|shipping_cost"),
        (reports.weekday_pattern, "cost_price|customer_name|delivery_date"),
        (reports.rating_by_category, "cost_price|order_status"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_a_report_on_raw_exports_reads_only_what_it_uses(spark, odd_dir, query, unread):
    assert not re.search(unread, get_executed_plan(query(spark, odd_dir)))


@pytest.mark.parametrize(
    "query", [reports.declining_customers, reports.top_customers_per_state]
)
def test_groups_are_cut_to_their_leaders_before_the_shuffle(spark, odd_dir, query):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial",
        get_executed_plan(query(spark, odd_dir)),
    )


def test_a_range_of_months_reads_only_their_files(spark, refreshed, odd_dir):
    folder = refreshed(odd_dir).output_dir
    plan = get_executed_plan(
        reports.dashboard_date_ranges(spark, folder, [("2024-01", "2024-03")])
    )
    assert re.search(r"PartitionFilters: \[.*>= 2024-01.*<= 2024-03", plan)


def test_product_reports_on_a_warehouse_need_no_join_with_orders(
    spark, refreshed, odd_dir
):
    assert "Join" not in get_executed_plan(
        reports.category_performance(spark, refreshed(odd_dir).output_dir)
    )


def test_checkpoints_are_files_in_the_shared_folder(spark):
    folder = Path(urlparse(get_shared_dir(spark)).path)
    own_folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = set(own_folder.glob("rdd-*"))
    rows = checkpoint(spark.range(10))
    assert own_folder.is_relative_to(folder)
    assert set(own_folder.glob("rdd-*")) - before
    assert rows.count() == 10


def test_a_cluster_must_name_its_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TillbookError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
