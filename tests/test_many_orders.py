"""The number of tasks that build orders_enriched scales with the order count."""

from tests.compare import run_duckdb_query, assert_same_rows
from tests.stages import watch_stages
from tillbook.expected import expected_sql
from tillbook.plans import queries as tables
from tillbook.sources.exports import Exports


def test_join_processes_bounded_orders_per_task(spark, odd_dir, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    num_orders = Exports(spark, odd_dir).read("raw_orders").count()
    monkeypatch.setattr("tillbook.operators.spread.ROWS_PER_TASK", num_orders // 30)
    enriched_df = tables.orders_enriched(spark, odd_dir)
    with watch_stages(spark) as stages:
        actual = enriched_df.toArrow()
    assert stages[-1].tasks >= 30
    assert_same_rows(actual, run_duckdb_query(odd_dir, expected_sql("orders_enriched")))
