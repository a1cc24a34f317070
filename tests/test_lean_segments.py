"""RFM scores are joined to stored customers without shuffling name and location columns."""

from tests.compare import assert_same_rows
from tests.plans import checkpointed_plans
from tillbook.jobs.segments import store_segments
from tillbook.segments.rfm import segment_customers
from tillbook.sources.warehouse import Warehouse


def test_only_scored_measures_are_aggregated_per_customer(
    spark, refreshed, odd_dir, tmp_path
):
    reference_warehouse = refreshed(odd_dir).warehouse
    warehouse = Warehouse(spark, str(tmp_path))
    for table in ("clean_customers", "orders_enriched"):
        warehouse.write(table, reference_warehouse.read(table))
    with checkpointed_plans(spark) as plans:
        store_segments(warehouse)
    assert "max(order_date" in plans[0] and "min(order_date" not in plans[0]
    assert_same_rows(
        warehouse.read("rfm_segments"), reference_warehouse.read("rfm_segments")
    )
