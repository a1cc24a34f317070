"""When building the clustering input, only duplicate orders are sorted for deduplication."""

import re

from tests.plans import checkpointed_plans
from tillbook.plans.shop import open_shop


def test_unique_orders_bypass_deduplication(spark, odd_dir):
    with checkpointed_plans(spark) as plans:
        assert not open_shop(spark, odd_dir).buyers.isEmpty()
    assert re.search(r"Filter \(*isnull\(_repeated", plans[-1])
