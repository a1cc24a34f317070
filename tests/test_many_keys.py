"""The key audit processes a bounded number of keys per task."""

from tests.stages import watch_stages
from tillbook.quality.profiles import RAW_KEYS, audit_keys


def test_task_count_scales_with_keys_and_hot_key_is_preaggregated(spark, monkeypatch):
    monkeypatch.setattr("tillbook.operators.spread.KEYS_PER_TASK", 1000)
    monkeypatch.setattr(
        "tillbook.quality.profiles.RAW_KEYS", {"review_id": RAW_KEYS["review_id"]}
    )
    reviews_df = spark.range(0, 60_000, 1, 2).selectExpr(
        "if(id % 3 = 0, 0, id) AS review_id"
    )
    with watch_stages(spark) as stages:
        actual = audit_keys({"raw_reviews": reviews_df}).collect()
    assert actual == [("raw_reviews", "review_id", 0, "duplicate", 20_000)]
    assert max(stage.tasks for stage in stages) >= 60
    assert max(stage.shuffled_rows for stage in stages) == 40_000
