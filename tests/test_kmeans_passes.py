"""Each k-means iteration keeps a few sums per initialization, regardless of input size."""

from tests.stages import watch_stages
from tests.test_scale import get_executed_plan
from tillbook.operators.kmeans import fit_kmeans


def test_iterations_do_not_sort_points(spark, monkeypatch):
    points_df = spark.range(200).selectExpr(
        "array(id % 4 * 9D, id / 200) AS point", "1L AS weight"
    )
    original_collect = type(points_df).collect
    plans = []

    def record_plan_and_collect(df):
        plans.append(get_executed_plan(df))
        return original_collect(df)

    monkeypatch.setattr(type(points_df), "collect", record_plan_and_collect)
    model = fit_kmeans(points_df, 4, [1, 2])
    assert sorted(x for x, _ in model.centres) == [0, 9, 18, 27]
    assert plans and not any("Sort [" in plan for plan in plans)


def test_iterations_shuffle_only_partial_sums(spark):
    points_df = spark.range(40_000, numPartitions=4)
    points_df = points_df.selectExpr(
        "array(id % 4 * 9D, id / 40000) AS point", "1L AS weight"
    )
    with watch_stages(spark) as stages:
        fit_kmeans(points_df, 4, [1, 2])
    assert sum(stage.shuffled_rows for stage in stages) < 2000
