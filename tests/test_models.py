"""Test clustering against a reference k-means, and the churn model on a holdout set."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import run_duckdb_query, assert_same_rows
from tests.shops import make_df, values
from tillbook.expected import expected_sql
from tillbook.models import churn, queries
from tillbook.models.clusters import cluster_customers
from tillbook.operators.kmeans import fit_kmeans
from tillbook.plans.shop import open_shop
from tillbook.segments.rfm import MEASURES, SEGMENTS


@pytest.fixture(scope="module")
def warehouse(refreshed, sample_dir):
    return refreshed(sample_dir).warehouse.folder


def squared_distances(points, centroids):
    return ((points[:, None, :] - np.asarray(centroids)[None]) ** 2).sum(axis=2)


def converged_kmeans_cost(points, seed):
    rng = np.random.default_rng(seed)
    centroids = [rng.choice(points)]
    while len(centroids) < 4:
        weights = squared_distances(points, centroids).min(axis=1)
        centroids.append(rng.choice(points, p=weights / weights.sum()))
    labels = None
    while not np.array_equal(
        labels, nearest := squared_distances(points, centroids).argmin(axis=1)
    ):
        labels = nearest
        centroids = [
            points[labels == label].mean(axis=0) for label in np.unique(labels)
        ]
    return squared_distances(points, centroids).min(axis=1).sum()


def assert_good_clusters(pdf):
    measures = pdf[list(MEASURES)].to_numpy(float)
    points = (measures - measures.mean(axis=0)) / measures.std(axis=0)
    labels = pdf.cluster.values
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert (
        squared_distances(points, centroids).argmin(axis=1) == labels
    ).mean() >= 0.99
    best_cost = min(converged_kmeans_cost(points, seed) for seed in range(10))
    assert ((points - centroids[labels]) ** 2).sum() <= 1.15 * best_cost


def brute_force_auc(scores, churned):
    differences = scores[churned][:, None] - scores[~churned][None]
    return (differences > 0).mean() + (differences == 0).mean() / 2


@pytest.mark.parametrize("shop", ["sample_dir", "odd_dir"])
def test_clusters_converge_near_reference_kmeans_cost(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    clustered_df = queries.customer_clusters(spark, data_dir)
    assert_same_rows(
        clustered_df.drop("cluster"),
        run_duckdb_query(data_dir, expected_sql("rfm_measures")),
    )
    assert_good_clusters(clustered_df.toPandas())


def test_clustering_is_robust_to_outlier_customer(spark):
    rng = np.random.default_rng(4)
    order_counts = np.append(rng.geometric(0.4, 20_000), [60_000, 3_000])
    measures = zip(
        rng.integers(1, 1000, len(order_counts)).tolist(),
        order_counts.tolist(),
        order_counts * 50.0,
    )
    customers_df = make_df(
        spark, "recency int, frequency long, monetary double", list(measures)
    )
    assert_good_clusters(cluster_customers(customers_df).toPandas())


@pytest.mark.parametrize(
    "spends, clusters",
    [
        ([], []),
        ([5, 5], [0, 0]),
        ([9, 1, 1], [1, 0, 0]),
        ([0, 0, 1, 1000, 10**6], [0, 0, 1, 2, 3]),
    ],
)
def test_up_to_k_distinct_points_get_one_cluster_each(spark, spends, clusters):
    schema = "id int, recency int, frequency long, monetary decimal(18,2)"
    customers_df = make_df(
        spark, schema, [(id_, 7, 1, spend) for id_, spend in enumerate(spends)]
    )
    assert [
        row.cluster for row in sorted(cluster_customers(customers_df).collect())
    ] == clusters


def test_kmeans_reports_non_convergence(spark, caplog):
    rows = [(point, 1) for point in np.random.default_rng(1).random((200, 2)).tolist()]
    points_df = make_df(spark, "point array<double>, weight long", rows)
    assert not fit_kmeans(points_df, 3, [42], max_iterations=1).converged
    assert "did not converge" in caplog.text


def test_auc_distinguishes_nearly_equal_scores(spark):
    rng = np.random.default_rng(2)
    steps = rng.integers(500, size=2000)
    scores = 0.5 + steps * 1e-12
    churned = rng.random(2000) < steps / 500
    df = make_df(
        spark, "p double, churned boolean", list(zip(scores.tolist(), churned.tolist()))
    )
    (auc,) = churn.area_under_roc(df, col("p"), "auc").first()
    assert auc == pytest.approx(brute_force_auc(scores, churned), abs=1e-12)


def test_cluster_profiles_reconcile_with_all_customers(spark, warehouse):
    profiles = queries.cluster_profiles(spark, warehouse).orderBy("cluster").toPandas()
    all_customers = open_shop(spark, warehouse).rfm_segments.toPandas()
    assert profiles.customers.sum() == len(all_customers)
    assert profiles.avg_recency.is_monotonic_increasing
    for name in MEASURES:
        weighted_mean = np.average(profiles[f"avg_{name}"], weights=profiles.customers)
        assert weighted_mean == pytest.approx(
            all_customers[name].astype(float).mean(), abs=0.01
        )


def test_crosstab_column_totals_match_segment_sizes(spark, warehouse):
    crosstab = (
        queries.cluster_segment_crosstab(spark, warehouse)
        .toPandas()
        .set_index("cluster")
    )
    sizes = dict(
        open_shop(spark, warehouse).rfm_segments.groupBy("segment").count().collect()
    )
    assert sorted(crosstab.index) == [0, 1, 2, 3]
    assert crosstab.columns[5] == "cant_lose_them"
    assert crosstab.sum().tolist() == [sizes.get(segment, 0) for segment in SEGMENTS]


def test_churn_model_auc_and_calibration_on_holdout(spark, warehouse, sample_dir):
    scores_df = queries.churn_scores(spark, warehouse)
    expected_examples = run_duckdb_query(sample_dir, expected_sql("churn_examples"))
    assert_same_rows(scores_df.drop("churn_probability"), expected_examples)

    holdout = scores_df.where("holdout").toPandas()
    churned = holdout.churned.to_numpy()
    probability = holdout.churn_probability.to_numpy()
    model_auc = brute_force_auc(probability, churned)
    recency_auc = brute_force_auc(holdout.recency.to_numpy(), churned)
    assert ((probability >= 0) & (probability <= 1)).all()
    assert model_auc >= recency_auc - 0.05
    assert abs(probability.mean() - churned.mean()) <= 0.07

    metrics = queries.churn_model_quality(spark, warehouse).first()
    brier = ((probability - churned) ** 2).mean()
    expected = [
        len(holdout),
        churned.mean(),
        probability.mean(),
        brier,
        model_auc,
        recency_auc,
    ]
    assert list(metrics) == pytest.approx(expected, abs=1e-9)


def test_holdout_labels_do_not_leak_into_training(spark, refreshed, odd_dir):
    examples_df = churn.churn_examples(
        refreshed(odd_dir).warehouse.read("orders_enriched")
    )
    assert_same_rows(
        examples_df, run_duckdb_query(odd_dir, expected_sql("churn_examples"))
    )
    flipped_df = examples_df.withColumn("churned", col("churned") != col("holdout"))
    baseline_scores, flipped_scores = (
        values(churn.score_churn(df), "customer_id", "churn_probability")
        for df in (examples_df, flipped_df)
    )
    assert flipped_scores == pytest.approx(baseline_scores)


def test_churn_scoring_handles_single_class_or_empty_training_set(
    spark, refreshed, odd_dir
):
    examples_df = churn.churn_examples(
        refreshed(odd_dir).warehouse.read("orders_enriched")
    )
    for overrides in ({"churned": lit(True)}, {"holdout": lit(True)}):
        scores = churn.score_churn(examples_df.withColumns(overrides)).collect()
        assert scores and all(0.5 <= row.churn_probability < 1 for row in scores)
    assert churn.evaluate_holdout(churn.score_churn(examples_df.limit(0))).first()[
        :2
    ] == (0, None)
