"""Weighted k-means that trains multiple runs (restarts) in the same passes over the data.

MLlib fits one run at a time, and its initialisation ignores weights, which places centres on
outliers when one row can represent millions. Here each pass is a single aggregate by run and
cluster, and only the centres are collected to the driver.
"""

import json
import logging
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    lit,
    max_by,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)

from tillbook.session import checkpoint

log = logging.getLogger(__name__)

Centres = list[list[float]]

MAX_ITERATIONS = 300
CANDIDATES_PER_CENTRE = 3

# A run has converged when no centre moves by more than this fraction of the RMS distance from
# points to their centres, allowing for floating-point error.
TOLERANCE = 0.005
ROUNDING_EPSILON = 1e-12


@dataclass(frozen=True)
class KMeansResult:
    """The centres after an iteration, the cost before it, and whether the run has converged."""

    centres: Centres
    cost: float
    converged: bool


def fit_kmeans(
    points: DataFrame,
    num_clusters: int,
    seeds: Sequence[int],
    max_iterations: int = MAX_ITERATIONS,
) -> KMeansResult:
    """Fit one run per seed and return the lowest-cost result. Warns if any run fails to converge.

    `points` must be non-empty, with an array column `point` and a `weight` column. The result has
    fewer than `num_clusters` centres only if there are fewer distinct points.
    """
    points = checkpoint(points).persist()
    try:
        fits = [
            KMeansResult(centres, math.inf, False)
            for centres in _init_centres(points, num_clusters, seeds)
        ]
        for _ in range(max_iterations):
            active_runs = [fit.centres for fit in fits if not fit.converged]
            if not active_runs:
                break
            fits = [fit for fit in fits if fit.converged] + _run_lloyd_iteration(
                points, active_runs
            )
    finally:
        points.unpersist()
    if num_unconverged := sum(not fit.converged for fit in fits):
        log.warning(
            "%d k-means starts did not converge in %d passes",
            num_unconverged,
            max_iterations,
        )
    return min(fits, key=lambda fit: fit.cost)


def assign_clusters(points: DataFrame, centres: Centres) -> DataFrame:
    """Add `cluster`, the index of the centre nearest to `point`."""
    return _assign_nearest_centres(points, [centres]).drop("start", "distance")


def _init_centres(
    points: DataFrame, num_clusters: int, seeds: Sequence[int]
) -> list[Centres]:
    """Initialise the centres of each run with greedy k-means++.

    Each step samples a few candidates by squared distance and keeps the one with the lowest cost.
    """
    sample_keys = (_weighted_sample_key(col("weight"), lit(seed)) for seed in seeds)
    first_centres = points.agg(
        *(max_by("point", sample_key) for sample_key in sample_keys)
    ).first()
    runs, dims = [[centre] for centre in first_centres], range(len(first_centres[0]))
    for step in range(1, num_clusters):
        trials = [centres for centres in runs for _ in range(CANDIDATES_PER_CENTRE)]
        sample_key = _weighted_sample_key(
            col("weight") * col("distance"), lit([*seeds, step]), col("start")
        )
        # Aggregate per dimension: max_by on the whole array would sort every point once per trial.
        sampled_point = array(*(max_by(col("point")[dim], sample_key) for dim in dims))
        eligible_points = _assign_nearest_centres(points, trials).where(
            col("distance") > 0
        )
        candidates = dict(eligible_points.groupBy("start").agg(sampled_point).collect())
        if not candidates:
            break
        trials = [[*centres, candidates[i]] for i, centres in enumerate(trials)]
        scored_trials = [
            (fit.cost, trial)
            for fit, trial in zip(_run_lloyd_iteration(points, trials), trials)
        ]
        runs = [
            min(scored_trials[i : i + CANDIDATES_PER_CENTRE])[1]
            for i in range(0, len(scored_trials), CANDIDATES_PER_CENTRE)
        ]
    return runs


def _weighted_sample_key(weight: Column, *seed: Column) -> Column:
    """Return a key whose maximum selects a point with probability proportional to `weight`.

    The key is hash-based, so the sample does not depend on partitioning.
    """
    point_hash = xxhash64(col("point").cast("array<float>"), *seed)
    uniform = (shiftrightunsigned(point_hash, 11) + 1) / float(2**53)
    return F.log(uniform) / weight


def _run_lloyd_iteration(points: DataFrame, runs: list[Centres]) -> list[KMeansResult]:
    """Update every centre of every run to the weighted mean of its assigned points."""
    dims = range(len(runs[0][0]))
    mean_sql = ", ".join(f"sum(weight * point[{dim}]) / sum(weight)" for dim in dims)
    cluster_stats = (
        _assign_nearest_centres(points, runs)
        .groupBy("start", "cluster")
        .agg(
            expr(f"array({mean_sql})"), expr("sum(weight * distance)"), F.sum("weight")
        )
    )
    new_centres = [list(centres) for centres in runs]
    costs = Counter()
    weights = Counter()
    for run, cluster, centre, cost, weight in cluster_stats.collect():
        new_centres[run][cluster] = centre
        costs[run] += cost
        weights[run] += weight

    def has_converged(run: int) -> bool:
        max_shift = max(map(math.dist, runs[run], new_centres[run]))
        return (
            max_shift
            <= TOLERANCE * math.sqrt(costs[run] / weights[run]) + ROUNDING_EPSILON
        )

    return [
        KMeansResult(new_centres[run], costs[run], has_converged(run))
        for run in range(len(runs))
    ]


def _assign_nearest_centres(points: DataFrame, runs: list[Centres]) -> DataFrame:
    """Return a row per point and run (`start`), with the nearest `cluster` and squared `distance`."""
    cluster_ids = range(len(runs[0]))
    dims = range(len(runs[0][0]))
    distances_sql = ", ".join(
        " + ".join(f"pow(point[{dim}] - centres[{cluster}][{dim}], 2)" for dim in dims)
        for cluster in cluster_ids
    )
    # A single literal keeps the centres out of the generated code, so every pass can reuse the code.
    centres_by_run = from_json(lit(json.dumps(runs)), "array<array<array<double>>>")
    return (
        points.select("*", posexplode(centres_by_run).alias("start", "centres"))
        .selectExpr("*", f"array({distances_sql}) AS distances")
        .selectExpr(
            "* EXCEPT (centres, distances)",
            "int(array_position(distances, array_min(distances)) - 1) AS cluster",
            "array_min(distances) AS distance",
        )
    )
