"""Test the DataFrame operators against brute-force reference implementations."""

import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tests.shops import make_df, values
from tillbook.operators import joins, ranking
from tillbook.operators.dedupe import first_per_key, last_per_key
from tillbook.operators.histogram import histogram
from tillbook.operators.impute import fill_with_group_median
from tillbook.operators.quantiles import quantiles
from tillbook.operators.slices import cube_additive_measures

PERCENTILES = {
    f"p{percentile}": percentile for percentile in (0, 1, 25, 50, 95, 98, 100)
}


@pytest.fixture
def many_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def exact_quantile(amounts, percentile):
    ordered = sorted(amounts)
    index, remainder = divmod(percentile * (len(ordered) - 1), 100)
    return (
        ordered[index]
        + (ordered[index + bool(remainder)] - ordered[index]) * remainder / 100
    )


def test_dedupe_preserves_nulls_in_selected_row(spark):
    df = make_df(
        spark, "k int, v string, at int", [(1, "b", 2), (1, None, 1), (None, "c", 3)]
    )
    assert values(first_per_key(df, "k", "at"), "k", "v") == {1: None, None: "c"}
    assert values(last_per_key(df, "k", "at"), "k", "v") == {1: "b", None: "c"}


def test_null_and_orphan_keys_are_flagged_unknown(spark):
    df = make_df(spark, "k int", [(1,), (2,), (None,)])
    parent_df = make_df(spark, "k int", [(1,)])
    flags = values(joins.flag_known(df, parent_df, "k", "known"), "k", "known")
    assert flags == {1: True, 2: False, None: False}


@pytest.mark.parametrize(
    "keys, limit, kept",
    [([2, 5, 5, None], 999, [2, 5]), ([2, 5], 1, [2, 3, 4, 5]), ([], 9, [])],
)
def test_key_filter_keeps_superset_of_batch_keys(spark, monkeypatch, keys, limit, kept):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    key_filter = joins.build_key_filter(
        make_df(spark, "id long", [(key,) for key in keys]), "id"
    )
    assert sorted(row.id for row in key_filter(spark.range(9)).collect()) == kept


def test_decimal_quantiles_are_exact(spark, many_partitions):
    rng = random.Random(7)
    groups = {
        "single": [5],
        "far apart": [-(10**17), 10**17 + 1],
        "tied": [700] * 40 + [701],
        "spread": [
            int(rng.lognormvariate(8, 3)) * rng.choice([-1, 1]) for _ in range(3000)
        ],
        "dense": [10**6 + rng.randrange(500) for _ in range(1000)],
    }
    amounts = {
        name: [Decimal(cents) / 100 for cents in group]
        for name, group in groups.items()
    }
    rows = [(name, amount) for name, group in amounts.items() for amount in group]
    rows += [("single", None), ("no values", None), (None, Decimal(1))]
    result_df = quantiles(
        make_df(spark, "g string, v decimal(18,2)", rows), "v", PERCENTILES, "g"
    )
    assert {row.g: list(row[1:]) for row in result_df.collect()} == {
        name: [exact_quantile(group, percentile) for percentile in PERCENTILES.values()]
        for name, group in amounts.items()
    }


def test_double_quantiles_match_numpy(spark):
    numbers = np.random.default_rng(1).normal(3, 2, 2001).tolist() + [0.0, -0.0, 1e300]
    result = quantiles(
        make_df(spark, "v double", [(v,) for v in numbers]), "v", PERCENTILES
    ).first()
    assert list(result) == pytest.approx(
        np.percentile(numbers, list(PERCENTILES.values()))
    )


def test_median_imputation_treats_null_key_as_group(spark):
    amounts = [
        ("a", "1.01"),
        ("a", "1.02"),
        ("a", None),
        (None, "-0.03"),
        (None, "-0.02"),
    ]
    amounts += [(None, None), ("b", None)]
    rows = [
        (i, group, amount and Decimal(amount))
        for i, (group, amount) in enumerate(amounts)
    ]
    df = make_df(spark, "at int, g string, v decimal(18,2)", rows)
    imputed = values(fill_with_group_median(df, "v", "g", "at"), "at", "v")
    assert (imputed[2], imputed[5], imputed[6]) == (
        Decimal("1.02"),
        Decimal("-0.03"),
        None,
    )


def test_row_numbers_are_consecutive_across_partitions(spark, many_partitions):
    df = spark.range(5000, numPartitions=5).withColumn("v", col("id") * 7919 % 3)
    numbered_df, count = ranking.add_row_numbers(df, [desc("v"), "id"], "n")
    sorted_rows = sorted(numbered_df.collect(), key=lambda row: (-row.v, row.id))
    assert count == 5000
    assert [row.n for row in sorted_rows] == list(range(1, 5001))


def ranks_to_tiles(boundaries, count):
    return [
        1 + sum(rank > boundary for boundary in boundaries)
        for rank in range(1, count + 1)
    ]


@pytest.mark.parametrize("tiles", [4, 5])
def test_quantile_ends_match_pandas(tiles):
    assert ranks_to_tiles(ranking.quantile_ends(1, tiles), 1) == [1]
    for count in range(2, 200):
        expected = (pd.qcut(range(1, count + 1), tiles, labels=False) + 1).tolist()
        assert ranks_to_tiles(ranking.quantile_ends(count, tiles), count) == expected


def test_equal_size_ends_put_larger_tiles_first():
    for count in range(1, 60):
        parts = np.array_split(range(count), 5)
        expected = [tile for tile, part in enumerate(parts, start=1) for _ in part]
        assert ranks_to_tiles(ranking.equal_size_ends(count, 5), count) == expected


@pytest.mark.parametrize("count", [1, 3, 7, 1004])
@pytest.mark.parametrize("tile_ends", [ranking.quantile_ends, ranking.equal_size_ends])
def test_tile_by_rank_matches_global_sort(spark, many_partitions, tile_ends, count):
    rng = random.Random(count)
    rows = [
        (key, rng.choice([1, 1, 1, 2, 9]), rng.randint(-99, 99)) for key in range(count)
    ]
    df = make_df(spark, "key long, few long, many int", rows)
    for measure in ("few", "many"):
        tile = ranking.tile_by_rank(df, measure, "key", 5, tile_ends)
        scored = df.select(measure, "key", tile).collect()
        assert [row[2] for row in sorted(scored)] == ranks_to_tiles(
            tile_ends(count, 5), count
        )


def test_tiles_are_computed_per_group(spark, many_partitions):
    rng = random.Random(5)
    sizes = {1: 300, 2: 1, 4: 12}
    rows = [
        (g, rng.randint(-9, 9) * g, key)
        for g, size in sizes.items()
        for key in range(size)
    ]
    df = make_df(spark, "g int, days int, key long", rows)
    by_rank = ranking.tile_by_rank(df, "days", "key", 5, group="g")
    by_value = ranking.tile_by_value(df, "days", 5, group="g")
    scored = sorted(df.select("*", by_rank, by_value).collect())
    min_tiles = {}
    for group, days, _, rank_tile, value_tile in scored:
        assert value_tile == min_tiles.setdefault((group, days), rank_tile)
    expected = (
        ranks_to_tiles(ranking.quantile_ends(size, 5), size) for size in sizes.values()
    )
    assert [row[3] for row in scored] == sum(expected, [])


def test_running_total_accumulates_across_partitions(spark, many_partitions):
    totals_df = ranking.add_running_total(
        spark.range(3000, numPartitions=5), ["id"], "id", "total"
    )
    assert values(totals_df, "id", "total") == {
        n: n * (n + 1) // 2 for n in range(3000)
    }


def test_top_n_includes_ties_only_when_requested(spark):
    df = make_df(spark, "g int, v int", [(1, 9), (1, 5), (1, 5), (1, 1), (None, 2)])
    assert ranking.top_n_per_group(df, 2, "g", desc("v")).count() == 3
    assert ranking.top_n_with_ties(df, 2, "g", "v").count() == 4


def test_top_n_with_ties_matches_rank_window(spark):
    groups = {
        1: [9, 9, 5, 5, 1],
        2: [7] * 50 + [3],
        3: [4, None, None],
        None: [8, 6, 4, 2],
    }
    df = make_df(
        spark,
        "g int, v int",
        [(g, v) for g, group_values in groups.items() for v in group_values],
    )
    ranked_df = df.selectExpr(
        "*", "rank() OVER (PARTITION BY g ORDER BY v DESC) AS place"
    )
    actual_df = ranking.top_n_with_ties(df, 3, "g", "v")
    expected_df = ranked_df.where("place <= 3")
    assert actual_df.dtypes == expected_df.dtypes
    assert sorted(actual_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


def test_histogram_bins_are_half_open_except_last(spark):
    amounts = {"a": ["0", "0.09", "0.10", "0.30", "7"], "equal": ["2", "2"]}
    rows = [
        (name, Decimal(amount)) for name, group in amounts.items() for amount in group
    ]
    ranges = [("a", Decimal(0), Decimal("0.3")), ("equal", Decimal(2), Decimal(2))]
    bins_df = histogram(
        make_df(spark, "g string, v decimal(18,2)", rows),
        "v",
        "g",
        make_df(spark, "g string, lowest decimal(18,2), highest decimal(18,2)", ranges),
        bins=3,
    )
    assert [row["count"] for row in bins_df.orderBy("g", "bin").collect()] == [
        2,
        1,
        2,
        0,
        0,
        2,
    ]


def test_cube_distinguishes_grand_total_from_null_group(spark):
    df = make_df(spark, "a string, v int", [("x", 1), ("x", 2), (None, 4)])
    totals_df = cube_additive_measures(df, ["a"], F.sum("v").alias("v"))
    assert values(totals_df, "a", "v") == {"x": 3, "(none)": 4, "(all)": 7}
