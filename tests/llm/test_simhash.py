"""Tests for SimHash fingerprints, similar pairs and connected components against brute force."""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import array
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_with_conflicting_columns,
    make_corpus,
    to_sorted_tuples,
    min_non_null_id,
    random_text,
)
from tests.shops import make_df, values
from tests.stages import watch_stages
from tillbook.llm.components import connected_components
from tillbook.llm.queries import near_copies
from tillbook.llm.simhash import (
    SimilarityConfig,
    drop_near_copies,
    group_near_copies,
    find_similar_fingerprints,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = []
    for value in set(fingerprints):
        matching_groups = [
            group
            for group in groups
            if any((value ^ v).bit_count() <= 3 for v in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {value}.union(*matching_groups)
        ]
    group_ids = {}
    for group in groups:
        group_ids |= dict.fromkeys(
            group,
            min_non_null_id(
                id_ for (id_, _), fp in zip(rows, fingerprints) if fp in group
            ),
        )
    return [
        (doc_id, value, group_ids[value])
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


def test_report_matches_brute_force(spark, sample_dir, sample_rows):
    expected = [
        (id_, f"{value:016x}", group_id)
        for id_, value, group_id in reference_groups(sample_rows)
    ]
    assert to_sorted_tuples(near_copies(spark, sample_dir)) == to_sorted_tuples(
        expected
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_edge_case_rows_are_grouped_and_deduplicated(spark, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rows = [
        *EDGE_CASE_ROWS,
        (11, random_text(9, 12_000) + " and more"),
        (12, "two words\n"),
    ]
    documents = make_corpus_with_conflicting_columns(spark, rows)
    expected = reference_groups(rows)
    grouped_rows = group_near_copies(documents).collect()
    assert to_sorted_tuples(
        (id_, value % 2**64, group_id) for id_, value, group_id in grouped_rows
    ) == to_sorted_tuples(expected)

    deduplicated_df = drop_near_copies(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    deduplicated_rows = to_sorted_tuples(deduplicated_df)
    assert set(deduplicated_rows) <= set(to_sorted_tuples(documents))
    expected_ids = [-(2**62), 1, 4, 5, 6, 6, 9, 10, 2**62, None]
    assert sorted((row[0] for row in deduplicated_rows), key=repr) == sorted(
        expected_ids, key=repr
    )


def test_dropping_few_duplicates_does_not_shuffle_texts(spark, tmp_path):
    texts = [random_text(seed % 95, 30) for seed in range(100)]
    make_corpus(spark, texts).write.parquet(f"{tmp_path}/texts")
    deduplicated_df = drop_near_copies(spark.read.parquet(f"{tmp_path}/texts"))
    with watch_stages(spark) as stages:
        assert sorted(map(tuple, deduplicated_df.collect())) == list(
            enumerate(texts[:95])
        )
    assert not any(stage.shuffled_rows for stage in stages)


@pytest.mark.parametrize("distance, segments", [(3, 2), (5, 3), (1, 1)])
def test_finds_all_similar_pairs_in_skewed_buckets(spark, distance, segments):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flippable_bits = [0, 1, 2, 20, 21, 30, 31, 32, 33, 42, 62, 63]
    fingerprints = {
        (centre ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randrange(6))))
        - 2**63
        for centre in centres * 250
    }
    fingerprints_df = make_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    config = SimilarityConfig(max_distance=distance, segments=segments, block_size=8)
    adjacency_rows = find_similar_fingerprints(fingerprints_df, config).collect()
    assert {
        frozenset((node, neighbour))
        for node, neighbours in adjacency_rows
        for neighbour in neighbours
    } == {
        frozenset((a, b))
        for a in fingerprints
        for b in fingerprints
        if 0 < ((a ^ b) % 2**64).bit_count() <= distance
    }


def test_connected_components_merges_chains_and_star_across_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    shuffled_nodes = random.Random(2).sample(range(1000, 1100), 100)
    edges = [*zip(range(99), range(1, 100)), *zip(shuffled_nodes, shuffled_nodes[1:])]
    edges += [(5999, leaf) for leaf in range(5000, 5999)]
    edges_df = make_df(spark, "node long, other long", edges).repartition(8)
    roots_df = connected_components(
        edges_df.select("node", array("other").alias("neighbours"))
    )
    expected = {node: node // 1000 * 1000 for edge in edges for node in edge}
    assert values(roots_df, "node", "root") == expected


@pytest.mark.parametrize("operator", [group_near_copies, drop_near_copies])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_corpus(spark, [])).collect() == []
