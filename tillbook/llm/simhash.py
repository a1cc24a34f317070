"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi et al., 2012).

Fingerprints that differ in at most d bits differ in at most d // m bits in one of m segments. Each
fingerprint therefore probes that small Hamming ball in each segment's hash table, then verifies
the full Hamming distance to each candidate. The search is exact: no matching pair is missed.

Fingerprints are deduplicated first, so exact duplicates add no search cost. Texts without words,
including nulls, have fingerprint zero and are matched normally. Long texts are hashed in full,
other columns are ignored, and empty input gives empty output.
"""

from dataclasses import dataclass
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillbook.llm.components import connected_components
from tillbook.llm.corpus import select_id_and_text, row_as_struct
from tillbook.llm.tasks import make_text_udf
from tillbook.operators.dedupe import first_per_key
from tillbook.operators.joins import broadcast_if_small, lookup_join, union_all
from tillbook.session import checkpoint

BITS = 64
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. The last two fields affect performance, never the result.

    shingle_words: number of consecutive words per shingle.
    max_distance: maximum Hamming distance between matching fingerprints.
    segments: number of hash tables. More segments mean smaller Hamming balls but larger buckets.
    block_size: buckets with more fingerprints than this are split into blocks for separate tasks.
    """

    shingle_words: int = 3
    max_distance: int = 3
    segments: int = 2
    block_size: int = 128


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise strict majority of the shingle hashes as a signed 64-bit integer."""
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def group_near_copies(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row, including duplicates.

    `component_id` is the smallest `doc_id` in the connected component, or null if all are null.
    """
    return _with_component_min_rank(documents, config).select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_copies(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per connected component: the one with the smallest `doc_id`.

    The anti-join uses only the keys of non-leader and duplicated rows. If the measured size of that
    key set is small, it is broadcast and no other text is shuffled. Otherwise, the texts are
    shuffled once for the join.
    """
    is_leader = (col("rank") == col("leader")).alias("leads")
    key_counts = (
        _with_component_min_rank(documents, config).groupBy("rank", is_leader).count()
    )
    duplicate_keys = checkpoint(
        key_counts.where(~col("leads") | (col("count") > 1)).drop("count")
    )
    keyed_df = select_id_and_text(documents, row_as_struct()).select(
        _document_sort_key().alias("rank"), "document"
    )
    deduped_df = lookup_join(
        keyed_df, broadcast_if_small(duplicate_keys.select("rank")), "rank", "left_anti"
    )
    duplicate_leaders = duplicate_keys.where("leads").select("rank")
    if not duplicate_leaders.isEmpty():
        leader_rows = lookup_join(
            keyed_df, broadcast_if_small(duplicate_leaders), "rank", "left_semi"
        )
        deduped_df = deduped_df.unionByName(first_per_key(leader_rows, "rank", lit(0)))
    return deduped_df.select("document.*")


def find_similar_fingerprints(
    fingerprints: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return partial adjacency lists (`node`, `neighbours`) of fingerprints within `max_distance`.

    Expects distinct `fingerprint` values. Every edge is listed from at least one of its endpoints.
    """
    probes = _generate_probes(fingerprints, config)
    index_entries = probes.where("is_own")
    bucket_keys = ["segment", "value"]
    bucket_sizes = index_entries.groupBy(*bucket_keys).agg(count("*").alias("size"))
    block_count = ceil(col("size") / config.block_size)
    blocks = (
        lookup_join(index_entries, bucket_sizes, bucket_keys)
        .groupBy(*bucket_keys, pmod(xxhash64("node"), block_count).alias("block"))
        .agg(collect_list("node").alias("members"))
    )
    matched_probes = (
        lookup_join(probes, bucket_sizes, bucket_keys)
        .where(col("size") > col("is_own").cast("int"))
        .withColumn("block", explode(sequence(lit(0), block_count - 1)))
    )

    def is_neighbour(other: Column) -> Column:
        return bit_count(other.bitwiseXOR(col("node"))).between(1, config.max_distance)

    candidates = lookup_join(matched_probes, blocks, [*bucket_keys, "block"])
    return candidates.select(
        "node", F.filter("members", is_neighbour).alias("neighbours")
    )


def _generate_probes(fingerprints: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Generate probes for the Hamming ball around each segment value.

    Distance is symmetric, so only values up to the segment's own value need to be probed.
    """
    radius = config.max_distance // config.segments
    boundaries = [
        BITS * index // config.segments for index in range(config.segments + 1)
    ]

    def build_segment_probes(low: int, high: int) -> DataFrame:
        segment_value = shiftrightunsigned(
            shiftleft("fingerprint", BITS - high), BITS - high + low
        )
        bit_flips = (
            bits
            for n in range(radius + 1)
            for bits in combinations(range(high - low), n)
        )
        masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64
        )
        segment_df = fingerprints.select(
            col("fingerprint").alias("node"), segment_value.alias("own")
        )
        exploded_df = segment_df.withColumn("mask", explode(lit(masks.view(np.int64))))
        probe_value = col("own").bitwiseXOR(col("mask"))
        return exploded_df.where(probe_value <= col("own")).select(
            lit(low).alias("segment"),
            probe_value.alias("value"),
            "node",
            (col("mask") == 0).alias("is_own"),
        )

    return union_all(
        build_segment_probes(low, high) for low, high in pairwise(boundaries)
    )


def _with_component_min_rank(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each row's `rank`, with the minimum rank in its connected component as `leader`."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [simhash(text, config.shingle_words) for text in encoded], pa.int64()
        )

    fingerprint_udf = make_text_udf(
        documents.sparkSession, compute_fingerprints, "long"
    )
    hashed_df = checkpoint(
        select_id_and_text(documents).select(
            "doc_id",
            _document_sort_key().alias("rank"),
            fingerprint_udf("text").alias("fingerprint"),
        )
    )
    fingerprints = checkpoint(
        hashed_df.groupBy("fingerprint").agg(F.min("rank").alias("rank"))
    )
    roots = connected_components(find_similar_fingerprints(fingerprints, config))
    components = lookup_join(
        fingerprints,
        roots.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    components = components.withColumn("root", coalesce("root", "fingerprint"))
    leaders = components.groupBy("root").agg(F.min("rank").alias("leader"))
    return lookup_join(
        hashed_df, lookup_join(components.drop("rank"), leaders, "root"), "fingerprint"
    )


def _document_sort_key() -> Column:
    """Build a sort key that orders by `doc_id`, nulls last, with the text hash as a tiebreaker."""
    return struct(
        isnull("doc_id").alias("lacks_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
