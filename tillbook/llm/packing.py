"""Pack documents into training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups, and each group is packed with best-fit decreasing. Nearly
full bins are closed. Open bins are promoted up a merge tree as single items and repacked with those
of other groups, until one group remains. Only sizes are shuffled through the tree, and no task
holds much more than `group_size` of them.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillbook.llm.corpus import select_id_and_text
from tillbook.llm.tasks import map_batches, ship_package
from tillbook.llm.tokens import Encoding
from tillbook.operators.joins import broadcast_if_small, lookup_join
from tillbook.session import checkpoint

SEQUENCE_CAPACITY = 4096
PIECES_PER_BATCH = 512


def split_into_pieces(
    documents: DataFrame, encoding: Encoding, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Tokenize each document and split it into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length` and `ids` (little-endian uint32). Null or empty
    text produces one piece containing only the end-of-text token. Rows with a null or duplicate
    `doc_id` are split independently. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        pieces = (
            (
                doc_id,
                piece_idx,
                start,
                len(chunk := ids[start : start + capacity]),
                chunk.tobytes(),
            )
            for doc_id, ids in encoding.documents(batches)
            for piece_idx, start in enumerate(range(0, len(ids), capacity))
        )
        while rows := list(islice(pieces, PIECES_PER_BATCH)):
            yield list(zip(*rows))

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(select_id_and_text(documents), split_batches, schema)


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    fill_threshold: float = 0.99,
    group_size: int = 8192,
    fan_in: int = 8,
) -> DataFrame:
    """Bin-pack rows by `length`, assigning each a `sequence_id` and a contiguous `offset` in it.

    Existing columns with those names are overwritten, and all others are preserved. Duplicate rows
    are placed independently, ties on length follow input order, and empty input returns an empty
    DataFrame. A null length is treated as 0; a negative length or one above `capacity` raises.
    """
    if not 2 <= fan_in <= group_size:
        raise ValueError("fan_in must be between 2 and group_size")
    ship_package(pieces.sparkSession)
    indexed_df = checkpoint(
        pieces.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("item"),
            coalesce(col("length").cast("long"), lit(0)).alias("size"),
            struct("*").alias("piece"),
        )
    )

    def pack_group(items: pa.Table) -> pa.Table:
        return _pack_group(
            items, capacity, fill_threshold * capacity, group_size // fan_in
        )

    num_groups = max(1, math.ceil(indexed_df.count() / group_size))
    items_df = indexed_df.select("item", "size", xxhash64("item").alias("group"))
    levels = []
    while True:
        grouped = items_df.withColumn("group", pmod("group", lit(num_groups))).groupBy(
            "group"
        )
        schema = "item long, bin long, offset long, open_size long, group long"
        levels.append(checkpoint(grouped.applyInArrow(pack_group, schema)))
        if num_groups == 1:
            break
        open_bins_df = levels[-1].where(col("open_size").isNotNull())
        items_df = open_bins_df.select("item", col("open_size").alias("size"), "group")
        num_groups = math.ceil(num_groups / fan_in)

    placements_df = broadcast_if_small(_resolve_placements(levels), bound=levels[0])
    return indexed_df.join(placements_df, "item").select(
        "piece.*", col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with `length`, `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def pack_best_fit(sizes: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin it fits in, and return bin ids and offsets.

    A bin's id is the index of its first item.
    """
    free_space: list[tuple[int, int]] = []
    bin_ids, offsets = [], []
    for item_idx, size in enumerate(sizes):
        if not 0 <= size <= capacity:
            raise ValueError(
                f"a length of {size} does not fit a sequence of {capacity}"
            )
        best_idx = bisect_left(free_space, (size, 0))
        remaining, bin_id = (
            free_space.pop(best_idx)
            if best_idx < len(free_space)
            else (capacity, item_idx)
        )
        insort(free_space, (remaining - size, bin_id))
        bin_ids.append(bin_id)
        offsets.append(capacity - remaining)
    return bin_ids, offsets


def _pack_group(
    items: pa.Table, capacity: int, close_threshold: float, max_open_bins: int
) -> pa.Table:
    """Pack one group with best-fit decreasing and return each item's bin and offset.

    The first item of each promoted bin carries the bin's total size in `open_size`.

    Best fit leaves at most one bin half empty, so only the few emptiest bins are useful to later
    levels. Closing the rest keeps those levels small even if no two pieces fit together.
    """
    items = items.sort_by([("size", "descending"), ("item", "ascending")])
    bin_ids, offsets = pack_best_fit(items["size"].to_pylist(), capacity)
    bin_sizes = np.bincount(bin_ids, items["size"].to_numpy(), len(items)).astype(
        np.int64
    )
    unique_bins = np.unique(bin_ids)
    emptiest_bins = unique_bins[
        np.argsort(bin_sizes[unique_bins], kind="stable")[:max_open_bins]
    ]
    is_open = np.isin(np.arange(len(items)), emptiest_bins) & (
        bin_sizes < close_threshold
    )
    return pa.table(
        {
            "item": items["item"],
            "bin": items["item"].take(bin_ids),
            "offset": offsets,
            "open_size": pa.array(bin_sizes, mask=~is_open),
            "group": items["group"],
        }
    )


def _resolve_placements(levels: Sequence[DataFrame]) -> DataFrame:
    """Resolve each item's final bin and cumulative offset across the levels of the merge tree."""
    placements_df = levels[-1].select("item", "bin", "offset")
    for level_df in reversed(levels[:-1]):
        parent_bins_df = placements_df.toDF("bin", "outer_bin", "shift")
        placements_df = lookup_join(level_df, parent_bins_df, "bin", "left").select(
            "item",
            coalesce("outer_bin", "bin").alias("bin"),
            (col("offset") + coalesce("shift", lit(0))).alias("offset"),
        )
    return placements_df
