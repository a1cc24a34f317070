"""Ranking without a global window over the whole table.

An unpartitioned window sorts all rows in one task. These operators instead sort within evenly
sized range partitions, or limit to the top rows before numbering them.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, chain, zip_longest
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    floor,
    lit,
    log1p,
    monotonically_increasing_id,
    shiftright,
    signum,
    struct,
)

from tillbook.operators.joins import broadcast_if_small, lookup_join
from tillbook.session import checkpoint

# `monotonically_increasing_id` stores a row's index within its partition in this many low bits.
INDEX_BITS = 33

# Values are counted in this many bands per natural log unit, giving under 6,000 bands for longs.
BANDS_PER_LOG_UNIT = 64
CELLS_PER_GROUP = 2**33

LINES_PER_BLOCK = 1024

TileBoundaryFn = Callable[[int, int], list[int]]


def add_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Number all rows from 1 by `order`, which must have no ties. Also returns the row count."""
    partitioned_df, count = _range_partition_with_offsets(df, order, lit(1))
    row_number = col("_before") + col("_id") % 2**INDEX_BITS + 1
    return (
        partitioned_df.withColumn(output_col, row_number).drop(
            "_range", "_id", "_before"
        ),
        count,
    )


def add_row_numbers_by_file_position(
    df: DataFrame, position_col: str, output_col: str
) -> DataFrame:
    """Number rows from 1 by `position_col`, a deterministic struct of `file`, `split` and `line`.

    Lines are grouped into blocks, which are counted and ordered. In a block without gaps the row
    number is derived from the line number, so only rows in blocks with gaps are shuffled.
    """
    position = col(position_col)
    line = position["line"]
    block_start = (line - line % LINES_PER_BLOCK).alias("start")
    blocked_df = df.withColumn(
        "_block", struct(position["file"], position["split"], block_start)
    )
    is_gapless = (F.max(line) - F.min(line) + 1 == F.count("*")).alias("_gapless")
    block_stats = blocked_df.groupBy("_block").agg(
        F.count("*").alias("_rows"), F.min(line).alias("_first"), is_gapless
    )
    blocks = checkpoint(add_running_total(block_stats, ["_block"], "_rows", "_through"))
    blocked_df = lookup_join(blocked_df, broadcast_if_small(blocks), "_block")

    def with_row_number(subset_df: DataFrame, block_rank: Column) -> DataFrame:
        return subset_df.select(
            *df.columns, (expr("_through - _rows") + block_rank).alias(output_col)
        )

    gapless_df = with_row_number(blocked_df.where("_gapless"), line - col("_first") + 1)
    if blocks.where("NOT _gapless").isEmpty():
        return gapless_df
    window_rank = F.row_number().over(Window.partitionBy("_block").orderBy(line))
    return gapless_df.unionByName(
        with_row_number(blocked_df.where("NOT _gapless"), window_rank)
    )


def add_running_total(
    df: DataFrame, order: Sequence[Column | str], count: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the integer column `count` by `order`, which must have no ties."""
    partitioned_df, _ = _range_partition_with_offsets(df, order, col(count))
    total = col("_before") + F.sum(count).over(
        Window.partitionBy("_range").orderBy("_id")
    )
    return partitioned_df.withColumn(output_col, total).drop("_range", "_id", "_before")


def quantile_ends(count: int, tiles: int) -> list[int]:
    """Return the last rank of each tile except the top one, cutting at the rank quantiles.

    Seven rows in five tiles are assigned 1, 1, 2, 3, 4, 5, 5.
    """
    return [1 + tile * (count - 1) // tiles for tile in range(1, tiles)]


def equal_size_ends(count: int, tiles: int) -> list[int]:
    """Like `quantile_ends`, but for SQL NTILE, which puts larger tiles first: 1, 1, 2, 2, 3, 4, 5."""
    tile_size, remainder = divmod(count, tiles)
    return [tile * tile_size + min(tile, remainder) for tile in range(1, tiles)]


def tile_from_cut_points(conditions: Sequence[Column]) -> Column:
    """Return a row's tile as one plus the number of cut point conditions it satisfies."""
    return sum((condition.cast("int") for condition in conditions), lit(1))


def tile_by_rank(
    df: DataFrame,
    measure_col: str,
    key: str,
    tiles: int,
    boundary_fn: TileBoundaryFn = quantile_ends,
    group: str | None = None,
) -> Column:
    """Return each row's exact 1-based tile by a non-null measure, breaking ties by unique `key`.

    Values are counted in logarithmic bands, and only bands containing a tile boundary are sorted.
    The boundary rows are collected, so the returned expression needs no shuffle. With `group`, a
    column of small integers starting at 0, tiles are computed per group.
    """
    value = col(measure_col)
    band = floor(
        signum(value) * log1p(F.abs(value.cast("double"))) * BANDS_PER_LOG_UNIT
    )
    cells = df.select(
        _cell_id(band, group), value.alias("value"), col(key).alias("key")
    )
    boundaries = _find_tile_boundaries(cells, tiles, boundary_fn)

    sizes = dict(
        sorted((b.cell, b.size) for group_bounds in boundaries for b in group_bounds)
    )
    offsets = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
    ranks = [
        [offsets[b.cell] + b.rank for b in group_bounds] for group_bounds in boundaries
    ]
    ranked_df, _ = add_row_numbers(
        cells.where(col("cell").isin(*sizes)), cells.columns, "rank"
    )
    rows_by_rank = {
        row.rank: row
        for row in ranked_df.where(col("rank").isin(*chain(*ranks))).collect()
    }
    cut_values, cut_keys = (
        _lookup_by_group(
            [
                [rows_by_rank[rank][field] for rank in group_ranks]
                for group_ranks in ranks
            ],
            group,
        )
        for field in ("value", "key")
    )
    return tile_from_cut_points(
        [
            (value > cut) | ((value == cut) & (col(key) > cut_key))
            for cut, cut_key in zip(cut_values, cut_keys)
        ]
    )


def tile_by_value(
    df: DataFrame, value_col: str, tiles: int, group: str | None = None
) -> Column:
    """Return each row's exact 1-based tile, assigning tied values the lowest tile they span.

    Only per-value counts are collected, so the column must have low cardinality, as day counts do.
    """
    cell = _cell_id(col(value_col), group)
    boundaries = _find_tile_boundaries(df.select(cell), tiles, quantile_ends)
    cut_points = _lookup_by_group(
        [[b.cell for b in group_bounds] for group_bounds in boundaries], group
    )
    return tile_from_cut_points([cell > cut for cut in cut_points])


def top_n(df: DataFrame, n: int, *order: Column | str) -> DataFrame:
    """Return the first `n` rows by `order`, numbered from 1 in `place`."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame, n: int, group_col: str, *order: Column | str
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `place`.

    Spark applies the limit in every task before the shuffle, so a large group shuffles only
    each task's top rows.
    """
    ranked_df = df.withColumn(
        "place", F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    )
    return ranked_df.where(col("place") <= n)


def top_n_with_ties(
    df: DataFrame, n: int, group_col: str, measure_col: str
) -> DataFrame:
    """Return rows ranked in their group's top `n` by descending measure; ties share a `place`.

    Only per-value counts are ranked, so no single task receives all of a group's tied rows. Null
    is treated as a group, and null measures rank last.
    """
    join_key = struct(group_col, measure_col).alias("_tie")
    df = checkpoint(df)
    counts = df.groupBy(group_col, measure_col).agg(F.count("*").alias("_rows"))
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(group_col).orderBy("place")
    ) - col("_rows")
    ranks = (
        top_n_per_group(counts, n, group_col, desc(measure_col))
        .select(join_key, (preceding_rows + 1).try_cast("int").alias("place"))
        .where(col("place") <= n)
    )
    return lookup_join(df.select("*", join_key), ranks, "_tie").drop("_tie")


def _range_partition_with_offsets(
    df: DataFrame, order: Sequence[Column | str], weight: Column
) -> tuple[DataFrame, int]:
    """Range-partition and sort by `order`, returning the DataFrame and its total weight.

    Adds the partition ID `_range`, an increasing `_id`, and `_before`, the total weight of earlier
    partitions. Range bounds are sampled, so the result is checkpointed to stop a retry from moving
    rows between partitions.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_id", monotonically_increasing_id())
    ).withColumn("_range", shiftright("_id", INDEX_BITS))

    # Only one row per shuffle partition is collected and broadcast, regardless of table size.
    weights = dict(
        sorted(partitioned_df.groupBy("_range").agg(F.sum(weight)).collect())
    )
    *offsets, total = accumulate(weights.values(), initial=0)
    offset_arrays = {
        "_range": pa.array(weights.keys(), "int64"),
        "_before": pa.array(offsets, "int64"),
    }
    offsets_df = df.sparkSession.createDataFrame(pa.table(offset_arrays))
    return partitioned_df.join(broadcast(offsets_df), "_range"), total


class _TileBoundary(NamedTuple):
    """The cell containing a tile's last row, the cell's row count, and that row's rank within it."""

    cell: int
    size: int
    rank: int


def _cell_id(band: Column, group: str | None) -> Column:
    """Encode group and band as a single integer that sorts by group, then by band."""
    group_offset = (col(group) if group else lit(0)) * CELLS_PER_GROUP
    return (group_offset + CELLS_PER_GROUP // 2 + band).alias("cell")


def _find_tile_boundaries(
    cells: DataFrame, tiles: int, boundary_fn: TileBoundaryFn
) -> list[list[_TileBoundary]]:
    """Return the tile boundaries of each group, indexed from 0. Empty groups get an empty list."""
    sizes = defaultdict(list)
    for cell, size in sorted(cells.groupBy("cell").count().collect()):
        sizes[cell // CELLS_PER_GROUP].append((cell, size))

    def iter_boundaries(group_cells: list[tuple[int, int]]) -> Iterator[_TileBoundary]:
        *offsets, count = accumulate((size for _, size in group_cells), initial=0)
        for rank in boundary_fn(count, tiles) if count else ():
            index = bisect_left(offsets, rank) - 1
            yield _TileBoundary(*group_cells[index], rank - offsets[index])

    return [
        list(iter_boundaries(sizes[group]))
        for group in range(max(sizes, default=0) + 1)
    ]


def _lookup_by_group(values_by_group: list[list], group: str | None) -> list[Column]:
    """Return one column per list position, each selecting the value for the row's group."""
    index = col(group) if group else 0
    return [lit(list(values))[index] for values in zip_longest(*values_by_group)]
