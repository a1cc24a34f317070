"""Exact deduplication that avoids skew by keeping the most duplicated texts out of the shuffle.

A Misra-Gries summary finds candidate heavy-hitter digests, which are then counted exactly. The
canonical row of each heavy hitter is broadcast, so its duplicates are resolved without a shuffle.
Every other digest covers at most `1 / counters` of the rows and is shuffled as usual.
Everything runs as built-in Spark expressions.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space; null
is treated as empty. The row with the smallest `doc_id` is kept, with nulls last, and exactly one
row is kept on a tie. Texts are hashed in full at any length, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    isnull,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)

from tillbook.llm.corpus import select_id_and_text, row_as_struct
from tillbook.operators.dedupe import first_per_key
from tillbook.session import checkpoint

# Spark allows at most 10,000. With one counter per shuffle partition, no shuffled group is larger
# than an average partition.
NUM_COUNTERS = 2_000

# Maximum number of per-task summaries to merge in a single task.
MAX_SUMMARIES = 500


def text_digest(text: Column | str) -> Column:
    """Return the hex SHA-256 of whitespace-collapsed text. Single spaces need no replacement."""
    return sha2(regexp_replace(text, r"[ \t-\r]{2,}+|[\t-\r]", " "), 256)


def group_exact_copies(documents: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every input row."""
    digests_df = _compute_digests(documents)
    joined_df = digests_df.join(
        broadcast(find_heavy_hitters(digests_df, counters)), "digest", "left"
    )
    is_heavy_hitter = col("group_size").isNotNull()
    digest_window = Window.partitionBy("digest")
    infrequent_df = joined_df.where(~is_heavy_hitter).withColumns(
        {
            "winner": F.min(_dedup_sort_key()).over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    resolved_df = joined_df.where(is_heavy_hitter).unionByName(infrequent_df)
    return resolved_df.select(
        "doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("row") == col("winner.row")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def drop_exact_copies(documents: DataFrame, counters: int = NUM_COUNTERS) -> DataFrame:
    """Return the deduplicated documents with all columns unchanged."""
    heavy_hitters_df = broadcast(
        find_heavy_hitters(_compute_digests(documents), counters)
    )
    hashed_df = select_id_and_text(documents, row_as_struct()).select(
        "doc_id",
        text_digest("text").alias("digest"),
        xxhash64("text").alias("row"),
        "document",
    )
    candidates_df = hashed_df.join(heavy_hitters_df, "digest", "left").where(
        col("winner").isNull() | col("doc_id").eqNullSafe(col("winner.doc_id"))
    )
    return first_per_key(candidates_df, "digest", _dedup_sort_key()).select(
        "document.*"
    )


def find_heavy_hitters(digests_df: DataFrame, counters: int) -> DataFrame:
    """Return `winner` and `group_size` for each duplicate `digest` in over `1 / counters` of rows.

    `freqItems` is Spark's Misra-Gries aggregate. It may return false positives but has no false
    negatives, and it returns at most `counters` digests, which bounds the size of both broadcasts.
    """
    freq_items_df = digests_df.coalesce(MAX_SUMMARIES).freqItems(
        ["digest"], 1 / counters
    )
    candidates_df = freq_items_df.select(
        explode(freq_items_df.columns[0]).alias("digest")
    )
    counts_df = (
        digests_df.join(broadcast(candidates_df), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min(_dedup_sort_key()).alias("winner"), count("*").alias("group_size"))
    )
    return checkpoint(
        counts_df.where(col("group_size") > max(1, digests_df.count() // counters))
    )


def _compute_digests(documents: DataFrame) -> DataFrame:
    """Compute each row's digest and a unique row ID, checkpointed to stay stable across retries."""
    return checkpoint(
        select_id_and_text(documents).select(
            "doc_id",
            text_digest("text").alias("digest"),
            monotonically_increasing_id().alias("row"),
        )
    )


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row")
