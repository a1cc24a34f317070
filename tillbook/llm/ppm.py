"""Byte-level prediction by partial matching (PPM) with Moffat's escape method C and exclusion.

A byte is coded in the longest context in which it was observed. In a context with n observations of
d distinct bytes, each byte has probability count / (n + d) and the escape has d / (n + d). After an
escape, bytes seen in the longer context are excluded and the shorter context is renormalised over
the rest. Below the empty context, the remaining bytes are uniformly distributed. Code length in
bits is `-log10 / log10(2)`.

The trie is a DataFrame with one row per context. It is never pruned or collected to one node.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    log10,
    map_from_entries,
    map_keys,
    max_by,
    sequence,
    shiftright,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tillbook.llm.scoring import LanguageModel, count_events
from tillbook.llm.tasks import lengths_to_offsets
from tillbook.operators.joins import lookup_join
from tillbook.session import checkpoint

ALPHABET_SIZE = 256
# This byte never occurs in UTF-8. It pads the context at the start of a text and marks the end.
BOUNDARY = b"\xff"
# A byte and its context must fit in one long.
MAX_ORDER = 6


def train_ppm(
    documents: DataFrame, order: int = 5, head_size: int = 1_000_000
) -> LanguageModel:
    """Train a PPM model on all bytes of all rows, with contexts of up to `order` bytes.

    Null or empty text contributes only an end-of-text event, and duplicate rows are counted each
    time they occur. With empty input, every byte has probability 1/256.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    extract_events = partial(bytes_in_context, order=order)
    trie_df = checkpoint(
        build_context_trie(count_events(documents, extract_events, "long"), order)
    )
    leaves_df = trie_df.where(col("order") == order)
    seen_df = leaves_df.select(
        "context", "mass", explode("counts").alias("byte", "count")
    ).select(
        (col("context") * ALPHABET_SIZE + col("byte")).alias("key"),
        "count",
        log10(col("count") / col("mass")).alias("log10"),
    )
    return LanguageModel(
        extract_events, seen_df, partial(_compute_log_probs, trie_df, order), head_size
    )


def bytes_in_context(texts: pa.Array, order: int) -> pa.ListArray:
    """Pack each byte, including the end marker, with the preceding `order` bytes into an int64."""
    padded = [
        BOUNDARY * 7 + text + BOUNDARY for text in texts.cast(pa.binary()).to_pylist()
    ]
    windows = [np.ndarray(len(text) - 7, ">i8", text, strides=1) for text in padded]
    keys = np.concatenate(windows, dtype=np.int64) & (ALPHABET_SIZE ** (order + 1) - 1)
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(window) for window in windows]), keys
    )


def build_context_trie(events_df: DataFrame, order: int) -> DataFrame:
    """Build one row per `order` and `context`, with the `counts` of the bytes that followed it.

    `mass` is n + d. `escape` is the log10 of the product of the escape probability and the factor
    that renormalises the next shorter context after exclusion.
    """
    edges = _explode_context_orders(events_df, order).groupBy(
        "order", "context", "byte"
    )
    nodes_df = checkpoint(
        edges.agg(F.sum("count").alias("count"))
        .groupBy("order", "context")
        .agg(
            map_from_entries(collect_list(struct("byte", "count"))).alias("counts"),
            (F.sum("count") + count("*")).alias("mass"),
        )
    )
    backoff_df = nodes_df.select(
        (col("order") + 1).alias("order"),
        col("context").alias("suffix"),
        col("counts").alias("shorter_counts"),
        col("mass").alias("shorter_mass"),
    ).where(col("order") <= order)
    suffix = _last_bytes(col("context"), greatest(col("order") - 1, lit(0)))
    joined_df = lookup_join(
        nodes_df.withColumn("suffix", suffix), backoff_df, ["order", "suffix"], "left"
    )

    # The empty context backs off to a uniform distribution, where every byte has a count of 1.
    backoff_mass = coalesce("shorter_mass", lit(ALPHABET_SIZE))
    excluded_mass = aggregate(
        map_keys("counts"),
        lit(0).cast("long"),
        lambda acc, byte: acc
        + coalesce(try_element_at("shorter_counts", byte), lit(1)),
    )
    log_escape = log10(
        size("counts") / col("mass") * backoff_mass / (backoff_mass - excluded_mass)
    )
    return joined_df.select(
        "order", "context", "counts", "mass", log_escape.alias("escape")
    )


def _compute_log_probs(trie_df: DataFrame, order: int, keys_df: DataFrame) -> DataFrame:
    """Sum each key's escape terms and its log10 probability in the longest matching context."""
    contexts_df = lookup_join(
        _explode_context_orders(keys_df, order), trie_df, ["order", "context"], "left"
    )
    prob = try_element_at("counts", "byte") / col("mass")
    matched_order = when(prob.isNotNull(), col("order"))
    log_escape_sum = F.sum(when(prob.isNull(), col("escape")))
    matched_prob = coalesce(max_by(prob, matched_order), lit(1 / ALPHABET_SIZE))
    return contexts_df.groupBy("key").agg(
        (zeroifnull(log_escape_sum) + log10(matched_prob)).alias("log10"),
        F.max(matched_order).eqNullSafe(order).alias("known"),
    )


def _explode_context_orders(events_df: DataFrame, order: int) -> DataFrame:
    """Explode each event into one row per order from 0 to `order`, with `byte` and `context`."""
    exploded_df = events_df.withColumn("order", explode(sequence(lit(0), lit(order))))
    context = _last_bytes(shiftright("key", 8), col("order"))
    return exploded_df.withColumns(
        {"context": context, "byte": (col("key") % ALPHABET_SIZE).cast("int")}
    )


def _last_bytes(packed: Column, num_bytes: Column) -> Column:
    return packed % call_function("shiftleft", lit(1).cast("long"), 8 * num_bytes)
