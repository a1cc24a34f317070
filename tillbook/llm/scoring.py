"""Event counting and document scoring for language models whose size grows with the corpus.

A model maps a text to events, such as words or bytes in context, and the text's log probability is
the sum of the events' log probabilities. The model remains a distributed table. Only its most
frequent events (the head) are broadcast, so most of each text is scored map-side. The remaining
events (the tail) are joined to the table, so the head size affects performance but not results.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from tillbook.llm.corpus import select_id_and_text
from tillbook.llm.tasks import map_batches, make_text_udf, slice_text_batches
from tillbook.operators.joins import lookup_join
from tillbook.session import checkpoint

# A task flushes its partial counts once they exceed this many bytes.
MAX_COUNTS_IN_MEMORY = 24 * 2**20
# Kept small: each input byte expands to several numbers, and workers also hold the broadcast heads.
TALLY_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class LanguageModel:
    """The model interface required by `score_documents`.

    events: extracts the event keys of each text; must return at least one per text.
    seen: `key`, `count` and `log10` of training events whose keys are short enough to broadcast.
    price: scores a DataFrame of distinct `key` values, adding `log10` and a `known` flag.
    head_size: maximum number of events to broadcast.
    """

    events: Callable[[pa.Array], pa.ListArray]
    seen: DataFrame
    price: Callable[[DataFrame], DataFrame]
    head_size: int


def count_events(
    documents: DataFrame,
    extract_events: Callable[[pa.Array], pa.ListArray],
    key_type: str,
) -> DataFrame:
    """Return the exact `count` of each event `key`, pre-aggregating per task before the shuffle."""

    def merge_counts(tables: list[pa.Table]) -> list:
        grouped = pa.concat_tables(tables).group_by("values", use_threads=False)
        totals = grouped.aggregate([("counts", "sum")])
        return [totals[name].combine_chunks() for name in ("values", "counts_sum")]

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        buffer = []
        for batch in slice_text_batches(batches):
            buffer.append(_value_counts(extract_events(batch["text"]).values))
            if sum(table.nbytes for table in buffer) > MAX_COUNTS_IN_MEMORY:
                yield merge_counts(buffer)
                buffer = []
        if buffer:
            yield merge_counts(buffer)
        pa.default_memory_pool().release_unused()

    texts_df = select_id_and_text(documents).select("text")
    partial_counts_df = map_batches(
        texts_df, count_batches, f"key {key_type}, count long"
    )
    return partial_counts_df.groupBy("key").agg(F.sum("count").alias("count"))


def score_documents(
    documents: DataFrame, models: Mapping[str, LanguageModel]
) -> DataFrame:
    """Score each document, returning `doc_id` and one struct column named after each model.

    Each struct holds the number of `events`, the number of `known` events and the `log10`
    probability. Rows are scored independently and without truncation, even with a null or duplicate
    id. Null or empty text is scored as a single end-of-text event. Other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    head_scores = struct(
        *(_score_frequent_events(model).alias(name) for name, model in models.items())
    )
    head_scores_df = select_id_and_text(documents).select(
        "doc_id", head_scores.alias("head")
    )
    indexed_df = checkpoint(
        head_scores_df.withColumn("row", monotonically_increasing_id())
    )

    joined_df, score_cols = indexed_df, []
    for i, (name, model) in enumerate(models.items()):
        head, tail = col("head")[name], col(f"tail_{i}")
        rare_df = indexed_df.select("row", explode(head["rare"]).alias("key"))
        scored_df = lookup_join(
            rare_df, model.price(rare_df.select("key").distinct()), "key"
        )
        tail_sums = struct(
            count_if("known").alias("known"), F.sum("log10").alias("log10")
        )
        joined_df = joined_df.join(
            scored_df.groupBy("row").agg(tail_sums.alias(f"tail_{i}")), "row", "left"
        )
        totals = (
            (head[field] + zeroifnull(tail[field])).alias(field)
            for field in ("known", "log10")
        )
        score_cols.append(struct(head["events"].alias("events"), *totals).alias(name))
    return joined_df.select("doc_id", *score_cols)


def _score_frequent_events(model: LanguageModel) -> Column:
    """Score a text's frequent events by broadcast lookup, and list the unmatched keys in `rare`."""
    spark = model.seen.sparkSession
    extract_events = model.events
    head_bc = spark.sparkContext.broadcast(
        _collect_most_frequent(model.seen, model.head_size)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        head_keys, log_probs = head_bc.value
        events = extract_events(texts)
        offsets = events.offsets.to_numpy()
        head_idx = _lookup_key_indices(head_keys, events.values)
        rare_idx = np.flatnonzero(head_idx < 0)
        rare_offsets = np.searchsorted(rare_idx, offsets)
        event_counts = np.diff(offsets).astype(np.int64)
        columns = {
            "events": event_counts,
            "known": event_counts - np.diff(rare_offsets),
            "log10": np.add.reduceat(log_probs.take(head_idx), offsets[:-1]),
            "rare": pa.ListArray.from_arrays(
                rare_offsets, events.values.take(rare_idx)
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    key_type = model.seen.schema["key"].dataType.simpleString()
    result_type = (
        f"struct<events: long, known: long, log10: double, rare: array<{key_type}>>"
    )
    return make_text_udf(spark, score_batch, result_type, TALLY_SLICE_BYTES)("text")


def _value_counts(keys: pa.Array) -> pa.Table:
    """Return the distinct `values` and their `counts`. Integers are faster to sort than to hash."""
    if pa.types.is_integer(keys.type):
        return pa.table(
            list(np.unique(keys.to_numpy(), return_counts=True)), ["values", "counts"]
        )
    return pa.Table.from_struct_array(keys.value_counts())


def _lookup_key_indices(head_keys: pd.Index, keys: pa.Array) -> np.ndarray:
    """Return each key's index in `head_keys`, or -1 if it is missing.

    String keys are dictionary-encoded so that only distinct values become Python objects.
    """
    if pa.types.is_integer(keys.type):
        return head_keys.get_indexer(keys.to_numpy())
    encoded = keys.dictionary_encode()
    head_idx = head_keys.get_indexer(encoded.dictionary.to_numpy(zero_copy_only=False))
    return head_idx.take(encoded.indices.to_numpy())


def _collect_most_frequent(
    seen_df: DataFrame, max_keys: int
) -> tuple[pd.Index, np.ndarray]:
    """Collect up to `max_keys` of the most frequent keys and their `log10` values.

    A trailing zero is appended to the values so that missing keys (index -1) contribute nothing.
    The cutoff comes from a histogram of at most 253 log-scale buckets, which avoids a global sort.
    """
    bucketed_df = seen_df.withColumn("band", floor(4 * log2("count")))
    histogram = sorted(bucketed_df.groupBy("band").count().collect(), reverse=True)
    running_totals = accumulate(count for _, count in histogram)
    top_buckets = [
        bucket
        for (bucket, _), total in zip(histogram, running_totals)
        if total <= max_keys
    ]
    table = (
        bucketed_df.where(col("band").isin(top_buckets))
        .select("key", "log10")
        .toArrow()
    )
    return pd.Index(table["key"].to_numpy()), np.append(table["log10"].to_numpy(), 0.0)
