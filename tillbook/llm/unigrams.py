"""A unigram language model with add-one (Laplace) smoothing, used as a baseline for other models."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, log10, octet_length, zeroifnull

from tillbook.llm.scoring import LanguageModel, count_events
from tillbook.session import checkpoint

# Longer words are never broadcast, which bounds the size of the broadcast head table in bytes.
SHORT_WORD_BYTES = 32


def train_unigrams(
    documents: DataFrame, head_size: int = 500_000
) -> tuple[LanguageModel, int]:
    """Train a unigram model on all rows and return it with the total token count N.

    With vocabulary size V, a token seen c times has probability (c + 1) / (N + V + 1).
    """
    counts = checkpoint(count_events(documents, words_and_end, "string"))
    num_tokens, vocab_size = counts.agg(zeroifnull(F.sum("count")), count("*")).first()
    log_prob = log10((zeroifnull("count") + 1) / (num_tokens + vocab_size + 1)).alias(
        "log10"
    )

    def lookup_log_probs(keys: DataFrame) -> DataFrame:
        key_counts = keys.join(counts, "key", "left")
        return key_counts.select("key", log_prob, isnotnull("count").alias("known"))

    head_candidates = counts.where(octet_length("key") <= SHORT_WORD_BYTES).select(
        "key", "count", log_prob
    )
    return (
        LanguageModel(words_and_end, head_candidates, lookup_log_probs, head_size),
        num_tokens,
    )


def words_and_end(texts: pa.Array) -> pa.ListArray:
    """Lowercase ASCII letters, split on ASCII whitespace and append an empty string as the EOS token."""
    empty, space = (pa.scalar(text, texts.type) for text in ("", " "))
    terminated = pc.binary_join_element_wise(pc.ascii_lower(texts), empty, space)
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
