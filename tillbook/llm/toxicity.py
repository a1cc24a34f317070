"""A toxicity classifier on character n-grams with naive Bayes features (Wang and Manning, 2012).

Each hashed n-gram has a log-count ratio that compares its frequency in toxic and non-toxic texts.
Counts of the most informative n-grams are scaled by that ratio, normalised by the square root of
the text length, and used to fit a logistic regression. Ratios and coefficients are combined into
one weight per hash, so scoring is a lookup in a fixed-size table and requires no shuffle.
"""

import math
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, desc, lit, log, when
from pyspark.sql.types import StructType

from tillbook.llm.corpus import bounded_sample, select_id_and_text, sanitise_text
from tillbook.llm.tasks import map_batches, make_text_udf, slice_text_batches
from tillbook.operators.ranking import add_row_numbers
from tillbook.session import checkpoint

NGRAM_LENGTHS = range(3, 7)
HASH_BITS = 21
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
SPACE = ord(" ")

# Pseudocount that smooths each n-gram's ratio, split proportionally between the classes.
SMOOTHING = 2.0
# Added to a text's n-gram count so that a single word doesn't dominate a very short text.
LENGTH_PRIOR = 800
EXAMPLES_PER_TASK = 4000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with one weight per n-gram hash and an intercept in log-odds."""

    weights: np.ndarray
    intercept: float

    def probability(self, text: str) -> float:
        """Return the probability that `text` is toxic."""
        hashes = ngram_hashes(text)
        logit = self.intercept + self.weights.take(hashes).sum(
            dtype=float
        ) * _length_norm_factor(hashes)
        return (1 + math.tanh(logit / 2)) / 2


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    num_features: int = 2048,
    l2_penalty: float = 0.001,
) -> ToxicityModel:
    """Train a model on the documents that `labels` marks as `toxic` (1) or not (0).

    At most `max_examples` labelled ids are sampled, which bounds the broadcast join that fetches
    their texts. Class weights are balanced, so both classes contribute equally to the fit.

    Null labels and labels with no matching document are ignored, conflicting labels resolve to
    toxic, and duplicate documents count once per occurrence. If either class has no text, every
    document scores the smoothed fraction of toxic labels, which is below 0.5 if there are none.
    """
    text_df = select_id_and_text(documents)
    grouped_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = grouped_labels.agg(
        F.max(col("toxic").cast("boolean")).cast("int").alias("label")
    )
    matched_labels = doc_labels.join(text_df.select("doc_id").distinct(), "doc_id")
    sampled_labels = checkpoint(bounded_sample(matched_labels, max_examples, "doc_id"))
    num_labels, num_toxic = sampled_labels.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    weights = np.zeros(2**HASH_BITS, np.float32)

    # Persist the examples: they are read twice, and computing them scans the whole corpus.
    examples = (
        text_df.join(broadcast(sampled_labels), "doc_id")
        .select("text", "label")
        .persist()
    )
    try:
        hashes, ratios = log_count_ratios(examples, num_features)
        if not len(hashes):
            return ToxicityModel(
                weights, math.log((num_toxic + 0.5) / (num_labels - num_toxic + 1))
            )
        num_partitions = math.ceil(num_labels / EXAMPLES_PER_TASK)
        features_df = checkpoint(
            _build_feature_vectors(examples, hashes, ratios).repartition(num_partitions)
        )
    finally:
        examples.unpersist()

    class_weight = when(
        col("label") == 1, (num_labels - num_toxic) / num_toxic
    ).otherwise(1.0)
    estimator = LogisticRegression(
        regParam=l2_penalty / num_labels,
        standardization=False,
        maxIter=60,
        weightCol="balance",
    )
    lr_model = estimator.fit(features_df.withColumn("balance", class_weight))
    weights[hashes] = lr_model.coefficients.toArray() * ratios
    return ToxicityModel(weights, lr_model.intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a toxicity `score` from 0 to 1 for each row, based only on its full text.

    Null and empty texts are scored from the intercept alone, and empty input gives empty output.
    """
    return documents.select(
        "doc_id", _toxicity_score(documents.sparkSession, model).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with all columns unchanged."""
    return documents.where(_toxicity_score(documents.sparkSession, model) < threshold)


def ngram_hashes(text: str) -> np.ndarray:
    """Hash each n-gram after lowercasing and collapsing whitespace and punctuation to single spaces."""
    codes = _build_normalisation_table().take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    )
    is_space = codes == SPACE
    codes = codes[np.append(True, ~(is_space[1:] & is_space[:-1]))]
    rolling_hash = np.zeros(len(codes) + 1, np.uint32)
    hashes = []
    for length in range(1, NGRAM_LENGTHS.stop):
        rolling_hash = (rolling_hash[:-1] + codes[length - 1 :]) * HASH_MULTIPLIER
        rolling_hash ^= rolling_hash >> 15
        if length in NGRAM_LENGTHS:
            hashes.append(rolling_hash)
    return np.concatenate(hashes) >> (32 - HASH_BITS)


def log_count_ratios(
    examples: DataFrame, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `num_features` hashes by information gain and their naive Bayes log-count ratios."""
    partial_counts = map_batches(
        examples, _count_document_frequencies, "hash int, clean int, toxic int"
    )
    classes = ("clean", "toxic")
    counts = checkpoint(
        partial_counts.groupBy("hash").agg(
            *(F.sum(name).alias(name) for name in classes)
        )
    )
    totals = counts.agg(*map(F.sum, classes)).first()
    if not all(totals):
        return np.empty(0, int), np.empty(0)

    gain, log_rates = lit(0.0), []
    for observed, total in zip(map(col, classes), totals):
        class_fraction = total / sum(totals)
        expected = (col("clean") + col("toxic")) * class_fraction
        gain += when(observed > 0, observed * log(observed / expected)).otherwise(0)
        log_rates.append(log(observed / class_fraction + SMOOTHING))
    scored_df = counts.select(
        "hash", gain.alias("gain"), (log_rates[1] - log_rates[0]).alias("ratio")
    )
    ranked_df, _ = add_row_numbers(scored_df, [desc("gain"), "hash"], "place")
    top_features = (
        ranked_df.where(col("place") <= num_features).toArrow().sort_by("place")
    )
    return top_features["hash"].to_numpy(), top_features["ratio"].to_numpy()


def _count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Count the per-class document frequency of each hash within one partition."""
    counts = np.zeros((2, 2**HASH_BITS), np.int32)
    for batch in slice_text_batches(batches):
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            counts[label][ngram_hashes(text)] += 1
    seen_hashes = np.flatnonzero(counts.any(axis=0))
    yield [seen_hashes, counts[0, seen_hashes], counts[1, seen_hashes]]


def _build_feature_vectors(
    examples: DataFrame, hashes: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return the `label` and sparse `features` vector of each example."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        hash_to_index = np.full(2**HASH_BITS, -1, np.int32)
        hash_to_index[hashes] = np.arange(len(hashes))

        def to_sparse_vector(text: str) -> dict:
            feature_indices = hash_to_index.take(ngram_hashes(text))
            indices, counts = np.unique(
                feature_indices[feature_indices >= 0], return_counts=True
            )
            values = counts * ratios[indices] * _length_norm_factor(feature_indices)
            return {
                "type": 0,
                "size": len(hashes),
                "indices": indices,
                "values": values,
            }

        for batch in slice_text_batches(batches):
            yield [
                batch["label"],
                [to_sparse_vector(text) for text in batch["text"].to_pylist()],
            ]

    schema = StructType().add("label", "double").add("features", VectorUDT())
    return map_batches(examples, featurise, schema)


def _toxicity_score(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict_probabilities(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(broadcast_model.value.probability, texts.to_pylist()), pa.float64()
        )

    return make_text_udf(spark, predict_probabilities, "double")(sanitise_text())


def _length_norm_factor(ngrams: np.ndarray) -> float:
    return 1 / math.sqrt(len(ngrams) + LENGTH_PRIOR)


@cache
def _build_normalisation_table() -> np.ndarray:
    """Map each code point to lowercase, or to a space for punctuation, separators and controls."""
    normalised_codes = (
        (
            SPACE
            if unicodedata.category(character)[0] in "PZC"
            else ord(character.lower()[0])
        )
        for character in map(chr, range(sys.maxunicode + 1))
    )
    return np.fromiter(normalised_codes, np.uint32)
