"""Report queries that run the operators with production settings on a corpus directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    log2,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tillbook.llm.corpus import in_fold, read_documents, read_labels
from tillbook.llm.exact_dedup import group_exact_copies
from tillbook.llm.identifiers import PATTERN_KINDS
from tillbook.llm.merge_dropout import encode_with_dropout
from tillbook.llm.packing import split_into_pieces, pack
from tillbook.llm.ppm import train_ppm
from tillbook.llm.scoring import score_documents
from tillbook.llm.simhash import group_near_copies
from tillbook.llm.token_store import TokenStore
from tillbook.llm.tokens import Encoding
from tillbook.llm.toxicity import score_toxicity, train_toxicity
from tillbook.llm.unigrams import train_unigrams
from tillbook.session import new_work_dir

# DuckDB reference query that `exact_copies` must match.
EXACT_COPIES_SQL = r"""
SELECT doc_id,
       min(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id NULLS LAST) = 1 AS kept,
       text_sha256
FROM (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[ \t-\r]+', ' ', 'g')) AS text_sha256
    FROM documents
)
WINDOW same_text AS (PARTITION BY text_sha256)
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with a checksum of its ids, its sequence id and its offset."""
    pieces = split_into_pieces(read_documents(spark, data_dir), Encoding.load(spark))
    return pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training without the labels of the `held_out` fold (1/5)."""
    documents = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = train_toxicity(documents, read_labels(spark, data_dir).where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id among its near duplicates."""
    grouped_df = group_near_copies(read_documents(spark, data_dir))
    return grouped_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def dropout_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids with 10% BPE-dropout and a round-trip check."""
    encoded_df = encode_with_dropout(read_documents(spark, data_dir))
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return group_exact_copies(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM (`score`) and unigrams (`base_score`).

    Both models are trained on all documents outside the `held_out` fold (1/7).
    """
    documents = read_documents(spark, data_dir)
    held_out = in_fold(2, 7)
    train_df = documents.where(~held_out)
    unigram_model, train_tokens = train_unigrams(train_df)
    return score_documents(
        documents, {"words": unigram_model, "ppm": train_ppm(train_df)}
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("words.events").alias("n_tokens"),
        col("words.known").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        col("words.log10").alias("base_score"),
        col("ppm.log10").alias("score"),
        (-col("ppm.log10") * log2(lit(10)) / col("ppm.events")).alias("bits_per_byte"),
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read them back with a checksum of their ids."""
    store = TokenStore(spark, output_dir or new_work_dir(spark))
    store.write(read_documents(spark, data_dir), Encoding.load(spark))
    return store.read().withColumn("ids_crc32", crc32("ids")).drop("ids")


def summarise_spans(spans_df: DataFrame, rule_kinds: Sequence[str]) -> DataFrame:
    """Return each document's span count per rule, a hash of those spans, and all `spans` as text.

    The output gives the location of each match without exposing the matched text.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return spans_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in rule_kinds
        ),
        sha2(format_spans(filter_spans(*rule_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
