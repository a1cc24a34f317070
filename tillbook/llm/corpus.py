"""Corpus readers and helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

SAMPLE_HASH_RANGE = 2**53


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: `doc_id`, `text` and any other columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of the documents: `doc_id` and `toxic` (0 or 1)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def sanitise_text(col_name: str = "text") -> Column:
    """Cast a column to string, mapping null to empty and invalid UTF-8 to U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_cols` to avoid clashes with an operator's columns."""
    return documents.select(
        col("doc_id").cast("long"), sanitise_text().alias("text"), *extra_cols
    )


def row_as_struct() -> Column:
    """Pack all columns into a `document` struct; select `document.*` to restore them unchanged."""
    return struct("*").alias("document")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document's `doc_id` hashes to the given fold. Null IDs map to fold 0."""
    return crc32(sanitise_text("doc_id")) % num_folds == fold


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to `max_rows` rows by hashing `keys`, so partitioning cannot change the result."""
    fraction = min(1.0, 1.1 * max_rows / max(df.count(), 1))
    key_hash = pmod(xxhash64(*keys), lit(SAMPLE_HASH_RANGE))
    return (
        df.where(key_hash < int(fraction * SAMPLE_HASH_RANGE))
        .orderBy(key_hash)
        .limit(max_rows)
    )
