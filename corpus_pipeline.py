"""From raw documents to packed training pieces: filter, deduplicate, sanitise and pack.

Each stage processes the full output of the previous one. That output is checkpointed to Parquet
and read back, so losing an executor recomputes at most one stage's tasks.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, crc32

from tillbook.llm.corpus import read_documents, read_labels
from tillbook.llm.exact_dedup import drop_exact_copies
from tillbook.llm.packing import split_into_pieces, pack
from tillbook.llm.personal_data import sanitise
from tillbook.llm.simhash import drop_near_copies
from tillbook.llm.tokens import Encoding
from tillbook.llm.toxicity import drop_toxic, train_toxicity
from tillbook.session import build_session, new_work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a classifier trained on the labels in `sf_dir` (no-op if empty)."""
    return drop_toxic(docs, train_toxicity(docs, read_labels(spark, sf_dir)))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text. Null and empty texts are treated as equal."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster (three-word shingles, Hamming distance of at most 3)."""
    return drop_near_copies(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and disclosing terms. Keeps all rows and updates `n_chars` for changed texts."""
    return sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token IDs and position in a packed sequence.

    Null or empty texts still produce the EOS token.
    """
    return pack(split_into_pieces(docs, Encoding.load(spark))).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("pii", remove_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each to a new subdirectory by name."""
    base_dir = output_dir or new_work_dir(spark)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line or through `spark-submit`."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the stages' results"
    )
    args = parser.parse_args()
    packed_df = run(build_session(), args.input, args.output)
    sequence_count = count_distinct("sequence_id").alias("sequences")
    packed_df.agg(sequence_count, F.sum("length").alias("tokens")).show()


if __name__ == "__main__":
    main()
