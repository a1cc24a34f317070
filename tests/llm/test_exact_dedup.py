"""Tests for exact deduplication, covering both heavy-hitter and regular keys."""

import duckdb
import pytest
from pyspark.sql.functions import col, when

from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_with_conflicting_columns,
    make_corpus,
    to_sorted_tuples,
)
from tillbook.llm.corpus import read_documents
from tillbook.llm.exact_dedup import (
    drop_exact_copies,
    group_exact_copies,
    find_heavy_hitters,
)
from tillbook.llm.queries import EXACT_COPIES_SQL, exact_copies

ROWS = [
    *EDGE_CASE_ROWS,
    *((100 + n // 2, "hot" + " \t\n"[n % 3] * (1 + n % 2) + "text") for n in range(60)),
    (None, "hot text"),
    *(
        (200 + n, text)
        for n, text in enumerate(["a b", "a\n\nb", " a b", "a b ", "A b", "ab"])
    ),
]


def run_reference_sql(documents):
    with duckdb.connect() as connection:
        connection.register("documents", documents.toArrow())
        return connection.sql(EXACT_COPIES_SQL).to_arrow_table()


def test_report_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        exact_copies(spark, sample_dir),
        run_reference_sql(read_documents(spark, sample_dir)),
    )


@pytest.mark.parametrize("counters", [1, 4, 2000])
def test_heavy_hitter_split_does_not_change_result(spark, counters):
    documents = make_corpus_with_conflicting_columns(spark, ROWS)
    expected = run_reference_sql(documents)
    assert_same_rows(group_exact_copies(documents, counters), expected)

    deduplicated_df = drop_exact_copies(documents, counters)
    assert deduplicated_df.dtypes == documents.dtypes
    assert set(to_sorted_tuples(deduplicated_df)) <= set(to_sorted_tuples(documents))
    expected_deduplicated = expected.filter(expected["kept"]).select(
        ["doc_id", "text_sha256"]
    )
    assert_same_rows(
        run_reference_sql(deduplicated_df).select(["doc_id", "text_sha256"]),
        expected_deduplicated,
    )


def test_find_heavy_hitters_returns_exactly_the_frequent_digests(spark):
    row_id = col("id")
    digest = (
        when(row_id % 3 == 1, -1).when(row_id % 30 == 0, -2).otherwise(row_id % 5000)
    )
    digests_df = spark.range(30_000, numPartitions=6).select(
        row_id.alias("doc_id"),
        digest.cast("string").alias("digest"),
        row_id.alias("row"),
    )
    heavy_hitters_df = find_heavy_hitters(digests_df, counters=50).select(
        "digest", "winner.doc_id", "group_size"
    )
    assert to_sorted_tuples(heavy_hitters_df) == [("-1", 1, 10_000), ("-2", 0, 1000)]


@pytest.mark.parametrize("operator", [group_exact_copies, drop_exact_copies])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_corpus(spark, [])).collect() == []
