"""Tests for writing and reading the token store. Corrupt files are created deliberately."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus_with_conflicting_columns,
    make_corpus,
    to_sorted_tuples,
    random_text,
)
from tillbook.errors import TillbookError
from tillbook.llm.queries import stored_token_ids
from tillbook.llm.token_store import INDEX_ENTRY, CorruptStoreError, TokenStore


def test_report_contains_all_documents_in_id_order(
    spark, sample_dir, sample_rows, library_ids
):
    expected, start = [], 0
    for doc_id, text in sorted(sample_rows):
        ids = np.array(library_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(stored_token_ids(spark, sample_dir).collect()) == expected


def test_edge_case_rows_round_trip_across_shards(
    spark, encoding, library_ids, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    store = TokenStore(spark, tmp_path.as_uri())
    store.write(
        make_corpus_with_conflicting_columns(spark, EDGE_CASE_ROWS),
        encoding,
        shard_documents=2,
    )
    (tmp_path / "shards" / "0000000-00000-of-a-lost-executor.bin").write_bytes(b"half")

    rows = store.read().orderBy("start").collect()
    stored = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert to_sorted_tuples(stored) == to_sorted_tuples(
        (id_, library_ids(text)) for id_, text in EDGE_CASE_ROWS
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [None] * 3 + sorted(doc_ids[3:])
    for lookup_id in (0, 6, 7, 2**62):
        fetched = [token_ids.tolist() for token_ids in store.fetch(lookup_id)]
        assert fetched == [
            token_ids for doc_id, token_ids in stored if doc_id == lookup_id
        ]


def test_zstd_dictionary_improves_compression_of_short_documents(
    spark, encoding, library_ids, tmp_path
):
    texts = [random_text(seed, 40) for seed in range(1500)]
    TokenStore(spark, str(tmp_path)).write(
        make_corpus(spark, texts), encoding, sample_size=500
    )
    shard_bytes = sum(path.stat().st_size for path in (tmp_path / "shards").iterdir())
    baseline_bytes = sum(
        len(zstandard.compress(np.array(library_ids(text), "<u2"))) for text in texts
    )
    assert shard_bytes - len(texts) * INDEX_ENTRY.itemsize < 0.85 * baseline_bytes


def test_store_rejects_overwrite_and_detects_corruption(spark, encoding, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(make_corpus(spark, ["one"]), encoding)
    with pytest.raises(TillbookError, match="already"):
        store.write(make_corpus(spark, ["two"]), encoding)
    Path(tmp_path, "dictionary.zstd").write_bytes(b"another")
    with pytest.raises(CorruptStoreError, match="dictionary"):
        store.fetch(0)
    (shard,) = (tmp_path / "shards").iterdir()
    shard.write_bytes(shard.read_bytes()[:-3])
    with pytest.raises(CorruptStoreError, match="cut short"):
        store.fetch(0)


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_store_resolves_special_character_paths_like_spark(
    spark, encoding, tmp_path, scheme
):
    store_dir = tmp_path / "déjà vu 100%25"
    store = TokenStore(spark, f"{scheme}{store_dir}")
    store.write(make_corpus(spark, ["one"]), encoding)
    assert list(tmp_path.iterdir()) == [store_dir]
    assert {path.name for path in store_dir.iterdir()} == {
        "dictionary.zstd",
        "manifest",
        "shards",
    }
    assert store.read().count() == len(store.fetch(0)) == 1


def test_empty_input_creates_empty_store(spark, encoding, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(make_corpus(spark, []), encoding)
    assert store.read().collect() == store.fetch(1) == []
