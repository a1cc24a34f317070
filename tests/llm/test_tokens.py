"""Word-by-word encoding produces the same token IDs as the tokenizers library on full texts."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import EDGE_CASE_ROWS, random_text
from tillbook.llm import tokens
from tillbook.llm.tasks import returning_memory, slice_text_batches

EDGE_CASE_FRAGMENTS = [
    *"aZ'.,!~ \n\x0b\x1c\x85İΣÉßÿ×9",
    "'ll",
    "\N{COMBINING CARON}",
    "<|endoftext|>",
    "J",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


def encode_to_lists(encoding, texts):
    return [ids.tolist() for ids in encoding.encode(pa.array(texts, pa.string()))]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_token_ids_match_library_for_arbitrary_text(encoding, library_ids, texts):
    assert encode_to_lists(encoding, texts) == [library_ids(text) for text in texts]


def test_full_cache_does_not_change_token_ids(encoding, library_ids, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 2000)
    for text in (random_text(seed % 3, 400) for seed in range(6)):
        assert encode_to_lists(encoding, [text]) == [library_ids(text)]


def test_cache_is_not_copied_into_hash_table(encoding, library_ids, monkeypatch):
    encode_to_lists(encoding, [random_text(1, 400)])
    original_index_in = tokens.pc.index_in
    hash_table_sizes = []

    def spy_index_in(values, value_set):
        hash_table_sizes.append(len(value_set))
        return original_index_in(values, value_set)

    monkeypatch.setattr(tokens.pc, "index_in", spy_index_in)
    assert encode_to_lists(encoding, ["two words"]) == [library_ids("two words")]
    assert hash_table_sizes == [2]


def test_task_uses_system_allocator_and_restores_original():
    original_backend = pa.default_memory_pool().backend_name
    with returning_memory():
        assert pa.default_memory_pool().backend_name == "system"
    assert pa.default_memory_pool().backend_name == original_backend


def test_tokenizer_that_encodes_spaces_receives_full_texts(spark):
    path = tokens.tokenizer_path("byte_bpe_50k.json")
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    encoding = tokens.Encoding.load(spark, path, end_id=50256)
    assert encode_to_lists(encoding, texts) == [
        [*encoded.ids, 50256] for encoded in expected
    ]


@pytest.mark.parametrize("count", [0, 1, 200])
def test_batch_slices_are_bounded_and_do_not_split_texts(count):
    texts = [
        "x" * length for length in random.Random(1).choices([0, 3, 40, 500], k=count)
    ]
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    chunks = [chunk["text"].to_pylist() for chunk in slice_text_batches([batch], 100)]
    assert sum(chunks, []) == texts
    assert all(len("".join(chunk[:-1])) <= 100 for chunk in chunks)
