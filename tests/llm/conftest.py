"""Shared fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tillbook.llm.tokens import (
    DEFAULT_TOKENIZER_FILE,
    EOS_TOKEN_ID,
    Encoding,
    tokenizer_path,
)


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    """Return the sample corpus as (doc_id, text) pairs."""
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))


@pytest.fixture(scope="session")
def encoding(spark):
    return Encoding.load(spark)


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that runs `tokenizers` on the full text and appends EOS."""
    tokenizer = Tokenizer.from_file(tokenizer_path(DEFAULT_TOKENIZER_FILE))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]
