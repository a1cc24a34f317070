"""Tokenization with a `tokenizers` file, caching ids per word when that gives identical output."""

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tillbook.llm.tasks import lengths_to_offsets, slice_text_batches

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

MEMO_BYTES = 32 * 2**20
# Trade-off: each slice scans the whole cache, but encoding a slice uses many times its size in memory.
SLICE_BYTES = 4 * 2**20

# Words made up of these letters only need lowercasing and are passed directly to the BPE model.
PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"

# Other uncached words are joined with a separator and encoded in batches of this size.
WORDS_PER_CALL = 128
WORD_SEPARATOR = "~"

# Word-level encoding is enabled only if it matches full-text encoding on this text.
PROBE_TEXT = " It's  one,\ttwo... 3.14!\r\n\nÉtude:\x0b'll (ΟΔΟΣ)?\x0ca;b \u0301x 語 "

EncodedDocument = tuple[int | None, np.ndarray]


def tokenizer_path(name: str) -> str:
    """Return the path of `name` in the directory set by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoding:
    """A broadcast tokenizer definition and the EOS token id appended to every document."""

    definition: Broadcast
    end_id: int
    highest_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int = EOS_TOKEN_ID
    ) -> "Encoding":
        """Load a tokenizer JSON file, defaulting to `DEFAULT_TOKENIZER_FILE` in `TOKENIZER_DIR`."""
        definition = Path(path or tokenizer_path(DEFAULT_TOKENIZER_FILE)).read_text(
            "utf-8"
        )
        highest_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(spark.sparkContext.broadcast(definition), end_id, highest_id)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Encode each text as a little-endian uint32 array of token ids, followed by the EOS id."""
        ids, end_offsets = _get_encoder(self.definition.value).encode(texts)
        ids_with_eos = np.insert(ids, end_offsets, self.end_id).astype(
            "<u4", copy=False
        )
        return np.split(ids_with_eos, end_offsets + np.arange(1, len(end_offsets) + 1))[
            :-1
        ]

    def documents(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedDocument]:
        """Yield the `doc_id` and token ids of each row, in input order."""
        for batch in slice_text_batches(batches, SLICE_BYTES):
            yield from zip(batch["doc_id"].to_pylist(), self.encode(batch["text"]))


class _Encoder:
    """A per-worker tokenizer with a size-bounded cache of encoded words."""

    def __init__(self, definition: str):
        # Spark already runs one task per core, so tokenizer parallelism is unnecessary.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))
        self.divider = self._ids(WORD_SEPARATOR)
        letters = re.findall(f"[{PLAIN_LETTERS}]", bytes(range(256)).decode("latin-1"))
        pre_tokenizer = self.tokenizer.pre_tokenizer or WhitespaceSplit()
        self.spelling = {
            ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in letters
        }
        probe = PROBE_TEXT + "".join(letters)
        self.is_wordwise = len(self.divider) == 1 and np.array_equal(
            self._encode_by_words(pa.array([probe]))[0], self._ids(probe)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        if self.is_wordwise:
            return self._encode_by_words(texts)
        encoded = self._encode_each(texts.to_pylist())
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:]

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        spaced_texts = pc.replace_substring_regex(
            texts, "([A-Za-z])([.,;:!?])", r"\1 \2"
        )
        words = pc.ascii_split_whitespace(spaced_texts.cast(pa.string()))
        indexed_words = words.values.dictionary_encode()
        vocab = indexed_words.dictionary
        normalised = pc.if_else(
            _is_plain(vocab), pc.utf8_lower(vocab), vocab
        ).dictionary_encode()
        encoded = self._recall(normalised.dictionary).take(
            normalised.indices.take(indexed_words.indices)
        )
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[words.offsets.to_numpy()[1:]],
        )

    def _recall(self, unique_words: pa.Array) -> pa.ListArray:
        """Look up each word's token ids in the cache, encoding and adding any misses first."""
        while self.words.nbytes + self.ids.nbytes > MEMO_BYTES:
            # Evict the newest entries, since the earliest words tend to be the most frequent.
            num_retained = len(self.words) * 3 // 4
            self.words, self.ids = self.words[:num_retained], self.ids[:num_retained]
        # Arrow builds a hash table from the second argument, so the cache must be the first.
        matches = pc.index_in(self.words, unique_words)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        is_plain = _is_plain(unique_words).to_numpy(zero_copy_only=False)
        plain_misses, other_misses = (
            np.flatnonzero((cache_indices < 0) & mask) for mask in (is_plain, ~is_plain)
        )
        new_ids = [
            self._encode_plain(
                unique_words.take(plain_misses).to_numpy(zero_copy_only=False)
            )
        ] + [
            self._encode_together(
                unique_words.take(other_misses[i : i + WORDS_PER_CALL]).to_pylist()
            )
            for i in range(0, len(other_misses), WORDS_PER_CALL)
        ]
        misses = np.concatenate([plain_misses, other_misses])
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        self.words = pa.concat_arrays([self.words, unique_words.take(misses)])
        self.ids = pa.concat_arrays([self.ids, *new_ids])
        return self.ids.take(cache_indices)

    def _encode_plain(self, words: Iterable[str]) -> pa.ListArray:
        tokenize = self.tokenizer.model.tokenize
        ids = array("I")
        offsets = array("i", [0])
        for word in " ".join(words).translate(self.spelling).split():
            ids.extend([token.id for token in tokenize(word)])
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        ids = self._ids(f" {WORD_SEPARATOR} ".join([*words, ""]))
        separator_indices = np.flatnonzero(ids == self.divider[0])
        if len(separator_indices) != len(words):
            return self._encode_each(words)
        lengths = np.diff(separator_indices, prepend=-1) - 1
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.delete(ids, separator_indices)
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        return pa.array([self._ids(text) for text in texts], pa.list_(pa.uint32()))

    def _ids(self, text: str) -> np.ndarray:
        (encoded,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, np.uint32)


def _is_plain(words: pa.Array) -> pa.BooleanArray:
    return pc.match_substring_regex(words, f"^[{PLAIN_LETTERS}]+$")


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)
