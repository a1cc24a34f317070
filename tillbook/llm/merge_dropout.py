"""SentencePiece BPE encoding with seeded BPE-dropout (Provilkov et al., 2020), and decoding.

BPE keeps a priority queue of candidate merges of adjacent symbols and always applies the best one.
Here a hash of the seed, document, position and merged piece decides whether a candidate is dropped.
Each seed therefore gives a different segmentation of the same text, deterministic across
repartitioning and task retries. Without dropout the ids match SentencePiece's, except that a
literal U+2581 uses byte fallback, since it would otherwise decode to a space.
"""

import heapq
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from tillbook.llm.corpus import select_id_and_text
from tillbook.llm.tasks import map_batches, lengths_to_offsets, slice_text_batches
from tillbook.llm.tokens import tokenizer_path

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Approximate number of characters encoded per chunk.
STRETCH = 2**17
DOCUMENTS_PER_BATCH = 256

# Longer runs of mergeable symbols use a heap; the rest are vectorised, one merge per run per step.
LONG_RUN_THRESHOLD = 96
NO_CANDIDATE = np.iinfo(np.int64).max
ABSORBED = -1

# A model is accepted only if this text round-trips and its ids match SentencePiece's.
PROBE_TEXT = "  The ﬁrst\tline,\n  Größe 12 \U0001f9ff "


def encode_with_dropout(
    documents: DataFrame,
    dropout: float = 0.1,
    seed: int = 0,
    model_path: str | None = None,
) -> DataFrame:
    """Tokenize documents with BPE-dropout, returning `doc_id`, `ids` and `round_trip`.

    `round_trip` is true if the ids decode back to the text. Null or empty text produces no ids, and
    long text is not truncated. Rows with the same text and `doc_id` (including null) get the same
    ids. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")
    model_bc = _broadcast_model(documents.sparkSession, model_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        model = _load_model(model_bc.value)
        for batch in slice_text_batches(batches):
            ids = model.encode(
                batch["text"].to_pylist(), batch["key"].to_numpy(), dropout
            )
            yield [batch["doc_id"], ids, pc.equal(model.decode(ids), batch["text"])]

    dropout_key = xxhash64(lit(seed).cast("long"), "doc_id")
    keyed_df = select_id_and_text(documents).withColumn("key", dropout_key)
    return map_batches(
        keyed_df, encode_batches, "doc_id long, ids array<int>, round_trip boolean"
    )


def decode_pieces(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`.

    Null arrays, null ids and control ids decode to an empty string. Out-of-vocabulary ids and
    invalid UTF-8 bytes decode to replacement characters.
    """
    model_bc = _broadcast_model(encoded_df.sparkSession, model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS_PER_BATCH):
                chunk = batch.slice(start, DOCUMENTS_PER_BATCH)
                yield [
                    chunk["doc_id"],
                    _load_model(model_bc.value).decode(chunk["ids"]),
                ]

    ids = coalesce(array_compact("ids"), array()).cast("array<int>").alias("ids")
    return map_batches(
        encoded_df.select("doc_id", ids), decode_batches, "doc_id long, text string"
    )


def is_skipped(
    position_key: np.ndarray | int, piece_id: np.ndarray | int, dropout: float
) -> np.ndarray:
    """Check if the merge into `piece_id` is dropped at a position. Takes ints or uint64 arrays."""
    # Constants from the SplitMix64 generator.
    hashed = (position_key + piece_id * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF
    hashed = ((hashed ^ hashed >> 30) * 0xBF58476D1CE4E5B9) & 0xFFFFFFFFFFFFFFFF
    hashed = ((hashed ^ hashed >> 27) * 0x94D049BB133111EB) & 0xFFFFFFFFFFFFFFFF
    return hashed >> 32 < int(dropout * 2**32)


class PieceModel:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback and no normalisation."""

    def __init__(self, model_proto: bytes):
        sp = SentencePieceProcessor(model_proto=model_proto)
        self.size, self.unknown = len(sp), sp.unk_id()
        self.byte_ids = np.array(
            [sp.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_token_checks = (sp.is_control, sp.is_unknown, sp.is_byte, sp.is_unused)
        vocab = {
            sp.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in range(self.size)
            if not any(check(piece_id) for check in special_token_checks)
        }

        id_to_bytes = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        id_to_bytes |= {
            int(piece_id): bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        id_to_bytes[self.unknown] = "\N{REPLACEMENT CHARACTER}".encode()
        self.spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self.size)], pa.binary()
        )

        self.symbol_of = np.full(sys.maxunicode + 1, self.unknown, np.int64)
        self.merges: dict[int, int] = {}
        char_bigrams = set()
        for piece, piece_id in vocab.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = piece_id
            char_bigrams.update(ord(a) << 32 | ord(b) for a, b in pairwise(piece))
            for split in range(1, len(piece)):
                if piece[:split] in vocab and piece[split:] in vocab:
                    self.merges[
                        vocab[piece[:split]] * self.size + vocab[piece[split:]]
                    ] = piece_id
        self.neighbours, self.pairs = pd.Index(char_bigrams), pd.Index(
            self.merges.keys()
        )
        self.merged = np.fromiter(self.merges.values(), np.int64)
        costs = [-sp.get_score(piece_id) for piece_id in range(self.size)]
        self.ranks = np.unique(costs, return_inverse=True)[1]

        probe_ids = self.encode([PROBE_TEXT], np.zeros(1, np.int64), 0)
        if (
            probe_ids[0].as_py() != sp.encode(PROBE_TEXT)
            or self.decode(probe_ids)[0].as_py() != PROBE_TEXT
        ):
            raise ValueError(
                "the model must be BPE with byte fallback and without normalisation"
            )

    def encode(
        self, texts: list[str], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode each text to token ids, using its 64-bit key to choose which merges to drop."""
        prefixed = [text and f" {text}" for text in texts]
        joined = "".join(prefixed)
        offsets = lengths_to_offsets([len(text) for text in prefixed])
        ids = [np.empty(0, np.int32)]
        id_offsets = np.zeros_like(offsets)
        for start, end in pairwise(self._cuts(joined)):
            chunk_offsets = np.clip(offsets, start, end) - start
            position_keys = np.repeat(
                keys - offsets[:-1], np.diff(chunk_offsets)
            ) + np.arange(start, end)
            chunk_ids = self._encode_stretch(
                joined[start:end], chunk_offsets, position_keys.view(np.uint64), dropout
            )
            ids.append(chunk_ids.values.to_numpy())
            id_offsets += chunk_ids.offsets.to_numpy()
        return pa.ListArray.from_arrays(id_offsets, np.concatenate(ids))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < self.size), flat_ids, self.unknown
        )
        offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.spellings.take(valid_ids)), b""
        )
        texts = (
            data.decode(errors="replace").removeprefix(" ")
            for data in joined.to_pylist()
        )
        return pa.array(texts, pa.string())

    def _cuts(self, text: str) -> Iterator[int]:
        """Yield chunk boundaries about `STRETCH` apart that no merge can cross, to bound memory."""
        pos = 0
        while pos < len(text):
            yield pos
            pos += STRETCH
            while (
                pos < len(text)
                and (ord(text[pos - 1]) << 32 | ord(text[pos])) in self.neighbours
            ):
                pos += 1
        yield len(text)

    def _encode_stretch(
        self, text: str, offsets: np.ndarray, position_keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode one chunk into a list of ids per document, split at the given `offsets`."""
        codepoints = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.int64)

        # No merge can cross a character bigram that occurs in no piece, so runs are independent.
        is_run_start = np.ones(len(codepoints) + 1, bool)
        is_run_start[1:-1] = (
            self.neighbours.get_indexer(codepoints[:-1] << 32 | codepoints[1:]) < 0
        )
        is_run_start[offsets] = True
        symbols = self.symbol_of[codepoints]
        run_bounds = np.flatnonzero(is_run_start)
        for run_idx in np.flatnonzero(np.diff(run_bounds) > LONG_RUN_THRESHOLD):
            span = slice(run_bounds[run_idx], run_bounds[run_idx + 1])
            symbols[span] = self._merge_one(
                symbols[span].tolist(), position_keys[span], dropout
            )
            is_run_start[span] = True
        self._merge_all(symbols, position_keys, is_run_start, dropout)
        return self._with_byte_fallback(symbols, codepoints, offsets)

    def _merge_all(
        self,
        symbols: np.ndarray,
        position_keys: np.ndarray,
        is_run_start: np.ndarray,
        dropout: float,
    ) -> None:
        """Merge all runs in place. Each vectorised step applies the best merge of every run."""
        next_idx = np.arange(1, len(symbols) + 1)
        prev_idx = np.arange(-1, len(symbols))
        priorities = np.full(len(symbols), NO_CANDIDATE)
        candidate_ids = np.empty_like(symbols)

        def update_candidates(left: np.ndarray) -> None:
            pair_idx = self.pairs.get_indexer(
                symbols[left] * self.size + symbols[next_idx[left]]
            )
            piece_ids = self.merged[pair_idx]
            can_merge = (pair_idx >= 0) & ~is_skipped(
                position_keys[left], piece_ids.view(np.uint64), dropout
            )
            priorities[left] = np.where(
                can_merge, self.ranks[piece_ids] << 32 | left, NO_CANDIDATE
            )
            candidate_ids[left] = piece_ids

        update_candidates(np.flatnonzero(~is_run_start[1:]))
        run_starts = np.flatnonzero(is_run_start[:-1] & ~is_run_start[1:])
        while len(run_starts):
            best = np.minimum.reduceat(priorities, run_starts)
            active = np.flatnonzero(best != NO_CANDIDATE)
            run_starts, left = run_starts[active], best[active] & 0xFFFFFFFF
            right = next_idx[left]
            successor = next_idx[right]
            symbols[left], symbols[right] = candidate_ids[left], ABSORBED
            priorities[left] = priorities[right] = NO_CANDIDATE
            next_idx[left], prev_idx[successor] = successor, left
            update_candidates(
                np.concatenate(
                    [
                        prev_idx[left[~is_run_start[left]]],
                        left[~is_run_start[successor]],
                    ]
                )
            )

    def _merge_one(
        self, symbols: list[int], position_keys: np.ndarray, dropout: float
    ) -> list[int]:
        """Apply the same merges as `_merge_all` to one long run, using a heap for O(n log n)."""
        end, heap = len(symbols), []
        next_idx = list(range(1, end + 1))
        prev_idx = list(range(-1, end))

        def get_candidate(left: int) -> int | None:
            if left < 0 or next_idx[left] == end:
                return None
            return self.merges.get(symbols[left] * self.size + symbols[next_idx[left]])

        def push_candidate(left: int) -> None:
            piece_id = get_candidate(left)
            if piece_id is not None and not is_skipped(
                position_keys.item(left), piece_id, dropout
            ):
                heapq.heappush(heap, (self.ranks.item(piece_id), left, piece_id))

        for left in range(end):
            push_candidate(left)
        while heap:
            _, left, piece_id = heapq.heappop(heap)
            if symbols[left] != ABSORBED and get_candidate(left) == piece_id:
                right = next_idx[left]
                symbols[left], symbols[right] = piece_id, ABSORBED
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols

    def _with_byte_fallback(
        self, symbols: np.ndarray, codepoints: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        """Drop `ABSORBED` symbols and encode out-of-vocabulary characters as UTF-8 byte tokens."""
        oov_idx = np.flatnonzero(symbols == self.unknown)
        token_counts = (symbols != ABSORBED).astype(np.int64)
        token_counts[oov_idx] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], codepoints[oov_idx], "right"
        )
        ids = np.repeat(symbols.astype(np.int32), token_counts)
        oov_bytes = (
            codepoints[oov_idx].astype("<u4").tobytes().decode("utf-32-le").encode()
        )
        ids[ids == self.unknown] = self.byte_ids[np.frombuffer(oov_bytes, np.uint8)]
        return pa.ListArray.from_arrays(lengths_to_offsets(token_counts)[offsets], ids)


def _broadcast_model(spark: SparkSession, path: str | None) -> Broadcast:
    """Validate and broadcast a model file, by default `DEFAULT_MODEL_FILE` in `TOKENIZER_DIR`."""
    model_proto = Path(path or tokenizer_path(DEFAULT_MODEL_FILE)).read_bytes()
    _load_model(model_proto)
    return spark.sparkContext.broadcast(model_proto)


@lru_cache(maxsize=1)
def _load_model(model_proto: bytes) -> PieceModel:
    return PieceModel(model_proto)
