"""Binary token id storage, with each document compressed separately using a shared zstd dictionary.

The dictionary compensates for short documents having too little context to compress well. Each
document is an independent frame, which allows random access without reading adjacent documents.

    dictionary.zstd   trained on serialised token id arrays
    shards/*.bin      frames sorted by `doc_id`, one `INDEX_ENTRY` per frame, then the `FOOTER`
    manifest/         Parquet, one row per shard; written last, so it lists only complete files

Each task attempt writes to a unique file name. Orphaned files from a lost executor are never
listed in the manifest and never read.
"""

import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from tillbook.errors import TillbookError
from tillbook.llm.corpus import bounded_sample, select_id_and_text
from tillbook.llm.tasks import map_batches, lengths_to_offsets
from tillbook.llm.tokens import EncodedDocument, Encoding
from tillbook.sources.files import exists, get_qualified_uri

MAGIC = b"TILLTOK1"
INDEX_ENTRY = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<i8"),
        ("size", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
# Footer layout: dictionary SHA-256, document count, bytes per token id, magic bytes.
FOOTER = struct.Struct("<32sQB8s")

COMPRESSION_LEVEL = 3
SHORT_TEXT_BYTES = 8192
DOCUMENTS_PER_BATCH = 256


class CorruptStoreError(TillbookError):
    """Raised when a shard is corrupt or was written with a different dictionary."""


@dataclass(frozen=True)
class TokenStore:
    """A directory of tokenized documents on a file system accessible to both Spark and PyArrow.

    `folder` is resolved like any Spark path: without a scheme, it uses the default file system.
    """

    spark: SparkSession
    folder: str

    def write(
        self,
        documents: DataFrame,
        encoding: Encoding,
        sample_size: int = 4000,
        dictionary_bytes: int = 110 * 1024,
        shard_documents: int = 200_000,
    ) -> None:
        """Tokenize all rows and write them to a new store.

        Only dictionary training is sampled: it uses at most `sample_size` short documents, and the
        dictionary is empty if there are too few. Null and empty texts are stored as just the EOS
        token, and long texts are not truncated. Null ids sort first; rows with duplicate ids are
        all stored, ordered by text hash. Other columns are ignored, and empty input gives an empty
        store.
        """
        if exists(self.spark, f"{self.folder}/manifest/_SUCCESS"):
            raise TillbookError(f"{self.folder} already holds a token store")
        store_uri = self._uri()
        df = select_id_and_text(documents)
        id_dtype = np.dtype("<u2" if encoding.highest_id < 2**16 else "<u4")
        dictionary = _train_dictionary(
            df, encoding, id_dtype, sample_size, dictionary_bytes
        )
        fs, root = _resolve_filesystem(store_uri)
        fs.create_dir(f"{root}/shards")
        with fs.open_output_stream(f"{root}/dictionary.zstd", compression=None) as file:
            file.write(dictionary)

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            encoded_docs = encoding.documents(batches)
            for shard_id, first_doc in enumerate(encoded_docs):
                name = f"{TaskContext.get().partitionId():07}-{shard_id:05}-{uuid.uuid4().hex}.bin"
                shard_docs = chain(
                    [first_doc], islice(encoded_docs, shard_documents - 1)
                )
                index = _write_shard(
                    f"{store_uri}/shards/{name}", shard_docs, dictionary, id_dtype
                )
                doc_ids = index["doc_id"][index["has_id"]].tolist() or [None]
                yield [
                    [name],
                    doc_ids[:1],
                    doc_ids[-1:],
                    [len(index)],
                    [int(index["n_tokens"].sum())],
                ]

        sort_keys = ("doc_id", xxhash64("text"))
        sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
        schema = (
            "file string, first_id long, last_id long, n_documents long, n_tokens long"
        )
        shards = map_batches(sorted_df, write_shards, schema).toArrow().sort_by("file")
        token_offsets = pa.array(lengths_to_offsets(shards["n_tokens"].to_numpy())[:-1])
        manifest = self.spark.createDataFrame(
            shards.append_column("start", token_offsets)
        )
        manifest.write.parquet(f"{self.folder}/manifest")

    def manifest(self) -> DataFrame:
        """Return one row per shard: `file`, `first_id`, `last_id`, `n_documents`, `n_tokens`, `start`."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def read(self) -> DataFrame:
        """Read all documents as `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

        `ids` holds little-endian uint32 values, regardless of the width used on disk.
        """
        store_uri = self._uri()
        dictionary = self._dictionary()

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for shard_info in chain.from_iterable(
                batch.to_pylist() for batch in batches
            ):
                with _open_input_file(
                    f"{store_uri}/shards/{shard_info['file']}"
                ) as file:
                    reader = _ShardReader(file, dictionary)
                    token_offsets = shard_info["start"] + lengths_to_offsets(
                        reader.index["n_tokens"]
                    )
                    for batch_start in range(0, len(reader.index), DOCUMENTS_PER_BATCH):
                        entries = reader.index[
                            batch_start : batch_start + DOCUMENTS_PER_BATCH
                        ]
                        yield [
                            pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
                            token_offsets[batch_start : batch_start + len(entries)],
                            entries["n_tokens"].astype(np.int64),
                            [
                                ids.astype("<u4").tobytes()
                                for ids in reader.read(entries)
                            ],
                        ]

        manifest = self.manifest()
        partitioned_manifest = manifest.repartitionByRange(
            max(1, manifest.count()), "file"
        )
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(partitioned_manifest, read_shards, schema)

    def fetch(self, doc_id: int) -> list[np.ndarray]:
        """Look up the token ids of each row with this `doc_id`, reading only the matching frames."""
        candidate_shards = self.manifest().where(
            lit(doc_id).between(col("first_id"), col("last_id"))
        )
        results = []
        for shard_info in candidate_shards.orderBy("file").collect():
            with _open_input_file(f"{self._uri()}/shards/{shard_info.file}") as file:
                reader = _ShardReader(file, self._dictionary())
                is_match = reader.index["has_id"] & (reader.index["doc_id"] == doc_id)
                results += reader.read(reader.index[is_match])
        return results

    def _uri(self) -> str:
        """Return the fully qualified URI, since PyArrow treats a bare path as executor-local."""
        return get_qualified_uri(self.spark, self.folder)

    def _dictionary(self) -> bytes:
        with _open_input_file(f"{self._uri()}/dictionary.zstd") as file:
            return file.read()


class _ShardReader:
    """Reader for an open shard file. Validates the footer on construction."""

    def __init__(self, file: pa.NativeFile, dictionary: bytes):
        index_end = file.size() - FOOTER.size
        footer = file.read_at(FOOTER.size, index_end) if index_end >= 0 else b""
        if not footer.endswith(MAGIC):
            raise CorruptStoreError("a shard is cut short or is no shard")
        digest, num_documents, id_bytes, _ = FOOTER.unpack(footer)
        if digest != hashlib.sha256(dictionary).digest():
            raise CorruptStoreError("a shard was written with another dictionary")
        index_size = num_documents * INDEX_ENTRY.itemsize
        self.index = np.frombuffer(
            file.read_at(index_size, index_end - index_size), INDEX_ENTRY
        )
        self.file = file
        self.id_type = np.dtype(f"<u{id_bytes}")
        self.codec = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )

    def read(self, entries: np.ndarray) -> list[np.ndarray]:
        """Return the token ids for contiguous index entries using a single read."""
        if not len(entries):
            return []
        offsets = lengths_to_offsets(entries["size"]).tolist()
        data = self.file.read_at(offsets[-1], entries["offset"][0])
        frames = (data[start:end] for start, end in zip(offsets, offsets[1:]))
        return [
            np.frombuffer(self.codec.decompress(frame), self.id_type)
            for frame in frames
        ]


def _write_shard(
    uri: str,
    documents: Iterable[EncodedDocument],
    dictionary: bytes,
    id_dtype: np.dtype,
) -> np.ndarray:
    """Stream documents into a shard file and return its index."""
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    fs, path = _resolve_filesystem(uri)
    entries, offset = [], 0
    with fs.open_output_stream(path, buffer_size=2**20) as file:
        for doc_id, ids in documents:
            frame_size = file.write(compressor.compress(ids.astype(id_dtype).tobytes()))
            entries.append(
                (doc_id or 0, doc_id is not None, offset, frame_size, len(ids))
            )
            offset += frame_size
        index = np.array(entries, INDEX_ENTRY)
        digest = hashlib.sha256(dictionary).digest()
        file.write(
            index.tobytes() + FOOTER.pack(digest, len(index), id_dtype.itemsize, MAGIC)
        )
    return index


def _train_dictionary(
    df: DataFrame,
    encoding: Encoding,
    id_dtype: np.dtype,
    sample_size: int,
    dictionary_bytes: int,
) -> bytes:
    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        yield [
            [ids.astype(id_dtype).tobytes() for _, ids in encoding.documents(batches)]
        ]

    sample = bounded_sample(df, sample_size, "doc_id", "text")
    short_docs = sample.where(octet_length("text") <= SHORT_TEXT_BYTES)
    id_arrays = (
        map_batches(short_docs, serialise, "ids binary").toArrow()["ids"].to_pylist()
    )
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, id_arrays, k=512, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
