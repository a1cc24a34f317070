"""Helpers for running NumPy and Arrow code inside Spark tasks on size-bounded batches."""

import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PACKAGE_DIR = Path(__file__).parents[1]
ARCHIVE_NAME = "tillbook-tasks.zip"

# Target size of each text slice. A longer document is never split.
SLICE_BYTES = 2**21


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[list]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each partition's batches. It must yield lists of columns in `schema` order."""
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with returning_memory():
            for columns in func(batches):
                yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` one slice at a time and returns one value per text."""
    ship_package(spark)

    def apply(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})], slice_bytes)
        return pa.concat_arrays([func(batch["text"]) for batch in batches])

    return arrow_udf(apply, return_type)


@contextmanager
def returning_memory() -> Iterator[None]:
    """Switch Arrow to the system allocator that NumPy uses, and release unused memory on exit.

    Python workers are reused across tasks and would otherwise hold their peak memory through all
    later stages.
    """
    previous_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        system_pool.release_unused()
        previous_pool.release_unused()


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `slice_bytes` of `text` plus one document, in row order."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = (np.cumsum(lengths) - lengths) // slice_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ship_package(spark: SparkSession) -> None:
    """Distribute this package once per SparkContext so executors can import it without an install."""
    sc = spark.sparkContext
    if not PACKAGE_DIR.is_dir() or any(
        name.endswith(ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    archive_path = Path(
        tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()), ARCHIVE_NAME
    )
    with zipfile.ZipFile(archive_path, "w") as archive:
        for module in PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(PACKAGE_DIR.parent)), module.read_bytes()
            )
    sc.addPyFile(str(archive_path))
