"""Read and write the Parquet tables produced by the jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.errors import MissingTableError, require_columns
from tillbook.session import new_work_dir
from tillbook.sources.buckets import BUCKET_KEYS, passing_name, register_external_table
from tillbook.sources.files import (
    SUCCESS_MARKER,
    exists,
    get_qualified_path,
    glob_paths,
    write_text,
)

# Prefix of an empty marker file in the table directory; the suffix is the bucket count.
BUCKET_MARKER_PREFIX = "_buckets-"

# Each task writes one file per bucket. Above this limit, a shuffle is cheaper than the small files.
MAX_FILES_PER_TASK = 256


def write_parquet(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite `path` with Parquet files, writing the success marker last."""
    _create_parquet_writer(rows).save(path, partitionBy=list(partition_by) or None)


def _write_bucketed(rows: DataFrame, path: str, buckets: int, bucket_key: str) -> None:
    spark = rows.sparkSession
    if buckets > MAX_FILES_PER_TASK:
        rows = rows.repartition(buckets, bucket_key)
    with passing_name(spark) as temp_table:
        _create_parquet_writer(rows).bucketBy(buckets, bucket_key).saveAsTable(
            temp_table, path=get_qualified_path(spark, path)
        )
        is_empty = spark.table(temp_table).isEmpty()
    if is_empty:
        # Empty buckets produce no files, so write an unbucketed empty table to preserve the schema.
        write_parquet(spark.createDataFrame([], rows.schema), path)
    else:
        write_text(spark, f"{path}/{BUCKET_MARKER_PREFIX}{buckets}")


def _create_parquet_writer(rows: DataFrame) -> DataFrameWriter:
    writer = rows.write.format("parquet").mode("overwrite")
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    # IDs and amounts have high cardinality, so delta encoding is smaller than dictionary encoding.
    for field in rows.schema:
        if field.dataType in (schemas.LONG, schemas.MONEY):
            writer = writer.option(f"parquet.enable.dictionary#{field.name}", "false")
    return writer.option("compression", "zstd").option("parquet.writer.version", "v2")


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables, one per directory. Each is fully overwritten and readable once committed."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, root_dir: str | None) -> "Warehouse":
        """Return the warehouse at `root_dir`, or a new one in the cluster's shared directory."""
        return cls(spark, root_dir or new_work_dir(spark))

    def path(self, name: str) -> str:
        """Return the path of a table's directory."""
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a table exists and its last write was committed."""
        return exists(self.spark, f"{self.path(name)}/{SUCCESS_MARKER}")

    def has_passed(self, stage: str) -> bool:
        """Return whether a stage of the job that populates this warehouse has succeeded."""
        return exists(self.spark, f"{self.folder}/_passed/{stage}")

    def mark_passed(self, stage: str) -> None:
        """Record that a stage has succeeded."""
        write_text(self.spark, f"{self.folder}/_passed/{stage}")

    def buckets(self, name: str) -> int:
        """Return a table's bucket count, or 0 if it is not bucketed."""
        markers = glob_paths(self.spark, f"{self.path(name)}/{BUCKET_MARKER_PREFIX}*")
        return int(markers[0].rpartition(BUCKET_MARKER_PREFIX)[2]) if markers else 0

    def write(
        self, name: str, rows: DataFrame, *partition_by: str, buckets: int | None = None
    ) -> DataFrame:
        """Overwrite a table and return the data read back from storage.

        For tables with a bucket key, `buckets` defaults to the bucket count of `clean_customers`.
        """
        bucket_key = BUCKET_KEYS.get(name)
        if bucket_key and buckets is None:
            buckets = self.buckets("clean_customers")
        if bucket_key and buckets and not partition_by:
            _write_bucketed(rows, self.path(name), buckets, bucket_key)
        else:
            write_parquet(rows, self.path(name), *partition_by)
        return self._scan(name, rows.schema)

    def write_once(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table unless it already exists, and return the data read back from storage."""
        if self.has(name):
            return self.spark.read.schema(rows.schema).parquet(self.path(name))
        return self.write(name, rows)

    def read(self, name: str) -> DataFrame:
        """Read a table, using its declared schema if it has one."""
        if name in schemas.STORED_SCHEMAS:
            return self._scan(name, schemas.STORED_SCHEMAS[name])
        return self.spark.read.parquet(self._complete_path(name))

    def read_checked(self, name: str) -> DataFrame:
        """Read a table with its inferred schema, raising if a declared column is missing."""
        rows = self.spark.read.parquet(self._complete_path(name))
        require_columns(name, rows.columns, schemas.STORED_SCHEMAS[name].names)
        return self._scan(name, rows.schema)

    def _scan(self, name: str, schema: StructType) -> DataFrame:
        spark = self.spark
        path = self._complete_path(name)
        buckets = self.buckets(name)
        if not buckets:
            return spark.read.schema(schema).parquet(path)
        with passing_name(spark) as temp_table:
            location = get_qualified_path(spark, path)
            register_external_table(
                spark, temp_table, location, schema, buckets, BUCKET_KEYS[name]
            )
            return spark.table(temp_table)

    def _complete_path(self, name: str) -> str:
        if not self.has(name):
            raise MissingTableError(f"{self.folder} holds no complete table {name}")
        return self.path(name)
