"""Read the shop's raw exports with explicit schemas."""

import hashlib
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.errors import MissingTableError, require_columns
from tillbook.sources import csv_files
from tillbook.sources.files import list_data_files, exists

# By default a stream skips files over a week older than its newest file, which can miss backfills.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Exports:
    """Reader for exports stored as `<name>.parquet` or `<name>.csv` files or directories.

    Reading fails if an export or one of its declared columns is missing.
    """

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read an export as a batch DataFrame."""
        schema = schemas.EXPORT_SCHEMAS[name]
        file_format = self._find(name)
        path = f"{self.folder}/{name}.{file_format}"
        if file_format == "csv":
            return csv_files.read_csv(self.spark, path, schema)
        return self.spark.read.schema(schema).parquet(path)

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read an export as a stream of existing and newly arriving files.

        CSV files must have exactly the declared columns, in order.
        """
        schema = schemas.EXPORT_SCHEMAS[name]
        file_format = self._find(name)
        # A file stream needs a directory or a glob; the braces turn a single file path into a glob.
        pattern = f"{self.folder}/{{{name}.{file_format}}}"
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
        )
        if file_format == "csv":
            reader = reader.options(**csv_files.get_read_options(schema))
        return reader.format(file_format).schema(schema).load(pattern)

    def fingerprint(self, *names: str) -> str:
        """Return a short hash that changes when these exports gain, lose or rewrite a file."""
        paths = (f"{self.folder}/{name}.{self._find(name)}" for name in names)
        listing = [list_data_files(self.spark, path) for path in paths]
        return hashlib.sha256(repr(listing).encode()).hexdigest()[:16]

    def _find(self, name: str) -> str:
        """Detect an export's file format."""
        if exists(self.spark, f"{self.folder}/{name}.parquet"):
            self._check_parquet_columns(name)
            return "parquet"
        if exists(self.spark, f"{self.folder}/{name}.csv"):
            return "csv"
        raise MissingTableError(
            f"{self.folder} holds neither {name}.parquet nor {name}.csv"
        )

    def _check_parquet_columns(self, name: str) -> None:
        """Raise if a declared column is missing, since Spark would silently read it as null."""
        try:
            actual_columns = self.spark.read.parquet(
                f"{self.folder}/{name}.parquet"
            ).columns
        except AnalysisException as error:
            no_files_yet = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
            if no_files_yet:
                return
            raise
        require_columns(name, actual_columns, schemas.EXPORT_SCHEMAS[name].names)
