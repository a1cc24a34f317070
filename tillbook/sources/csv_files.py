"""Read and write CSV files with a header row, preserving values exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, from_csv, lit, raise_error, struct, when
from pyspark.sql.types import StringType, StructField, StructType

from tillbook.errors import require_columns
from tillbook.session import pin_file_splits
from tillbook.sources.csv_records import file_position_columns, read_records
from tillbook.sources.files import list_data_files

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def get_read_options(schema: StructType) -> dict[str, str]:
    """Return options for Spark's CSV reader, which can split files only if `multiLine` is off."""
    multi_line = str(_has_string_column(schema))
    return CSV_OPTIONS | {
        "multiLine": multi_line,
        "mode": "FAILFAST",
        "enforceSchema": "false",
    }


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with CSV files, each with a header, and return the data read back."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return (
        df.sparkSession.read.options(**get_read_options(df.schema))
        .schema(df.schema)
        .csv(path)
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, with_position: bool = False
) -> DataFrame:
    """Read the columns of `schema` by name, with empty strings as null. Large files are split.

    A missing column raises immediately. A malformed record fails the read instead of being dropped.
    `with_position` adds a `position` column that sorts records by file name and order within the
    file. It is deterministic across actions.
    """
    file_schema = _resolve_file_schema(spark, path, schema)
    split_size = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    has_large_file = any(
        file.size > split_size for file in list_data_files(spark, path)
    )
    if has_large_file and _has_string_column(file_schema):
        records = _parse_records(read_records(spark, path), file_schema)
    else:
        position = struct(*file_position_columns()).alias("position")
        df = (
            spark.read.options(**get_read_options(file_schema))
            .schema(file_schema)
            .csv(path)
        )
        records = df.select(struct("*").alias("record"), position)
        if with_position:
            records = pin_file_splits(records)
    columns = [col("record")[name].alias(name) for name in schema.names]
    return records.select(*columns, *(["position"] if with_position else []))


def _parse_records(records: DataFrame, file_schema: StructType) -> DataFrame:
    """Parse each record into a `record` struct. A mismatched file header fails the read."""
    options = CSV_OPTIONS | {"header": "false", "mode": "FAILFAST"}
    header_schema = StructType(
        [StructField(name, StringType()) for name in file_schema.names]
    )
    expected_header = struct(*(lit(name).alias(name) for name in file_schema.names))
    error_message = concat(lit("another header in "), "position.file")
    is_data = (
        when(~col("is_header"), True)
        .when(
            from_csv("text", header_schema.toDDL(), options) == expected_header, False
        )
        .otherwise(raise_error(error_message))
    )
    record = from_csv("text", file_schema.toDDL(), options)
    return records.where(is_data).select(record.alias("record"), "position")


def _resolve_file_schema(
    spark: SparkSession, path: str, schema: StructType
) -> StructType:
    """Return a schema in header order with types from `schema`; undeclared columns are strings."""
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    require_columns(path, header, schema.names)
    declared_types = {field.name: field.dataType for field in schema}
    return StructType(
        [StructField(name, declared_types.get(name, StringType())) for name in header]
    )


def _has_string_column(schema: StructType) -> bool:
    return any(field.dataType == StringType() for field in schema)
