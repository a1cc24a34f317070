"""Convert plain CSV dumps into exports that the other jobs can read.

A plain dump is named after its table, such as `orders.csv`, and has no `export_row` column, so
line order is the only way to tell which of two duplicates came first.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace
from pyspark.sql.types import StructField

from tillbook import schemas
from tillbook.operators.ranking import add_row_numbers_by_file_position
from tillbook.quality.profiles import table_shapes
from tillbook.session import map_concurrently
from tillbook.sources.csv_files import read_csv
from tillbook.sources.warehouse import Warehouse


def read_dump(spark: SparkSession, path: str, export_name: str) -> DataFrame:
    """Read a dump with its export's schema, numbering rows by file name, then position in the file."""
    schema = schemas.EXPORT_SCHEMAS[export_name]
    fields = [field for field in schema if field.name != "export_row"]
    string_schema = schemas.build_schema(
        **{field.name: schemas.TEXT for field in fields}
    )
    has_export_row = "export_row" in schema.names
    raw_df = read_csv(spark, path, string_schema, with_position=has_export_row)
    typed_df = raw_df.withColumns({field.name: _cast_field(field) for field in fields})
    if has_export_row:
        typed_df = add_row_numbers_by_file_position(typed_df, "position", "export_row")
    return typed_df.select(*schema.names)


def import_dumps(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the seven dumps in `input_dir` as Parquet exports and return their shapes."""
    warehouse = Warehouse.at(spark, output_dir)

    def convert_to_parquet(table: str) -> DataFrame:
        df = read_dump(spark, f"{input_dir}/{table}.csv", f"raw_{table}")
        return warehouse.write(f"raw_{table}.parquet", df)

    tables = schemas.SHOP_TABLES
    return table_shapes(
        dict(zip(tables, map_concurrently(spark, convert_to_parquet, tables)))
    )


def _cast_field(field: StructField) -> Column:
    """Cast a string column to the field's type, stripping any trailing ".0" from integers.

    Spreadsheets and pandas write integers as floats, such as 31.0, when a column contains nulls.
    """
    text = col(field.name)
    if field.dataType in (schemas.INT, schemas.LONG):
        text = regexp_replace(text, r"\.0+\z", "")
    return text.cast(field.dataType)
