"""Ingest the weekly customer signup files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillbook.schemas import SIGNUPS
from tillbook.sources.exports import Exports
from tillbook.sources.signups import parse_valid_records, get_malformed_lines
from tillbook.sources.warehouse import Warehouse


def ingest_signup_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid records to `signups` and malformed lines to `signups_quarantine`; return both."""
    lines_df = Exports(spark, input_dir).read("signup_csv_lines")
    warehouse = Warehouse.at(spark, output_dir)
    accepted_df = warehouse.write("signups", parse_valid_records(lines_df))
    quarantined_df = warehouse.write(
        "signups_quarantine", get_malformed_lines(lines_df)
    )
    return (
        accepted_df.withColumn("accepted", lit(True))
        .unionByName(
            quarantined_df.withColumn("accepted", lit(False)), allowMissingColumns=True
        )
        .select("line_id", "file_name", "accepted", *SIGNUPS.names)
    )
