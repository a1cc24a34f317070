"""Strict parsing of customer records that arrive as single CSV lines.

Spark's CSV parser tolerates stray quotes and missing fields, which would let malformed records
through. A line is accepted here only if it fully matches the record pattern.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    substring,
    substring_index,
    when,
)

from tillbook.schemas import SIGNUPS

HEADER_PREFIX = "customer_id,"

# Possessive quantifiers keep matching linear and prevent stack overflows on very long lines.
ANY_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
FIELD_PATTERNS = {"customer_id": "[0-9]{1,18}", "age": r"(?:-?[0-9]{1,3}(?:\.0)?)?"}


def parse_valid_records(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into typed, untrimmed records; empty fields become null."""
    fields = regexp_extract_all(
        concat("line_text", lit(",")), lit(f"({ANY_FIELD_PATTERN}),")
    )
    values = {name: _unquote(col("fields")[i]) for i, name in enumerate(SIGNUPS.names)}
    values["age"] = substring_index(values["age"], ".", 1)
    typed_cols = [
        values[field.name].cast(field.dataType).alias(field.name) for field in SIGNUPS
    ]
    return (
        lines.where(_is_well_formed())
        .withColumn("fields", fields)
        .select("line_id", "file_name", *typed_cols)
    )


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines with their original text, ignoring headers and empty lines."""
    text = col("line_text")
    return lines.where(
        (text != "") & ~text.startswith(HEADER_PREFIX) & ~_is_well_formed()
    )


def _is_well_formed() -> Column:
    patterns = {
        name: f'(?:{pattern}|"{pattern}")' for name, pattern in FIELD_PATTERNS.items()
    }
    record_pattern = ",".join(
        patterns.get(name, ANY_FIELD_PATTERN) for name in SIGNUPS.names
    )
    return col("line_text").rlike(rf"\A{record_pattern}\z")


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unescaped).otherwise(field), lit(""))
