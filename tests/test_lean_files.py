"""Stored tables use dictionary encoding for strings and delta encoding for IDs and amounts."""

from pathlib import Path

import pyarrow.parquet as pq

from tillbook.sources.warehouse import Warehouse


def test_only_string_columns_are_dictionary_encoded(spark, tmp_path):
    df = spark.range(1000, numPartitions=1).selectExpr(
        "id DIV 3 AS order_id",
        "(id DIV 3)::DECIMAL(18, 2) AS revenue",
        "string(id % 5) AS brand",
    )
    Warehouse(spark, str(tmp_path)).write("lines", df)
    (file,) = Path(tmp_path).rglob("*.parquet")
    columns = map(pq.read_metadata(file).row_group(0).column, range(3))
    assert [column.has_dictionary_page for column in columns] == [False, False, True]
