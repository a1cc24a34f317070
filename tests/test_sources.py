"""Tests for readers and writers. All malformed files and edge-case strings are synthetic."""

import csv
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows
from tests.shops import make_df, values
from tests.stages import watch_stages
from tillbook import schemas
from tillbook.errors import MissingColumnsError, MissingTableError
from tillbook.jobs.plain_csv import import_dumps, read_dump
from tillbook.operators.joins import build_key_filter
from tillbook.quality.queries import profile_exports
from tillbook.sources.csv_files import read_csv, write_csv
from tillbook.sources.exports import Exports
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.signups import parse_valid_records, get_malformed_lines
from tillbook.sources.warehouse import Warehouse

ID_TEXT_SCHEMA = schemas.build_schema(id=schemas.LONG, text=schemas.TEXT)


@pytest.fixture(params=["128m", "8"], ids=["whole files", "split files"])
def any_split_size(request, configure):
    configure({"spark.sql.files.maxPartitionBytes": request.param})


@pytest.mark.parametrize("split_size", ["128m", "8k"])
def test_csv_round_trip_preserves_values_except_empty_strings(
    spark, tmp_path, configure, split_size
):
    configure({"spark.sql.files.maxPartitionBytes": split_size})
    rng = random.Random(11)
    tokens = [
        "a",
        " ",
        "\t",
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "#",
        "é",
        "😀",
        "null",
        "'",
    ]
    schema = schemas.build_schema(
        id=schemas.LONG, inner=schemas.TEXT, last=schemas.TEXT
    )

    def random_text():
        return "".join(rng.choices(tokens, k=rng.randrange(5)))

    rows = [(id_, random_text(), random_text()) for id_ in range(4000)] + [
        (-1, None, "x" * 100_000)
    ]
    write_csv(make_df(spark, schema, rows), str(tmp_path))
    expected = [(id_, inner or None, last or None) for id_, inner, last in rows]
    assert_same_rows(
        read_csv(spark, str(tmp_path), schema), make_df(spark, schema, expected)
    )


def test_read_csv_resolves_columns_by_name_with_mixed_line_endings(
    spark, tmp_path, any_split_size
):
    (tmp_path / "a.csv").write_bytes(
        b'text,extra,id\r\n 5" one ,x,1\r\n\r\n"a\nb",,2\r\n'
    )
    assert sorted(read_csv(spark, str(tmp_path), ID_TEXT_SCHEMA).collect()) == [
        (1, ' 5" one '),
        (2, "a\nb"),
    ]


def test_read_csv_fails_on_mismatched_headers(spark, tmp_path, any_split_size):
    (tmp_path / "a.csv").write_text("id,text\n1,2\n")
    (tmp_path / "b.csv").write_text("text,id\n1,2\n")
    with pytest.raises(Exception, match="header"):
        read_csv(spark, str(tmp_path), ID_TEXT_SCHEMA).collect()


def test_read_csv_fails_on_malformed_record(spark, tmp_path, any_split_size):
    (tmp_path / "a.csv").write_text("id,text\nseven,x\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, str(tmp_path), ID_TEXT_SCHEMA).collect()


def test_errors_name_missing_exports_and_columns(spark, tmp_path):
    (tmp_path / "raw_orders.csv").write_text("order_id,customer_id\n1,2\n")
    pq.write_table(pa.table({"payment_id": [1]}), tmp_path / "raw_payments.parquet")
    reader = Exports(spark, str(tmp_path))
    with pytest.raises(MissingColumnsError, match="order_status"):
        reader.read("raw_orders")
    with pytest.raises(MissingColumnsError, match="payment_amount"):
        reader.read("raw_payments")
    with pytest.raises(MissingTableError, match="raw_reviews"):
        reader.read("raw_reviews")


def test_read_dump_assigns_row_numbers_in_file_order(spark, tmp_path):
    header = "payment_id,order_id,payment_method,payment_status,payment_amount\n"
    (tmp_path / "b.csv").write_text(header + "1,,Card,,2\n" * 3)
    (tmp_path / "a.csv").write_text(header + '9,30.0,"two\nlines",,1.5\n2,10,,,\n')
    dump_df = read_dump(spark, str(tmp_path), "raw_payments")
    assert dump_df.orderBy("export_row").collect() == [
        (9, 30, "two\nlines", None, Decimal("1.5"), 1),
        (2, 10, None, None, None, 2),
        *((1, None, "Card", None, 2, row_number) for row_number in (3, 4, 5)),
    ]


def test_large_multiline_dump_is_read_in_parallel(spark, tmp_path, configure):
    rng = random.Random(5)
    tokens = ["Card", "\n", '"', ",", "\n7,7,Card,Paid,1\n", "\n" * 600]
    texts = [
        "x" + "".join(rng.choices(tokens, [40, 9, 9, 9, 9, 1], k=3)) for _ in range(500)
    ]
    with (tmp_path / "payments.csv").open("w", newline="") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(schemas.PAYMENTS.names)
        writer.writerows((-i, i, text, "Paid", i) for i, text in enumerate(texts))
    configure({"spark.sql.files.maxPartitionBytes": "512"})
    with watch_stages(spark) as stages:
        rows = read_dump(spark, f"{tmp_path}/payments.csv", "raw_payments").collect()
    expected = [(-i, i, text, "Paid", i, i + 1) for i, text in enumerate(texts)]
    assert sorted(rows, key=lambda row: row.export_row) == expected
    assert next(stage.tasks for stage in stages if stage.input_rows >= len(texts)) > 30


def test_dumps_are_imported_and_profiled(spark, odd_dir, tmp_path):
    reader = Exports(spark, odd_dir)
    source_dfs = {table: reader.read(f"raw_{table}") for table in schemas.SHOP_TABLES}
    for table, df in source_dfs.items():
        write_csv(df.drop("export_row"), f"{tmp_path}/in/{table}.csv")
    row_counts = import_dumps(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert values(row_counts, "table_name", "row_count") == {
        t: df.count() for t, df in source_dfs.items()
    }

    profile = profile_exports(spark, f"{tmp_path}/out").where(
        "column_name = 'customer_name'"
    )
    names = [row.customer_name for row in source_dfs["customers"].collect()]
    non_empty = list(filter(None, names))
    expected = (
        len(names),
        len(names) - len(non_empty),
        len(set(non_empty)),
        sum(map(len, non_empty)),
    )
    assert profile.first()[2:] == expected


def test_warehouse_read_fails_without_success_marker(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.write("pairs", make_df(spark, ID_TEXT_SCHEMA, [(1, "a")]))
    (tmp_path / "pairs" / "_SUCCESS").unlink()
    with pytest.raises(MissingTableError):
        warehouse.read("pairs")


def test_signup_lines_are_parsed_strictly(spark):
    long_name = '""x,' * 50_000
    valid = ['"007", Ada ,"",a\\,"-31.0","x, ""y""",,soon', f'1,"{long_name}",,,,,,']
    malformed = [
        "1,,,,,,",
        "1,,,,,,,,",
        '1,a"b,,,,,,',
        '1,"a" ,,,,,,',
        "1e3,,,,,,,",
        "1,,,,31.5,,,",
        " ",
    ]
    skipped = [None, "", "customer_id,customer_name"]
    rows = [
        (id_, "week.csv", text) for id_, text in enumerate(valid + malformed + skipped)
    ]
    lines_df = make_df(spark, schemas.EXPORT_SCHEMAS["signup_csv_lines"], rows)
    first, second = sorted(parse_valid_records(lines_df).collect())
    assert first[2:] == (7, " Ada ", None, "a\\", -31, 'x, "y"', None, "soon")
    assert second.customer_name == '"x,' * 50_000
    assert [
        row.line_text for row in sorted(get_malformed_lines(lines_df).collect())
    ] == malformed


def test_keyed_table_matches_reference_dict_after_upserts_deletes_and_compaction(
    spark, tmp_path
):
    rng = random.Random(2)
    table = KeyedTable(spark, str(tmp_path), ["id"], ID_TEXT_SCHEMA, max_parts=2)
    assert table.read().isEmpty()
    expected = {}
    for version in range(6):
        previous = expected
        ids = rng.sample([None, *range(5)], 4)
        changes = {id_: rng.choice([f"v{version}", None, "gone"]) for id_ in ids}
        changes_df = make_df(spark, ID_TEXT_SCHEMA, list(changes.items()))
        table.upsert(version, changes_df, delete_where=col("text") == "gone")
        expected = {
            id_: text for id_, text in (previous | changes).items() if text != "gone"
        }
        assert sorted(table.read().collect(), key=str) == sorted(
            expected.items(), key=str
        )
        assert values(table.read(before=version), "id", "text") == previous
    assert list((tmp_path / "merged").iterdir())


def test_keyed_table_ignores_and_overwrites_uncommitted_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ID_TEXT_SCHEMA)
    table.upsert(0, make_df(spark, ID_TEXT_SCHEMA, [(1, "a")]))
    table.upsert(
        1, make_df(spark, ID_TEXT_SCHEMA, [(1, "half written"), (3, "half written")])
    )
    (tmp_path / "changes" / "1" / "_SUCCESS").unlink()
    assert values(table.read(), "id", "text") == {1: "a"}
    table.upsert(1, make_df(spark, ID_TEXT_SCHEMA, [(2, "b")]))
    assert values(table.read(), "id", "text") == {1: "a", 2: "b"}


def test_keyed_table_filtered_read_shuffles_only_matching_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ID_TEXT_SCHEMA)
    for version in range(11):
        table.upsert(
            version, spark.range(20_000).withColumn("text", col("id") + version)
        )
    for column, value in (("id", 40), ("text", "50")):
        key_filter = build_key_filter(
            spark.range(1).select(lit(value).alias(column)), column
        )
        with watch_stages(spark) as stages:
            assert table.read(only=key_filter).collect() == [(40, "50")]
        assert sum(stage.shuffled_rows for stage in stages) < 500


def test_keyed_table_compacts_small_changes_without_rewriting_large_base(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["id"], ID_TEXT_SCHEMA, max_parts=2)
    table.upsert(0, spark.range(20_000).withColumn("text", col("id")))
    for version in (1, 2, 3):
        table.upsert(
            version, make_df(spark, ID_TEXT_SCHEMA, [(version, "x")]), col("id") == 1
        )
    assert sorted(path.name for path in (tmp_path / "merged").iterdir()) == [
        "1-2",
        "1-3",
    ]
    assert values(table.read().where("id < 4"), "id", "text") == {
        0: "0",
        2: "x",
        3: "x",
    }
