"""CSV dump records get row numbers in file order without being shuffled."""

import pytest

from tests.stages import watch_stages
from tillbook.jobs.plain_csv import read_dump

NUM_RECORDS = 20_000
HEADER = "review_id,order_id,customer_id,product_id,rating,review_date"


@pytest.mark.parametrize("split_size", ["128m", "64k"])
def test_row_numbers_follow_file_order_without_shuffling_records(
    spark, configure, tmp_path, split_size
):
    configure({"spark.sql.files.maxPartitionBytes": split_size})
    # Synthetic data: IDs are in descending order, and one quoted date field spans four lines.
    lines = [f"{NUM_RECORDS - i},1,1,1,5,2024-01-01" for i in range(NUM_RECORDS)]
    lines[7] = f'{NUM_RECORDS - 7},1,1,1,5,"a\nb\n\nc"\n'
    (tmp_path / "reviews.csv").write_text("\n".join([HEADER, *lines]))
    with watch_stages(spark) as stages:
        records_df = read_dump(spark, str(tmp_path / "reviews.csv"), "raw_reviews")
        configure({"spark.sql.files.maxPartitionBytes": "50k"})
        actual = sorted(
            records_df.select("export_row", "review_id", "review_date").collect()
        )
    assert [row[:2] for row in actual] == [
        (i + 1, NUM_RECORDS - i) for i in range(NUM_RECORDS)
    ]
    assert actual[7].review_date == "a\nb\n\nc"
    assert sum(stage.shuffled_rows for stage in stages) < NUM_RECORDS / 10
