"""Tests for column expressions against examples and Python's arithmetic and case mapping."""

import math
import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col, lit

from tests.shops import NO_BREAK_SPACE, make_df
from tillbook.functions import bands, dates, numbers, text


def evaluate_expression(spark, data_type, inputs, expression):
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    return [row[0] for row in df.select(expression).collect()]


def test_labels_are_trimmed_and_title_cased(spark):
    examples = {
        "men's DIY": "Men'S Diy",
        "same-day": "Same-Day",
        " upper  drelmark ": "Upper  Drelmark",
        f"\tÉCOLE{NO_BREAK_SPACE}": "École",
        "ǆa ßa ΟΔΟΣ": "Ǆa SSa Οδος",
        "3d prints": "3D Prints",
        "Already Tidy": "Already Tidy",
        "Tidy\n": "Tidy",
        "$1 \\x": "$1 \\X",
        " \t": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(
        spark, "string", examples, text.standardise_label("x")
    ) == list(examples.values())


def test_labels_match_python_on_random_text(spark):
    rng = random.Random(3)
    alphabet = "aAbZ éÖûßЖж中1-'&." + text.WHITE_SPACE[:9] + text.WHITE_SPACE[-1]
    labels = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(3000)]
    labels.append("long Label " * 20_000)

    def to_title_case(label):
        prev_is_cased = (
            prev_char.islower() or prev_char.isupper() for prev_char in f" {label}"
        )
        return "".join(
            c.lower() if use_lower else c.upper()
            for c, use_lower in zip(label, prev_is_cased)
        )

    expected = [to_title_case(label.strip()) or None for label in labels]
    assert (
        evaluate_expression(spark, "string", labels, text.standardise_label("x"))
        == expected
    )


def test_parse_date_accepts_only_valid_dates_in_strict_iso_format(spark):
    valid = ["2024-02-29", "0001-01-01", "9999-12-31", "1582-10-10"]
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-1-05",
        "2024-01-05 ",
        "2024-01-05\n",
        "2024",
        "",
        None,
    ]
    parsed = evaluate_expression(
        spark, "string", valid + invalid, dates.parse_date("x")
    )
    assert parsed == [date.fromisoformat(day) for day in valid] + [None] * len(invalid)


def test_calendar_fields_ignore_session_time_zone(spark, configure):
    # This time zone skipped 30 December 2011 altogether.
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    days = [date(2011, 12, 30), date(1, 1, 1), None]
    fields = array(dates.weekday_name(col("x")), dates.year_month(col("x")))
    expected = [["Friday", "2011-12"], ["Monday", "0001-01"], [None, None]]
    assert evaluate_expression(spark, "date", days, fields) == expected


def test_ratios_use_exact_half_away_from_zero_rounding(spark):
    rng = random.Random(5)
    pairs = [(1005, 1000), (-1005, 1000), (1, 8), (10**9 - 1, 2 * 10**11), (10**19, 3)]
    pairs += [(rng.randint(-(10**9), 10**9), rng.randint(1, 10**6)) for _ in range(500)]
    df = make_df(spark, "a decimal(28,2), b long", [(Decimal(a), b) for a, b in pairs])
    results = df.select(numbers.ratio("a", "b"), numbers.percent("a", "b")).collect()

    def round_half_up(value):
        return math.copysign(math.floor(abs(value) * 100 + Fraction(1, 2)) / 100, value)

    assert results == [
        (round_half_up(Fraction(a, b)), round_half_up(Fraction(100 * a, b)))
        for a, b in pairs
    ]


@pytest.mark.parametrize("divide", [numbers.ratio, numbers.percent, numbers.fraction])
def test_zero_or_null_divisor_returns_null(spark, divide):
    assert evaluate_expression(spark, "int", [0, None], divide(lit(1), "x")) == [
        None,
        None,
    ]


def test_clip_preserves_null(spark):
    assert evaluate_expression(
        spark, "int", [0, 3, 9, None], numbers.clip("x", 1, 5)
    ) == [1, 3, 5, None]


def test_bands_respect_inclusive_and_exclusive_bounds(spark):
    delivery_labels = evaluate_expression(
        spark, "int", [3, 4, 10, 11, None], bands.DELIVERY_BANDS.label("x")
    )
    assert delivery_labels == ["0-3 days", "4-5 days", "8-10 days", "10+ days", None]
    spend_labels = evaluate_expression(
        spark, "int", [-1, 4999, 5000, 150_000], bands.SPEND_BANDS.label("x")
    )
    assert spend_labels == ["1. Under 5K", "1. Under 5K", "2. 5K - 20K", "5. 150K+"]
