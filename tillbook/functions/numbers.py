"""Exact decimal arithmetic for monetary amounts.

Amounts are summed and divided as decimals, so results don't depend on partitioning. Reports
cast them to doubles as the last step. Rounding is half away from zero, and division by zero
returns null.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

from tillbook.schemas import MONEY

CENT = Decimal("0.01")

# Holds totals up to 1e20, and is narrow enough for Spark to keep 16 decimals of a quotient.
OPERAND_TYPE = "decimal(22,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def round_to_cents(amount: Column | str) -> Column:
    """Round a decimal amount to cents."""
    return _to_column(amount).cast(MONEY)


def total(value: Column | str) -> Column:
    """Aggregate: sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def sum_amounts(amount: Column | str) -> Column:
    """Aggregate: sum the amounts of one order or customer, returning null if there are none.

    With many groups, summing integer cents is about twice as fast as summing Spark's wide decimals.
    """
    total_cents = F.sum((_to_column(amount) * 100).cast("long"))
    return (total_cents * CENT).cast(MONEY)


def sum_money(df: DataFrame, col_name: str, condition: Column | None = None) -> Column:
    """Aggregate: sum a money column, optionally over only the rows matching `condition`.

    Rows not yet checked for referential integrity use a wider decimal type, so their sum does too.
    """
    amount = col(col_name) if condition is None else when(condition, col(col_name))
    return (
        sum_amounts(amount) if df.schema[col_name].dataType == MONEY else F.sum(amount)
    )


def try_cast_money(col_name: str) -> Column:
    """Cast a wide decimal to `MONEY`, or null on overflow (such rows must be dropped or fail later)."""
    return col(col_name).try_cast(MONEY)


def total_if(condition: Column, value: Column | str) -> Column:
    """Aggregate: compute `total` over the rows matching `condition`."""
    return total(when(condition, _to_column(value)))


def decimal_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide amounts or counts as decimals, so that floating-point error can't affect rounding ties."""
    return try_divide(
        _to_column(dividend).cast(OPERAND_TYPE), _to_column(divisor).cast(OPERAND_TYPE)
    )


def ratio(dividend: Column | str, divisor: Column | str, decimals: int = 2) -> Column:
    """Return the rounded quotient as a double."""
    return F.round(decimal_divide(dividend, divisor), decimals).cast("double")


def fraction(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the unrounded quotient as a double."""
    return try_divide(
        _to_column(dividend).cast("double"), _to_column(divisor).cast("double")
    )


def as_percent(proportion: Column | str) -> Column:
    """Convert a decimal fraction to a percentage, rounded to two decimals."""
    return (F.round(proportion, 4) * 100).cast("double")


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, rounded to two decimals."""
    return as_percent(decimal_divide(numerator, denominator))


def percent_of_rows(condition: Column | str) -> Column:
    """Aggregate: return the percentage of rows matching `condition`, treating null as false."""
    return percent(count_if(condition), count("*"))


def percent_change(value: Column | str, previous: Column | str) -> Column:
    """Return the percentage change from `previous` to `value`."""
    return percent(_to_column(value) - _to_column(previous), previous)


def mean(value: Column | str, decimals: int = 2) -> Column:
    """Aggregate: return the rounded mean of the non-null values."""
    return ratio(F.sum(value), count(value), decimals)


def clip(value: Column | str, lower: int | Decimal, upper: int | Decimal) -> Column:
    """Clip a value to the range [`lower`, `upper`], preserving nulls."""
    value = _to_column(value)
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def cast_to_doubles(*col_names: str) -> dict[str, Column]:
    """Return a `withColumns` mapping that casts decimal amounts to doubles for report output."""
    return {name: col(name).cast("double") for name in col_names}
