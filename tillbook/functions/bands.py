"""Bands used by reports to bin delivery times, discounts and lifetime spend."""

from collections.abc import Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, lit, when


@dataclass(frozen=True)
class Bands:
    """Consecutive ranges defined by label and upper bound, followed by a final unbounded range."""

    upper_ends: Mapping[str, int | Decimal]
    last: str
    end_included: bool = True

    def label(self, col_name: str) -> Column:
        """Return the label of the band containing the column's value, or null for null input."""
        value = col(col_name)
        case_expr = when(value.isNull(), None)
        for label, bound in self.upper_ends.items():
            case_expr = case_expr.when(
                value <= bound if self.end_included else value < bound, label
            )
        return case_expr.otherwise(self.last)

    def place(self, label: Column) -> Column:
        """Return a label's 1-based position, for sorting bands in their natural order."""
        return array_position(lit([*self.upper_ends, self.last]), label)


# Days from order date to delivery date.
DELIVERY_BANDS = Bands(
    {"0-3 days": 3, "4-5 days": 5, "6-7 days": 7, "8-10 days": 10}, "10+ days"
)

# Line discount as a fraction of the price.
DISCOUNT_BANDS = Bands(
    {
        "0% (no discount)": 0,
        "1-10%": Decimal("0.10"),
        "11-20%": Decimal("0.20"),
        "21-30%": Decimal("0.30"),
    },
    "30%+",
)

# Customer lifetime revenue. The numeric prefixes make the labels sort in band order.
SPEND_BANDS = Bands(
    {
        "1. Under 5K": 5_000,
        "2. 5K - 20K": 20_000,
        "3. 20K - 50K": 50_000,
        "4. 50K - 150K": 150_000,
    },
    "5. 150K+",
    end_included=False,
)

# The same ranges as `SPEND_BANDS`, with shorter labels for the dashboard.
DASHBOARD_SPEND_BANDS = Bands(
    {"Under 5K": 5_000, "5K-20K": 20_000, "20K-50K": 50_000, "50K-150K": 150_000},
    "150K+",
    end_included=False,
)
