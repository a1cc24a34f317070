"""The result of cleaning a table, with per-rule audit counts."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import lit

from tillbook import schemas
from tillbook.functions.numbers import total


@dataclass(frozen=True)
class CleaningResult:
    """Repaired candidate rows and the `keep` filter, which is applied only in `rows()`.

    The clean table and its rule counts are both derived from `candidates`, so they stay consistent.
    `rules` maps each rule name to an expression to sum: a boolean condition or a row count.
    """

    table: str
    candidates: DataFrame
    keep: Column
    rules: Mapping[str, Column]

    def rows(self, observation: Observation | None = None) -> DataFrame:
        """Return the clean table. If given, `observation` collects the rule counts in the same pass."""
        candidates = self.candidates
        if observation is not None:
            candidates = candidates.observe(observation, *self._counts())
        return candidates.where(self.keep).select(
            *schemas.STORED_SCHEMAS[f"clean_{self.table}"].names
        )

    def rule_counts(self) -> DataFrame:
        """Return one row per rule with the number of rows it repaired or removed."""
        counts = self.candidates.agg(
            lit(self.table).alias("table_name"), *self._counts()
        )
        return counts.unpivot("table_name", list(self.rules), "rule_name", "row_count")

    def _counts(self) -> list[Column]:
        return [
            total(expr.cast("long")).alias(rule) for rule, expr in self.rules.items()
        ]
