"""Exceptions raised by the library."""

from collections.abc import Iterable


class TillbookError(Exception):
    """Base class for all tillbook exceptions."""


class MissingTableError(TillbookError):
    """Raised when an export or stored table does not exist, or its last write is incomplete."""


class MissingColumnsError(TillbookError):
    """Raised when a table is missing columns required by its schema."""


class StageFailedError(TillbookError):
    """Raised when a refresh stage fails. Downstream stages do not run."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage


def require_columns(
    table: str, actual_columns: Iterable[str], required_columns: Iterable[str]
) -> None:
    """Raise `MissingColumnsError` unless every required column is present."""
    available = set(actual_columns)
    missing = [name for name in required_columns if name not in available]
    if missing:
        raise MissingColumnsError(f"{table} lacks the columns {', '.join(missing)}")
