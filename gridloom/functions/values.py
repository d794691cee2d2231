"""Row-wise aggregates across columns. Like SQL aggregates, they ignore nulls."""

from collections.abc import Iterable


def any_non_null(values: Iterable[str]) -> str:
    """Test whether any value is non-null."""
    return f"(coalesce({', '.join(values)}) IS NOT NULL)"


def count_non_null(values: Iterable[str]) -> str:
    """Count the non-null values."""
    return f"({' + '.join(f'bigint({value} IS NOT NULL)' for value in values)})"


def sum_non_null(values: Iterable[str]) -> str:
    """Sum the non-null values, returning 0 if all are null."""
    return f"({' + '.join(f'nvl({value}, 0)' for value in values)})"
