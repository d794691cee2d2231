"""Argument validators that fail fast, before any Spark job runs."""

from numbers import Integral


def validate_int(
    name: str, value: int, minimum: int = 0, maximum: int | None = None
) -> None:
    """Raise `ValueError` unless `value` is an integer within the inclusive bounds."""
    if isinstance(value, bool) or not isinstance(value, Integral):
        raise ValueError(f"{name} must be an integer, got {value!r}")
    if value < minimum:
        raise ValueError(f"{name} must be at least {minimum}, got {value}")
    if maximum is not None and value > maximum:
        raise ValueError(f"{name} must be at most {maximum}, got {value}")


def validate_fraction(name: str, value: float) -> None:
    """Raise `ValueError` unless `value` is above 0 and at most 1."""
    if not 0 < value <= 1:
        raise ValueError(f"{name} must be above 0 and at most 1, got {value}")


def inclusive_range(name: str, first: int, last: int, maximum: int) -> range:
    """Return the range `first..last`, raising `ValueError` unless 0 <= first <= last <= maximum."""
    validate_int(f"the first {name}", first, 0, maximum)
    validate_int(f"the last {name}", last, 0, maximum)
    if first > last:
        raise ValueError(f"the {name} range {first}..{last} is reversed")
    return range(first, last + 1)
