"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone.

`date_trunc`, `timestampdiff` and numeric casts convert through the session time zone, so they give
wrong results around daylight saving transitions. Interval arithmetic is not affected.
"""

ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def seconds(count: int) -> str:
    """Return an interval literal of `count` seconds."""
    return f"INTERVAL {count} SECONDS"


def to_microseconds(timestamp: str) -> str:
    """Convert a timestamp to microseconds since `ORIGIN`."""
    return f"(({timestamp} - {ORIGIN}) div INTERVAL 1 MICROSECOND)"


def from_microseconds(microseconds: str) -> str:
    """Convert microseconds since `ORIGIN` to a timestamp. Inverse of `to_microseconds`."""
    return f"({ORIGIN} + {microseconds} * INTERVAL 1 MICROSECOND)"


def period_index(timestamp: str, length_seconds: int) -> str:
    """Return the index of the fixed-length period that contains a timestamp."""
    return f"(({timestamp} - {ORIGIN}) div {seconds(length_seconds)})"


def period_start(timestamp: str, length_seconds: int) -> str:
    """Truncate a timestamp to the start of its fixed-length period."""
    return f"({ORIGIN} + {period_index(timestamp, length_seconds)} * {seconds(length_seconds)})"


def milliseconds_between(start: str, end: str) -> str:
    """Return the number of whole milliseconds from `start` to a later `end`."""
    return f"(({end} - {start}) div INTERVAL 1 MILLISECOND)"
