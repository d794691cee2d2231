"""SQL expressions for building and formatting arrays."""


def dense_array(segments: str, length: int | str) -> str:
    """Build a dense array of size `length` from `segments`, filling the gaps with zeros.

    `segments` is a sorted, non-empty array of non-overlapping STRUCT<k, vals>, where `k` is the
    0-based start index of the array `vals`. Each segment is left-padded with the zeros that precede
    it, so the cost is linear.
    """

    def end_index(segment: str) -> str:
        return f"({segment}.k + size({segment}.vals))"

    gap = f"piece.k - if(n = 0, 0, {end_index(f'{segments}[n - 1]')})"
    padded = f"transform({segments}, (piece, n) -> concat(array_repeat(0, int({gap})), piece.vals))"
    trailing_zeros = (
        f"array_repeat(0, int({length} - {end_index(f'element_at({segments}, -1)')}))"
    )
    return f"slice(concat(flatten({padded}), {trailing_zeros}), 1, {length})"


def joined(array: str, separator: str = ",") -> str:
    """Format a numeric array as a delimited string."""
    return f"array_join(cast({array} AS ARRAY<STRING>), '{separator}')"
