"""Hilbert curve keys: an ordering of positions that preserves locality on both axes.

Every aligned square with a power-of-two side maps to one contiguous key range. The curve's *state*
encodes its orientation within a square: bit 0 swaps the axes and bit 1 reverses them.
"""

from collections.abc import Iterable
from itertools import pairwise, product

Interval = tuple[int, int]
Box = tuple[Interval, Interval]

LEVELS, LEVELS_PER_STEP = 32, 4
SHIFTS = range(LEVELS - LEVELS_PER_STEP, -1, -LEVELS_PER_STEP)
STEP_MASK = (1 << LEVELS_PER_STEP) - 1
# Coordinates are clamped to 1..MAX_COORDINATE before encoding.
MAX_COORDINATE = 1 << 31


def _encode_position(state: int, row: int, column: int, levels: int) -> tuple[int, int]:
    """Return the Hilbert key and final curve state of a 0-based position within a square."""
    key = 0
    for level in reversed(range(levels)):
        a, b = (
            (coordinate >> level & 1) ^ (state >> 1) for coordinate in (row, column)
        )
        if state & 1:
            a, b = b, a
        key = key << 2 | 3 * a ^ b
        if not b:
            state ^= a << 1 | 1
    return key, state


def _clamp_coordinate(coordinate: int) -> int:
    return min(max(coordinate, 1), MAX_COORDINATE)


def hilbert_key(i: int, j: int) -> int:
    """Return a position's index along the Hilbert curve."""
    return _encode_position(
        0, _clamp_coordinate(i) - 1, _clamp_coordinate(j) - 1, LEVELS
    )[0]


def key_steps(key_column: str) -> list[str]:
    """Return expressions that compute `hilbert_key(i, j)` when assigned to `key_column` in order.

    Each step encodes several levels with one table lookup. Between steps, the column holds the
    partial key, with the curve state in its two lowest bits.
    """
    step_values = range(STEP_MASK + 1)
    transitions = (
        _encode_position(*inputs, LEVELS_PER_STEP)
        for inputs in product(range(4), step_values, step_values)
    )
    lookup_csv = ",".join(str(key << 2 | state) for key, state in transitions)
    lookup_table = f"cast(split('{lookup_csv}', ',') AS ARRAY<INT>)"
    steps = ["0L"]
    for shift in SHIFTS:
        row, column = (
            f"(shiftright(least(greatest({axis}, 1), {MAX_COORDINATE}L) - 1, {shift}) & {STEP_MASK})"
            for axis in "ij"
        )
        lookup_index = f"(({key_column} & 3) * {len(step_values)} + {row}) * {len(step_values)} + {column}"
        steps.append(
            f"shiftleft({key_column} & -4, {2 * LEVELS_PER_STEP}) | {lookup_table}[int({lookup_index})]"
        )
    return [*steps, f"shiftrightunsigned({key_column}, 2)"]


def _covering_ranges(box: Box, max_partial: int) -> list[Interval]:
    """Return the key ranges of quadtree squares that cover a bounding box.

    Partially overlapping squares are subdivided as long as there are at most `max_partial` of them.
    """
    (top, bottom), (left, right) = (
        map(_clamp_coordinate, interval) for interval in box
    )
    squares, partial_squares, side = [], [(1, 1)], MAX_COORDINATE
    while 0 < len(partial_squares) <= max_partial:
        side //= 2
        quadrants = [
            (i + di, j + dj)
            for i, j in partial_squares
            for di in (0, side)
            for dj in (0, side)
        ]
        partial_squares = []
        for i, j in quadrants:
            if top <= i <= bottom - side + 1 and left <= j <= right - side + 1:
                squares.append((i, j, side))
            elif top - side < i <= bottom and left - side < j <= right:
                partial_squares.append((i, j))
    squares += [(i, j, side) for i, j in partial_squares]
    return [
        (first := hilbert_key(i, j) & -(n * n), first + n * n - 1)
        for i, j, n in squares
    ]


def merge_ranges(intervals: Iterable[Interval], max_ranges: int) -> list[Interval]:
    """Merge intervals into at most `max_ranges` inclusive ranges, closing the smallest gaps first."""
    ranges: list[Interval] = []
    for first, last in sorted(intervals):
        if ranges and first <= ranges[-1][1] + 1:
            ranges[-1] = (ranges[-1][0], max(last, ranges[-1][1]))
        else:
            ranges.append((first, last))
    if not ranges:
        return []
    gaps = sorted(
        ((a[1], b[0]) for a, b in pairwise(ranges)), key=lambda gap: gap[0] - gap[1]
    )
    inner_bounds = (bound for gap in sorted(gaps[: max_ranges - 1]) for bound in gap)
    bounds = [ranges[0][0], *inner_bounds, ranges[-1][1]]
    return list(zip(bounds[::2], bounds[1::2]))


def key_ranges(boxes: Iterable[Box], max_ranges: int) -> list[Interval]:
    """Return at most `max_ranges` inclusive key ranges that cover every position in `boxes`.

    Each box is a pair of inclusive row and column intervals.
    """
    non_empty_boxes = (
        box for box in boxes if all(first <= last for first, last in box)
    )
    intervals = (
        key_range
        for box in non_empty_boxes
        for key_range in _covering_ranges(box, 4 * max_ranges)
    )
    return merge_ranges(intervals, max_ranges)
