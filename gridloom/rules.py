"""Cellular automaton rules that determine a position's next state from its neighbor count."""

import re
from collections.abc import Collection
from dataclasses import dataclass

from gridloom.arguments import validate_int

NEIGHBOR_COUNTS = range(9)


@dataclass(frozen=True)
class Rule:
    """A Life-like rule, defined by its birth (`fill`) and survival (`keep`) neighbor counts.

    A fill count of 0 is rejected because it would occupy all empty space, even far from any data.
    """

    fill: Collection[int]
    keep: Collection[int]

    def __post_init__(self) -> None:
        for name, minimum in (("fill", 1), ("keep", 0)):
            counts = frozenset(getattr(self, name))
            for count in counts:
                validate_int(f"a {name} count", count, minimum, 8)
            object.__setattr__(self, name, counts)

    @classmethod
    def parse(cls, text: str) -> "Rule":
        """Parse a rule in B/S notation: "B3/S23" fills at 3 neighbors and keeps at 2 or 3."""
        match = re.fullmatch(r"B([0-9]*)/S([0-9]*)", text)
        if not match:
            raise ValueError(f"expected a rule such as B3/S23, got {text!r}")
        return cls(*([int(digit) for digit in digits] for digits in match.groups()))

    def __str__(self) -> str:
        fill, keep = (
            "".join(map(str, sorted(counts))) for counts in (self.fill, self.keep)
        )
        return f"B{fill}/S{keep}"

    @property
    def mask(self) -> int:
        """The rule as an 18-bit mask: bit n means "fill at n" and bit 9 + n means "keep at n"."""
        return sum(1 << n for n in self.fill) + sum(1 << (9 + n) for n in self.keep)

    @property
    def is_monotone(self) -> bool:
        """Whether adding cells to the input of a pass can never remove a cell from its output."""
        is_upward_closed = all(
            n == 8 or n + 1 in counts
            for counts in (self.fill, self.keep)
            for n in counts
        )
        return is_upward_closed and self.fill <= self.keep

    @property
    def settles(self) -> bool:
        """Whether repeated passes are guaranteed to converge to a fixed point on any bounded grid.

        This holds for rules that only remove or only add cells. It also holds for monotone rules
        with at least three keep counts that are not fill counts: each pass that changes the grid
        then decreases a bounded energy function (Goles and Olivos, 1980).
        """
        only_removes_or_adds = not self.fill or self.keep == set(NEIGHBOR_COUNTS)
        return only_removes_or_adds or (
            self.is_monotone and len(self.keep) - len(self.fill) >= 3
        )


# Removes isolated cells and line endpoints, and fills positions with at least five neighbors.
DENOISE = Rule(fill=range(5, 9), keep=range(2, 9))
# Conway's Game of Life.
LIFE = Rule(fill={3}, keep={2, 3})
