"""Affine transforms between grids, using exact rational arithmetic."""

from dataclasses import astuple, dataclass, fields
from fractions import Fraction
from math import lcm
from typing import Self

# These bounds keep all arithmetic on the output of `lattice` within 64 bits.
MAX_STRETCH = 1 << 20
MAX_SHIFT = 1 << 50
FINEST_UNIT = 1 << 50


@dataclass(frozen=True)
class AffineMap:
    """Maps the point (y, x), row first, to (yy * y + yx * x + y0, xy * y + xx * x + x0).

    Coefficients can be numbers or strings such as "0.6" and "1/3". Floats are parsed from their
    decimal string representation. Raises `ValueError` if a coefficient is not finite or the
    transform is not invertible.
    """

    yy: Fraction
    yx: Fraction
    y0: Fraction
    xy: Fraction
    xx: Fraction
    x0: Fraction

    def __post_init__(self) -> None:
        for field in fields(self):
            object.__setattr__(
                self, field.name, Fraction(str(getattr(self, field.name)))
            )
        if not self.determinant:
            raise ValueError("the map has no inverse: it flattens the plane")

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a transform from six comma-separated coefficients."""
        if text.count(",") != 5:
            raise ValueError(f"a map has six coefficients, got {text!r}")
        return cls(*text.split(","))

    @property
    def determinant(self) -> Fraction:
        """The signed area of a transformed pixel, negative if the transform includes a reflection."""
        return self.yy * self.xx - self.yx * self.xy

    def inverse(self) -> Self:
        """Return the inverse transform."""
        yy, yx, xy, xx = (
            n / self.determinant for n in (self.xx, -self.yx, -self.xy, self.yy)
        )
        y0 = -yy * self.y0 - yx * self.x0
        x0 = -xy * self.y0 - xx * self.x0
        return type(self)(yy, yx, y0, xy, xx, x0)

    def lattice(self) -> tuple[int, list[int]]:
        """Return the coefficients as a common denominator and a list of integer numerators.

        Coefficients are rounded to about 15 digits if an exact representation would need more.
        """
        scale = max(abs(self.yy) + abs(self.yx), abs(self.xy) + abs(self.xx), 1)
        if scale > MAX_STRETCH or max(abs(self.y0), abs(self.x0)) > MAX_SHIFT:
            raise ValueError("the map leads to coordinates that are too large")
        coefficients = astuple(self)
        denominator = min(
            lcm(*(value.denominator for value in coefficients)), FINEST_UNIT // scale
        )
        numerators = [round(value * denominator) for value in coefficients]
        return denominator, [int(value) for value in astuple(type(self)(*numerators))]
