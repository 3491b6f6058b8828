"""Equal-width bins whose edges are exact for any numbers.

A double stands for the decimal number it is written as.  Bin edges are worked out as
fractions, then as the smallest double at or above each edge, so that comparing
doubles puts every value where exact arithmetic would.
"""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


def _written(x: float) -> Fraction:
    return Fraction(repr(x))


def _first_at_or_above(edge: Fraction) -> float:
    x = float(edge)
    while _written(x) < edge:
        x = math.nextafter(x, math.inf)
    while _written(before := math.nextafter(x, -math.inf)) >= edge:
        x = before
    return x


class Bins(NamedTuple):
    """``starts`` has the first value of every bin but the first."""

    lower: float
    width: float
    starts: list[float]


def equal_bins(lowest: float, highest: float, count: int) -> Bins:
    """``count`` bins from ``lowest`` to ``highest``, widened by a half on both sides if these are equal."""
    low, high = _written(lowest), _written(highest)
    if low == high:
        low, high = low - Fraction(1, 2), high + Fraction(1, 2)
    width = (high - low) / count
    return Bins(float(low), float(width), [_first_at_or_above(low + k * width) for k in range(1, count)])


def bin_of(x: Column, bins: Bins) -> Column:
    """The bin of each value by bisection: ``[start, next start)``, the last one closed."""

    def among(first: int, last: int) -> Column:
        if first == last:
            return F.lit(first)
        middle = (first + last) // 2
        return F.when(x < F.lit(bins.starts[middle]), among(first, middle)).otherwise(among(middle + 1, last))

    return among(0, len(bins.starts))


def lower_edge(number: Column, bins: Bins) -> Column:
    return F.lit(bins.lower) + number * F.lit(bins.width)
