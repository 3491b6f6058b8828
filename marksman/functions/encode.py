"""Label-to-code and value-to-band expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marksman.functions.text import normalized_label


def ordinal_code(c: str | Column, mapping: Mapping[str, int], trim: bool = True) -> Column:
    """Map a label to its code ignoring case (and ASCII padding when ``trim``).

    Labels outside ``mapping`` and null give null: there is no ``otherwise``.
    """
    key = normalized_label(c, trim=trim)
    expr = None
    for label, code in mapping.items():
        cond = key == F.lit(label.lower())
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr


def band(
    c: str | Column,
    edges: Sequence[float],
    labels: Sequence[str],
    default: str,
) -> Column:
    """Right-closed bands: ``labels[0]`` for ``edges[0] <= x <= edges[1]``, then
    ``labels[i]`` for ``edges[i] < x <= edges[i + 1]``; anything else, null
    included, is ``default``."""
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per pair of consecutive edges")
    x = F.col(c) if isinstance(c, str) else c
    expr = F.when((x >= F.lit(edges[0])) & (x <= F.lit(edges[1])), F.lit(labels[0]))
    for i in range(1, len(labels)):
        expr = expr.when((x > F.lit(edges[i])) & (x <= F.lit(edges[i + 1])), F.lit(labels[i]))
    return expr.otherwise(F.lit(default))
