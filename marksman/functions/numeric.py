"""Numeric expressions that never raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def correlation(co_moment: Column, moment_x: Column, moment_y: Column) -> Column:
    """Pearson r from moments on the same scale; null if either column is
    constant or has fewer than two rows, else within [-1, 1] despite rounding."""
    spread = F.sqrt(moment_x * moment_y)
    return F.when(spread > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), co_moment / spread)))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Aggregate: Pearson r over rows where both are present.

    The co-moment aggregates merge partial states, so it runs map-side.
    """
    xc, yc = _col(x), _col(y)
    return correlation(F.regr_sxy(yc, xc), F.regr_sxx(yc, xc), F.regr_syy(yc, xc))


def rounded_mean(total: Column, n: Column, scale: int) -> Column:
    """``total / n`` rounded half up to ``scale`` places once, from exact integers;
    null if ``n`` is 0."""
    units = total.cast("decimal(30,2)") * F.lit(10**scale)
    rounded = F.call_function("div", F.abs(units) * 2 + n, F.nullif(n * 2, F.lit(0)))
    return F.signum(units).cast("int") * rounded.cast("decimal(28,0)") / F.lit(10**scale)


def plain_number_text(c: str | Column) -> Column:
    """Decimal text of a number of any size without needless zeros: ``23.0`` -> ``'23'``, ``1.5E20`` -> ``'150000000000000000000'``."""
    text = _col(c).cast("string")
    # very large and very small doubles are written as digits and a power of ten
    parts = r"(-?)([0-9])\.([0-9]+)E(-?[0-9]+)"
    digits = F.concat(F.regexp_extract(text, parts, 2), F.regexp_extract(text, parts, 3))
    power = F.regexp_extract(text, parts, 4).try_cast("int")
    large = F.concat(F.rpad(digits, power + 1, "0"), F.lit("."), F.substring(digits, power + 2, F.length(digits)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    written_out = F.concat(F.regexp_extract(text, parts, 1), F.when(power < 0, small).otherwise(large))
    plain = F.when(text.rlike(parts), written_out).otherwise(text)
    return F.regexp_replace(F.regexp_replace(plain, r"(\.[0-9]*?)0+\z", "$1"), r"\.\z", "")
