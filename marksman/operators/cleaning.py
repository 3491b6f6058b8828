"""Cleaning operators.

An ``UPDATE`` of the original job is a projection here and a ``DELETE`` a
filter.  Whole-table statistics (bounds, means) are one-row aggregates used as
scalar subqueries: Spark computes each once with map-side partial aggregation
and folds the value into the consuming projection, so no row is shuffled to
get them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType, StringType

from marksman.functions.numeric import rounded_mean
from marksman.functions.encode import band, ordinal_code
from marksman.functions.text import normalized_label


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls of each column by a constant of the column's type."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in values.items()})


def normalize_text(df: DataFrame, cols: Sequence[str], trim: bool = True) -> DataFrame:
    """Lower-case (Unicode) and optionally trim ASCII spaces, in one projection."""
    return df.withColumns({c: normalized_label(c, trim=trim) for c in cols})


def outlier_bounds(df: DataFrame, col: str, k: float = 3.0) -> tuple[Column, Column]:
    """``mean -/+ k * stddev_pop``, each rounded to 9 places, from one scalar subquery.

    Rounding makes the bounds independent of the order in which partial
    aggregates merge, so a value exactly on a bound is kept on any layout.
    Both bounds come from a single one-row aggregate, so the input is read
    once for them.
    """
    x = F.col(col).cast("double")
    stats = df.agg(F.avg(x).alias("m"), F.stddev_pop(x).alias("s"))
    bounds = stats.select(
        F.struct(
            F.round(F.col("m") - F.lit(k) * F.col("s"), 9).alias("lo"),
            F.round(F.col("m") + F.lit(k) * F.col("s"), 9).alias("hi"),
        )
    ).scalar()
    return bounds.getField("lo"), bounds.getField("hi")


def remove_outliers(df: DataFrame, col: str, k: float = 3.0) -> DataFrame:
    """Delete rows whose ``col`` lies strictly outside mean +/- k population
    standard deviations, bounds taken before the delete.  Nulls and values on
    a bound stay."""
    lo, hi = outlier_bounds(df, col, k)
    x = F.col(col).cast("double")
    return df.where(F.col(col).isNull() | ((x >= lo) & (x <= hi)))


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace nulls by the column mean rounded half up to the column's scale
    (0 for integers).  A column with no value stays null.  All means come
    from one aggregate (one scalar subquery)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    rounded = []
    for c in cols:
        kind = fields[c]
        scale = kind.scale if isinstance(kind, DecimalType) else 0
        rounded.append(rounded_mean(F.sum(c), F.count(c), scale).cast(kind).alias(c))
    means = df.agg(F.struct(*rounded)).scalar()
    return df.withColumns({c: F.coalesce(F.col(c), means.getField(c)) for c in cols})


def fix_values(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Whole-value repair ignoring case: a value equal to a key becomes its value."""
    c = F.col(col)
    expr = None
    for bad, good in mapping.items():
        cond = F.lower(c) == F.lit(bad.lower())
        expr = F.when(cond, F.lit(good)) if expr is None else expr.when(cond, F.lit(good))
    return df.withColumn(col, expr.otherwise(c)) if expr is not None else df


def encode_ordinal(df: DataFrame, col: str, mapping: Mapping[str, int], out: str | None = None,
                   trim: bool = True) -> DataFrame:
    """Label to code, ignoring case (and padding when ``trim``); others null."""
    return df.withColumn(out or col, ordinal_code(col, mapping, trim=trim))


def encode_ordinal_mean(df: DataFrame, col: str, mapping: Mapping[str, int], out: str | None = None) -> DataFrame:
    """As ``encode_ordinal``, then null codes take the unrounded mean code of the
    coded rows (one term per row)."""
    return encode_ordinal_means(df, {col: mapping}, {col: out or col})


def encode_ordinal_means(df: DataFrame, mappings: Mapping[str, Mapping[str, int]],
                         outs: Mapping[str, str] | None = None) -> DataFrame:
    """``encode_ordinal_mean`` for several columns, all means from one aggregate."""
    outs = {c: (outs or {}).get(c, c) for c in mappings}
    coded = df.withColumns({outs[c]: ordinal_code(c, m).cast("double") for c, m in mappings.items()})
    means = coded.agg(F.struct(*[F.avg(outs[c]).alias(outs[c]) for c in mappings])).scalar()
    return coded.withColumns({t: F.coalesce(F.col(t), means.getField(t)) for t in outs.values()})


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``cols`` (all columns by default)."""
    return df.na.drop(how="any", subset=list(cols) if cols is not None else None)


def row_mean(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    """Per-row mean of ``cols`` skipping nulls; null when all are null."""
    total = sum((F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols), F.lit(0.0))
    present = sum((F.when(F.col(c).isNotNull(), 1).otherwise(0) for c in cols), F.lit(0))
    return df.withColumn(out, F.try_divide(total, present.cast("double")))


def band_scores(df: DataFrame, col: str, out: str, edges: Sequence[float], labels: Sequence[str],
                default: str) -> DataFrame:
    """Right-closed score bands, ``default`` for everything else."""
    return df.withColumn(out, band(col, edges, labels, default))


def column_kinds(df: DataFrame) -> list[tuple[str, int, str]]:
    """``(name, position, kind)`` for the numeric and text columns of ``df``."""
    out = []
    for i, f in enumerate(df.schema.fields, start=1):
        if isinstance(f.dataType, NumericType):
            out.append((f.name, i, "numeric"))
        elif isinstance(f.dataType, StringType):
            out.append((f.name, i, "categorical"))
    return out
