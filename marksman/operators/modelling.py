"""Dimensional modelling and joins.

Dimension members are the distinct attribute tuples of the cleaned rows.  All
dimensions are built in one pass: each row is exploded into one tuple per
dimension and ``distinct`` collapses them with map-side partial aggregation,
so the shuffle carries at most (distinct tuples x tasks) rows whatever the
data size.  Surrogate keys are numbered per dimension by a window partitioned
on the dimension name; its input is the distinct member set, whose size is set
by the label vocabulary, not by the number of records.

Lookups join the large side to members that were materialised and counted, so
they are broadcast only with a known row count (``broadcast_if_small``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def _sort_parts(df: DataFrame, attr: str) -> tuple[Column, Column]:
    """(numeric sort key or null, text of the value) for one attribute."""
    kind = df.schema[attr].dataType
    text = F.col(attr).cast("string")
    num = F.col(attr).cast("double") if isinstance(kind, NumericType) else F.lit(None).cast("double")
    return num, text


def build_dimensions(df: DataFrame, dims: Sequence[tuple[str, Sequence[str]]], max_attrs: int = 2) -> DataFrame:
    """Members of several dimensions in long form.

    ``dims`` is ``[(name, [attr, ...]), ...]`` with at most ``max_attrs``
    attributes each.  Output: ``dimension, dim_key, attr1 .. attrN`` with values
    as text (numbers as plain text).  Members are numbered 1, 2, ... per
    dimension in ascending tuple order, numbers numerically, text by code
    point, nulls first; null is a member like any value.
    """
    tuples = []
    for name, attrs in dims:
        if len(attrs) > max_attrs:
            raise ValueError(f"dimension {name} has more than {max_attrs} attributes")
        fields = [F.lit(name).alias("dimension")]
        for i in range(max_attrs):
            if i < len(attrs):
                num, text = _sort_parts(df, attrs[i])
            else:
                num, text = F.lit(None).cast("double"), F.lit(None).cast("string")
            fields += [num.alias(f"num{i + 1}"), text.alias(f"attr{i + 1}")]
        tuples.append(F.struct(*fields))
    members = df.select(F.explode(F.array(*tuples)).alias("t")).select("t.*").distinct()
    order = []
    for i in range(max_attrs):
        order += [F.col(f"num{i + 1}").asc_nulls_first(), F.col(f"attr{i + 1}").asc_nulls_first()]
    keyed = members.withColumn(
        "dim_key", F.row_number().over(Window.partitionBy("dimension").orderBy(*order)).cast("bigint")
    )
    return keyed.select("dimension", "dim_key", *[f"attr{i + 1}" for i in range(max_attrs)])


def dimension_of(members: DataFrame, name: str, key: str, attrs: Sequence[str]) -> DataFrame:
    """One dimension from the long form, keyed ``key``, attributes as text."""
    return members.where(F.col("dimension") == name).select(
        F.col("dim_key").alias(key), *[F.col(f"attr{i + 1}").alias(a) for i, a in enumerate(attrs)]
    )


def lookup_key(df: DataFrame, dim: DataFrame, on: Sequence[tuple[Column, str]], key: str,
               broadcast: bool = False) -> DataFrame:
    """Left join adding ``dim[key]`` where every ``(expr over df, dim column)``
    pair is equal (plain ``=``, so a null never matches).  Members are unique
    per tuple, so no row is added or dropped.  ``broadcast`` ships ``dim`` to
    every task; pass it only for a dimension whose size was checked."""
    side = dim.select(F.col(key).alias("_lk_key"), *[F.col(c).alias(f"_lk_{i}") for i, (_, c) in enumerate(on)])
    if broadcast:
        side = F.broadcast(side)
    cond = None
    for i, (expr, _) in enumerate(on):
        c = expr == F.col(f"_lk_{i}")
        cond = c if cond is None else cond & c
    joined = df.join(side, cond, "left").drop(*[f"_lk_{i}" for i in range(len(on))])
    return joined.withColumnRenamed("_lk_key", key)


def star_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Inner join of facts to their dimension rows; facts without one drop out."""
    return fact.join(dim, fact[fact_key] == dim[dim_key], "inner")


def merge_on_attributes(left: DataFrame, right: DataFrame, by: Sequence[str],
                        suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Inner many-to-many join where every ``by`` column is equal, null equal to
    null.  Output: the ``by`` columns once, then the other left columns, then the
    other right columns; clashing names take the suffixes."""
    l_rest = [c for c in left.columns if c not in by]
    r_rest = [c for c in right.columns if c not in by]
    clash = set(l_rest) & set(r_rest)
    lft, rgt = left.alias("_l"), right.alias("_r")
    cond = None
    for c in by:
        e = F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}"))
        cond = e if cond is None else cond & e
    return lft.join(rgt, cond, "inner").select(
        *[F.col(f"_l.{c}").alias(c) for c in by],
        *[F.col(f"_l.{c}").alias(c + suffixes[0] if c in clash else c) for c in l_rest],
        *[F.col(f"_r.{c}").alias(c + suffixes[1] if c in clash else c) for c in r_rest],
    )


def count_matches(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Row count of ``merge_on_attributes`` without building the pairs: count
    each tuple per side (partial aggregation), join the counts null-safely and
    sum the products."""
    lc = left.groupBy(*by).agg(F.count(F.lit(1)).alias("_nl"))
    rc = right.groupBy(*by).agg(F.count(F.lit(1)).alias("_nr"))
    lft, rgt = lc.alias("_l"), rc.alias("_r")
    cond = None
    for c in by:
        e = F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}"))
        cond = e if cond is None else cond & e
    pairs = lft.join(rgt, cond, "inner").select((F.col("_nl") * F.col("_nr")).alias("_p"))
    return pairs.agg(F.coalesce(F.sum("_p"), F.lit(0)).cast("bigint").alias("matches"))
