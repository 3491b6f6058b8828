"""Data-quality checks and profiles.

Each check returns the offending rows (an empty result passes), so the checks
can be written as tables and read by people or by alerting.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from marksman.operators.scale import broadcast_if_small, materialize, new_run_dir


def duplicate_keys(df: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Attribute tuples held by more than one row, with their count; nulls group together."""
    return df.groupBy(*attrs).agg(F.count(F.lit(1)).alias("member_count")).where(F.col("member_count") > 1)


def orphan_keys(fact: DataFrame, keys: Mapping[str, DataFrame], id_col: str) -> DataFrame:
    """``(key_name, id)`` for every fact row whose key is null or matches no
    dimension key.  ``keys`` maps a fact key column to a one-column frame of the
    dimension's keys.

    Facts stay where they are.  The distinct keys that they use, counted before they travel,
    are compared with the dimensions; what is left, normally nothing, marks the facts.
    """
    spark = fact.sparkSession
    names = list(keys)
    pairs = F.array(*[F.struct(F.lit(k).alias("key_name"), F.col(k).cast("bigint").alias("key")) for k in names])
    known = functools.reduce(DataFrame.unionByName, [
        d.select(F.lit(k).alias("key_name"), F.col(d.columns[0]).cast("bigint").alias("key")) for k, d in keys.items()
    ])
    used = fact.select(F.explode(pairs).alias("p")).select("p.*").where("key IS NOT NULL").distinct()
    unknown = materialize(used.join(known, ["key_name", "key"], "left_anti"), new_run_dir(spark, "orphan_keys"))
    marked = unknown.withColumn("orphan", F.lit(True))
    used_by = fact.select(id_col, F.explode(pairs).alias("p")).select(id_col, "p.key_name", "p.key")
    found = used_by.join(broadcast_if_small(marked), ["key_name", "key"], "left")
    return found.where(F.col("key").isNull() | F.col("orphan")).select("key_name", id_col)


def domain_violations(df: DataFrame, non_negative: Sequence[str], allowed: Mapping[str, Sequence]) -> DataFrame:
    """Rows breaking any rule: a ``non_negative`` column below 0, or an
    ``allowed`` column outside its set.  Null breaks no rule."""
    rules: list[Column] = [F.coalesce(F.col(c) < 0, F.lit(False)) for c in non_negative]
    rules += [F.coalesce(~F.col(c).isin(list(vals)), F.lit(False)) for c, vals in allowed.items()]
    cond = rules[0]
    for r in rules[1:]:
        cond = cond | r
    return df.where(cond)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` per table; an empty table gives 0."""
    out = None
    for name, t in tables.items():
        part = t.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def table_info(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Shape and, per column, position, type name and non-null count."""
    cols = list(cols or df.columns)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in cols])
    info = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i).alias("position"),
                F.lit(types[c]).alias("data_type"),
                F.col(c).cast("bigint").alias("non_null"),
            )
            for i, c in enumerate(cols, start=1)
        ]
    )
    return wide.select(F.explode(info).alias("p"), F.col("_rows").cast("bigint").alias("total_rows")).select(
        "p.*", "total_rows", F.lit(len(cols)).alias("total_columns")
    )


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None, approx_accuracy: int | None = None) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column.

    Quartiles interpolate linearly (``percentile``, exact: it keeps one counter
    per distinct value and merges them map-side).  With ``approx_accuracy`` the
    quartiles come from ``percentile_approx`` instead, a bounded-memory sketch
    whose values are data values within ``1 / accuracy`` of the rank.
    """
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        q = (
            F.percentile_approx(x, [0.25, 0.5, 0.75], approx_accuracy)
            if approx_accuracy
            else F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        )
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(x).alias("count"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("std"),
                F.min(x).alias("min"),
                q.alias("q"),
                F.max(x).alias("max"),
            ).alias(c)
        )
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("d")).select(
        "d.column_name",
        "d.count",
        "d.mean",
        "d.std",
        "d.min",
        F.col("d.q")[0].alias("q25"),
        F.col("d.q")[1].alias("q50"),
        F.col("d.q")[2].alias("q75"),
        "d.max",
    )
