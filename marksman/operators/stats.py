"""Aggregations and statistics.

Everything is a built-in aggregate with map-side partial aggregation; skewed
groups (one school may hold a third of all rows) therefore shuffle one partial
state per task, not their rows.  Exact quantiles keep one counter per distinct
value per group, which is bounded for the decimal(5,2) scores of the warehouse;
for unbounded columns use the ``approx`` variants (``percentile_approx``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marksman.functions.numeric import correlation
from marksman.operators.scale import materialize, new_run_dir


def mean_value(df: DataFrame, col: str, out: str) -> DataFrame:
    """One row: mean of ``col`` (null when there are no values)."""
    return df.agg(F.avg(F.col(col).cast("double")).alias(out))


def population_variance(df: DataFrame, col: str, out: str) -> DataFrame:
    """One row: variance with divisor n (0 for one row, null for none)."""
    return df.agg(F.var_pop(F.col(col).cast("double")).alias(out))


def group_mean(df: DataFrame, by: Sequence[str], col: str, out: str, with_count: bool = False) -> DataFrame:
    """Mean of ``col`` per group (null keys form a group)."""
    aggs = [F.avg(F.col(col).cast("double")).alias(out)]
    if with_count:
        aggs.insert(0, F.count(F.lit(1)).alias("n"))
    return df.groupBy(*by).agg(*aggs)


def crosstab(df: DataFrame, by: Sequence[str], out: str = "n") -> DataFrame:
    """Long-form counts per combination present, ordered by the keys (nulls first)."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(out)).orderBy(*[F.col(c).asc_nulls_first() for c in by])


def lower_median(col: str):
    """Aggregate: the sorted value at zero-based position floor((n - 1) / 2)."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{col}`)")


def ranked_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name``, value ``v``, its count ``n`` and how many rows lie ``before`` it, per column.

    Equal values are counted before they travel.  The counts are range-partitioned, so a
    column with any number of distinct values spreads over many tasks; each partition adds
    one subtotal per column.  Nulls are left out.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])
    counts = df.select(F.explode(pairs).alias("p")).where("p.v IS NOT NULL").groupBy("p.column_name", "p.v").agg(F.count("*").alias("n"))
    order = ["column_name", "v"]
    spread = counts.repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    stored = materialize(spread, new_run_dir(df.sparkSession, "ranked_values"))

    def earlier(window) -> Column:
        return F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    parts = stored.groupBy("column_name", "part").agg(F.sum("n").alias("n"))
    offsets = parts.select("column_name", "part", earlier(Window.partitionBy("column_name").orderBy("part")).alias("offset"))
    within = earlier(Window.partitionBy("column_name", "part").orderBy("v"))
    # one row per column and partition
    return (
        stored.withColumn("within", within)
        .join(F.broadcast(offsets), ["column_name", "part"])
        .select("column_name", "v", "n", (F.col("within") + F.col("offset")).alias("before"))
    )


def interpolated_quantiles(ranked: DataFrame, probs: Mapping[str, float]) -> DataFrame:
    """``column_name`` and one linearly interpolated quantile per name, searched by rank in ``ranked_values``."""
    totals = ranked.groupBy("column_name").agg(F.sum("n").alias("total"))

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("before") <= rank) & (rank < F.col("before") + F.col("n")), F.col("v")))

    found, out = [], []
    for name, p in probs.items():
        place = (F.col("total") - 1) * F.lit(p)
        found += [at(F.floor(place)).alias(f"{name}_low"), at(F.ceil(place)).alias(f"{name}_high"), F.max(place - F.floor(place)).alias(f"{name}_part")]
        low, high, part = (F.col(f"{name}_{x}") for x in ("low", "high", "part"))
        out.append(F.when(low == high, low).otherwise((1 - part) * low + part * high).alias(name))
    # one row per column
    return ranked.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(*found).select("column_name", *out)


def frequency_table(df: DataFrame, cols: Sequence[str], value_type: str) -> DataFrame:
    """``(measure, value, n)`` for several columns from one scan, ordered by
    measure and value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast(value_type).alias("value")) for c in cols])
    return (
        df.select(F.explode(pairs).alias("p"))
        .groupBy("p.measure", "p.value")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("measure", F.col("value").asc_nulls_first())
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value, n)`` per non-null value of each column, largest
    count first, ties by value."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    return (
        df.select(F.explode(pairs).alias("p"))
        .where(F.col("p.value").isNotNull())
        .groupBy("p.column_name", "p.value")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("column_name", F.desc("n"), "value")
    )


def value_shares(df: DataFrame, charts: Sequence[tuple[str, str]], cohort_col: str | None = None) -> DataFrame:
    """Percent of rows per value for each ``(cohort, column)`` chart.

    Cohort ``'all'`` takes every row; another cohort takes rows whose
    ``cohort_col`` equals it.  Counts are aggregated first and the window that
    turns them into shares runs over the aggregated rows only.
    """
    entries = []
    for cohort, col in charts:
        member = F.lit(True) if cohort == "all" else (F.col(cohort_col) == F.lit(cohort))
        entries.append(
            F.when(
                member,
                F.struct(
                    F.lit(cohort).alias("cohort"),
                    F.lit(col).alias("column_name"),
                    F.col(col).cast("string").alias("value"),
                ),
            )
        )
    counted = (
        df.select(F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("e"))
        .groupBy("e.cohort", "e.column_name", "e.value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = F.sum("n").over(Window.partitionBy("cohort", "column_name"))
    return counted.withColumn("percent", F.lit(100.0) * F.col("n") / total)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(col_x, col_y, r)`` for every ordered pair of columns without nulls, from
    one aggregate of each column's variance and each pair's covariance; the
    diagonal is 1 unless the column is constant."""
    places = {c: i for i, c in enumerate(cols)}
    moments = df.agg(*[
        F.covar_pop(F.col(x).cast("double"), F.col(y).cast("double")).alias(f"m{i}_{places[y]}")
        for i, x in enumerate(cols) for y in cols[i:]
    ])

    def r(i: int, j: int):
        spread = [F.col(f"m{k}_{k}") for k in (i, j)]
        return F.when(spread[0] > 0, F.lit(1.0)) if i == j else correlation(F.col(f"m{i}_{j}"), *spread)

    cells = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            cells.append(
                F.struct(F.lit(x).alias("col_x"), F.lit(y).alias("col_y"), r(min(i, j), max(i, j)).alias("r"))
            )
    return moments.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def rank_correlations(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Columns ranked by signed r with ``target`` (descending, nulls last,
    ties by name).  The target itself is included."""
    rows = correlation_matrix(df, cols).where(F.col("col_y") == target).select(F.col("col_x").alias("column_name"), "r")
    # one row per column: a window without partition over a handful of rows
    order = Window.orderBy(F.desc_nulls_last("r"), F.asc("column_name"))
    return rows.withColumn("rank", F.row_number().over(order).cast("int"))


def approx_group_quantiles(df: DataFrame, by: Sequence[str], col: str, probs: Sequence[float],
                           names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles per group (``percentile_approx``:
    a mergeable sketch, rank error at most n / accuracy)."""
    q = F.percentile_approx(F.col(col), list(probs), accuracy)
    return (
        df.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(*by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
    )


def linear_fit(df: DataFrame, y: str, xs: Sequence[str]) -> tuple[list[str], list[float | None]]:
    """Least-squares coefficients of ``y ~ 1 + xs``.

    One aggregate computes the means and the population co-moments of every
    pair (``covar_pop`` merges partial states with a numerically stable update),
    so only a (k+1) x (k+1) summary leaves the cluster.  The centred normal
    equations are solved on the driver; a design that is not of full rank, or
    fewer rows than coefficients, gives null coefficients.
    """
    k = len(xs)
    cols = list(xs) + [y]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]
    for i in range(k + 1):
        for j in range(i, k + 1):
            aggs.append(F.covar_pop(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).first()
    terms = ["intercept", *xs]
    n = row["n"]
    if n is None or n < k + 1:
        return terms, [None] * (k + 1)
    cov = np.zeros((k + 1, k + 1))
    for i in range(k + 1):
        for j in range(i, k + 1):
            v = row[f"c{i}_{j}"]
            cov[i, j] = cov[j, i] = np.nan if v is None else v
    if np.isnan(cov).any():
        return terms, [None] * (k + 1)
    sxx, sxy = cov[:k, :k], cov[:k, k]
    scale = np.sqrt(np.diag(sxx))
    if np.any(scale == 0):
        return terms, [None] * (k + 1)
    corr = sxx / np.outer(scale, scale)
    if np.linalg.matrix_rank(corr, tol=1e-10) < k:
        return terms, [None] * (k + 1)
    beta = np.linalg.solve(sxx, sxy)
    means = np.array([row[f"m{i}"] for i in range(k + 1)])
    b0 = means[k] - float(beta @ means[:k])
    return terms, [float(b0), *[float(b) for b in beta]]
