"""Chart tables: the numbers a plot shows, computed on the cluster.

Each operator returns a small, bounded table (bins, grid points, groups), so
only that table needs to reach a plotting client.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marksman.functions.bins import Bins, bin_of, equal_bins, lower_edge
from marksman.functions.numeric import plain_number_text
from marksman.operators.stats import interpolated_quantiles, ranked_values


def cohort_crosstabs(df: DataFrame, cohort_col: str, cohorts: Sequence[str],
                     pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Two-way counts ``(cohort, x_name, x_value, hue_name, hue_value, n)`` for
    every ``(x, hue)`` pair within each cohort, from one scan: each row is
    expanded into its pairs and one aggregate counts them all.  Values are
    text; numbers in shortest form."""
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}

    def text(c: str):
        return plain_number_text(c) if types[c] in ("double", "float", "decimal", "integer", "long") else F.col(c)

    entries = F.array(
        *[
            F.struct(
                F.lit(x).alias("x_name"), text(x).alias("x_value"), F.lit(h).alias("hue_name"), text(h).alias("hue_value")
            )
            for x, h in pairs
        ]
    )
    return (
        df.where(F.col(cohort_col).isin(list(cohorts)))
        .select(F.col(cohort_col).alias("cohort"), F.explode(entries).alias("e"))
        .groupBy("cohort", "e.x_name", "e.x_value", "e.hue_name", "e.hue_value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _finite(col: str) -> Column:
    """The column as doubles; numbers too large for one, which no axis can hold, become null."""
    x = F.col(col).cast("double")
    return F.when(F.abs(x) < math.inf, x)


def _axes(df: DataFrame, cols: Sequence[str], bins: int) -> dict[str, Bins]:
    """Bins of each column over its finite values; columns without any are left out."""
    found = df.agg(*[F.struct(F.min(_finite(c)).alias("lowest"), F.max(_finite(c)).alias("highest")).alias(c) for c in cols]).first()
    return {c: equal_bins(found[c]["lowest"], found[c]["highest"], bins) for c in cols if found[c]["lowest"] is not None}


def histogram_equal_width(df: DataFrame, col: str, bins: int = 100) -> DataFrame:
    """Equal-width bins from min to max, last bin closed, empty bins kept.

    Values are placed exactly, whatever their size and number of decimals.  If
    min equals max the range is widened by 0.5 each side.  Density is
    ``n_in_bin / (n * width)``.  Null and infinite values are in no bin.
    """
    spark = df.sparkSession
    axis = _axes(df, [col], bins).get(col)
    if axis is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, n_in_bin bigint, density double")
    x = _finite(col)
    counts = df.where(x.isNotNull()).groupBy(bin_of(x, axis).alias("bin")).agg(F.count(F.lit(1)).alias("n_in_bin"))
    n = counts.agg(F.sum("n_in_bin")).scalar()
    lower = lower_edge(F.col("bin"), axis)
    return (
        spark.range(bins)
        .select(F.col("id").cast("int").alias("bin"))
        .join(F.broadcast(counts), "bin", "left")  # at most `bins` rows
        .select(
            "bin",
            lower.alias("lower"),
            (lower + F.lit(axis.width)).alias("upper"),
            F.coalesce(F.col("n_in_bin"), F.lit(0)).cast("bigint").alias("n_in_bin"),
        )
        .withColumn("density", F.col("n_in_bin") / (n * F.lit(axis.width)))
    )


def kernel_density(df: DataFrame, col: str, points: int = 200, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density on a grid of ``points`` from min - cut*h to
    max + cut*h, bandwidth h = stddev_samp * n^(-1/5) (Scott's rule).

    Values are first reduced to distinct ``(value, count)``; each distinct
    value then adds its contributions to all grid points as one array, and
    the arrays are summed per grid point with partial aggregation.  Work is
    distinct values x points; no rows are paired with each other.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = vals.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("mn"), F.max("v").alias("mx")
    ).select(
        "n",
        (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
        "mn",
        "mx",
    )
    row = stats.first()
    if not row["n"] or row["h"] is None or not row["h"] > 0:
        return df.sparkSession.createDataFrame([], "point int, x double, density double")
    n, h = F.lit(float(row["n"])), F.lit(float(row["h"]))
    lo = F.lit(row["mn"] - cut * row["h"])
    hi = F.lit(row["mx"] + cut * row["h"])
    step = (hi - lo) / F.lit(float(points - 1))
    counted = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    contrib = F.transform(
        grid,
        lambda i: F.col("c") * F.exp(-F.pow((lo + i * step - F.col("v")) / h, 2) / F.lit(2.0)),
    )
    summed = (
        counted.select(F.posexplode(contrib).alias("point", "k"))
        .groupBy("point")
        .agg(F.sum("k").alias("k"))
    )
    norm = n * h * F.lit(math.sqrt(2 * math.pi))
    return summed.select(
        F.col("point").cast("int").alias("point"),
        (lo + F.col("point") * step).alias("x"),
        (F.col("k") / norm).alias("density"),
    )


def histogram_edges(df: DataFrame, col: str, edges: Sequence[float]) -> DataFrame:
    """Counts for bins [e_i, e_i+1), the last closed; outside values ignored;
    empty bins give 0."""
    spark = df.sparkSession
    x = F.col(col).cast("double")
    idx = None
    last = len(edges) - 2
    for i in range(len(edges) - 1):
        upper_ok = x <= F.lit(float(edges[i + 1])) if i == last else x < F.lit(float(edges[i + 1]))
        cond = (x >= F.lit(float(edges[i]))) & upper_ok
        idx = F.when(cond, F.lit(i)) if idx is None else idx.when(cond, F.lit(i))
    counts = df.select(idx.alias("i")).where(F.col("i").isNotNull()).groupBy("i").agg(F.count(F.lit(1)).alias("n"))
    bins = spark.createDataFrame(
        [(i, float(edges[i]), float(edges[i + 1])) for i in range(len(edges) - 1)],
        "i int, bin_lower double, bin_upper double",
    )
    return (
        bins.join(F.broadcast(counts), "i", "left")  # at most one row per bin
        .select("bin_lower", "bin_upper", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
        .orderBy("bin_lower")
    )


def box_stats(df: DataFrame, cols: Sequence[str], whis: float = 1.5) -> DataFrame:
    """Per column: interpolated quartiles, whiskers at the most extreme values
    within ``whis`` IQR of the box, and the count of values beyond them.

    The rows are read once, to count equal values.  Quartiles, whiskers and outliers
    come from these counts.
    """
    counts = ranked_values(df, cols)
    q = interpolated_quantiles(counts, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    fenced = counts.join(F.broadcast(q), "column_name")  # one row per column
    inside = F.col("v").between(F.col("q1") - F.lit(whis) * iqr, F.col("q3") + F.lit(whis) * iqr)
    # the box lies inside the fences, so values beyond a whisker are those outside the fences
    return fenced.groupBy("column_name", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("v"))).alias("whisker_high"),
        F.sum(F.when(inside, F.lit(0)).otherwise(F.col("n"))).cast("bigint").alias("outliers"),
    )


def scatter_points(df: DataFrame, xs: Sequence[str], y: str) -> DataFrame:
    """Distinct ``(x, y)`` points with multiplicity for each x column."""
    pairs = F.array(
        *[F.struct(F.lit(x).alias("x_name"), F.col(x).cast("double").alias("x")) for x in xs]
    )
    return (
        df.select(F.explode(pairs).alias("p"), F.col(y).cast("double").alias("y"))
        .groupBy("p.x_name", "p.x", "y")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def scatter_grid(df: DataFrame, xs: Sequence[str], y: str, cells: int = 100) -> DataFrame:
    """Rows per cell of a grid of ``cells`` by ``cells`` over each x column and ``y``.

    The grid bounds the result, however many distinct points there are.  Axes are cut
    as in ``histogram_equal_width``; cells without rows are left out, and so are rows
    with a null or infinite coordinate.
    """
    axes = _axes(df, [*xs, y], cells)
    schema = "x_name string, x_bin int, y_bin int, x_lower double, y_lower double, n bigint"
    plots = [
        F.struct(F.lit(x).alias("x_name"), bin_of(_finite(x), axes[x]).alias("x_bin"), _finite(x).isNotNull().alias("drawn"))
        for x in xs if x in axes
    ]
    if not plots or y not in axes:
        return df.sparkSession.createDataFrame([], schema)
    counted = (
        df.where(_finite(y).isNotNull())
        .select(F.explode(F.array(*plots)).alias("p"), bin_of(_finite(y), axes[y]).alias("y_bin"))
        .where("p.drawn")
        .groupBy("p.x_name", "p.x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    x_lower = F.coalesce(*[F.when(F.col("x_name") == x, lower_edge(F.col("x_bin"), axes[x])) for x in xs if x in axes])
    return counted.select("x_name", "x_bin", "y_bin", x_lower.alias("x_lower"), lower_edge(F.col("y_bin"), axes[y]).alias("y_lower"), "n")


def index_profile(positioned: DataFrame, position_col: str, col: str, bucket: int) -> DataFrame:
    """Count, min, mean and max of ``col`` per block of ``bucket`` consecutive
    positions (1-based ``position_col``)."""
    b = F.floor((F.col(position_col) - 1) / F.lit(bucket)).cast("bigint")
    x = F.col(col).cast("double")
    return positioned.groupBy(b.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(x).alias("min_exam_score"),
        F.avg(x).alias("mean_exam_score"),
        F.max(x).alias("max_exam_score"),
    )


def bar_values(df: DataFrame, by: str, col: str, out: str) -> DataFrame:
    """Mean of ``col`` per ``by`` value, ordered by ``by``."""
    return df.groupBy(by).agg(F.avg(F.col(col).cast("double")).alias(out)).orderBy(F.col(by).asc_nulls_first())
