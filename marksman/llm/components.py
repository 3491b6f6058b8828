"""Connected components of a graph held as a table of links.

Alternating large-star and small-star steps rewrite the links until every node
points straight at the smallest node of its component.  Each round is a few
aggregates and joins, so no component, however large, meets in one task; rounds
are written to the shared folder, which cuts lineage.  The number of rounds
grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksman.operators.scale import materialize, new_run_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = down.groupBy("a").agg(F.min("b").alias("low"))
    moved = down.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.withColumnRenamed("low", "b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node reachable) for every node in ``links``
    (columns ``a`` and ``b``, no nulls) except the roots themselves."""
    run_dir = new_run_dir(links.sparkSession, "components")
    mark = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    links = materialize(links.where("a <> b").distinct(), f"{run_dir}/0")
    before, step = None, 0
    while (now := tuple(links.agg(*mark).first())) != before:
        before, step = now, step + 1
        links = materialize(_small_star(_large_star(links)), f"{run_dir}/{step}")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
