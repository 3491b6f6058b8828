"""Deal documents into shards that all have the corpus's mixture of sources.

Each source's rows are shuffled by a seeded hash and ranked, and a row's rank
divided by the size of its source tells how far into the source it stands.  All
rows sorted by that fraction interleave the sources in proportion, so any stretch
of them holds the mixture, and shards are stretches of equal length.

Ranks come from positions in globally sorted rows, to which each partition adds
one count.  No source meets in one task, however large it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksman.operators.scale import broadcast_if_small, materialize, new_run_dir, with_positions


def interleaved_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, from 0).

    Shards differ by at most one row, and by a few rows in what they hold of each
    ``source``.  Null is a source of its own.  Rows that repeat a ``doc_id`` are dealt
    like any others.  Columns named ``shard`` or ``slot`` are replaced; all others
    travel through both sorts, so leave long texts out where only places are needed.
    """
    run_dir = new_run_dir(docs.sparkSession, "sharding")
    payload = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")])
    rows = materialize(
        docs.select("source", F.xxhash64(F.lit(seed), "doc_id").alias("turn"), "doc_id", payload.alias("row")), f"{run_dir}/rows"
    )
    shuffled = with_positions(rows, [F.col("source"), F.col("turn"), F.col("doc_id")], "position", f"{run_dir}/shuffled")
    sources = materialize(
        shuffled.groupBy(F.col("source").alias("of")).agg(F.min("position").alias("first"), F.count("*").alias("n")), f"{run_dir}/sources"
    )
    total = sources.agg(F.sum("n")).first()[0] or 0

    depth = (F.col("position") - F.col("first") + 0.5) / F.col("n")
    spread = shuffled.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("of"))).select("row", "turn", "doc_id", depth.alias("depth"))
    order = [F.col("depth"), F.col("turn"), F.col("doc_id")]
    place = F.col("place") - 1
    # shard s starts at the first place whose share of all places reaches s / shards
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (
        with_positions(spread, order, "place", f"{run_dir}/spread")
        .withColumn("shard", F.expr(f"((place - 1) * {shards}) div {max(total, 1)}"))
        .select("row.*", F.col("shard").cast("int").alias("shard"), (place - start).alias("slot"))
    )


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write dealt documents to ``path``, which must not exist yet: a folder per shard, its files in slot order."""
    order = [F.col("shard"), F.col("slot")]
    dealt.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("shard").parquet(path)
