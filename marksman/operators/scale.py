"""Helpers that keep plans safe at cluster scale.

* ``shared_dir`` finds the shared folder named by ``spark.checkpoint.dir``; an
  unset setting is filled only for a local session, never on a cluster.
* ``materialize`` writes an intermediate result as Parquet under that folder
  and reads it back, cutting lineage so a lost executor recomputes one stage,
  not the whole job.
* ``broadcast_if_small`` broadcasts a side only after counting it against a
  row limit, and otherwise leaves the join to a shuffle (and adaptive
  execution's skew handling).
* ``task_count`` says into how many tasks to deal rows that each task keeps in
  memory, so that a task's memory does not grow with the table.
* ``with_positions`` numbers rows 1..n in a global order without moving all
  rows into one task.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Broadcast sides above this many rows are joined by shuffle instead.
DEFAULT_BROADCAST_ROWS = 200_000

#: Rows that one task may hold in a hash table.
ROWS_PER_TASK = 1_000_000

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def shared_dir(spark: SparkSession) -> str:
    """The shared scratch folder of the session (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        base = tempfile.mkdtemp(prefix="marksman-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/marksman/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, which must not exist yet, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True if ``df`` has at most ``max_rows`` rows.

    Counting runs a job, so pass an already materialised frame.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for ``df`` if it has at most ``max_rows`` rows."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def task_count(df: DataFrame) -> int:
    """Number of tasks that hold ``ROWS_PER_TASK`` rows of ``df`` each.  Counts ``df``, which is cheap for stored tables."""
    return df.count() // ROWS_PER_TASK + 1


def with_positions(df: DataFrame, order: list[Column], name: str, work_dir: str) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order``.

    Rows are range-partitioned and sorted within partitions, tagged with
    ``monotonically_increasing_id`` (partition index in the high bits, row index
    in the low bits) and written once to ``work_dir`` so the tags are fixed.
    Per-partition counts (one row per partition) give each partition's offset.
    Ties in ``order`` get distinct, arbitrary positions.
    """
    spark = df.sparkSession
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_tag", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged, work_dir).withColumn(
        "_part", F.shiftrightunsigned("_tag", _ROW_BITS)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # one row per partition, so the broadcast is bounded by the partition count
    out = tagged.join(F.broadcast(offsets), "_part")
    pos = F.col("_offset") + F.col("_tag").bitwiseAND((1 << _ROW_BITS) - 1) + 1
    return out.withColumn(name, pos).drop("_tag", "_part", "_offset")
