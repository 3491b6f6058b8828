"""Sets of tables that change in numbered steps and are read only when complete.

Each attempt at a step writes folders of its own, ``<table>/k=<number>/run=<name>``,
and ends with the same folder under ``commits``.  Readers look at committed
attempts only, so they never see half a step.  A step that stopped is tried again
under the same number and a new name; nothing is overwritten or deleted, and what
earlier attempts left stays until the tables' owner deletes it.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class Step(NamedTuple):
    """One attempt at a step."""

    k: int
    run: str

    def folder(self, target: str, name: str) -> str:
        return f"{target}/{name}/k={self.k}/run={self.run}"


def committed_steps(spark: SparkSession, target: str) -> list[Step]:
    """The committed steps in order."""
    try:
        marks = spark.read.parquet(f"{target}/commits")
    except AnalysisException:
        return []
    return sorted(Step(row["k"], row["run"]) for row in marks.select("k", "run").collect())


def committed(spark: SparkSession, target: str) -> int:
    """Number of the last committed step, -1 before the first."""
    steps = committed_steps(spark, target)
    return steps[-1].k if steps else -1


def next_step(spark: SparkSession, target: str) -> Step:
    """A new attempt at the step after the last committed one."""
    # the letter keeps the name from being read as a number
    return Step(committed(spark, target) + 1, f"r{uuid.uuid4().hex}")


def commit(spark: SparkSession, target: str, step: Step) -> None:
    """Make ``step`` visible to readers."""
    spark.range(1).write.parquet(step.folder(target, "commits"))


def read_table(spark: SparkSession, target: str, name: str, running: Step | None = None) -> DataFrame | None:
    """What all committed steps, and the ``running`` one if given, added to ``name`` (``None`` before the first)."""
    runs = [step.run for step in [*committed_steps(spark, target), *([running] if running else [])]]
    if not runs:
        return None
    return spark.read.parquet(f"{target}/{name}").where(F.col("run").isin(runs)).drop("k", "run")


def read_last(spark: SparkSession, target: str, name: str) -> DataFrame | None:
    """What the last committed step wrote to ``name`` (``None`` before the first)."""
    steps = committed_steps(spark, target)
    return spark.read.parquet(steps[-1].folder(target, name)) if steps else None
