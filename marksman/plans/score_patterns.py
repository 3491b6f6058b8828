"""Combinations of circumstances that go with low exam scores.

A pattern is a set of labels such as ``family_income=low & internet_access=no``.
It is kept if enough students have it and their mean score lies clearly below
that of every pattern with one label less, so each label in it counts.

Students are first summed per combination of frequent labels.  However many
there are, what is searched has one row per combination.  Patterns then grow by
one label a step, from the frequent ones of the step before.  A student has at
most ``2^attributes`` patterns, so at most ``2^attributes * 100 / percent`` are
frequent (409,600 for 13 attributes at 2%); only those reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marksman.functions.text import normalized_label
from marksman.operators.scale import materialize, new_run_dir
from marksman.plans.warehouse import WarehouseRun, records_path
from marksman.sources import records as rec

#: Combinations that a task counts at once.
BLOCK_ROWS = 500_000

Pattern = tuple[int, ...]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= BLOCK_ROWS:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _count_longer(patterns: list[Pattern], place: list[int]):
    """Count students and scores of every pattern that adds a later attribute's label to one of ``patterns``.

    ``patterns`` is sorted, so neighbours share their first labels and the rows that have them.
    ``place`` gives the attribute of each label number.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            n, total = (block.column(c).to_numpy().astype(np.float64) for c in ("n", "total"))
            labels = block.column("labels").combine_chunks().flatten().to_numpy().reshape(len(n), -1)
            having: list[tuple[int, np.ndarray]] = []
            for number, pattern in enumerate(patterns):
                shared = 0
                while shared < min(len(having), len(pattern)) and having[shared][0] == pattern[shared]:
                    shared += 1
                del having[shared:]
                for label in pattern[shared:]:
                    rows = having[-1][1] if having else np.arange(len(n))
                    having.append((label, rows[labels[rows, place[label]] == label]))
                rows = having[-1][1]
                later = labels[rows, place[pattern[-1]] + 1 :]
                students, scores = (
                    np.bincount(later.ravel(), np.repeat(x[rows], later.shape[1]), len(place)).astype(np.int64) for x in (n, total)
                )
                students[0] = 0
                found = np.flatnonzero(students)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), number, np.int32)), pa.array(found.astype(np.int32)),
                     pa.array(students[found]), pa.array(scores[found])],
                    ["pattern", "label", "n", "total"],
                )

    return count


def frequent_patterns(df: DataFrame, attributes: list[str], score: str, percent: int) -> tuple[list[str], dict[Pattern, tuple[int, int]]]:
    """Label texts by number, and each frequent pattern's rows and score sum in hundredths.

    A pattern lists label numbers in the order of ``attributes``; the empty one stands for all
    rows.  ``score`` has two decimals at most and no nulls.  Null labels belong to no pattern.
    """
    spark = df.sparkSession
    points = (F.col(score) * 100).cast("long")
    rows = df.select(points.alias("points"), *[normalized_label(a).alias(a) for a in attributes])
    everyone = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("points"), F.lit(0)).alias("total")).first()
    found: dict[Pattern, tuple[int, int]] = {(): (everyone["n"], everyone["total"])}
    enough = F.col("n") * 100 >= percent * everyone["n"]

    pairs = F.array(*[F.struct(F.lit(i).alias("place"), F.col(a).alias("label")) for i, a in enumerate(attributes)])
    single = (
        rows.select("points", F.explode(pairs).alias("p")).where(F.col("p.label").isNotNull())
        .groupBy("p.place", "p.label").agg(F.count("*").alias("n"), F.sum("points").alias("total"))
        .where(enough).orderBy("place", "label").collect()
    )
    names, place = [""], [-1]
    for r in single:
        found[(len(names),)] = (r["n"], r["total"])
        names.append(f"{attributes[r['place']]}={r['label']}")
        place.append(r["place"])

    def number_of(i: int, attribute: str):
        numbers = {r["label"]: k for k, r in enumerate(single, 1) if r["place"] == i}
        if not numbers:
            return F.lit(0)
        return F.coalesce(F.element_at(F.map_from_arrays(F.lit(list(numbers)), F.lit(list(numbers.values()))), F.col(attribute)), F.lit(0))

    labels = F.array(*[number_of(i, a) for i, a in enumerate(attributes)])
    combinations = rows.groupBy(labels.alias("labels")).agg(F.count("*").alias("n"), F.sum("points").alias("total"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    combinations = materialize(combinations.repartition(tasks), new_run_dir(spark, "score_patterns"))

    last = [p for p in found if p]
    while last:
        longer = combinations.mapInArrow(_count_longer(last, place), "pattern int, label int, n long, total long")
        longer = longer.groupBy("pattern", "label").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where(enough)
        step = {(*last[r["pattern"]], r["label"]): (r["n"], r["total"]) for r in longer.collect()}
        found |= step
        last = sorted(step)
    return names, found


def low_scoring(df: DataFrame, attributes: list[str], score: str, percent: int = 2, points_below: int = 25) -> DataFrame:
    """Patterns of at least ``percent`` of the rows whose mean score lies ``points_below`` hundredths
    or more below that of every pattern with one label less.

    Both are judged on whole numbers, so nothing is lost to rounding.
    """
    names, found = frequent_patterns(df, attributes, score, percent)

    def below(pattern: Pattern, i: int) -> bool:
        (n, total), (n_all, total_all) = found[pattern], found[pattern[:i] + pattern[i + 1 :]]
        return total * n_all + points_below * n * n_all <= total_all * n

    kept = [
        (" & ".join(names[label] for label in pattern), len(pattern), n, total / (100 * n))
        for pattern, (n, total) in found.items() if pattern and all(below(pattern, i) for i in range(len(pattern)))
    ]
    return df.sparkSession.createDataFrame(kept, "pattern string, items int, records long, mean_exam_score double")


def low_score_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of circumstances whose students score lower than any part of the combination explains."""
    cleaned = WarehouseRun(spark, records_path(tables_dir)).cleaned_stored
    return low_scoring(cleaned.where(F.col("exam_score").isNotNull()), rec.TEXT_COLUMNS, "exam_score")
