"""Staging keeps one row per record and hashes only rows whose id is repeated."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from frames import rows_of_spark
from marksman.sources import records as rec


def delivered(spark, ids: list[tuple[int | None, str]]):
    """Made-up records, given by id and school type; the other columns are null."""
    rows = spark.createDataFrame(ids, "record_id bigint, school_type string")
    others = {name: F.lit(None).cast(kind) for name, kind in rec.STAGING_COLUMNS if name != "school_type"}
    return rec.conform_records(rows.withColumns(others | {name: F.lit(None).cast("string") for name in rec.RECORD_METADATA}))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_unique_records_are_staged_without_a_shuffle(spark):
    staged = rec.staging_table(delivered(spark, [(1, "a"), (2, "a"), (3, None)]))
    assert staged.count() == 3
    assert "Exchange" not in plan_of(staged) and "Aggregate" not in plan_of(staged)


@pytest.mark.parametrize("most", [rec.MAX_REPEATED_IDS, 0])
def test_copies_are_staged_once(spark, monkeypatch, most):
    monkeypatch.setattr(rec, "MAX_REPEATED_IDS", most)
    rows = [(1, "a"), (1, "a"), (2, "b"), (3, None), (3, None), (4, "x" * 51), (5, "c"), (5, "d"), (None, "e"), (None, "e"), (None, "f")]
    staged = rec.stage_records(delivered(spark, rows), columns=["school_type"])
    want = {(i, t) for i, t in rows if t is None or len(t) <= 50}
    found = rows_of_spark(staged)
    assert len(found) == len(want) and set(found) == want
