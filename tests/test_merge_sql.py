"""The course merge and its pair count against their SQL statements."""

from __future__ import annotations

import pytest

from frames import diff, duck, rows_of_spark, rows_of_sql
from marksman.plans import merge
from marksman.plans.merge_sql import MERGE_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(MERGE_SQL))
def test_merge_matches_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    got = rows_of_spark(getattr(merge, name)(spark, path))
    want = rows_of_sql(duck(path), MERGE_SQL[name])
    assert diff(got, want) is None


def test_count_agrees_with_pairs(spark, data_root):
    path = f"{data_root}/odd"
    pairs = merge.course_merge(spark, path).count()
    assert merge.course_match_count(spark, path).first()["matches"] == pairs
