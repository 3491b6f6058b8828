"""Every warehouse report against its plain-SQL statement, on the small and
the odd tables (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from frames import diff, duck, rows_of_spark, rows_of_sql
from marksman.plans import warehouse
from marksman.plans.warehouse_sql import WAREHOUSE_SQL

ORDERED = {"gender_involvement_counts", "measure_frequencies"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = f"{data_root}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(WAREHOUSE_SQL))
def test_report_matches_sql(spark, tables, name):
    path, con = tables
    got = rows_of_spark(getattr(warehouse, name)(spark, path))
    want = rows_of_sql(con, WAREHOUSE_SQL[name])
    assert diff(got, want, ordered=name in ORDERED) is None
