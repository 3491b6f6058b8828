"""The warehouse reports, computed from the published tables.

Each report reads the stored fact with the one or two columns it needs; the
dimensions it joins are counted before they are broadcast.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marksman.operators import modelling, stats
from marksman.operators.scale import broadcast_if_small


def _in_long_form(report: str, rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    groups = [F.col(key).cast("string") for key in keys] + [F.lit(None).cast("string")] * (2 - len(keys))
    return rows.select(
        F.lit(report).alias("report"), groups[0].alias("group_1"), groups[1].alias("group_2"),
        F.col(value).cast("double").alias("value"),
    )


def report_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All reports as ``report``, up to two group values as text, and ``value``."""
    fact, score = tables["fact_student_performance"], "exam_score"
    schools, resources = (broadcast_if_small(tables[name]) for name in ("dim_school", "dim_resources"))
    by_school = modelling.star_join(fact, schools, "school_id", "school_id")
    by_resources = modelling.star_join(fact, resources, "resource_id", "resource_id")
    medians = tables["dim_school"].join(fact.groupBy("school_id").agg(stats.lower_median(score).alias("m")), "school_id", "left")
    measures = ["hours_studied", "sleep_hours", "attendance", "previous_scores"]

    reports = [
        ("mean_exam_score", stats.mean_value(fact, score, "v"), []),
        ("mean_exam_score_high_income", stats.mean_value(fact.where("family_income = 100000"), score, "v"), []),
        ("exam_score_variance", stats.population_variance(fact, score, "v"), []),
        ("mean_score_by_gender", stats.group_mean(fact, ["gender"], score, "v"), ["gender"]),
        ("mean_score_by_income", stats.group_mean(fact, ["family_income"], score, "v"), ["family_income"]),
        ("mean_score_by_school_type", stats.group_mean(by_school, ["school_type"], score, "v"), ["school_type"]),
        ("median_score_by_school_type", medians.withColumnRenamed("m", "v"), ["school_type"]),
        ("gender_school_counts", stats.crosstab(by_school, ["gender", "school_type"], "v"), ["gender", "school_type"]),
        (
            "gender_involvement_counts",
            stats.crosstab(by_resources, ["gender", "parental_involvement"], "v"),
            ["gender", "parental_involvement"],
        ),
        (
            "measure_frequencies",
            stats.frequency_table(fact, measures, "decimal(5,2)").select("measure", F.col("value").alias("of"), F.col("n").alias("v")),
            ["measure", "of"],
        ),
    ]
    return functools.reduce(DataFrame.unionByName, [_in_long_form(name, rows, keys, "v") for name, rows, keys in reports])
