"""How the study factors bear on the exam score: their ranking, a prediction, and what schools add.

The jobs read the cleaned staging rows.  Factors are the staging columns other
than the score; labels compare without case and outer spaces.
"""

from __future__ import annotations

import json

import numpy as np

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marksman.functions.text import normalized_label
from marksman.operators.scale import materialize, new_run_dir
from marksman.plans.warehouse import PROFILE_ATTRS, WarehouseRun, clean_staging_rows, records_path
from marksman.sources import records as rec

FACTORS = [name for name in rec.STAGING_NAMES if name != "exam_score"]
NUMBERS = [name for name in FACTORS if name not in rec.TEXT_COLUMNS]


def explained_shares(df: DataFrame, factors: list[str], score: str) -> DataFrame:
    """Per factor the share of the score's variation that its values explain.

    The rows are reduced to one sum per factor and value before anything else,
    so a value that most rows share costs no more than any other.
    """
    labels = [
        F.struct(
            F.lit(name).alias("factor"),
            (normalized_label(name) if df.schema[name].dataType.simpleString() == "string" else F.col(name).cast("string")).alias("level"),
        )
        for name in factors
    ]
    x, total, n = F.col(score).cast("double"), F.col("total"), F.col("n")
    levels = (
        df.where(F.col(score).isNotNull())
        .select(F.explode(F.array(*labels)).alias("f"), x.alias("x"))
        .groupBy("f.factor", "f.level")
        .agg(F.count("*").alias("n"), F.sum("x").alias("total"), F.sum(F.col("x") * F.col("x")).alias("squares"),
             F.min("x").alias("low"), F.max("x").alias("high"))
    )
    known = levels.where(F.col("level").isNotNull()).groupBy("factor").agg(
        F.sum("n").alias("records"), F.count("*").alias("levels"),
        F.sum(total * total / n).alias("between"), F.sum("squares").alias("squares"),
        (F.sum("total") * F.sum("total") / F.sum("n")).alias("centre"),
        (F.max("high") > F.min("low")).alias("varies"),
    )
    share = (F.col("between") - F.col("centre")) / F.nullif(F.col("squares") - F.col("centre"), F.lit(0.0))
    names = df.sparkSession.createDataFrame([(name,) for name in factors], "factor string")
    return (
        names.join(known, "factor", "left")
        .select(
            "factor", F.coalesce("records", F.lit(0)).alias("records"), F.coalesce("levels", F.lit(0)).alias("levels"),
            F.when(F.col("varies"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), share))).alias("explained_share"),
        )
        .orderBy(F.desc_nulls_last("explained_share"), "factor")
    )


def predict_scores(known: DataFrame, asked: DataFrame, buckets: int = 4096) -> DataFrame:
    """``asked`` with ``predicted_exam_score`` from a linear model fitted to ``known``.

    Missing numbers count as the mean of ``known``; a missing label is a label.
    Labels are hashed to ``buckets`` places, so no vocabulary is gathered and one
    never seen in ``known`` adds nothing.  Without known rows predictions are null.
    """
    means = known.agg(F.count("*").alias("n"), *[F.avg(F.col(c).cast("double")).alias(c) for c in NUMBERS]).first()
    if not means["n"]:
        return asked.withColumn("predicted_exam_score", F.lit(None).cast("double"))
    inputs = {f"_{c}": F.coalesce(F.col(c).cast("double"), F.lit(means[c] or 0.0)) for c in NUMBERS}
    inputs |= {f"_{c}": F.coalesce(normalized_label(c), F.lit("")) for c in FACTORS if c not in NUMBERS}
    hasher = FeatureHasher(inputCols=list(inputs), outputCol="_features", numFeatures=buckets)
    fit = LinearRegression(featuresCol="_features", labelCol="_score", predictionCol="predicted_exam_score", solver="l-bfgs", regParam=1e-4)
    model = fit.fit(hasher.transform(known.withColumns(inputs)).select("_features", F.col("exam_score").cast("double").alias("_score")))
    return model.transform(hasher.transform(asked.withColumns(inputs))).select(*asked.columns, "predicted_exam_score")


def factor_influence_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All study factors by how much of the exam scores' variation they explain."""
    return explained_shares(WarehouseRun(spark, records_path(tables_dir)).cleaned, FACTORS, "exam_score")


def exam_score_prediction(spark: SparkSession, tables_dir: str, learn_before: str = "2025-01-01") -> DataFrame:
    """Predicted exam score of every student examined from ``learn_before`` on, learnt from the earlier ones."""
    run_dir = new_run_dir(spark, "score_prediction")
    staged = materialize(rec.stage_records(rec.read_records(spark, records_path(tables_dir)), keep=["exam_date"]), f"{run_dir}/staged")
    cleaned = materialize(clean_staging_rows(staged), f"{run_dir}/cleaned")
    early = F.col("exam_date") < F.lit(learn_before).cast("date")
    found = predict_scores(cleaned.where(early & F.col("exam_score").isNotNull()), cleaned.where(~early))
    return found.select("student_id", "exam_score", "predicted_exam_score")


def _labels_of(names: list[str]) -> Column:
    """Each row's labels as ``name=label`` texts; a missing label is one of its own."""
    return F.array(*[F.concat(F.lit(name), F.coalesce(F.concat(F.lit("="), normalized_label(name)), F.lit(""))) for name in names])


def fitted_scores(df: DataFrame, score: str, number: str, names: list[str]) -> DataFrame:
    """``df`` with ``fitted``, the least-squares value of ``score`` given ``number`` and the labels of ``names``.

    Rows are first summed per combination of labels.  What reaches the driver is one sum
    per pair of labels, so the label vocabulary alone sets its size.
    """
    y = F.col(score).cast("double")
    centre = df.select(F.coalesce(F.avg(F.col(number).cast("double")), F.lit(0.0))).first()[0]
    x = F.coalesce(F.col(number).cast("double") - centre, F.lit(0.0))
    parts = F.concat(F.array(F.lit("intercept")), _labels_of(names))
    groups = df.select(parts.alias("parts"), x.alias("x"), y.alias("y")).groupBy("parts").agg(
        F.count("*").cast("double").alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y"), F.sum(F.col("x") * F.col("x")).alias("xx"),
        F.sum(F.col("x") * F.col("y")).alias("xy"),
    )
    groups = materialize(groups, new_run_dir(df.sparkSession, "fitted_scores"))
    pairs = groups.select(F.explode("parts").alias("a"), "parts", "n").select("a", F.explode("parts").alias("b"), "n").groupBy("a", "b").agg(F.sum("n").alias("n")).collect()
    single = {r["a"]: r for r in groups.select(F.explode("parts").alias("a"), "x", "y").groupBy("a").agg(F.sum("x").alias("x"), F.sum("y").alias("y")).collect()}
    if not single:
        return df.withColumn("fitted", F.lit(None).cast("double"))
    slope = groups.agg(F.sum("xx").alias("xx"), F.sum("xy").alias("xy")).first()

    places = {part: i for i, part in enumerate(sorted(single))}
    k = len(places)
    squares, products = np.zeros((k + 1, k + 1)), np.zeros(k + 1)
    for r in pairs:
        squares[places[r["a"]], places[r["b"]]] = r["n"]
    for part, i in places.items():
        squares[i, k] = squares[k, i] = single[part]["x"]
        products[i] = single[part]["y"]
    squares[k, k], products[k] = slope["xx"], slope["xy"]
    # indicators of one column add up to the intercept, so the solution of least length is taken
    scale = np.sqrt(np.where(np.diag(squares) > 0, np.diag(squares), 1.0))
    weights = np.linalg.lstsq(squares / np.outer(scale, scale), products / scale, rcond=1e-11)[0] / scale
    effects = F.from_json(F.lit(json.dumps({part: float(weights[i]) for part, i in places.items()})), "map<string,double>")
    fitted = F.aggregate(parts, F.lit(0.0), lambda total, part: total + F.element_at(effects, part))
    return df.withColumn("fitted", fitted + x * float(weights[k]))


def school_value_added(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each school's mean exam score beside the one that its students' previous scores and profiles lead to expect."""
    cleaned = WarehouseRun(spark, records_path(tables_dir)).cleaned_stored
    scored = cleaned.where(F.col("exam_score").isNotNull() & F.col("school_code").isNotNull())
    means = fitted_scores(scored, "exam_score", "previous_scores", PROFILE_ATTRS).groupBy("school_code").agg(
        F.count("*").alias("scored"), F.avg(F.col("exam_score").cast("double")).alias("mean_exam_score"),
        F.avg("fitted").alias("expected_exam_score"),
    )
    added = F.round(F.col("mean_exam_score") - F.col("expected_exam_score"), 2).cast("decimal(9,2)")
    return means.withColumn("value_added", added)
