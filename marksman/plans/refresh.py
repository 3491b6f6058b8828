"""Incremental refresh of the published warehouse.

``refresh_warehouse`` takes one batch of newly delivered records and brings
the published warehouse up to date without rebuilding it:

* **Staging** - records already staged (same ``record_id``) are dropped; only
  the batch's ids are looked up in the staged table (a semi join that reads
  one column), so the big table is never shuffled.
* **Cleaning statistics** - the outlier bounds and the imputation means are
  exact over every staged row, as a full rebuild would compute them, yet are
  read from a small state table instead of the staged rows: the *score
  profile* keeps, per distinct ``exam_score`` value (decimal(5,2), so at most
  ~10^5 keys whatever the data size), the row count and the sum and count of
  each imputed measure and of the income and distance codes.  A refresh adds
  the batch's profile to it; bounds are the mean and standard deviation of the
  score histogram, and a mean over the rows inside the bounds is a sum over
  the profile rows inside the bounds.
* **Dimensions** - members and student profiles keep their keys; tuples never
  seen before are appended with keys after the current largest, numbered in
  ascending tuple order.  Keys therefore stay valid in every published fact.
* **Fact** - the batch's new rows are cleaned with the refreshed statistics,
  looked up in the refreshed dimensions and appended.  Facts published
  earlier keep the values they were published with.

Storage: every table lives under ``target`` in one folder per refresh (the
profile holds a complete copy per refresh), committed last as
``marksman.operators.versions`` describes.  A refresh that stops half way is
rerun in new folders, and readers never see the ones it left, so nothing is lost
or counted twice.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marksman.functions.dates import utc_date
from marksman.functions.encode import ordinal_code
from marksman.functions.numeric import rounded_mean
from marksman.operators import cleaning, modelling, quality
from marksman.operators.scale import broadcast_if_small, fits_broadcast, materialize, new_run_dir, task_count
from marksman.operators.versions import commit, next_step, read_last, read_table
from marksman.plans import warehouse as wh
from marksman.sources import records as rec

_CODE_SUMS = {"family_income": wh.INCOME_CODES, "distance_from_home": wh.DISTANCE_CODES}


def score_profile(staged: DataFrame) -> DataFrame:
    """Per ``exam_score`` value (null included): rows, and sum and count of every
    imputed measure and of the income and distance codes, taken before cleaning
    (attendance is filled with 0 and never averaged)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in wh.IMPUTED:
        aggs += [F.sum(c).cast("decimal(38,2)").alias(f"sum_{c}"), F.count(c).alias(f"n_{c}")]
    for c, mapping in _CODE_SUMS.items():
        code = ordinal_code(c, mapping)
        aggs += [F.sum(code).cast("bigint").alias(f"sum_{c}"), F.count(code).alias(f"n_{c}")]
    return staged.groupBy("exam_score").agg(*aggs)


def merge_profiles(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Sum two score profiles key by key (null score is a key of its own)."""
    if old is None:
        return new
    sums = [c for c in new.columns if c != "exam_score"]
    both = old.unionByName(new)
    return both.groupBy("exam_score").agg(*[F.sum(c).cast(new.schema[c].dataType).alias(c) for c in sums])


def cleaning_statistics(profile: DataFrame, k: float = 3.0) -> DataFrame:
    """One row: outlier bounds over all scored rows, and the imputation means
    and the code means over the rows the bounds keep."""
    x = F.col("exam_score").cast("double")
    n = F.sum(F.when(x.isNotNull(), F.col("rows")))
    mean = F.try_divide(F.sum(x * F.col("rows")), n)
    square = F.try_divide(F.sum(x * x * F.col("rows")), n)
    sd = F.sqrt(F.greatest(square - mean * mean, F.lit(0.0)))
    bounds = profile.agg(
        F.struct(
            F.round(mean - F.lit(k) * sd, 9).alias("lo"),
            F.round(mean + F.lit(k) * sd, 9).alias("hi"),
        )
    ).scalar()
    lo, hi = bounds.getField("lo"), bounds.getField("hi")
    inside = x.isNull() | ((x >= lo) & (x <= hi))

    kinds = dict(rec.STAGING_COLUMNS)
    scales = {c: 0 if kinds[c] == "int" else 2 for c in wh.IMPUTED}

    def kept(c: str) -> tuple[Column, Column]:
        return F.sum(F.when(inside, F.col(f"sum_{c}"))), F.sum(F.when(inside, F.col(f"n_{c}")))

    return profile.agg(
        F.first(lo).alias("lo"),
        F.first(hi).alias("hi"),
        *[rounded_mean(*kept(c), scales[c]).alias(c) for c in wh.IMPUTED],
        *[F.try_divide(*kept(c)).cast("double").alias(f"{c}_mean") for c in _CODE_SUMS],
    )


def clean_with(staged: DataFrame, stats: DataFrame) -> DataFrame:
    """The warehouse cleaning steps with bounds and means given by ``stats``
    (a one-row frame, read as scalar subqueries)."""
    fields = {f.name: f.dataType for f in staged.schema.fields}
    row = stats.select(F.struct(*stats.columns)).scalar()
    df = cleaning.fill_constant(staged, {"attendance": 0})
    df = df.withColumn("gender", F.lower("gender"))
    x = F.col("exam_score").cast("double")
    df = df.where(F.col("exam_score").isNull() | ((x >= row.getField("lo")) & (x <= row.getField("hi"))))
    filled = {}
    for c in wh.IMPUTED:
        filled[c] = F.coalesce(F.col(c), row.getField(c).cast(fields[c]))
    df = df.withColumns(filled)
    df = cleaning.fix_values(df, "gender", wh.GENDER_TYPOS)
    df = cleaning.normalize_text(df, wh.NORMALIZED, trim=True)
    return cleaning.normalize_text(df, ["learning_disabilities"], trim=False)


def _append_keys(existing: DataFrame | None, candidates: DataFrame, part: list[str], attrs: list[str],
                 order: list, key: str) -> DataFrame:
    """Candidates not yet among ``existing`` (null-safe on ``part + attrs``),
    keyed after the largest existing key of their ``part`` in ``order``.
    Both sides are vocabulary-sized, not data-sized."""
    if existing is None:
        fresh = candidates
        base = None
    else:
        cond = None
        for c in part + attrs:
            e = candidates[c].eqNullSafe(existing[c])
            cond = e if cond is None else cond & e
        fresh = candidates.join(existing, cond, "left_anti")
        base = existing.groupBy(*part).agg(F.max(key).cast("bigint").alias("_base"))
    window = Window.partitionBy(*part).orderBy(*order) if part else Window.orderBy(*order)
    numbered = fresh.withColumn("_n", F.row_number().over(window))
    if base is None:
        numbered = numbered.withColumn("_base", F.lit(0).cast("bigint"))
    elif part:
        numbered = numbered.join(base, part, "left")
    else:
        numbered = numbered.withColumn("_base", base.select("_base").scalar())
    return numbered.withColumn(key, (F.coalesce(F.col("_base"), F.lit(0)) + F.col("_n")).cast("bigint")).drop(
        "_n", "_base"
    )


def refresh_warehouse(spark: SparkSession, target: str, batch: DataFrame) -> DataFrame:
    """Apply one batch of delivered records (the ``student_records`` columns)
    to the warehouse at ``target``; returns the published row counts."""
    target = target.rstrip("/")
    step = next_step(spark, target)
    work = step.folder(target, "_work")
    records = rec.conform_records(batch)

    # staging: drop ids staged before; only the batch's ids are looked up
    new_rows = rec.stage_records(records, keep=["school_code"])
    old_staging = read_table(spark, target, "staging")
    if old_staging is not None:
        ids = records.select(F.col("record_id").alias("student_id"))
        # the staged table is read one column wide; the ids found are few unless a
        # delivery is repeated, and once counted they reach the batch's rows by broadcast
        ids = F.broadcast(ids) if fits_broadcast(ids, 5_000_000) else ids
        seen = materialize(old_staging.select("student_id").join(ids, "student_id", "left_semi"), f"{work}/staged_before")
        seen = broadcast_if_small(seen, rec.MAX_REPEATED_IDS)
        new_rows = new_rows.join(seen, "student_id", "left_anti")
    new_rows = materialize(new_rows, step.folder(target, "staging"))
    rejected = rec.quarantine(records)
    old_rejected = read_table(spark, target, "staging_quarantine")
    if old_rejected is not None:
        rejected = rejected.join(old_rejected.select("record_id", "column_name"), ["record_id", "column_name"],
                                 "left_anti")
    rejected.write.parquet(step.folder(target, "staging_quarantine"))

    # statistics: the refreshed score profile (complete copy per refresh)
    old_profile = read_last(spark, target, "score_profile")
    profile = materialize(merge_profiles(old_profile, score_profile(new_rows)), step.folder(target, "score_profile"))
    stats = materialize(cleaning_statistics(profile), f"{work}/stats")

    cleaned = materialize(clean_with(new_rows.drop("school_code"), stats), f"{work}/cleaned")

    # dimensions: append unseen tuples with keys after the current largest
    dims = [(name, attrs) for name, attrs, _, _ in wh.DIMENSIONS]
    tuples = modelling.build_dimensions(cleaned, dims).drop("dim_key")
    old_members = read_table(spark, target, "members")
    # tutoring sessions are integers as text: they sort by number, the rest by code point
    member_order = [
        F.col("attr1").try_cast("double").asc_nulls_first(),
        F.col("attr1").asc_nulls_first(),
        F.col("attr2").asc_nulls_first(),
    ]
    members_new = _append_keys(old_members, tuples, ["dimension"], ["attr1", "attr2"], member_order, "dim_key")
    materialize(members_new.select("dimension", "dim_key", "attr1", "attr2"), step.folder(target, "members"))
    members = read_table(spark, target, "members", step)

    means = stats.select(*[f"{c}_mean" for c in _CODE_SUMS]).first()
    coded = cleaned.withColumns(
        {c: F.coalesce(ordinal_code(c, m).cast("double"), F.lit(means[f"{c}_mean"]).cast("double"))
         for c, m in _CODE_SUMS.items()}
    )
    rounded = coded.select(*wh.PROFILE_ATTRS).distinct().select(
        "gender",
        F.round("family_income", 0).cast("int").alias("family_income"),
        "peer_influence",
        "learning_disabilities",
        F.round("distance_from_home", 0).cast("int").alias("distance_from_home"),
    ).distinct()
    old_students = read_table(spark, target, "dim_student")
    profile_order = [F.col(c).asc_nulls_first() for c in wh.PROFILE_ATTRS]
    students_new = _append_keys(old_students, rounded, [], wh.PROFILE_ATTRS, profile_order, "student_dim_id")
    materialize(students_new.select("student_dim_id", *wh.PROFILE_ATTRS), step.folder(target, "dim_student"))
    dim_student = read_table(spark, target, "dim_student", step)

    fact = wh.build_fact(cleaned, members, dim_student)
    wh.publishable(fact).write.parquet(step.folder(target, "fact_student_performance"))

    commit(spark, target, step)
    return published_counts(spark, target)


def published_counts(spark: SparkSession, target: str) -> DataFrame:
    """Row counts of the committed warehouse tables."""
    members = read_table(spark, target, "members")
    tables = {"dim_student": read_table(spark, target, "dim_student")}
    for name, _, _, table in wh.DIMENSIONS:
        tables[table] = members.where(F.col("dimension") == name)
    tables["fact_student_performance"] = read_table(spark, target, "fact_student_performance")
    tables["staging"] = read_table(spark, target, "staging")
    return quality.row_counts(tables)


def refresh_by_year(spark: SparkSession, target: str, records: DataFrame) -> None:
    """Refresh the warehouse at ``target`` with one batch of ``records`` per UTC year of arrival, oldest first."""
    year = F.year(utc_date("loaded_at"))
    for row in records.select(year.alias("year")).distinct().orderBy("year").collect():
        refresh_warehouse(spark, target, records.where(year == row["year"]))


def refreshed_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The refreshed warehouse under the names of a full build's tables."""
    members = read_table(spark, target, "members")
    dimensions = {table: modelling.dimension_of(members, name, key, attrs) for name, attrs, key, table in wh.DIMENSIONS}
    return {name: dimensions[name] if name in dimensions else read_table(spark, target, name) for name in wh.PUBLISHED}


def _common_keys(rebuilt: DataFrame, refreshed: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Per side and ``key`` of a dimension a number that members with equal attributes share (``_common``)."""
    sides = rebuilt.withColumn("_side", F.lit(0)).unionByName(refreshed.withColumn("_side", F.lit(1)))
    common = F.min(F.col(key) * 2 + F.col("_side")).over(Window.partitionBy(*attrs))
    return sides.select("_side", key, common.alias("_common"))


def _without_keys(rebuilt: dict[str, DataFrame], refreshed: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Both warehouses without surrogate keys.

    Those of the facts give way to numbers that stand for the same attributes in
    both, which are shorter than the attributes when whole facts are shuffled.
    """
    keys = {table: (key, attrs) for _, attrs, key, table in wh.DIMENSIONS} | {"dim_student": ("student_dim_id", wh.PROFILE_ATTRS)}
    facts = [tables["fact_student_performance"] for tables in (rebuilt, refreshed)]
    for table, (key, attrs) in keys.items():
        common = _common_keys(rebuilt[table], refreshed[table], key, attrs)
        for side, fact in enumerate(facts):
            named = common.where(F.col("_side") == side).select(key, F.col("_common").alias(table))
            facts[side] = fact.join(broadcast_if_small(named), key, "left").drop(key)
    return tuple(
        {table: tables[table].drop(key) for table, (key, _) in keys.items()} | {"fact_student_performance": fact}
        for tables, fact in zip((rebuilt, refreshed), facts)
    )


def compare_warehouses(rebuilt: dict[str, DataFrame], refreshed: dict[str, DataFrame]) -> DataFrame:
    """Per table the rows of each warehouse and those without an equal in the other
    (``missing_rows`` of the first, ``extra_rows`` of the second), equal rows paired one to one."""
    found = []
    tasks = task_count(rebuilt["fact_student_performance"]) + task_count(refreshed["fact_student_performance"])
    first, second = _without_keys(rebuilt, refreshed)
    for name, rows in first.items():
        sides = rows.withColumn("_side", F.lit(True)).unionByName(second[name].withColumn("_side", F.lit(False)))
        if name == "fact_student_performance":
            # hardly two facts of one side are equal, so hashing them before the shuffle would only take memory
            sides = sides.repartition(tasks, *rows.columns)
        counts = sides.groupBy(*rows.columns).agg(F.count_if("_side").alias("a"), F.count_if(~F.col("_side")).alias("b"))
        unpaired = [F.greatest(F.col(x) - F.col(y), F.lit(0)) for x, y in ("ab", "ba")]
        sums = zip(["rebuilt_rows", "refreshed_rows", "missing_rows", "extra_rows"], [F.col("a"), F.col("b"), *unpaired])
        total = counts.agg(*[F.coalesce(F.sum(x), F.lit(0)).cast("bigint").alias(out) for out, x in sums])
        found.append(total.select(F.lit(name).alias("table_name"), "*"))
    return functools.reduce(DataFrame.unionByName, found)


def warehouse_refresh_matches_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far a warehouse refreshed year by year has drifted from one built from all records at once.

    Facts keep the means and outlier bounds of the batch they came with, so only facts
    with a filled-in value or a score near the bounds can differ.
    """
    source, run_dir = wh.records_path(tables_dir), new_run_dir(spark, "refresh_drift")
    refresh_by_year(spark, f"{run_dir}/refreshed", spark.read.parquet(source))
    wh.run_warehouse_job(spark, source, f"{run_dir}/rebuilt")
    compared = compare_warehouses(wh.published_tables(spark, f"{run_dir}/rebuilt"), refreshed_tables(spark, f"{run_dir}/refreshed"))
    return materialize(compared, f"{run_dir}/comparison")
