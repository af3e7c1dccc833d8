"""The exam ranking kept current while submission lines arrive.

Totals lie in ranges of the ranking order. A batch computes the totals of its own students
only, sorts only the ranges that a changed total leaves or enters, and all other places
follow from the number of rows in the ranges before them.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.operators import attempts as A
from rowsmith.operators import course as C
from rowsmith.plans.course import CourseTables
from rowsmith.session import stored
from rowsmith.sinks import buckets, store
from rowsmith.sources import lines as L
from rowsmith.streaming.jobs import SUBMISSION_SCHEMA, line_stream, run_available

PAIR = ["student_id", "class_id"]
RANKING_SCHEMA = "position bigint, student_id string, class_id string, total decimal(38,2)"

#: Ranges of the ranking order; one range is sorted by one task.
RANGES = 32
#: A range may hold this many times its even share before all ranges are cut anew.
MAX_GROWTH = 4
#: Ranges up to this size are never cut anew.
SMALL_RANGE = 10_000


def score_range(bounds: list) -> Column:
    """The range of a row: the number of ``bounds`` (first rows of all ranges but the first) that
    do not come after it by total descending, student and class ascending."""
    number = F.lit(0)
    for b in bounds:
        total, student, cls = F.lit(b["total"]).cast(C.TOTAL_TYPE), F.lit(b["student_id"]), F.lit(b["class_id"])
        after_tie = (F.col("student_id") > student) | ((F.col("student_id") == student) & (F.col("class_id") >= cls))
        number = number + ((F.col("total") < total) | ((F.col("total") == total) & after_tie)).cast("int")
    return number


def _with_place(rows: DataFrame) -> DataFrame:
    """Rows with their 0-based place inside their range."""
    order = Window.partitionBy("score_range").orderBy(F.desc("total"), "student_id", "class_id")
    return rows.withColumn("place", (F.row_number().over(order) - 1).cast("bigint"))


def current_exam_ranking(spark: SparkSession, out: str, ranges: int = RANGES) -> DataFrame:
    """The published ranking: each row's place in its range plus the rows of all ranges before."""
    rows = buckets.read(spark, os.path.join(out, "places"), buckets=ranges)
    if rows is None:
        return spark.createDataFrame([], RANKING_SCHEMA)
    # one row per range
    before = Window.orderBy("score_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("score_range").count()
    offsets = sizes.select("score_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    return rows.join(offsets, "score_range").select(
        (F.col("offset") + F.col("place")).alias("position"), *PAIR, "total")


def _cut_ranges(spark: SparkSession, bounds_root: str, version: int, totals: DataFrame, ranges: int) -> list:
    """Choose and store even ranges: the first row of each but the first, ``ranges - 1`` at most."""
    ranked = stored(C.global_position(totals), "ranked-totals")
    step = max(1, math.ceil(ranked.count() / ranges))
    first_rows = ranked.where((F.col("position") > 0) & (F.col("position") % step == 0)).drop("position")
    store.write_at(spark, bounds_root, version, first_rows.coalesce(1))
    return spark.read.parquet(store.version_path(bounds_root, version)).collect()


def _grown(places: DataFrame, ranges: int) -> bool:
    """True when one range holds far more than its share."""
    sizes = [r["count"] for r in places.groupBy("score_range").count().collect()]
    return max(sizes, default=0) > max(SMALL_RANGE, MAX_GROWTH * sum(sizes) / ranges)


def _update_places(spark: SparkSession, out: str, version: int, totals: DataFrame, changed: DataFrame,
                   ranges: int) -> None:
    """Move the ``changed`` pairs (new total, and old one or null) to their new places. ``totals``
    holds all pairs and is read only when the ranges are cut anew."""
    places_root, bounds_root = os.path.join(out, "places"), os.path.join(out, "bounds")
    places = buckets.read(spark, places_root, version, buckets=ranges)
    bounds = store.read_before(spark, bounds_root, version)
    if places is None or bounds is None or version % buckets.FULL_EVERY == 0 or _grown(places, ranges):
        bounds, touched = _cut_ranges(spark, bounds_root, version, totals, ranges), range(ranges)
        rows = totals
    else:
        bounds = bounds.collect()
        moves = changed.select(*PAIR, "total").unionByName(
            changed.where(F.col("old_total").isNotNull()).select(*PAIR, F.col("old_total").alias("total")))
        touched = buckets.bucket_numbers(moves, score_range(bounds))
        rows = buckets.read(spark, places_root, version, touched, ranges).select(*PAIR, "total").join(
            changed, PAIR, "left_anti").unionByName(changed.select(*PAIR, "total"))
    placed = _with_place(rows.withColumn("score_range", score_range(bounds)))
    buckets.write(spark, places_root, version, placed, F.col("score_range"), touched)


def exam_ranking_stream(spark: SparkSession, source: str, course_root: str, out: str,
                        files_per_batch: int | None = None, ranges: int = RANGES) -> DataFrame:
    """Ranking of all (student, class) pairs by exam total, current after every batch.

    After each batch ``current_exam_ranking`` equals the batch job over all lines received so
    far. Late and repeated lines count like any other, since only best grades are kept."""
    best_root, totals_root = os.path.join(out, "best"), os.path.join(out, "totals")
    course = CourseTables.from_root(spark, course_root)
    obligations = C.exam_obligations(course.classes, C.real_exam_items(course.exams))
    by_student = buckets.key_bucket("student_id")

    def best_of(old: DataFrame | None, new: DataFrame) -> DataFrame:
        rows = new if old is None else old.unionByName(new)
        return rows.groupBy(*A.PAIR).agg(F.max("best_grade").alias("best_grade"))

    def replaced(old: DataFrame | None, new: DataFrame) -> DataFrame:
        new = new.select(*PAIR, "total")
        return new if old is None else old.join(new, PAIR, "left_anti").unionByName(new)

    def update(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        new_best = stored(A.best_grades(L.read_submission_log(batch)), "batch-grades")
        students = new_best.select("student_id").distinct()
        touched = buckets.bucket_numbers(students, by_student)
        buckets.merge(spark, best_root, version, new_best, by_student, best_of)
        best = buckets.read(spark, best_root, version + 1, touched).join(students, "student_id", "left_semi")
        owed = obligations.join(students, "student_id", "left_semi")
        totals = C.exam_totals(C.weighted_exam_grades(owed, best, course.catalog()))
        old = buckets.read(spark, totals_root, version, touched)
        if old is None:
            old = spark.createDataFrame([], "student_id string, class_id string, total decimal(38,2)")
        changed = stored(
            totals.join(old.withColumnRenamed("total", "old_total"), PAIR, "left").where(
                ~F.col("total").eqNullSafe(F.col("old_total"))), "changed-totals")
        buckets.merge(spark, totals_root, version, changed, by_student, replaced)
        _update_places(spark, out, version, buckets.read(spark, totals_root, version + 1), changed, ranges)

    stream = line_stream(spark, source, SUBMISSION_SCHEMA, files_per_batch)
    run_available(stream.writeStream.foreachBatch(update), os.path.join(out, "_checkpoint"))
    return current_exam_ranking(spark, out, ranges)
