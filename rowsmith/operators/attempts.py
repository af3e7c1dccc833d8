"""Attempt sequences and per-(student, assignment) attempt features.

Attempts of one student at one assignment are ordered by submit time, then
submission id as text, then line number, which is a total order, so results do
not depend on how the log was split or shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.operators.ranking import choose_method, ordinal_position

PAIR = ["student_id", "assignment_id"]
ATTEMPT_ORDER = ["submit_time", "submission_id", "line_no"]


def sequence_attempts(attempts: DataFrame, pass_mark: int = 90, method: str = "auto") -> DataFrame:
    """Number attempts in time order and mark those up to the first success.

    Adds ``attempt_no`` (1-based), ``best_grade`` (the pair's highest grade),
    ``first_success`` (place of the first attempt whose grade is at least
    ``pass_mark`` or equals ``best_grade``) and ``until_success``.

    ``window``: one shuffle on the pair, both windows share it. ``range``: the
    attempt number comes from a balanced range sort and the two pair-level
    values from partial aggregates joined back, so a pair holding a large share
    of the log is split across tasks. ``auto`` picks by size.
    """
    if method == "auto":
        method = choose_method(attempts, PAIR)
    success = (F.col("grade") >= pass_mark) | (F.col("grade") == F.col("best_grade"))
    if method == "window":
        ordered = Window.partitionBy(*PAIR).orderBy(*ATTEMPT_ORDER)
        whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        seq = attempts.withColumn("attempt_no", F.row_number().over(ordered).cast("int")).withColumn(
            "best_grade", F.max("grade").over(whole)
        )
        seq = seq.withColumn("first_success", F.min(F.when(success, F.col("attempt_no"))).over(whole))
    else:
        numbered = ordinal_position(attempts, PAIR, [F.col(c) for c in ATTEMPT_ORDER], "_pos", "range")
        numbered = numbered.withColumn("attempt_no", (F.col("_pos") + 1).cast("int")).drop("_pos")
        best = attempts.groupBy(*PAIR).agg(F.max("grade").alias("best_grade"))
        with_best = numbered.join(best, PAIR)
        first = with_best.where(success).groupBy(*PAIR).agg(F.min("attempt_no").alias("first_success"))
        seq = with_best.join(first, PAIR)
    return seq.withColumn("until_success", F.col("attempt_no") <= F.col("first_success"))


def attempt_features(attempts: DataFrame, pass_mark: int = 90, method: str = "auto") -> DataFrame:
    """Seven features per (student_id, assignment_id):

    ``best_grade`` over all attempts; ``n_attempts``, the place of the first
    success; ``first_time`` and ``first_grade`` of attempt 1; ``success_time``;
    ``mean_grade`` over attempts 1..n_attempts; ``second_grade``, the grade of
    attempt 2 even after the success, else ``first_grade``. Also ``attempts``,
    the number of attempts. The aggregate reuses the window's partitioning.
    """
    seq = sequence_attempts(attempts, pass_mark, method)
    first = F.col("attempt_no") == 1
    at_success = F.col("attempt_no") == F.col("first_success")
    agg = seq.groupBy(*PAIR).agg(
        F.max("best_grade").alias("best_grade"),
        F.max("first_success").alias("n_attempts"),
        F.max(F.when(first, F.col("submit_time"))).alias("first_time"),
        F.max(F.when(at_success, F.col("submit_time"))).alias("success_time"),
        F.max(F.when(first, F.col("grade"))).alias("first_grade"),
        F.avg(F.when(F.col("until_success"), F.col("grade"))).alias("mean_grade"),
        F.max(F.when(F.col("attempt_no") == 2, F.col("grade"))).alias("_second"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return agg.select(
        *PAIR,
        F.col("best_grade").cast("int"),
        F.col("n_attempts").cast("int"),
        "first_time",
        "success_time",
        F.col("first_grade").cast("int"),
        F.col("mean_grade").cast("double"),
        F.coalesce("_second", "first_grade").cast("int").alias("second_grade"),
        "attempts",
    )


def suspect_first_attempts(features: DataFrame, grades=(0, 100)) -> DataFrame:
    """Pairs whose first attempt scored exactly one of ``grades`` (an unreadable
    grade already counts as 0). Columns: student_id, assignment_id, first_grade,
    attempts."""
    return features.where(F.col("first_grade").isin(*grades)).select(
        *PAIR, "first_grade", "attempts"
    )


def drop_suspect_first_attempts(features: DataFrame, grades=(0, 100)) -> DataFrame:
    """Features of pairs whose first grade is not one of ``grades``."""
    return features.where(~F.col("first_grade").isin(*grades))


def best_grades(attempts: DataFrame) -> DataFrame:
    """Highest grade per (student_id, assignment_id) over all attempts, as a
    partial-then-final aggregate, so a hot pair never gathers in one task."""
    return attempts.groupBy(*PAIR).agg(F.max("grade").cast("int").alias("best_grade"))
