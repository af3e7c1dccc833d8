"""What regraded and newly arrived submission files change in the exam ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.attempts import best_grades
from rowsmith.plans import course as cr
from rowsmith.plans import inputs
from rowsmith.plans.files import SUBMISSION_KEY, latest_log_rows
from rowsmith.session import stored
from rowsmith.sinks.store import upsert


def regrade_impact(tables: cr.CourseTables, files: DataFrame) -> DataFrame:
    """Students whose exam total differs once ``files`` (parsed submission files) replace or join the
    attempts of the log: their place and total in the ranking before and after, null where a ranking lacks
    them. A place that shifts with an equal total is not a change.
    Columns: student_id, class_id, old_position, old_total, new_position, new_total."""
    before = stored(latest_log_rows(tables.submissions), "logged-attempts")
    after = upsert(before, files.select(*before.columns), SUBMISSION_KEY)
    pair = ["student_id", "class_id"]

    def ranked(attempts: DataFrame, side: str) -> DataFrame:
        return cr.exam_ranking(tables, best_grades(attempts)).select(
            *pair, F.col("position").alias(f"{side}_position"), F.col("total").alias(f"{side}_total")
        )

    both = ranked(before, "old").join(ranked(after, "new"), pair, "full")
    return both.where(~F.col("old_total").eqNullSafe(F.col("new_total")))


def regrade_impact_job(spark: SparkSession, root: str) -> DataFrame:
    return regrade_impact(cr.CourseTables.from_root(spark, root), inputs.submission_files(spark, root))
