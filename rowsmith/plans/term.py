"""One term of the course chain, end to end, with every intermediate result
written to its own folder under an output root.

Steps run in order. Each keeps its rows as Parquet under ``rows/`` beside the text
files it publishes, and later steps read those rows, which also cuts the lineage
and keeps ids whole that hold a tab. A step whose folder already
holds a committed write (Spark's ``_SUCCESS`` marker) is skipped; any other
folder is rewritten whole. A run stopped at any point and started again
therefore ends with the same folders as an uninterrupted run. Only the step
folders of this output root are ever replaced, and only when unfinished.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators import course as C
from rowsmith.plans import course as cr
from rowsmith.plans.files import write_class_rankings, write_rank_vectors
from rowsmith.session import fresh_dir
from rowsmith.sinks import fs
from rowsmith.sinks.text import write_report, write_tsv

STEPS = ("submission_ranks", "homework_profiles", "exam_ranking", "training_table", "predicted_class_ranking")
CLASS_FILES = "class_rankings"
ROWS = "rows"

#: An unfinished step folder of this output root is rewritten whole.
REDO = "overwrite"


class StopRequested(RuntimeError):
    """Raised when a run is asked to stop after a given step."""


def run_term(
    spark: SparkSession,
    term_root: str,
    out_root: str,
    weights: Sequence[float] = C.DEFAULT_WEIGHTS,
    stop_after: str | None = None,
) -> DataFrame:
    """Run (or resume) the chain for the term tables under ``term_root``.
    Returns the predicted class ranking read back from ``out_root``."""
    t = cr.CourseTables.from_root(spark, term_root)

    def step(name: str, rows_path: str, compute: Callable[[], DataFrame], text_path: str,
             write: Callable[[DataFrame, str], None]) -> DataFrame:
        """The step's rows, computed and written unless an earlier run has done so."""
        if not fs.is_complete(spark, rows_path):
            compute().write.mode(REDO).parquet(rows_path)
        rows = spark.read.parquet(rows_path)
        if not fs.is_complete(spark, text_path):
            write(rows, text_path)
        if stop_after == name:
            raise StopRequested(name)
        return rows

    def text_step(name: str, compute: Callable[[], DataFrame], write: Callable[[DataFrame, str], None]) -> DataFrame:
        return step(name, os.path.join(out_root, ROWS, name), compute, os.path.join(out_root, name), write)

    ranks = text_step("submission_ranks", lambda: cr.submission_ranks(t.submissions, t.catalog()),
                      lambda rows, path: write_rank_vectors(rows, path, REDO))
    profiles = text_step("homework_profiles", lambda: cr.homework_profiles(t.classes, t.homework, ranks),
                         lambda rows, path: write_tsv(rows, path, REDO))
    ranking = text_step("exam_ranking", lambda: cr.exam_ranking(t).select("position", "student_id", "class_id", "total"),
                        lambda rows, path: write_report(rows, path, [F.asc("position")], REDO))
    text_step("training_table", lambda: cr.training_table(profiles, ranking),
              lambda rows, path: write_report(rows, path, [F.desc("position")], REDO))
    return step("predicted_class_ranking", os.path.join(out_root, "predicted_class_ranking"),
                lambda: cr.predicted_class_ranking(profiles, t.classes, weights), os.path.join(out_root, CLASS_FILES),
                lambda rows, path: write_class_rankings(rows, path, REDO))


def course_term_run_job(spark: SparkSession, root: str) -> DataFrame:
    return run_term(spark, root, fresh_dir(spark, "term"))
