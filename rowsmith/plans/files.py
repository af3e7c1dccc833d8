"""Jobs whose product is a set of files: ordered reports, rank-vector files,
one ranking file per class, the compacted submission store and stored model
weights. Each writes under a fresh folder of the shared checkpoint folder and
returns what it reads back, so the files themselves are what is checked."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators import course as C
from rowsmith.operators import fit
from rowsmith.plans import course as cr
from rowsmith.plans import customers as cu
from rowsmith.plans import inputs
from rowsmith.plans import similar_users as su
from rowsmith.session import fresh_dir, stored
from rowsmith.sinks import store
from rowsmith.sinks.text import (
    read_group_lists,
    read_lines_in_order,
    read_text_lines,
    write_group_lists,
    write_report,
    write_tsv,
)
from rowsmith.sources.tables import read_feature_table, read_grade_summary

SUBMISSION_KEY = ["submission_id"]


# ------------------------------------------------------------ reports

def write_customer_report(result: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """``cust_key TAB name TAB n`` lines, n descending, then key and name."""
    write_report(result.select("cust_key", "name", "n"), path,
                 [F.desc("n"), F.asc("cust_key"), F.asc("name")], mode)


def customer_report_file_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "customer-report")
    write_customer_report(cu.frequent_customers_job(spark, root), out)
    return read_lines_in_order(spark, out)


def write_pairs_report(pairs: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """``similarity TAB user_a TAB user_b`` with five decimals, best first."""
    line = F.concat_ws("\t", F.format_string("%.5f", "similarity"), "user_a", "user_b").alias("value")
    (
        pairs.orderBy(F.desc("similarity"), F.desc("user_a"), F.desc("user_b"))
        .select(line)
        .write.mode(mode)
        .text(path)
    )


def read_pairs_report(spark: SparkSession, path: str) -> DataFrame:
    f = F.split(F.col("line"), "\t", -1)
    return read_lines_in_order(spark, path).select(
        "line_index",
        F.get(f, 0).cast("double").alias("similarity"),
        F.get(f, 1).alias("user_a"),
        F.get(f, 2).alias("user_b"),
    )


def similar_pairs_report_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "similar-pairs")
    write_pairs_report(su.similar_users_job(spark, root), out)
    return read_pairs_report(spark, out)


# ------------------------------------------------------ rank vectors

def write_rank_vectors(ranks: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """``student_id TAB assignment_id TAB r0 .. r6``; ``mode="overwrite"``
    replaces an existing folder."""
    write_tsv(ranks.select("student_id", "assignment_id", "ranks"), path, mode)


def read_rank_vectors(spark: SparkSession, path: str) -> DataFrame:
    return read_feature_table(read_text_lines(spark, path), ["student_id", "assignment_id"])


def rank_vector_files_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "rank-vectors")
    ranks = stored(cr.submission_ranks_job(spark, root), "rank-rows")
    write_rank_vectors(ranks, out)
    write_rank_vectors(ranks, out, mode="overwrite")  # the folder was made just above
    return read_rank_vectors(spark, out)


# ------------------------------------------------------- class files

def write_class_rankings(predicted: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One file per class: its student ids, best first."""
    write_group_lists(predicted, path, "class_id", "student_id", [F.asc("position")], mode)


def read_class_rankings(spark: SparkSession, path: str) -> DataFrame:
    return read_group_lists(spark, path, "class_id").select(
        "class_id", "line_index", F.col("value").alias("student_id")
    )


def class_ranking_files_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "class-rankings")
    write_class_rankings(cr.predicted_class_ranking_job(spark, root), out)
    return read_class_rankings(spark, out)


# ------------------------------------------------ submission store

def latest_log_rows(attempts: DataFrame) -> DataFrame:
    """One row per submission id from the log: the line with the highest
    line_no gives the values (a partial-then-final ``max_by`` aggregate)."""
    cols = ["student_id", "assignment_id", "submit_time", "grade"]
    agg = attempts.groupBy("submission_id").agg(
        F.max_by(F.struct(*cols), F.col("line_no")).alias("_v")
    )
    return agg.select("submission_id", *[F.col(f"_v.{c}").alias(c) for c in cols])


def compact_submissions(spark: SparkSession, store_root: str, attempts: DataFrame | None,
                        files: DataFrame) -> DataFrame:
    """Seed the store from the log when it is empty, then upsert the files by
    submission id (file values win, ``source = 'file'``). Returns the new version."""
    if store.current_version(spark, store_root) is None and attempts is not None:
        seed = latest_log_rows(attempts).withColumn("source", F.lit("log"))
        store.write_version(spark, store_root, seed)
    updates = files.select(
        "submission_id", "student_id", "assignment_id", "submit_time", "grade", F.lit("file").alias("source")
    )
    return store.upsert_store(spark, store_root, updates, SUBMISSION_KEY)


def compact_submission_files_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "submission-store")
    files = inputs.submission_files(spark, root)
    compact_submissions(spark, out, inputs.submissions(spark, root), files)
    return compact_submissions(spark, out, None, files)


# ------------------------------------------------------------ weights

def store_weights(spark: SparkSession, weights: list[float], path: str) -> None:
    fit.weights_frame(spark, weights).coalesce(1).write.mode("errorifexists").parquet(path)


def load_weights(spark: SparkSession, path: str) -> list[float]:
    """The stored weights in slot order (a handful of rows)."""
    rows = spark.read.parquet(path).orderBy("slot").collect()
    return [float(r["weight"]) for r in rows]


def fit_exam_rank_weights_job(spark: SparkSession, root: str) -> DataFrame:
    rows = cr.training_table_job(spark, root)
    weights = fit.fit_linear_weights(rows, "features", "total", 7)
    out = os.path.join(fresh_dir(spark, "weights"), "weights")
    store_weights(spark, weights, out)
    return spark.read.parquet(out)


def fitted_class_ranking(spark: SparkSession, fit_root: str, rank_root: str, weights_path: str) -> DataFrame:
    """Fit weights on the exam totals of the term under ``fit_root``, store them at
    ``weights_path``, and rank the classes of the term under ``rank_root`` with the
    weights loaded from there. Scores are compared to six decimals."""
    store_weights(spark, fit.fit_linear_weights(cr.training_table_job(spark, fit_root)), weights_path)
    classes = inputs.classes(spark, rank_root)
    scores = C.linear_scores(cr.homework_profiles_job(spark, rank_root), load_weights(spark, weights_path))
    return C.rank_within_class(C.complete_roster(scores, classes), places=6)


def fitted_class_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    return fitted_class_ranking(spark, root, root, os.path.join(fresh_dir(spark, "weights"), "weights"))


# ------------------------------------------------- published results
#
# The jobs below write their result in the published text layout under a fresh
# folder and return the exact rows it was written from: text rounds some
# values, and an id that holds a tab cannot be told from two fields.

def write_cooccurrence(result: DataFrame, path: str) -> None:
    """``item TAB confidence`` lines."""
    write_tsv(result.select("item", "confidence"), path)


def image_cooccurrence_published_job(spark: SparkSession, root: str) -> DataFrame:
    from rowsmith.plans.cooccurrence import image_cooccurrence_job

    exact = stored(image_cooccurrence_job(spark, root), "cooccurrence-rows")
    write_cooccurrence(exact, fresh_dir(spark, "cooccurrence"))
    return exact


def frequent_customers_published_job(spark: SparkSession, root: str) -> DataFrame:
    exact = stored(cu.frequent_customers_job(spark, root), "frequent-customer-rows")
    write_customer_report(exact, fresh_dir(spark, "frequent-customers"))
    return exact


def homework_profiles_published_job(spark: SparkSession, root: str) -> DataFrame:
    exact = stored(cr.homework_profiles_job(spark, root).select("student_id", "class_id", "features"), "profile-rows")
    write_tsv(exact, fresh_dir(spark, "homework-profiles"))
    return exact


def exam_ranking_published_job(spark: SparkSession, root: str) -> DataFrame:
    exact = stored(cr.exam_ranking_job(spark, root).select("position", "student_id", "class_id", "total"), "exam-ranking-rows")
    write_report(exact, fresh_dir(spark, "exam-ranking"), [F.asc("position")])
    return exact


def exam_ranking_from_summary(spark: SparkSession, root: str, summary_path: str, report_path: str) -> DataFrame:
    """The exam ranking of the course tables under ``root`` with grades from a
    grade-summary file alone, also written as a report in position order."""
    best = read_grade_summary(read_text_lines(spark, summary_path)).groupBy("student_id", "assignment_id").agg(
        F.max("best_grade").alias("best_grade")
    )
    ranking = stored(cr.exam_ranking(cr.CourseTables.from_root(spark, root), best), "exam-ranking-rows")
    write_report(ranking, report_path, [F.asc("position")])
    return ranking


def training_table_published_job(spark: SparkSession, root: str) -> DataFrame:
    exact = stored(cr.training_table_job(spark, root), "training-rows")
    write_report(exact, fresh_dir(spark, "training-table"), [F.desc("position")])
    return exact


def submission_ranks_published_job(spark: SparkSession, root: str) -> DataFrame:
    out = fresh_dir(spark, "submission-ranks")
    write_rank_vectors(cr.submission_ranks_job(spark, root), out)
    return read_rank_vectors(spark, out).withColumnRenamed("features", "ranks")


def similar_users_published_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the five-decimal report and returns the exact rows it was
    written from (stored as Parquet beside it)."""
    out = fresh_dir(spark, "similar-users")
    rows = os.path.join(out, "rows")
    su.similar_users_job(spark, root).write.parquet(rows)
    exact = spark.read.parquet(rows)
    write_pairs_report(exact, os.path.join(out, "report"))
    return exact


def predicted_class_ranking_published_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes one ranking file per class and returns the rows behind them."""
    out = fresh_dir(spark, "predicted-ranking")
    rows = os.path.join(out, "rows")
    cr.predicted_class_ranking_job(spark, root).write.parquet(rows)
    exact = spark.read.parquet(rows)
    write_class_rankings(exact, os.path.join(out, "classes"))
    return exact
