"""Round trips through written files: reports keep their order, rank vectors
come back exactly, one file per class keeps odd class ids, the versioned store
is idempotent and a stopped term run resumes to the same folders."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rowsmith.plans import course, term
from rowsmith.plans import files as FI
from rowsmith.session import fresh_dir
from rowsmith.sinks import store
from rowsmith.sinks.text import read_lines_in_order, write_report


def test_ordered_report_round_trip(spark):
    df = spark.range(0, 3000).select(F.col("id"), (F.col("id") * 7919 % 1000).alias("v")).repartition(6)
    out = fresh_dir(spark, "t-report")
    write_report(df, out, [F.desc("v"), F.asc("id")])
    got = [r.line for r in read_lines_in_order(spark, out).orderBy("line_index").collect()]
    want = [f"{r.id}\t{r.v}" for r in df.orderBy(F.desc("v"), F.asc("id")).collect()]
    assert got == want


def test_rank_vectors_round_trip_and_replace(spark):
    ranks = spark.createDataFrame(
        [("s1", "a1", [1.0, 1 / 3, 2 / 3, 1e-7, 0.5, 0.25, 1.0]), ("10", "a2", [0.1] * 7)],
        "student_id string, assignment_id string, ranks array<double>",
    )
    out = fresh_dir(spark, "t-ranks")
    FI.write_rank_vectors(ranks.limit(1), out)
    FI.write_rank_vectors(ranks, out, mode="overwrite")
    back = FI.read_rank_vectors(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, ranks.collect()))


def test_class_files_keep_odd_ids(spark):
    # made-up class ids with a space, non-ASCII text and an equals sign
    pred = spark.createDataFrame(
        [("c 1", 1, "b"), ("c 1", 0, "a"), ("班级=2", 0, "x"), ("班级=2", 1, "y"), ("班级=2", 2, "z")],
        "class_id string, position int, student_id string",
    )
    out = fresh_dir(spark, "t-classes")
    FI.write_class_rankings(pred, out)
    got = sorted(map(tuple, FI.read_class_rankings(spark, out).collect()))
    assert got == [("c 1", 0, "a"), ("c 1", 1, "b"), ("班级=2", 0, "x"), ("班级=2", 1, "y"), ("班级=2", 2, "z")]


def test_store_upsert_idempotent_and_ignores_uncommitted(spark):
    root = fresh_dir(spark, "t-store")
    base = spark.createDataFrame([("k1", 1), ("k2", 2)], "k string, v int")
    store.write_version(spark, root, base)
    spark.createDataFrame([("k9", 9)], "k string, v int").write.parquet(
        os.path.join(root, "v00000099", "_temporary", "x"))
    upd = spark.createDataFrame([("k2", 20), ("k3", 3)], "k string, v int")
    first = sorted(map(tuple, store.upsert_store(spark, root, upd, ["k"]).collect()))
    second = sorted(map(tuple, store.upsert_store(spark, root, upd, ["k"]).collect()))
    assert first == second == [("k1", 1), ("k2", 20), ("k3", 3)]


def test_compact_submissions(spark):
    t = dt.datetime(2014, 3, 1)
    log = spark.createDataFrame(
        [(1, "1", "s", "a", t, 10), (5, "1", "s", "a", t, 50), (3, "2", "s", "a", t, 30)],
        "line_no bigint, submission_id string, student_id string, assignment_id string, submit_time timestamp, grade int",
    )
    files = spark.createDataFrame([("2", "s", "a", t, 99), ("7", "s", "b", t, 70)],
                                  "submission_id string, student_id string, assignment_id string, submit_time timestamp, grade int")
    root = fresh_dir(spark, "t-compact")
    once = FI.compact_submissions(spark, root, log, files)
    again = FI.compact_submissions(spark, root, None, files)
    got = sorted((r.submission_id, r.grade, r.source) for r in once.collect())
    assert got == [("1", 50, "log"), ("2", 99, "file"), ("7", 70, "file")]
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def _folder_rows(spark, out):
    rows = {}
    for step in term.STEPS:
        path = os.path.join(out, step)
        df = spark.read.parquet(path) if step == "predicted_class_ranking" else spark.read.text(path)
        rows[step] = sorted(map(tuple, df.collect()))
    rows["classes"] = sorted(map(tuple, FI.read_class_rankings(spark, os.path.join(out, term.CLASS_FILES)).collect()))
    return rows


def test_term_run_resumes_after_stop(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    whole = fresh_dir(spark, "t-term-whole")
    term.run_term(spark, root, whole)
    stopped = fresh_dir(spark, "t-term-stopped")
    with pytest.raises(term.StopRequested):
        term.run_term(spark, root, stopped, stop_after="homework_profiles")
    # a half-written folder from the stop must be rewritten, not kept
    spark.range(3).selectExpr("cast(id as string) as value").write.mode("overwrite").text(
        os.path.join(stopped, "exam_ranking", "_temporary"))
    result = term.run_term(spark, root, stopped)
    assert _folder_rows(spark, stopped) == _folder_rows(spark, whole)
    assert result.count() > 0


def test_scores_use_the_stored_weights(spark, data_dir, tmp_path):
    root, path = os.path.join(data_dir, "sf0.001"), str(tmp_path / "weights")
    ranked = FI.fitted_class_ranking(spark, root, root, path).where("NOT is_filled").orderBy("class_id", "position").collect()
    weights = FI.load_weights(spark, path)
    profiles = {(r.class_id, r.student_id): r.features for r in course.homework_profiles_job(spark, root).collect()}
    assert ranked and len(weights) == 7
    for r in ranked:
        want = sum(w * x for w, x in zip(weights, profiles[r.class_id, r.student_id]))
        assert r.score == pytest.approx(want, rel=1e-9, abs=1e-6)
    for a, b in zip(ranked, ranked[1:]):
        assert a.class_id != b.class_id or a.score >= b.score - 1e-6
