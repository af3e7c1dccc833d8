"""The changes that submission files make to the exam ranking."""

import os
from decimal import Decimal

from rowsmith.operators.attempts import best_grades
from rowsmith.plans import course, files, inputs
from rowsmith.plans.regrades import regrade_impact, regrade_impact_job
from rowsmith.session import fresh_dir
from tests.conftest import files_df, lines_df


def test_changes_equal_two_full_rankings(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    tables = course.CourseTables.from_root(spark, root)
    merged = files.compact_submissions(spark, fresh_dir(spark, "t-regrade"), tables.submissions, inputs.submission_files(spark, root))
    rank = lambda attempts: {
        (r.student_id, r.class_id): (r.position, r.total) for r in course.exam_ranking(tables, best_grades(attempts)).collect()
    }
    old, new = rank(files.latest_log_rows(tables.submissions)), rank(merged)
    none = (None, None)
    expected = {(*key, *old.get(key, none), *new.get(key, none)) for key in old.keys() | new.keys()
                if old.get(key, none)[1] != new.get(key, none)[1]}
    assert expected and set(map(tuple, regrade_impact_job(spark, root).collect())) == expected


def test_a_regrade_a_new_attempt_and_a_repeated_one(spark):
    # a made-up class of four students with one exam of one programming assignment
    at = "2014-06-01 10:00:00+00:00"
    log = [f"{i}\t{student}\tw\t{at}\t{grade}" for i, student, grade in ((1, "s1", 90), (2, "s2", 80), (3, "s3", 70))]
    time = "2014-05-01 00:00:00+00:00"
    tables = {
        "class_files": {"c": "name\nh\ne\ns1\ns2\ns3\ns4"}, "homework_files": {"h": "x"}, "exam_files": {"e": "final\nw"},
        "assignment_files": {"w": f"p\n{time}\n{time}\n{time}"}, "exercise_files": {"p": "title\nPROBLEM_TYPE_PROGRAMMING"},
        "submission_files": {i: f"{student}\nw\n{at}\ndone\n{grade}" for i, student, grade in (("1", "s1", 50), ("2", "s2", 80), ("9", "s4", 75))},
    }
    root = fresh_dir(spark, "t-regrade")
    for name, rows in tables.items():
        files_df(spark, rows).write.parquet(f"{root}/{name}.parquet")
    lines_df(spark, log, with_path=True).write.parquet(f"{root}/submission_log.parquet")
    got = {tuple(r) for r in regrade_impact(course.CourseTables.from_root(spark, root), inputs.submission_files(spark, root)).collect()}
    assert got == {("s1", "c", 0, Decimal("9.00"), 3, Decimal("5.00")), ("s4", "c", None, None, 1, Decimal("7.50"))}
