"""Real folders in and out, strict loads, odd class ids and recommendations.

All file names, bodies, lines and visits are made up for the tests."""

import os
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rowsmith.operators import similarity as S
from rowsmith.plans import course, files, term
from rowsmith.session import fresh_dir
from rowsmith.sinks.entity_files import write_entity_files
from rowsmith.sources import strict
from rowsmith.sources.entities import read_entity_files
from tests.conftest import files_df, lines_df

COURSE_TABLES = ("class_files", "homework_files", "exam_files", "assignment_files", "exercise_files")


def test_entity_files_come_back_unchanged(spark):
    files_in = {
        "a/b": "x", "a": "same\nlines\n", "_hidden": "\n", ".dot": " ", "a+b c%20": "\r\n end \r", "é=班级": "", "": "unnamed",
        "..": "up", "=2F": "escape", "part=1": "key", "N" * 500: "long", "n" * 200: "", "n" * 201: "longer", "a.B_c-*": "ü\t\x0b",
    }
    out = fresh_dir(spark, "t-entities")
    assert write_entity_files(files_df(spark, files_in), out) == len(files_in)
    assert dict(map(tuple, read_entity_files(spark, out).collect())) == files_in
    with pytest.raises(FileExistsError):
        write_entity_files(files_df(spark, {"x": "y"}), out)
    nothing = fresh_dir(spark, "t-entities")
    write_entity_files(files_df(spark, files_in).limit(0), nothing)
    assert read_entity_files(spark, nothing).count() == 0


def test_course_jobs_read_real_folders(spark, data_dir):
    tables, folders = os.path.join(data_dir, "sf0.001"), fresh_dir(spark, "t-term-folders")
    for name in COURSE_TABLES:
        write_entity_files(spark.read.parquet(f"{tables}/{name}.parquet"), f"{folders}/{name}")
    log = spark.read.parquet(f"{tables}/submission_log.parquet")
    log.select(F.split("path", "/")[0].alias("month"), F.col("line").alias("value")).write.partitionBy("month").text(f"{folders}/submission_log")
    from_files, from_tables = course.exam_ranking_job(spark, folders), course.exam_ranking_job(spark, tables)
    assert from_tables.count() > 0
    assert sorted(map(tuple, from_files.collect())) == sorted(map(tuple, from_tables.collect()))


def test_class_ids_with_a_tab(spark, data_dir):
    tables, root = os.path.join(data_dir, "sf0.001"), fresh_dir(spark, "t-tab")
    for name in (*COURSE_TABLES, "submission_log"):
        rows = spark.read.parquet(f"{tables}/{name}.parquet")
        if name == "class_files":
            rows = rows.withColumn("file_name", F.concat("file_name", F.lit("\t1")))
        rows.write.parquet(f"{root}/{name}.parquet")
    for published, plain in [
        (files.homework_profiles_published_job, course.homework_profiles_job),
        (files.exam_ranking_published_job, course.exam_ranking_job),
        (files.training_table_published_job, course.training_table_job),
        (term.course_term_run_job, course.predicted_class_ranking_job),
    ]:
        got, expected = published(spark, root), plain(spark, root)
        assert expected.count() > 0 and expected.where("class_id LIKE '%\t1'").count() == expected.count()
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.select(*got.columns).collect()))


def test_strict_loads_stop_at_the_first_bad_line(spark):
    good, short, bad_key, bad_year = "7|Ann|r|1995-12-31", "7|Ann|r", "x|Ann|r|1995-12-31", "7|Ann|r|soon"
    out = fresh_dir(spark, "t-strict")
    with pytest.raises(strict.BadLineError, match="line 3 has a bad year") as caught:
        strict.load_order_records(lines_df(spark, [good, short, bad_year, good, bad_key]), out)
    assert (caught.value.line_no, caught.value.reason, caught.value.n_bad) == (3, "year", 2)
    assert not os.path.exists(out)
    assert strict.load_order_records(lines_df(spark, [good, short, good]), out).count() == 2

    attempt = "1\ts\ta\t2014-03-01 10:00:00+00:00\tnone"
    logs = fresh_dir(spark, "t-strict")
    with pytest.raises(strict.BadLineError, match="line 2 has a bad fields"):
        strict.load_submission_log(lines_df(spark, [attempt, "1\ts"], with_path=True), logs)
    assert not os.path.exists(logs)
    assert strict.load_submission_log(lines_df(spark, [attempt], with_path=True), logs).first().grade == 0
    empty = lines_df(spark, [good]).limit(0)
    assert tuple(strict.load_report("t", empty, strict.bad_order_lines(empty)).first()) == ("t", 0, 0, None, None)


def test_recommendations_equal_brute_force(spark):
    core = list(range(20))
    visits = {"a": core, "b": core, "c": core[1:] + [99], "d": core[2:] + [99, 98], "e": core[1:] + [99], "z": [500, 501]}
    pairs = [("a", "c"), ("a", "d"), ("c", "d")]  # the distinct sets that share a bucket
    sets = spark.createDataFrame([(u, sorted(v), len(v)) for u, v in visits.items()], "user_id string, url_ids array<bigint>, n_urls int")
    members, distinct = S.set_members(sets), S.distinct_sets(sets)
    got = S.user_recommendations(S.set_recommendations(spark.createDataFrame(pairs, "set_a string, set_b string"), distinct), members)
    expected = {}
    for u, v in combinations("abcde", 2):
        own, other = set(visits[u]), set(visits[v])
        for user, ids in ((u, other - own), (v, own - other)):
            for url in ids:
                n, score = expected.get((user, url), (0, 0.0))
                expected[user, url] = (n + 1, score + len(own & other) / len(own | other))
    rows = {(r.user_id, r.url_id): (r.n_partners, r.score) for r in got.collect()}
    assert rows.keys() == expected.keys()
    for key, (n, score) in rows.items():
        assert n == expected[key][0] and score == pytest.approx(expected[key][1])
    assert rows["a", 99][0] == 3
