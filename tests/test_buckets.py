"""Tables kept in buckets, and the exam ranking that a stream keeps current in them."""

import dataclasses
import os

from pyspark.sql import functions as F

from rowsmith.plans import course, inputs
from rowsmith.session import fresh_dir
from rowsmith.sinks import buckets, fs, store
from rowsmith.streaming import ranking


def _replace(old, new):
    rows = new.where("v is not null")
    return rows if old is None else old.join(new.select("k"), "k", "left_anti").unionByName(rows)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_a_change_rewrites_only_its_buckets(spark):
    root, by_key = fresh_dir(spark, "t-buckets"), buckets.key_bucket("k")
    base = spark.range(100).select(F.col("id").cast("string").alias("k"), F.lit(0).alias("v"))
    buckets.merge(spark, root, 1, base, by_key, _replace)
    change = spark.createDataFrame([("7", 5), ("new", 6)], "k string, v int")
    for _ in range(2):  # applied again, as after a restart
        buckets.merge(spark, root, 2, change, by_key, _replace)
        want = [(str(i), 5 if i == 7 else 0) for i in range(100)] + [("new", 6)]
        assert _rows(buckets.read(spark, root)) == sorted(want)
    written = fs.list_dirs(spark, store.version_path(root, 2))
    assert sorted(written) == sorted(f"bucket={b}" for b in buckets.bucket_numbers(change, by_key))


def test_an_emptied_bucket_stays_empty(spark):
    root, by_key = fresh_dir(spark, "t-buckets"), buckets.key_bucket("k")
    assert buckets.read(spark, root) is None
    buckets.merge(spark, root, 1, spark.createDataFrame([("a", 1)], "k string, v int"), by_key, _replace)
    buckets.merge(spark, root, 2, spark.createDataFrame([("a", None)], "k string, v int"), by_key, _replace)
    assert _rows(buckets.read(spark, root)) == []
    buckets.merge(spark, root, 3, spark.createDataFrame([], "k string, v int"), by_key, _replace)
    assert _rows(buckets.read(spark, root)) == []
    assert _rows(buckets.read(spark, root, before=2)) == [("a", 1)]


def test_streamed_exam_ranking_equals_the_batch_job_after_each_part(spark, data_dir, monkeypatch):
    monkeypatch.setattr(ranking, "SMALL_RANGE", 20)  # so that the ranges are also cut anew
    root = os.path.join(data_dir, "sf0.001")
    lines = inputs.submission_lines(spark, root)
    work = fresh_dir(spark, "t-ranking")
    source, out = os.path.join(work, "source"), os.path.join(work, "out")
    tables = course.CourseTables.from_root(spark, root)
    cuts = [0, *lines.approxQuantile("line_no", [0.05, 0.97], 0.0), float("inf")]
    for low, high in zip(cuts, cuts[1:]):
        lines.where((F.col("line_no") > low) & (F.col("line_no") <= high)).coalesce(1).write.mode("append").parquet(source)
        got = ranking.exam_ranking_stream(spark, source, root, out, ranges=4)
        seen = dataclasses.replace(tables, submissions=tables.submissions.where(F.col("line_no") <= high))
        want = _rows(course.exam_ranking(seen))
        assert _rows(got) == want
    assert want
