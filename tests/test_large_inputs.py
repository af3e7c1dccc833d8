"""Results that must not depend on size, file names or characters inside values."""

import glob
import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from rowsmith.operators import baskets as B
from rowsmith.operators import course
from rowsmith.operators import similarity as S
from rowsmith.operators.ranking import ordinal_position
from rowsmith.session import fresh_dir
from rowsmith.sinks.text import read_group_lists, read_text_lines, write_group_lists, write_tsv
from rowsmith.sources.entities import read_entity_files


def test_range_numbering_equals_window_with_hot_and_null_groups(spark):
    rows = spark.range(1_000_000, numPartitions=16).select(
        F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 == 0, None)
        .otherwise((F.col("id") % 50).cast("string")).alias("g"),
        F.xxhash64("id").alias("o"), F.sha1(F.col("id").cast("string")).alias("payload"), "id",
    )
    order = [F.col("o"), F.col("id")]
    by_range = ordinal_position(rows, ["g"], order, method="range")
    by_window = ordinal_position(rows, ["g"], order, method="window")
    digest = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("g", "id", "payload", "position"))]
    assert by_range.agg(*digest).first() == by_window.agg(*digest).first()


def test_text_lines_keep_carriage_returns(spark, tmp_path):
    names = ["plain", "ends in return\r", "line separator", "in\rside"]
    write_tsv(spark.createDataFrame([(n,) for n in names], "name string"), str(tmp_path / "out"))
    assert sorted(r.line for r in read_text_lines(spark, str(tmp_path / "out")).collect()) == sorted(names)


def test_entity_files_keep_names_as_written(spark, tmp_path):
    bodies = {"c+4": "a\nb", "50%": "x", "%204": "z", "two words": " y ", "课": "é", "blank": "\n"}
    for name, body in bodies.items():
        (tmp_path / name).write_text(body, encoding="utf-8")
    assert {r.file_name: r.body for r in read_entity_files(spark, str(tmp_path)).collect()} == bodies


def test_a_large_class_is_ranked_and_written_by_many_tasks(spark):
    # made-up scores with ties, in one class and a small one
    rows = spark.range(0, 4000, 1, 6).selectExpr(
        "if(id < 20, 'small', 'large') AS class_id", "cast(id AS string) AS student_id", "cast(id % 50 AS double) AS score",
        "id % 7 = 0 AS is_filled", "if(id % 7 = 0, cast(id AS int), null) AS roster_position",
    )
    by_task, by_window = (course.rank_within_class(rows, method=m) for m in ("range", "window"))
    assert sorted(map(tuple, by_task.collect())) == sorted(map(tuple, by_window.collect()))
    out = fresh_dir(spark, "t-large-class")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")  # so few rows would be written by one task
    write_group_lists(by_window, out, "class_id", "student_id", [F.asc("position")], method="range")
    spark.conf.set(coalesce, before)
    assert len(glob.glob(f"{out}/class_id=large/part-*")) > 1
    got = read_group_lists(spark, out, "class_id").collect()
    assert sorted(map(tuple, got)) == sorted((r.class_id, r.position, r.student_id) for r in by_window.collect())


def test_exact_top_pairs_need_no_pair_below_their_bound(spark, monkeypatch):
    rng = random.Random(6)
    visits = {f"u{i}": sorted(rng.sample(range(i // 12 * 9, i // 12 * 9 + 24), 14)) for i in range(120)}
    visits["twin"] = visits["u5"]
    sets = spark.createDataFrame([(u, v, len(v)) for u, v in visits.items()], "user_id string, url_ids array<bigint>, n_urls int")
    thresholds, join = [], S.exact_similar_set_pairs
    monkeypatch.setattr(S, "exact_similar_set_pairs", lambda dsets, t: thresholds.append(t) or join(dsets, t))
    none = spark.createDataFrame([], "set_a string, set_b string")
    got = S.exact_top_user_pairs(S.distinct_sets(sets), S.set_members(sets), none, 40).collect()
    pairs = []
    for a, b in combinations(sorted(visits), 2):
        common, union = len(set(visits[a]) & set(visits[b])), len(set(visits[a]) | set(visits[b]))
        if common and visits[a] != visits[b]:
            pairs.append((common / union, a, b))
    assert list(map(tuple, got)) == sorted(pairs, reverse=True)[:40]
    assert thresholds and min(thresholds) > 0


def test_each_task_counts_anchors_for_its_own_items_only(spark):
    pairs = spark.createDataFrame([("u1", "N"), ("u1", "a"), ("u2", "a")], "client string, item string")
    plan = B.anchor_confidence(pairs, ["N", "a"])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(item#\d+, \d+\), REPARTITION_BY_COL", plan)
    assert not re.search(r"hashpartitioning\(anchor#\d+, item#\d+", plan)


def test_pairs_that_cannot_be_similar_enough_leave_before_scoring(spark, monkeypatch):
    # neighbours in the chain share 6 of 18 ids, one of them among the rarest of both
    visits = {f"u{i}": list(range(6 * i, 6 * i + 12)) for i in range(5)}
    visits |= {"x": list(range(1000, 1012)), "y": list(range(1001, 1013))}
    sets = spark.createDataFrame([(u, v, len(v)) for u, v in visits.items()], "user_id string, url_ids array<bigint>, n_urls int")
    asked, score = [], S.score_set_pairs
    monkeypatch.setattr(S, "score_set_pairs", lambda pairs, dsets: asked.extend(map(tuple, pairs.collect())) or score(pairs, dsets))
    got = S.exact_similar_set_pairs(S.distinct_sets(sets), 0.5).collect()
    assert [(r.set_a, r.set_b, r.n_common, r.n_union) for r in got] == [("x", "y", 11, 13)]
    assert asked == [("x", "y")]
