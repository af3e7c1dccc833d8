"""Operators on small hand-made inputs, checked against hand-derived values and
brute-force Python versions (all inputs are made up for the tests)."""

import datetime as dt
import itertools
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowsmith.operators import attempts as A
from rowsmith.operators import baskets as B
from rowsmith.operators import course as C
from rowsmith.operators import similarity as S
from rowsmith.operators.components import connected_components
from rowsmith.operators.fit import fit_linear_weights
from rowsmith.operators.ranking import ordinal_position
from rowsmith.plans.similar_users import SimilarityPlan


def test_hash_family_examples(spark):
    items = spark.createDataFrame([("u", 1), ("u", 2), ("u", 3)], "user_id string, url_id bigint")
    sig = S.minhash_signatures(items, "user_id", [(3, 1), (89996, 0)]).first().signature
    assert sig == [4, 89994]
    params = S.hash_params()
    assert len(params) == 100 and params[0] == ((48271 + 11) % 89996 + 1, (69621 + 7) % 89997)


def test_bands_are_sets(spark):
    sigs = spark.createDataFrame([("a", [1, 2, 2]), ("b", [2, 1, 1])], "user_id string, signature array<bigint>")
    keys = {r.user_id: r.band_key for r in S.lsh_bands(sigs, "user_id", rows=3).collect()}
    assert keys["a"] == keys["b"] == [1, 2]


def _visits(spark, sets):
    rows = [(line, u, x) for line, (u, xs) in enumerate((u, xs) for u, xs in sets.items()) for x in xs]
    return spark.createDataFrame([(i, u, x) for i, (_, u, x) in enumerate(rows)], "line_no bigint, user_id string, url_id bigint")


def test_jaccard_identical_and_size_limit(spark):
    sets = {
        "9": list(range(1, 21)),
        "10": list(range(1, 20)) + [21],
        "11": list(range(1, 21)),
        "small": list(range(1, 11)),
        "twelve": list(range(1, 12)),
    }
    encoded = _visits(spark, sets)
    sets_df = S.user_url_sets(encoded)
    assert {r.user_id for r in sets_df.collect()} == {"9", "10", "11", "twelve"}
    members = S.set_members(sets_df)
    dsets = S.distinct_sets(sets_df)
    all_pairs = S.candidate_set_pairs(S.lsh_bands(S.set_signatures(dsets), "set_id", rows=1))
    scored = S.score_set_pairs(all_pairs, dsets)
    got = {(r.user_a, r.user_b): r.similarity for r in S.candidate_jaccard(scored, members).collect()}
    assert got[("10", "9")] == pytest.approx(19 / 21)
    assert got[("11", "9")] == -1.0
    top = S.top_user_pairs(scored, members, k=2).collect()
    assert [(r.user_a, r.user_b) for r in top] == [("10", "9"), ("10", "11")]


def _brute_top(sets, k):
    pairs = []
    for a, b in itertools.combinations(sorted(sets), 2):
        ua, ub = min(a, b), max(a, b)
        sa, sb = set(sets[ua]), set(sets[ub])
        sim = -1.0 if sa == sb else len(sa & sb) / len(sa | sb)
        pairs.append((sim, ua, ub))
    return sorted(pairs, reverse=True)[:k]


def test_top_pairs_match_brute_force_when_every_pair_is_a_candidate(spark):
    rng = random.Random(3)
    base = list(range(100))
    sets = {}
    for u in range(30):
        keep = rng.sample(base, 15 + rng.randrange(10))
        sets[str(u)] = keep
    sets["30"] = list(sets["3"])
    sets["31"] = list(sets["3"])
    sets["32"] = list(sets["7"])
    encoded = _visits(spark, sets)
    sets_df = S.user_url_sets(encoded)
    members = S.set_members(sets_df)
    dsets = S.distinct_sets(sets_df)
    # one-slot bands over 100 hashes make nearly every overlapping pair a candidate;
    # add every pair explicitly to compare with the exhaustive answer
    ids = [r.set_id for r in dsets.collect()]
    pairs = spark.createDataFrame([(a, b, 1) for a, b in itertools.combinations(sorted(ids), 2)],
                                  "set_a string, set_b string, n_shared_bands int")
    scored = S.score_set_pairs(pairs, dsets)
    for k in (1, 5, 40, 1000):
        got = [(round(r.similarity, 12), r.user_a, r.user_b) for r in S.top_user_pairs(scored, members, k).collect()]
        want = [(round(s, 12), a, b) for s, a, b in _brute_top(sets, k)]
        assert got == want


def test_top_pairs_of_a_crowd_of_equal_users(spark):
    """100,000 equal users have 5 * 10**9 pairs; only the largest ids are paired."""
    crowd = spark.range(100_000).select(
        F.format_string("u%06d", "id").alias("user_id"), F.lit("u000000").alias("set_id"),
        F.lit(100_000).cast("bigint").alias("set_size"), F.lit(20).alias("n_urls"),
    )
    members = crowd.unionByName(spark.createDataFrame([("near", "near", 1, 20)], "user_id string, set_id string, set_size bigint, n_urls int"))
    scored = spark.createDataFrame([("near", "u000000", 0.9, 1, 100_000)],
                                   "set_a string, set_b string, similarity double, size_a bigint, size_b bigint")
    got = [tuple(r) for r in S.top_user_pairs(scored.limit(0), members, k=10).collect()]
    ids = [f"u{i:06d}" for i in range(99_990, 100_000)]
    assert got == [(-1.0, a, b) for a, b in sorted(itertools.combinations(ids, 2), reverse=True)[:10]]
    got = [tuple(r) for r in S.top_user_pairs(scored, members, k=10).collect()]
    assert got == [(0.9, "near", u) for u in reversed(ids)]


def test_large_buckets_are_joined_in_blocks(spark):
    bands = spark.createDataFrame(
        [(f"s{i}", band, [i % 3 if band else 0]) for i in range(60) for band in (0, 1)], "set_id string, band int, band_key array<bigint>"
    )
    got = {(r.set_a, r.set_b): r.n_shared_bands for r in S.candidate_set_pairs(bands, block_sets=7).collect()}
    want = {tuple(sorted((f"s{i}", f"s{j}"))): 1 + (i % 3 == j % 3) for i, j in itertools.combinations(range(60), 2)}
    assert got == want


def test_lsh_pairs_subset_of_all_pairs_and_identical_always_candidates(spark):
    rng = random.Random(5)
    sets = {str(u): rng.sample(range(200), 30) for u in range(20)}
    sets["20"] = list(sets["1"])
    sets["21"] = sorted(sets["2"])[:-1] + [999]
    plan = SimilarityPlan(*([None] * 6))
    encoded = _visits(spark, sets)
    sets_df = S.user_url_sets(encoded)
    plan.sets, plan.members, plan.dsets = sets_df, S.set_members(sets_df), S.distinct_sets(sets_df)
    plan.signatures = S.set_signatures(plan.dsets)
    plan.bands = S.lsh_bands(plan.signatures, "set_id")
    plan.set_pairs = S.candidate_set_pairs(plan.bands)
    cands = {(r.user_a, r.user_b): r.n_shared_bands for r in plan.candidate_pairs().collect()}
    assert cands[("1", "20")] == 5
    for (a, b), n in cands.items():
        assert a < b and 1 <= n <= 5
    jac = {(r.user_a, r.user_b): r.similarity for r in plan.jaccard().collect()}
    for (a, b), s in jac.items():
        sa, sb = set(sets[a]), set(sets[b])
        assert s == (-1.0 if sa == sb else pytest.approx(len(sa & sb) / len(sa | sb)))
    est = {(r.user_a, r.user_b): r.estimate for r in plan.estimates().collect()}
    assert est[("1", "20")] == 1.0
    assert all(0.0 <= v <= 1.0 for v in est.values())


def test_cooccurrence_case(spark):
    pairs = spark.createDataFrame(
        [("u1", "N"), ("u1", "a"), ("u1", "b"), ("u2", "a"), ("u3", "N"), ("u3", "a"), ("u3", "a"), ("u4", "c")],
        "client string, item string",
    ).distinct()
    got = {r.item: r.confidence for r in B.image_cooccurrence(pairs, "N").collect()}
    assert got == {"a": pytest.approx(2 / 3), "b": 1.0}
    multi = {(r.anchor, r.item): r.confidence for r in B.anchor_confidence(pairs, ["N", "a", "zz"]).collect()}
    assert multi[("a", "N")] == 1.0 and multi[("N", "a")] == pytest.approx(2 / 3)
    assert not any(k[0] == "zz" for k in multi)


def test_approx_reach_error_bound(spark):
    rows = [(f"c{c}", f"i{i}") for i in range(40) for c in range(i * 97 + 1)]
    df = spark.createDataFrame(rows, "client string, item string")
    got = {r.item: r.clients for r in B.approx_reach(df).collect()}
    for i in range(40):
        true = i * 97 + 1
        assert abs(got[f"i{i}"] - true) <= 0.02 * true + 1


def _attempt_rows(spark):
    day = dt.datetime(2024, 1, 1)
    t = lambda h, m: day.replace(hour=h, minute=m)
    rows = [
        ("s1", t(10, 0), 40), ("s1", t(10, 5), 0), ("s1", t(10, 20), 92), ("s1", t(11, 0), 100),
        ("s2", t(9, 0), 95), ("s2", t(9, 30), 60),
        ("s3", t(12, 0), 70),
        ("s4", t(8, 0), 100),
        ("s5", t(8, 0), 0), ("s5", t(8, 10), 100),
    ]
    return spark.createDataFrame(
        [(i, str(100 + i), s, "a1", ts, g) for i, (s, ts, g) in enumerate(rows)],
        "line_no bigint, submission_id string, student_id string, assignment_id string, submit_time timestamp, grade int",
    )


def test_attempt_features_and_ranks(spark):
    feats = {r.student_id: r for r in A.attempt_features(_attempt_rows(spark)).collect()}
    s1 = feats["s1"]
    assert (s1.best_grade, s1.n_attempts, s1.first_grade, s1.mean_grade, s1.second_grade) == (100, 3, 40, 44.0, 0)
    assert feats["s2"].second_grade == 60 and feats["s3"].second_grade == 70
    assert {r.student_id for r in A.suspect_first_attempts(A.attempt_features(_attempt_rows(spark))).collect()} == {"s4", "s5"}
    kept = A.drop_suspect_first_attempts(A.attempt_features(_attempt_rows(spark)))
    for method in ("window", "range"):
        ranks = {r.student_id: [round(x * 3) for x in r.ranks] for r in C.rank_features(kept, method).collect()}
        assert ranks == {"s1": [3, 1, 1, 1, 2, 1, 1], "s2": [2, 3, 3, 3, 3, 3, 2], "s3": [1, 2, 2, 2, 1, 2, 3]}


def test_ordinal_position_strategies_agree(spark):
    df = spark.range(0, 5000).select(
        "id", (F.col("id") % 7).cast("string").alias("g"), (F.rand(4) * 50).cast("int").alias("v")
    ).repartition(5)
    order = [F.desc("v"), F.asc("id")]
    a = ordinal_position(df, ["g"], order, "p", "range").select("id", "p")
    b = ordinal_position(df, ["g"], order, "p", "window").select("id", "p")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    g = ordinal_position(df, [], order, "p", "range")
    assert sorted(r.p for r in g.collect()) == list(range(5000))


def test_homework_mean_and_exam_total(spark):
    obligations = spark.createDataFrame(
        [("c", "s", f"a{i}", 4) for i in range(4)], "class_id string, student_id string, assignment_id string, n_assignments int"
    )
    ranks = spark.createDataFrame([("s", "a0", [1.0, 0.5]), ("s", "a1", [0.5, 0.5])],
                                  "student_id string, assignment_id string, ranks array<double>")
    prof = C.homework_profiles(obligations, ranks, width=2).first()
    assert prof.features == [0.375, 0.25]
    ob = spark.createDataFrame([("c", "s", "e", "p"), ("c", "s", "e", "q"), ("c", "t", "e", "r")],
                               "class_id string, student_id string, exam_id string, assignment_id string")
    best = spark.createDataFrame([("s", "p", 80), ("s", "q", 100), ("t", "r", 1)],
                                 "student_id string, assignment_id string, best_grade int")
    cat = spark.createDataFrame([("p", C.PROGRAMMING), ("q", C.SINGLE_CHOICE), ("r", "PROBLEM_TYPE_OTHER")],
                                "assignment_id string, exercise_type string")
    totals = {r.student_id: r.total for r in C.exam_totals(C.weighted_exam_grades(ob, best, cat)).collect()}
    assert totals == {"s": Decimal("9.00"), "t": Decimal("10000.00")}


def test_mock_exam_markers(spark):
    exams = spark.createDataFrame(
        [("e1", "simualtion 1", ["a"]), ("e2", "模拟考试", ["b"]), ("e3", "simulation 1", ["c"]), ("e4", "Simulation 3", ["d"])],
        "exam_id string, exam_name string, assignment_ids array<string>",
    )
    assert {r.exam_id for r in C.real_exam_items(exams).collect()} == {"e3", "e4"}


def test_class_ranking_case(spark):
    classes = spark.createDataFrame([("c1", ["s1", "s2", "s3", "2494"]), ("c2", ["x"])],
                                    "class_id string, student_ids array<string>")
    scores = spark.createDataFrame([("c1", "s1", -1.0), ("c1", "s3", 5.0), ("c1", "s9", 2.0), ("c1", "2494", 9.0)],
                                   "class_id string, student_id string, score double")
    ranked = C.rank_within_class(C.complete_roster(scores, classes))
    got = [r.student_id for r in ranked.where("class_id = 'c1'").orderBy("position").collect()]
    assert got == ["s3", "s9", "s2", "s1"]
    assert ranked.where("class_id = 'c2'").count() == 0


def test_linear_score_length_mismatch_raises(spark):
    prof = spark.createDataFrame([("s", "c", [0.1] * 7)], "student_id string, class_id string, features array<double>")
    assert C.linear_scores(prof).first().score == pytest.approx(0.1 * sum(C.DEFAULT_WEIGHTS))
    with pytest.raises(Exception):
        C.linear_scores(prof, [1.0] * 25).collect()


def test_connected_components_against_union_find(spark):
    rng = random.Random(9)
    edges = [(str(rng.randrange(60)), str(rng.randrange(60))) for _ in range(45)]
    verts = [str(i) for i in range(60)]
    parent = {v: v for v in verts}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in verts:
        groups.setdefault(find(v), []).append(v)
    want = {v: min(g) for g in groups.values() for v in g}
    vdf = spark.createDataFrame([(v,) for v in verts], "id string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = {r.id: r.component for r in connected_components(vdf, edf).collect()}
    assert got == want


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.random((200, 7))
    y = x @ np.arange(1, 8) + rng.normal(0, 0.01, 200)
    df = spark.createDataFrame([(list(map(float, r)), float(v)) for r, v in zip(x, y)], "features array<double>, total double")
    got = np.array(fit_linear_weights(df))
    want, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert np.allclose(got, want, rtol=1e-6)


def test_attempt_strategies_agree(spark):
    rows = _attempt_rows(spark)
    hot = spark.range(0, 400).select(
        (F.col("id") + 1000).alias("line_no"), F.col("id").cast("string").alias("submission_id"),
        F.lit("hot").alias("student_id"), F.lit("a1").alias("assignment_id"),
        (F.lit(dt.datetime(2024, 1, 2)) + F.make_interval(mins=(F.col("id") % 37).cast("int"))).alias("submit_time"),
        (F.col("id") * 7 % 101).cast("int").alias("grade"),
    )
    data = rows.unionByName(hot)
    a = A.attempt_features(data, method="window").drop("attempts")
    b = A.attempt_features(data, method="range").drop("attempts")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    sa = A.sequence_attempts(data, method="window").select("line_no", "attempt_no", "until_success")
    sb = A.sequence_attempts(data, method="range").select("line_no", "attempt_no", "until_success")
    assert sa.exceptAll(sb).count() == 0
