"""Streaming jobs over small line files that arrive in two rounds, with a
restart in between; the final tables equal the batch jobs (lines made up)."""

import os

from pyspark.sql import functions as F

from rowsmith.operators import baskets as B
from rowsmith.plans.customers import frequent_customers
from rowsmith.plans.similar_users import SimilarityPlan
from rowsmith.session import fresh_dir
from rowsmith.sources import lines as L
from rowsmith.streaming import jobs, similar_users
from tests.conftest import lines_df


def _two_rounds(spark, df, run):
    work = fresh_dir(spark, "t-stream")
    src, out = os.path.join(work, "src"), os.path.join(work, "out")
    n = df.count()
    df.where(F.col("line_no") <= n // 2).repartition(3).write.mode("append").parquet(src)
    run(src, out)
    df.where(F.col("line_no") > n // 2).repartition(3).write.mode("append").parquet(src)
    return run(src, out)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_access_log_stream_once_per_line(spark):
    raw = [f'c{i % 7} - - [x] "GET /img/p{i % 11}.jpg HTTP/1.0" 200 1' for i in range(200)] + ["", "junk"]
    df = lines_df(spark, raw)
    got = _two_rounds(spark, df, lambda s, o: jobs.parse_access_log_stream(spark, s, o, 1))
    assert _same(got, L.read_access_log(df))


def test_frequent_customers_stream(spark):
    raw = [f"{i % 3}|N{i % 3}|x|199{i % 6}-01-01" for i in range(300)] + ["bad|line"]
    df = lines_df(spark, raw)
    got = _two_rounds(spark, df, lambda s, o: jobs.frequent_customers_stream(spark, s, o, min_count=25,
                                                                             files_per_batch=1))
    assert _same(got, frequent_customers(L.read_order_records(df)))


def test_cooccurrence_stream_matches_batch(spark):
    raw = []
    for i in range(240):
        item = "primary-news-1.jpg" if i % 9 == 0 else f"p{i % 13}.jpg"
        raw.append(f'c{i % 17} - - [x] "GET /i/{item} HTTP/1.0" 200 1')
    df = lines_df(spark, raw)
    got = _two_rounds(spark, df, lambda s, o: jobs.image_cooccurrence_stream(spark, s, o, files_per_batch=1))
    want = B.image_cooccurrence(B.basket_items(B.asset_requests(L.read_access_log(df))))
    assert sorted((r.item, round(r.confidence, 12)) for r in got.collect()) == \
        sorted((r.item, round(r.confidence, 12)) for r in want.collect())


def test_submission_ingest_and_dictionary_streams(spark):
    raw = [f"{i % 40}\ts{i % 5}\ta1\t2014-03-0{1 + i % 9} 10:00:00+00:00\t{i}" for i in range(120)]
    raw += ["short\tline", "9\ts\ta\tnot a time\t1"]
    df = lines_df(spark, raw, with_path=True)
    got = _two_rounds(spark, df, lambda s, o: jobs.submission_ingest_stream(spark, s, o, 1))
    parsed = L.read_submission_log(df)
    want = jobs.latest_by_line(parsed.select("line_no", *jobs.ATTEMPT_COLS)).select(*jobs.ATTEMPT_COLS)
    assert _same(got, want)
    d = lines_df(spark, [f"{i} /u{i % 30}" for i in range(90)] + ["nospace", "x /bad"])
    got_d = _two_rounds(spark, d, lambda s, o: jobs.url_dictionary_stream(spark, s, o, 1))
    assert _same(got_d, L.read_url_dictionary(d))


def test_similar_users_stream_follows_sets_that_grow_and_meet(spark):
    # made-up visits to 80 pages in three parts; each user leaves out one, and users 2n and 2n+1 the same
    raw = [f'u{user} - - [x] "GET /p{page} HTTP/1.0" 200 1'
           for part in range(3) for user in range(14) for page in range(part, 80, 3) if page != user // 2 * 5]
    df = lines_df(spark, raw)
    dictionary = spark.createDataFrame([(f"/p{i}", 1000 + 7 * i) for i in range(80)], "url string, url_id bigint")
    outs = set()
    got = _two_rounds(spark, df, lambda s, o: outs.add(o) or similar_users.similar_users_stream(spark, s, dictionary, o, 40, 2))
    want = SimilarityPlan.build(L.read_request_urls(df), dictionary).top(40)
    assert _same(got, want)
    assert want.where("similarity > 0").count() > 10
    # the users table is the only memory of earlier visits
    assert not os.path.exists(os.path.join(outs.pop(), "_checkpoint", "state"))
