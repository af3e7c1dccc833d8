"""Steps between pages and the extended URL dictionary, on made-up requests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from rowsmith.operators import pages as P
from rowsmith.session import fresh_dir
from rowsmith.sources import lines as L
from tests.conftest import lines_df


def test_steps_cross_stretches_and_end_at_long_pauses(spark):
    start = dt.datetime(2014, 3, 1, 3, 50, tzinfo=dt.timezone.utc)
    pauses = [0, 5, 5, 0, 1800, 1801, 600, 7, 7, 1799, 1801, 3, 14400, 20, 1500, 1500, 1500]
    rows, at = [], start
    for i, pause in enumerate(pauses * 6):
        at += dt.timedelta(seconds=pause)
        rows.append(("u", i * i % 5, i, at))
    want = sorted((a[1], b[1]) for a, b in zip(rows, rows[1:])
                  if a[1] != b[1] and (b[3] - a[3]).total_seconds() <= 1800)
    visits = spark.createDataFrame(rows[::-1], "user_id string, url_id bigint, line_no bigint, time timestamp")
    steps = P.page_steps(visits)
    assert sorted(map(tuple, steps.collect())) == want
    shares = P.next_page_shares(steps).collect()
    assert {(r.from_id, r.to_id): r.n_steps for r in shares} == {p: want.count(p) for p in want}
    assert abs(sum(r.share for r in shares) - len({r.from_id for r in shares})) < 1e-9


def test_only_readable_times_count(spark):
    line = 'u - - [%s] "GET /a HTTP/1.0" 200 1'
    times = ["01/Mar/2014:15:43:19 +0000", "01/Mar/2014:10:43:19 -0500", "31/Feb/2014:15:43:19 +0000",
             "01/Mar/2014 15:43:19 +0000", "", "01/Mar/2014:15:43:19 +0000 "]
    df = lines_df(spark, [line % t for t in times] + ['u "GET /a HTTP/1.0"'])
    got = L.read_timed_request_urls(df).select("line_no", F.unix_timestamp("time").alias("t")).collect()
    assert sorted(map(tuple, got)) == [(1, 1393688599), (2, 1393688599)]


def test_extended_dictionary_comes_back_from_its_lines(spark):
    known = spark.createDataFrame([("/a", 7), ("/b c", 3)], "url string, url_id bigint")
    urls = ["/new x?q=é", "/a", "", "/ends ", "/A", "/tab\t", "/new x?q=é", " /lead"]
    requests = spark.createDataFrame([(i, "u", u) for i, u in enumerate(urls)], "line_no bigint, user_id string, url string")
    extended = P.extend_dictionary(requests, known)
    assert {tuple(r) for r in extended.collect()} == {
        ("/a", 7, False), ("/b c", 3, False), ("/new x?q=é", 8, True), ("/A", 9, True), (" /lead", 10, True)}
    path = os.path.join(fresh_dir(spark, "t-dictionary"), "lines")
    P.write_dictionary(extended, path)
    back = L.read_url_dictionary(L.text_lines(spark, path))
    assert {tuple(r) for r in back.collect()} == {tuple(r)[:2] for r in extended.collect()}
    again = P.extend_dictionary(requests, back)
    assert again.where("is_new").count() == 0 and again.count() == 5
    assert P.extend_dictionary(requests, known.limit(0)).agg(F.min("url_id")).first()[0] == 1
