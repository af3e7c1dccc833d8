"""Parsers on small hand-made lines, including malformed ones (all made up for the tests)."""

import datetime as dt

from rowsmith.sources import entities, lines
from tests.conftest import files_df, lines_df


def test_order_records_and_rejects(spark):
    raw = [
        "007|Ann|x|1995-12-31",
        "7|Ann|y|1994-01-01",
        "7|Ann|z|1996-01-01",
        "8|Bob|x|1995-01-01|",
        "8|Bob|1995-01-01",
        "",
        " \t9|Cy|x|95-12-31 \r",
        "+10|Dee |x|1993-05-05",
        "1a|Eve|x|1993-05-05",
        "11|Fay|x|31.12.1995",
        "12|Gus|x|1995-12-31 10:00:00",
        "13|Hal|x|",
    ]
    df = lines_df(spark, raw)
    kept = {r.line_no: (r.cust_key, r.name, r.order_date, r.year) for r in lines.read_order_records(df).collect()}
    assert kept == {
        1: (7, "Ann", "1995-12-31", 1995),
        2: (7, "Ann", "1994-01-01", 1994),
        3: (7, "Ann", "1996-01-01", 1996),
        7: (9, "Cy", "95-12-31", 95),
        8: (10, "Dee ", "1993-05-05", 1993),
    }
    rejects = {r.line_no: r.reason for r in lines.order_line_rejects(df).collect()}
    assert rejects == {4: "fields", 5: "fields", 6: "fields", 9: "key", 10: "year", 11: "year", 12: "year"}


def test_access_log_tokens(spark):
    raw = [
        'u1 - - [01/Mar/2014:00:00:00 +0000] "GET /x/a.jpg HTTP/1.0" 200 5',
        'u2  -  - [01/Mar/2014:00:00:00 +0000] "POST /y/a.jpg HTTP/1.0" 200 5',
        'u3 - - [x] "HEAD /a.jpg HTTP/1.0" 200 5',
        'u4 - - [x] "GET /a.jpg?v=1 HTTP/1.0" 200 5 "-" "Agent /tmp/b.jpg"',
        'u5 - - [x] "-" 400 0',
        "u6",
        'u7 - - [x] "GET /dir/ HTTP/1.1" 200 5',
    ]
    got = {r.line_no: (r.client, r.is_get_or_post, r.path, r.file_name)
           for r in lines.read_access_log(lines_df(spark, raw)).collect()}
    assert got == {
        1: ("u1", True, "/x/a.jpg", "a.jpg"),
        2: ("u2", True, "/y/a.jpg", "a.jpg"),
        3: ("u3", False, "/a.jpg", "a.jpg"),
        4: ("u4", True, '/tmp/b.jpg"', 'b.jpg"'),
        7: ("u7", True, "/dir/", ""),
    }


def test_request_urls_rule(spark):
    raw = [
        'u1 - - [x] "GET /search?q=red shoes HTTP/1.1" 200 5',
        'u2 - - [x] "POST /form HTTP/1.1" 200 5',
        'u3 - - [x] "GET /a HTTP/1.1" 200 5 "-" "HTTPFetch/1.0"',
        'u4 - - [x] "HEAD /a HTTP/1.1" 200 5',
        'u5 - - [x] "GET /a" 200 5',
        'HTTP u6 "GET',
    ]
    got = {r.line_no: (r.user_id, r.url) for r in lines.read_request_urls(lines_df(spark, raw)).collect()}
    assert got[1] == ("u1", "/search?q=red shoes")
    assert got[2] == ("u2", "/form")
    assert got[3][1].startswith("/a HTTP/1.1")
    assert got[6] == ("HTTP", "")
    assert 4 not in got and 5 not in got


def test_url_dictionary_highest_id_and_conflicts(spark):
    raw = ["1 /a", "2 /b", "9 /a", "x /c", "nospace", "  5 /d e  ", "9 /a"]
    df = lines_df(spark, raw)
    d = {r.url: r.url_id for r in lines.read_url_dictionary(df).collect()}
    assert d == {"/a": 9, "/b": 2, "/d e": 5}
    c = [tuple(r) for r in lines.url_dictionary_conflicts(df).collect()]
    assert c == [("/a", 2, 9, [1])]
    assert {r.line_no: r.reason for r in lines.dictionary_rejects(df).collect()} == {4: "id", 5: "no_space"}


def test_submission_log_times_grades_and_rejects(spark):
    raw = [
        "s1\tst\ta1\t2014-03-07 15:43:19+00:00\t85",
        "s2\tst\ta1\t2014-03-07 23:43:19+08:00\t85.5\tfeedback text",
        "s3\tst\ta1\t2014/03/07 15:43:19\t70",
        "s4\tst\ta1",
        "s5\tst\ta1\t2014-03-07 15:43:19+00:00\tNone",
        "s6\tst\ta1\t2014-03-07 15:43:19+00:00\t 90 ",
        "s7\tst\ta1\t2014-03-07 15:43:19Z\t90",
    ]
    df = lines_df(spark, raw, with_path=True)
    got = {r.submission_id: (r.submit_time, r.grade) for r in lines.read_submission_log(df).collect()}
    t = dt.datetime(2014, 3, 7, 15, 43, 19)
    assert got == {"s1": (t, 85), "s2": (t, 0), "s5": (t, 0), "s6": (t, 90)}
    rej = {r.line_no: r.reason for r in lines.submission_log_rejects(df).collect()}
    assert rej == {3: "time", 4: "fields", 7: "time"}


def test_entity_files(spark):
    classes = files_df(spark, {
        "c1": "Class One\nh1\ne1  e2\ns1\ns2 \ns1\r\n",
        "c2": "Only\nh1\n",
        "c3": "\n\n  Name\r\nh2\ne3\r\ns9\r\n",
    })
    rows = {r.class_id: tuple(r)[1:] for r in entities.read_classes(classes).collect()}
    assert rows["c1"] == ("Class One", "h1", ["e1", "", "e2"], ["s1", "s2 ", "s1"])
    assert "c2" not in rows
    assert rows["c3"] == ("Name\r", "h2", ["e3\r"], ["s9"])
    hw = {r.homework_id: (r.assignment_ids, r.n_assignments)
          for r in entities.read_homework(files_df(spark, {"h1": "a1\na2\na1\n", "h0": ""})).collect()}
    assert hw == {"h1": (["a1", "a2", "a1"], 3), "h0": ([""], 1)}
    ex = {r.exam_id: (r.exam_name, r.assignment_ids)
          for r in entities.read_exams(files_df(spark, {"e1": "Final\na1\na2", "e2": "Empty"})).collect()}
    assert ex == {"e1": ("Final", ["a1", "a2"]), "e2": ("Empty", [])}
    asg = entities.read_assignments(files_df(spark, {
        "a1": "x1\n2014-03-01 00:00:00+00:00\n2014-03-10 00:00:00+08:00\n2014-03-05 00:00:00+00:00\ntext",
        "a2": "x2\n2014-03-01 00:00:00+00:00\nbad\n2014-03-05 00:00:00+00:00",
        "a3": "x3\n2014-03-01 00:00:00+00:00",
    })).collect()
    assert [(r.assignment_id, r.hard_due) for r in asg] == [("a1", dt.datetime(2014, 3, 9, 16, 0))]
    exr = entities.read_exercises(files_df(spark, {"x1": "\nTitle\nPROBLEM_TYPE_PROGRAMMING\n", "x2": "one"})).collect()
    assert [(r.exercise_id, r.exercise_type) for r in exr] == [("x1", "PROBLEM_TYPE_PROGRAMMING")]
    subs = entities.read_submission_files(files_df(spark, {
        "9": "st\na1\n2014-03-07 15:43:19+00:00\nstatus\n77\nfeedback",
        "10": "st\na1\n2014-03-07 15:43:19+00:00\nstatus\nNone",
        "11": "st\na1\n2014-03-07 15:43:19+00:00\nstatus",
    })).collect()
    assert sorted((r.submission_id, r.grade) for r in subs) == [("10", 0), ("9", 77)]
