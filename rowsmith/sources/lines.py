"""Parsers for line-oriented inputs.

Each parser takes a DataFrame of raw lines ``(line_no bigint, line string)`` and
returns typed rows. Parsers that drop lines come with a reject function built on
the same checks, so every input line lands in exactly one of the two results.
``text_lines`` turns plain text files into that shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.scalar import (
    coerce_int,
    int_or_null,
    last_index_of,
    parse_log_time,
    parse_offset_timestamp,
    strip_ws,
)


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files in and below a folder as ``(line_no, path, line)``; ``line_no`` is
    unique, increasing within each file split, but not a dense position."""
    return spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n").select(
        F.monotonically_increasing_id().alias("line_no"), F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")
    )


# ---------------------------------------------------------------- order records

def _order_fields(lines: DataFrame) -> DataFrame:
    fields = F.split(strip_ws(F.col("line")), r"\|", -1)
    year_text = F.when(
        F.length("date_field") > 6, F.expr("substring(date_field, 1, length(date_field) - 6)")
    )
    return (
        lines.select("line_no", "line", fields.alias("fields"))
        .withColumn("date_field", F.get("fields", 3))
        .select(
            "line_no",
            "line",
            F.size("fields").alias("n_fields"),
            int_or_null(F.get("fields", 0)).alias("cust_key"),
            F.get("fields", 1).alias("name"),
            F.col("date_field").alias("order_date"),
            int_or_null(year_text, "int").alias("year"),
        )
    )


def _order_reason() -> Column:
    return (
        F.when(F.col("n_fields") != 4, F.lit("fields"))
        .when(F.col("cust_key").isNull(), F.lit("key"))
        .when(F.col("year").isNull(), F.lit("year"))
    )


def read_order_records(lines: DataFrame) -> DataFrame:
    """Typed order records from ``cust_key|name|ref|order_date`` lines.

    A line is kept when, stripped of surrounding white space and split on ``|``,
    it has exactly four fields, the first reads as an integer and the date minus
    its last six characters reads as an integer year (``1995-12-31`` gives 1995).
    The third field is not used. Columns: line_no, cust_key, name, order_date, year.
    """
    parsed = _order_fields(lines)
    return parsed.where(_order_reason().isNull()).select(
        "line_no", "cust_key", "name", "order_date", "year"
    )


def order_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that ``read_order_records`` drops, with the first failing check:
    ``fields``, ``key`` or ``year``. Columns: line_no, line, reason."""
    parsed = _order_fields(lines)
    return parsed.select("line_no", "line", _order_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    )


# ------------------------------------------------------------------ access log

def read_access_log(lines: DataFrame) -> DataFrame:
    """Client, GET/POST flag, last path and file name of each access-log line.

    Tokens are the stripped line split on single spaces with empty tokens ignored.
    The path is the last token starting with ``/`` (it may come from the agent
    text), and the file name is what follows its last ``/``, query string
    included. Lines with fewer than two tokens or no path are absent.
    Columns: line_no, client, is_get_or_post, path, file_name.
    """
    tokens = F.array_remove(F.split(strip_ws(F.col("line")), " ", -1), "")
    paths = F.filter(F.col("_t"), lambda t: t.startswith("/"))
    return (
        lines.select("line_no", tokens.alias("_t"))
        .select(
            "line_no",
            F.get("_t", 0).alias("client"),
            F.size("_t").alias("_n"),
            F.arrays_overlap("_t", F.array(F.lit('"GET'), F.lit('"POST'))).alias("is_get_or_post"),
            F.try_element_at(paths, F.lit(-1)).alias("path"),
        )
        .where((F.col("_n") >= 2) & F.col("path").isNotNull())
        .select("line_no", "client", "is_get_or_post", "path",
                F.substring_index("path", "/", -1).alias("file_name"))
    )


def read_request_urls(lines: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """User and requested URL of each access-log line, by the similarity job's rule.

    The URL runs from five characters after the first ``"GET`` (six after the first
    ``"POST`` when there is no GET) up to the character before the last ``HTTP``;
    it may hold spaces and is empty when that end is not after that start. Lines
    without ``HTTP``, or with neither method marker, are absent. The user is the
    first space-separated token. Columns: line_no, user_id, url, and
    those of ``extra``, which are computed from ``line``.
    """
    line = F.col("line")
    get_at = F.instr(line, '"GET')
    post_at = F.instr(line, '"POST')
    start = F.when(get_at > 0, get_at + 5).when(post_at > 0, post_at + 6)
    http_at = last_index_of(line, "HTTP")
    length = http_at - 1 - F.col("start")
    return (
        lines.select("line_no", "line", start.alias("start"), http_at.alias("http_at"))
        .where((F.col("http_at") > 0) & F.col("start").isNotNull())
        .select(
            "line_no",
            F.substring_index(strip_ws(line), " ", 1).alias("user_id"),
            F.when(length > 0, F.substring(line, F.col("start"), length))
            .otherwise(F.lit(""))
            .alias("url"),
            *[column.alias(name) for name, column in (extra or {}).items()],
        )
    )


def read_timed_request_urls(lines: DataFrame) -> DataFrame:
    """``read_request_urls`` with the time of each request; lines without a readable time are
    absent. Columns: line_no, user_id, url, time."""
    return read_request_urls(lines, {"time": parse_log_time(F.col("line"))}).where(F.col("time").isNotNull())


# -------------------------------------------------------------- URL dictionary

def _dictionary_fields(lines: DataFrame) -> DataFrame:
    stripped = strip_ws(F.col("line"))
    space_at = F.instr(F.col("stripped"), " ")
    return (
        lines.select("line_no", "line", stripped.alias("stripped"))
        .select(
            "line_no",
            "line",
            (space_at > 0).alias("has_space"),
            int_or_null(F.substring_index("stripped", " ", 1)).alias("url_id"),
            F.when(space_at > 0, F.expr("substring(stripped, instr(stripped, ' ') + 1)")).alias("url"),
        )
    )


def _dictionary_reason() -> Column:
    return F.when(~F.col("has_space"), F.lit("no_space")).when(
        F.col("url_id").isNull(), F.lit("id")
    )


def dictionary_entries(lines: DataFrame) -> DataFrame:
    """Valid ``id url`` lines before de-duplication: line_no, url, url_id."""
    return _dictionary_fields(lines).where(_dictionary_reason().isNull()).select(
        "line_no", "url", "url_id"
    )


def dictionary_rejects(lines: DataFrame) -> DataFrame:
    """Dictionary lines with no space or a non-integer id: line_no, line, reason."""
    return (
        _dictionary_fields(lines)
        .select("line_no", "line", _dictionary_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def read_url_dictionary(lines: DataFrame) -> DataFrame:
    """One id per URL: lines are ``id url`` split at the first space after
    stripping; a repeated URL keeps its highest id. Columns: url, url_id."""
    return dictionary_entries(lines).groupBy("url").agg(F.max("url_id").alias("url_id"))


def url_dictionary_conflicts(lines: DataFrame) -> DataFrame:
    """URLs listed under two or more different ids, with the id that is kept.
    Columns: url, n_ids, kept_id, other_ids (ascending)."""
    ids = (
        dictionary_entries(lines)
        .groupBy("url")
        .agg(F.array_sort(F.collect_set("url_id")).alias("ids"))
        .where(F.size("ids") >= 2)
    )
    return ids.select(
        "url",
        F.size("ids").cast("bigint").alias("n_ids"),
        F.element_at("ids", -1).alias("kept_id"),
        F.slice("ids", 1, F.size("ids") - 1).alias("other_ids"),
    )


# -------------------------------------------------------------- submission log

def _submission_fields(lines: DataFrame) -> DataFrame:
    fields = F.split(F.col("line"), "\t", -1)
    return lines.select("*", fields.alias("fields")).select(
        *[c for c in lines.columns],
        (F.size("fields") >= 5).alias("enough_fields"),
        F.get("fields", 0).alias("submission_id"),
        F.get("fields", 1).alias("student_id"),
        F.get("fields", 2).alias("assignment_id"),
        parse_offset_timestamp(F.get("fields", 3)).alias("submit_time"),
        coerce_int(F.get("fields", 4)).alias("grade"),
    )


def _submission_reason() -> Column:
    return F.when(~F.col("enough_fields"), F.lit("fields")).when(
        F.col("submit_time").isNull(), F.lit("time")
    )


def read_submission_log(lines: DataFrame) -> DataFrame:
    """Typed graded attempts from tab-separated
    ``submission_id, student_id, assignment_id, submit_time, grade[, ...]`` lines.

    Lines with fewer than five fields, or whose time is not
    ``yyyy-MM-dd HH:mm:ss`` plus a ``+HH:MM``/``-HH:MM`` offset, are absent; times
    are converted to UTC. A grade that is not an integer counts as 0. Columns:
    line_no, submission_id, student_id, assignment_id, submit_time, grade.
    """
    return _submission_fields(lines).where(_submission_reason().isNull()).select(
        "line_no", "submission_id", "student_id", "assignment_id", "submit_time", "grade"
    )


def submission_log_rejects(lines: DataFrame) -> DataFrame:
    """Lines that ``read_submission_log`` drops, with reason ``fields`` or ``time``.
    Extra input columns such as ``path`` are carried along."""
    keep = [c for c in lines.columns]
    return (
        _submission_fields(lines)
        .select(*keep, _submission_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )
