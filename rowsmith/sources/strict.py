"""All-or-nothing loads: stop at a bad line instead of dropping it.

The parsers in ``lines`` leave bad lines out and list them with a reason. A strict
load looks at that list first and fails on the first bad line, before anything is
written, so a failed load leaves no rows behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.sources.lines import order_line_rejects, read_order_records, read_submission_log, submission_log_rejects


class BadLineError(ValueError):
    """A strict load met a bad line."""

    def __init__(self, source: str, line_no: int, reason: str, n_bad: int):
        super().__init__(f"{source}: line {line_no} has a bad {reason}; bad lines in all: {n_bad}")
        self.source, self.line_no, self.reason, self.n_bad = source, line_no, reason, n_bad


def bad_order_lines(lines: DataFrame) -> DataFrame:
    """Order lines whose key or year cannot be read: line_no, reason. Lines with another
    number of fields are no records and are passed over even by a strict load."""
    return order_line_rejects(lines).where("reason != 'fields'").select("line_no", "reason")


def bad_submission_lines(lines: DataFrame) -> DataFrame:
    """Submission lines with too few fields or an unreadable time: line_no, reason.
    A grade that is not a number is never bad; it counts 0."""
    return submission_log_rejects(lines).select("line_no", "reason")


def load_report(source: str, lines: DataFrame, bad_lines: DataFrame) -> DataFrame:
    """One row that tells whether a strict load would stop, and where: source, n_lines,
    n_bad, first_bad_line, reason. The last two are null when no line is bad."""
    counts = lines.select("line_no", F.lit(None).cast("string").alias("reason")).withColumn("is_bad", F.lit(False))
    both = counts.unionByName(bad_lines.withColumn("is_bad", F.lit(True)))
    bad = F.when(F.col("is_bad"), F.col("line_no"))
    return both.agg(
        F.count_if(~F.col("is_bad")).alias("n_lines"), F.count(bad).alias("n_bad"), F.min(bad).alias("first_bad_line"),
        F.min_by("reason", bad).alias("reason"),
    ).select(F.lit(source).alias("source"), "*")


def _load(source: str, rows: DataFrame, lines: DataFrame, bad_lines: DataFrame, path: str) -> DataFrame:
    report = load_report(source, lines, bad_lines).first()
    if report.n_bad:
        raise BadLineError(source, report.first_bad_line, report.reason, report.n_bad)
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.parquet(path)


def load_order_records(lines: DataFrame, path: str) -> DataFrame:
    """Write the typed order records of ``lines`` to ``path`` and return them. Raises
    ``BadLineError`` and writes nothing if a key or year cannot be read."""
    return _load("order_lines", read_order_records(lines), lines, bad_order_lines(lines), path)


def load_submission_log(lines: DataFrame, path: str) -> DataFrame:
    """Write the typed attempts of ``lines`` to ``path`` and return them. Raises
    ``BadLineError`` and writes nothing if a line has too few fields or an unreadable time."""
    return _load("submission_log", read_submission_log(lines), lines, bad_submission_lines(lines), path)
