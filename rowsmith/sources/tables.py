"""Readers for tab-separated result tables written by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.functions.scalar import int_or_null


def read_feature_table(lines: DataFrame, keys: Sequence[str] = ("student_id", "assignment_id")) -> DataFrame:
    """Lines of ``key1 TAB key2 TAB x1 TAB x2 ...``: the keys as text, the
    remaining fields as ``features array<double>`` in order."""
    fields = F.split(F.col("line"), "\t", -1)
    n = len(keys)
    return lines.select(fields.alias("_f")).select(
        *[F.get("_f", i).alias(k) for i, k in enumerate(keys)],
        F.transform(F.slice("_f", n + 1, F.size("_f") - n), lambda x: x.cast("double")).alias("features"),
    )


def read_grade_summary(lines: DataFrame) -> DataFrame:
    """Seven-field grade summary lines: the two keys and the fourth field, the
    best grade, as an integer. Lines with another field count are absent.
    Columns: student_id, assignment_id, best_grade."""
    fields = F.split(F.col("line"), "\t", -1)
    return (
        lines.select(fields.alias("_f"))
        .where(F.size("_f") == 7)
        .select(
            F.get("_f", 0).alias("student_id"),
            F.get("_f", 1).alias("assignment_id"),
            int_or_null(F.get("_f", 3), "int").alias("best_grade"),
        )
    )


def read_exam_ranking(lines: DataFrame) -> DataFrame:
    """Four-field exam ranking lines ``position, student_id, class_id, total``;
    position as a long, total as an exact decimal. Other lines are absent."""
    fields = F.split(F.col("line"), "\t", -1)
    return (
        lines.select(fields.alias("_f"))
        .where(F.size("_f") == 4)
        .select(
            int_or_null(F.get("_f", 0)).alias("position"),
            F.get("_f", 1).alias("student_id"),
            F.get("_f", 2).alias("class_id"),
            F.get("_f", 3).try_cast("decimal(38,2)").alias("total"),
        )
    )
