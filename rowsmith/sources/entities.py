"""Parsers for one-file-per-entity folders.

An entity table has one row per file: ``file_name`` (the entity id) and ``body``
(the whole file). Fields are the lines of the body after it is stripped of
surrounding white space; inner lines are kept exactly, including a trailing
carriage return or space, and ids compare exactly as written.
``read_entity_files`` builds that shape from a folder of real files.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.scalar import coerce_int, parse_offset_timestamp, strip_ws
from rowsmith.sinks.entity_files import entity_name, file_system
from rowsmith.sinks.fs import qualified


def _empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Paths below ``path`` of the files without a byte, which Spark's readers pass over. One task
    lists the folder; the names never pass through the driver."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            system, folder = file_system(path)
            for info in system.get_file_info(FileSelector(folder, recursive=True)):
                below = info.path[len(folder.rstrip("/")) + 1 :]
                if info.type == FileType.File and not info.size and not any(p[:1] in "_." for p in below.split("/")):
                    yield pa.RecordBatch.from_pydict({"path": [below]})

    return spark.range(0, 1, 1, 1).mapInArrow(listed, "path string")


def read_entity_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file under ``path``: ``file_name``, the entity id, and ``body``, the whole file read
    as UTF-8. Names escaped by ``write_entity_files`` are turned back; files whose name begins with
    ``_`` or ``.`` are hidden and left out. Many small files are better compacted to Parquet once."""
    base = qualified(spark, path).rstrip("/")
    filled = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select(
        F.substring("path", len(base) + 2, 1 << 30).alias("path"), F.decode("content", "UTF-8").alias("body")
    )
    files = filled.unionByName(_empty_files(spark, path).withColumn("body", F.lit("")))
    return files.select(entity_name(F.col("path")).alias("file_name"), "body")


def entity_lines(files: DataFrame) -> DataFrame:
    """``(id, lines)``: the stripped body split on line feeds."""
    return files.select(
        F.col("file_name").alias("id"), F.split(strip_ws(F.col("body")), "\n", -1).alias("lines")
    )


def _tail(col: str, start: int):
    """Lines from 0-based ``start`` onward, empty when there are none."""
    return F.when(F.size(col) > start, F.slice(col, start + 1, F.size(col) - start)).otherwise(
        F.array().cast("array<string>")
    )


def read_classes(files: DataFrame) -> DataFrame:
    """Class files: line 0 name, 1 homework id, 2 exam ids separated by single
    spaces (empty strings kept), 3 onward the roster in file order. Files with
    fewer than 3 lines are absent.
    Columns: class_id, name, homework_id, exam_ids, student_ids."""
    return (
        entity_lines(files)
        .where(F.size("lines") >= 3)
        .select(
            F.col("id").alias("class_id"),
            F.get("lines", 0).alias("name"),
            F.get("lines", 1).alias("homework_id"),
            F.split(F.get("lines", 2), " ", -1).alias("exam_ids"),
            _tail("lines", 3).alias("student_ids"),
        )
    )


def class_rosters(classes: DataFrame) -> DataFrame:
    """Long-form roster: one row per roster line with its 0-based position.
    Columns: class_id, position, student_id."""
    return classes.select(
        "class_id", F.posexplode("student_ids").alias("position", "student_id")
    ).select("class_id", F.col("position").cast("int"), "student_id")


def read_exams(files: DataFrame) -> DataFrame:
    """Exam files: line 0 name, then one assignment id per line (repeats kept).
    Columns: exam_id, exam_name, assignment_ids."""
    return entity_lines(files).select(
        F.col("id").alias("exam_id"),
        F.get("lines", 0).alias("exam_name"),
        _tail("lines", 1).alias("assignment_ids"),
    )


def read_homework(files: DataFrame) -> DataFrame:
    """Homework lists: every line is an assignment id; the length counts every
    line, repeats included (an empty body is one empty line).
    Columns: homework_id, assignment_ids, n_assignments."""
    return entity_lines(files).select(
        F.col("id").alias("homework_id"),
        F.col("lines").alias("assignment_ids"),
        F.size("lines").cast("int").alias("n_assignments"),
    )


def read_assignments(files: DataFrame) -> DataFrame:
    """Assignment files: line 0 exercise id, 1 start, 2 hard due, 3 soft due, each
    time with an offset, converted to UTC. Files with fewer than four lines or an
    unreadable time are absent.
    Columns: assignment_id, exercise_id, start_time, hard_due, soft_due."""
    return (
        entity_lines(files)
        .where(F.size("lines") >= 4)
        .select(
            F.col("id").alias("assignment_id"),
            F.get("lines", 0).alias("exercise_id"),
            parse_offset_timestamp(F.get("lines", 1)).alias("start_time"),
            parse_offset_timestamp(F.get("lines", 2)).alias("hard_due"),
            parse_offset_timestamp(F.get("lines", 3)).alias("soft_due"),
        )
        .where(
            F.col("start_time").isNotNull()
            & F.col("hard_due").isNotNull()
            & F.col("soft_due").isNotNull()
        )
    )


def read_exercises(files: DataFrame) -> DataFrame:
    """Exercise files: the type is line 1 exactly; line 0 is not read. Files with
    fewer than two lines are absent. Columns: exercise_id, exercise_type."""
    return (
        entity_lines(files)
        .where(F.size("lines") >= 2)
        .select(F.col("id").alias("exercise_id"), F.get("lines", 1).alias("exercise_type"))
    )


def read_submission_files(files: DataFrame) -> DataFrame:
    """One graded attempt per file: line 0 student, 1 assignment, 2 time with
    offset (converted to UTC), 3 unused, 4 grade (0 when not an integer). Files
    with fewer than five lines or an unreadable time are absent. Same columns as
    the parsed submission log, without line_no."""
    return (
        entity_lines(files)
        .where(F.size("lines") >= 5)
        .select(
            F.col("id").alias("submission_id"),
            F.get("lines", 0).alias("student_id"),
            F.get("lines", 1).alias("assignment_id"),
            parse_offset_timestamp(F.get("lines", 2)).alias("submit_time"),
            coerce_int(F.get("lines", 4)).alias("grade"),
        )
        .where(F.col("submit_time").isNotNull())
    )
