"""Parsed inputs read from a root folder that holds each raw table either as ``<name>.parquet``
or as a folder ``<name>`` of real files: text lines for a log, one file per entity for the rest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rowsmith.session import apply_recommended_conf, read_table
from rowsmith.sinks import fs
from rowsmith.sources import entities, lines


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    apply_recommended_conf(spark)
    folder = os.path.join(root, name)
    if not fs.exists(spark, folder):
        return read_table(spark, root, name)
    if name.endswith("_files"):
        return entities.read_entity_files(spark, folder)
    return lines.text_lines(spark, folder)


def order_lines(spark, root):
    return raw(spark, root, "order_lines").select("line_no", "line")


def access_log(spark, root):
    return raw(spark, root, "access_log").select("line_no", "line")


def parsed_access_log(spark, root):
    return lines.read_access_log(access_log(spark, root))


def request_urls(spark, root):
    return lines.read_request_urls(access_log(spark, root))


def dictionary_lines(spark, root):
    return raw(spark, root, "url_dictionary").select("line_no", "line")


def url_dictionary(spark, root):
    return lines.read_url_dictionary(dictionary_lines(spark, root))


def submission_lines(spark, root):
    return raw(spark, root, "submission_log").select("line_no", "path", "line")


def submissions(spark, root):
    return lines.read_submission_log(submission_lines(spark, root))


def classes(spark, root):
    return entities.read_classes(raw(spark, root, "class_files"))


def exams(spark, root):
    return entities.read_exams(raw(spark, root, "exam_files"))


def homework(spark, root):
    return entities.read_homework(raw(spark, root, "homework_files"))


def assignments(spark, root):
    return entities.read_assignments(raw(spark, root, "assignment_files"))


def exercises(spark, root):
    return entities.read_exercises(raw(spark, root, "exercise_files"))


def submission_files(spark, root):
    return entities.read_submission_files(raw(spark, root, "submission_files"))
