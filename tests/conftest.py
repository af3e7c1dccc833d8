import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("rowsmith-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    ):
        scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.conf.set("spark.checkpoint.dir", scratch)
        session.sparkContext.setCheckpointDir(scratch)
    elif session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getConf().get("spark.checkpoint.dir")
        )
    yield session


def lines_df(spark, lines, with_path=False):
    """A raw line table ``(line_no, line)`` from Python strings, numbered from 1."""
    if with_path:
        return spark.createDataFrame(
            [(i + 1, "2014-03/part-00000", s) for i, s in enumerate(lines)], "line_no bigint, path string, line string"
        )
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(lines)], "line_no bigint, line string")


def files_df(spark, files):
    """A file table ``(file_name, body)`` from a dict."""
    return spark.createDataFrame(list(files.items()), "file_name string, body string")
