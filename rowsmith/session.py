"""Session helpers: recommended settings, table loading and shared work folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are tuned for. Adaptive execution coalesces small shuffle
#: partitions, splits skewed join partitions and re-plans joins from runtime sizes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs rely on (time zone UTC, AQE on)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Executors may be lost at any time, so intermediate tables and streaming
    checkpoints go to this shared folder, never to a machine-local one.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value


def run_dir(spark: SparkSession) -> str:
    """The folder under the shared folder that holds all intermediate and result folders of this
    application. It can be deleted once the application has ended and its results are not needed."""
    return os.path.join(shared_dir(spark), f"rowsmith-{spark.sparkContext.applicationId}")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder for one run of one job."""
    return os.path.join(run_dir(spark), f"{label}-{uuid.uuid4().hex}")


def stored(df: DataFrame, label: str, spark: SparkSession | None = None) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back: later
    steps reuse the rows instead of computing them again, and a lost executor
    cannot take them along. ``spark`` reads them, by default the session of ``df``."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return (spark or df.sparkSession).read.schema(df.schema).parquet(path)
