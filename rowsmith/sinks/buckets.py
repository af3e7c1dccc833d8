"""A keyed table stored in buckets, of which each change rewrites only those it touches.

Version folders ``v00000001, v00000002, ...`` hold the buckets rewritten by one change, as
``bucket=<n>`` folders. A bucket's rows are those of the newest committed version that holds
it, so a write stopped half-way is ignored, and a repeated one gives the same rows. Every
rewritten bucket holds a marker row, which lets an emptied bucket hide its earlier rows.
Each ``FULL_EVERY``-th version holds all buckets, so that readers look at few folders.

The number of buckets belongs to the table and must stay the same for all its versions.
Choose it so that one bucket is a few hundred megabytes when the table is large.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.sinks import fs
from rowsmith.sinks.store import version_path

BUCKETS = 32
FULL_EVERY = 64

_LIVE = "_live"


def key_bucket(*keys: str, buckets: int = BUCKETS) -> Column:
    """The bucket of a row by the hash of its key columns."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def bucket_numbers(rows: DataFrame, bucket: Column) -> list[int]:
    """The distinct buckets of ``rows``: at most as many numbers as the table has buckets."""
    return sorted(r[0] for r in rows.select(bucket.alias("bucket")).distinct().collect())


def _newest(spark: SparkSession, root: str, before: int | None, buckets: int) -> dict[int, str]:
    """Folder of the newest committed version of each bucket."""
    found: dict[int, str] = {}
    for name in sorted((n for n in fs.list_dirs(spark, root) if n[:1] == "v" and n[1:].isdigit()), reverse=True):
        path = os.path.join(root, name)
        if (before is not None and int(name[1:]) >= before) or not fs.is_complete(spark, path):
            continue
        for part in fs.list_dirs(spark, path):
            found.setdefault(int(part.removeprefix("bucket=")), os.path.join(path, part))
        if len(found) == buckets:
            break
    return found


def read(spark: SparkSession, root: str, before: int | None = None, only: Iterable[int] | None = None,
         buckets: int = BUCKETS) -> DataFrame | None:
    """Rows of the table, or of the buckets ``only``, as of the last version below ``before``;
    ``None`` when nothing has been written."""
    found = _newest(spark, root, before, buckets)
    wanted = set(found) if only is None else set(only) & set(found)
    if not found:
        return None
    if not wanted:
        return spark.read.parquet(next(iter(found.values()))).where(F.lit(False)).drop(_LIVE)
    return spark.read.parquet(*[found[b] for b in sorted(wanted)]).where(_LIVE).drop(_LIVE)


def write(spark: SparkSession, root: str, version: int, rows: DataFrame, bucket: Column,
          touched: Iterable[int]) -> None:
    """Commit ``rows`` as the whole new content of the buckets ``touched``. A bucket that is much
    larger than others is written by several tasks."""
    markers = spark.createDataFrame([(b, False) for b in touched], f"bucket int, {_LIVE} boolean")
    marked = rows.withColumn("bucket", bucket).withColumn(_LIVE, F.lit(True))
    marked.unionByName(markers, allowMissingColumns=True).hint("rebalance", F.col("bucket")).write.mode(
        "overwrite").partitionBy("bucket").parquet(version_path(root, version))


def merge(spark: SparkSession, root: str, version: int, changes: DataFrame, bucket: Column,
          combine: Callable[[DataFrame | None, DataFrame], DataFrame], buckets: int = BUCKETS) -> None:
    """Write version ``version`` from the stored rows and ``changes``.

    ``combine(stored, changes)`` returns the new rows of the touched buckets, given their stored
    ones (``None`` at first). It sees versions below ``version`` only, so a batch that is applied
    again after a restart changes nothing."""
    changes = changes.persist()
    try:
        first = not _newest(spark, root, version, buckets)
        everything = first or version % FULL_EVERY == 0
        touched = range(buckets) if everything else bucket_numbers(changes, bucket)
        stored = None if first else read(spark, root, version, touched, buckets)
        write(spark, root, version, combine(stored, changes), bucket, touched)
    finally:
        changes.unpersist()
