"""A keyed table stored as numbered versions ``v00000001, v00000002, ...``.

Each change writes a whole new version from the previous one and Spark's
``_SUCCESS`` marker commits it; readers take the newest committed version. A
write stopped half-way leaves an uncommitted folder that readers ignore and the
next write replaces, so a stop never exposes partial rows, and re-applying the
same change gives the same rows.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowsmith.sinks import fs

_PREFIX = "v"


def _versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in fs.list_dirs(spark, root):
        if name.startswith(_PREFIX) and name[1:].isdigit() and fs.is_complete(spark, os.path.join(root, name)):
            out.append(int(name[1:]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return os.path.join(root, f"{_PREFIX}{version:08d}")


def current_version(spark: SparkSession, root: str) -> int | None:
    v = _versions(spark, root)
    return v[-1] if v else None


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version, or ``None`` for an empty store."""
    v = current_version(spark, root)
    return None if v is None else spark.read.parquet(version_path(root, v))


def write_version(spark: SparkSession, root: str, rows: DataFrame) -> str:
    """Commit ``rows`` as the next version and return its folder."""
    v = (current_version(spark, root) or 0) + 1
    path = version_path(root, v)
    rows.write.mode("overwrite").parquet(path)
    return path


def write_at(spark: SparkSession, root: str, version: int, rows: DataFrame) -> str:
    """Write ``rows`` as version ``version``, replacing an uncommitted or earlier
    attempt at the same version (used by streaming batches, whose ids repeat
    after a restart)."""
    path = version_path(root, version)
    rows.write.mode("overwrite").parquet(path)
    return path


def read_before(spark: SparkSession, root: str, version: int) -> DataFrame | None:
    """The newest committed version below ``version``, or ``None``."""
    older = [v for v in _versions(spark, root) if v < version]
    return spark.read.parquet(version_path(root, older[-1])) if older else None


def upsert(base: DataFrame | None, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``updates`` plus the rows of ``base`` whose key is not updated."""
    if base is None:
        return updates
    kept = base.join(updates.select(*keys), list(keys), "left_anti")
    return kept.unionByName(updates.select(*base.columns))


def upsert_store(spark: SparkSession, root: str, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into the store by ``keys`` and return the new version."""
    merged = upsert(read_current(spark, root), updates, keys)
    return spark.read.parquet(write_version(spark, root, merged))
