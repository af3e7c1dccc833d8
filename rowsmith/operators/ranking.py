"""Positions and normalised ranks inside groups, by a total order.

Two strategies give the same numbers:

* ``window``: ``row_number`` over ``partitionBy(group)``. Best for many small
  groups; one group is sorted by one task.
* ``range``: a range-partitioned sort over ``(group, order)``, so a large or hot
  group is spread over many balanced partitions. Each row is tagged with its
  partition and its place inside it; a small per-partition count table (at most
  one row per partition and group) gives each partition's offset. Use it for
  few large groups or for one global ordering, where an unpartitioned window
  would run in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.session import stored

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits

#: Largest group that ``method="auto"`` lets one task sort with a window.
MAX_ROWS_PER_TASK = 2_000_000


def largest_group(df: DataFrame, group_by: Sequence[str]) -> int:
    """Row count of the largest group (the whole frame when ``group_by`` is
    empty), from one partial-then-final aggregate."""
    if not group_by:
        return df.count()
    row = df.groupBy(*group_by).count().agg(F.max("count")).first()
    return int(row[0] or 0)


#: Plans whose estimated size is below this are small enough for one task
#: per group without measuring anything.
SMALL_PLAN_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of the optimised plan, the statistic Spark uses
    for broadcast decisions; no job runs."""
    value = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return value if isinstance(value, int) else int(value.toString())


def choose_method(df: DataFrame, group_by: Sequence[str], max_rows: int = MAX_ROWS_PER_TASK) -> str:
    """``window`` when every group fits one task, else ``range``. A plan that
    is small by its size estimate needs no check; otherwise the largest group
    is counted with one aggregate."""
    if estimated_bytes(df) <= SMALL_PLAN_BYTES:
        return "window"
    return "window" if largest_group(df, group_by) <= max_rows else "range"


def ordinal_position(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    name: str = "position",
    method: str = "auto",
) -> DataFrame:
    """Add ``name``: the 0-based place of each row in its group under ``order_by``.

    ``order_by`` must be a total order (end it with a unique column) so that the
    result does not depend on partitioning or arrival order. ``method="auto"``
    measures the largest group first and picks ``window`` or ``range``. Rows
    with a NULL group key form a group of their own.
    """
    group_by = list(group_by)
    if method == "auto":
        method = choose_method(df, group_by)
    if method == "window":
        w = Window.partitionBy(*group_by).orderBy(*order_by) if group_by else Window.orderBy(*order_by)
        return df.withColumn(name, (F.row_number().over(w) - 1).cast("bigint"))
    if method != "range":
        raise ValueError(f"unknown method {method!r}")

    tagged = df.orderBy(*[F.col(g) for g in group_by], *order_by).withColumn(
        "_rid", F.monotonically_increasing_id()
    )
    # the sorted rows are stored: sorted a second time, they could be cut at other places
    tagged = stored(tagged.select(
        "*",
        F.shiftright("_rid", _LOCAL_BITS).alias("_part"),
        F.col("_rid").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_local"),
    ).drop("_rid"), "sorted-rows")
    stats = tagged.groupBy("_part", *group_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    ) if group_by else Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        F.col("_part").alias("_of_part"),
        *[F.col(g).alias(f"_of_{g}") for g in group_by],
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"_of{c if c == '_part' else '_' + c}")) for c in ["_part", *group_by]]
    return (
        tagged.join(offsets, same)
        .withColumn(name, (F.col("_offset") + F.col("_local") - F.col("_first")).cast("bigint"))
        .drop("_part", "_local", "_first", "_offset", "_of_part", *[f"_of_{g}" for g in group_by])
    )
