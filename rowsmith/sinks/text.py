"""Tab-separated text outputs.

* ``write_tsv``: headerless part files, one line per row; arrays are flattened
  into fields; with ``mode="overwrite"`` writing again replaces the folder.
* ``write_report``: the same, but globally ordered: a range-partitioned sort
  writes part files whose name order is the row order.
* ``write_group_lists``: one file per group value (``<group>=<value>/``).

Readers give back lines with their place in file order without collecting:
part number, block offset and a per-split row id order the lines, and a
distributed numbering turns that order into a dense ``line_index``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.ranking import choose_method, ordinal_position


def _as_text(col: Column, dtype: str) -> Column:
    if dtype.startswith("array"):
        return F.array_join(F.transform(col, lambda x: x.cast("string")), "\t")
    return col.cast("string")


def tsv_line(df: DataFrame) -> Column:
    """All columns of ``df`` joined by tabs, arrays flattened into fields."""
    return F.concat_ws("\t", *[_as_text(F.col(n), t) for n, t in df.dtypes]).alias("value")


def write_tsv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headerless tab-separated part files under ``path``. An existing folder is
    refused unless ``mode="overwrite"`` asks to replace it."""
    df.select(tsv_line(df)).write.mode(mode).text(path)


def write_report(df: DataFrame, path: str, order_by: Sequence[Column], mode: str = "errorifexists") -> None:
    """Ordered tab-separated report of ``df`` in ``order_by`` order."""
    df.orderBy(*order_by).select(tsv_line(df)).write.mode(mode).text(path)


def _line_order(df: DataFrame) -> list[Column]:
    part_no = F.regexp_extract(F.col("_file"), r"part-([0-9]+)", 1)
    return [
        F.when(part_no == "", None).otherwise(part_no.cast("bigint")).asc_nulls_last(),
        F.col("_file").asc(),
        F.col("_block").asc(),
        F.col("_rid").asc(),
    ]


def _scan_lines(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.text(path, lineSep="\n").select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_rid"),
    )


def read_lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the part files under ``path`` in file order (part files by
    number): ``(line_index bigint, line string)``."""
    scanned = _scan_lines(spark, path)
    indexed = ordinal_position(scanned, [], _line_order(scanned), "line_index")
    return indexed.select("line_index", F.col("value").alias("line"))


def write_group_lists(df: DataFrame, path: str, group: str, value: str, order_by: Sequence[Column],
                      mode: str = "errorifexists", method: str = "auto") -> None:
    """One file per value of ``group`` holding ``value`` one per line, in ``order_by`` order.
    If a group is too large for one task (see ``choose_method``), or with ``method="range"``, all rows
    are dealt by range instead: such a group becomes several files, whose names follow the order."""
    if method == "auto":
        method = choose_method(df, [group])
    if method == "window":
        dealt = df.repartition(F.col(group))
    else:
        dealt = df.repartitionByRange(F.col(group), *order_by)
    (
        dealt.sortWithinPartitions(F.col(group), *order_by)
        .select(F.col(group), F.col(value).cast("string").alias("value"))
        .write.mode(mode)
        .partitionBy(group)
        .text(path)
    )


def read_group_lists(spark: SparkSession, path: str, group: str) -> DataFrame:
    """Read ``write_group_lists`` output back: ``(group, line_index, value)``, the
    group value taken from the folder name as text and the index counted from 0
    within the group in file order."""
    scanned = _scan_lines(spark, path, f"value string, {group} string")
    indexed = ordinal_position(scanned, [group], _line_order(scanned), "line_index")
    return indexed.select(group, F.col("line_index").cast("int"), "value")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines under ``path`` as ``line`` (order not kept)."""
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"))
