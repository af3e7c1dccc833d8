"""Order-record filters and frequency counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_before_year(records: DataFrame, year: int = 1996, col: str = "year") -> DataFrame:
    """Records whose year is strictly below ``year``."""
    return records.where(F.col(col) < year)


def count_at_least(df: DataFrame, keys: Sequence[str], min_count: int = 25) -> DataFrame:
    """Rows per key, keeping keys with at least ``min_count`` rows: ``(*keys, n)``.
    Counted with a partial aggregate before the shuffle, so hot keys stay cheap."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= min_count)
    )


def order_by_count(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Sort by count descending, then the keys ascending: a total report order."""
    return df.orderBy(F.desc(count_col), *[F.asc(k) for k in keys])
