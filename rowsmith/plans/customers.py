"""Frequent customers: order records before a cutoff year, counted per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.customers import count_at_least, filter_before_year, order_by_count
from rowsmith.plans import inputs
from rowsmith.plans.sql_common import ORDERS_CTE, with_ctes
from rowsmith.sources.lines import order_line_rejects, read_order_records

KEYS = ["cust_key", "name"]


def frequent_customers(records: DataFrame, year: int = 1996, min_count: int = 25) -> DataFrame:
    """(cust_key, name, n) with at least ``min_count`` records before ``year``.
    The name is part of the key, exactly as written."""
    return count_at_least(filter_before_year(records, year), KEYS, min_count)


def frequent_customers_report(result: DataFrame) -> DataFrame:
    """Report order: n descending, then cust_key and name ascending."""
    return order_by_count(result, KEYS)


def read_order_records_job(spark: SparkSession, root: str) -> DataFrame:
    return read_order_records(inputs.order_lines(spark, root))


def order_line_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return order_line_rejects(inputs.order_lines(spark, root))


def orders_before_year_job(spark: SparkSession, root: str, year: int = 1996) -> DataFrame:
    return filter_before_year(read_order_records_job(spark, root), year)


def frequent_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return frequent_customers(read_order_records_job(spark, root))


# ------------------------------------------------- reference SQL (DuckDB)

READ_ORDER_RECORDS_SQL = with_ctes(ORDERS_CTE) + "SELECT * FROM order_records"

ORDER_LINE_REJECTS_SQL = with_ctes(ORDERS_CTE) + (
    "SELECT line_no, line, reason FROM order_checked WHERE reason IS NOT NULL"
)

ORDERS_BEFORE_YEAR_SQL = with_ctes(ORDERS_CTE) + "SELECT * FROM order_records WHERE year < 1996"

FREQUENT_CUSTOMERS_SQL = with_ctes(ORDERS_CTE) + (
    "SELECT cust_key, name, count(*) AS n FROM order_records WHERE year < 1996 "
    "GROUP BY cust_key, name HAVING count(*) >= 25"
)
