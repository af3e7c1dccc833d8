"""Checks before a strict load of the raw line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowsmith.plans import inputs
from rowsmith.plans.sql_common import ORDERS_CTE, SUBMISSIONS_CTE, with_ctes
from rowsmith.sources.strict import bad_order_lines, bad_submission_lines, load_report


def strict_load_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether a strict load of the order lines and of the submission log would stop, and where."""
    orders, submissions = inputs.order_lines(spark, root), inputs.submission_lines(spark, root)
    return load_report("order_lines", orders, bad_order_lines(orders)).unionByName(
        load_report("submission_log", submissions, bad_submission_lines(submissions))
    )


# ------------------------------------------------- reference SQL (DuckDB)

STRICT_LOAD_CHECK_SQL = with_ctes(ORDERS_CTE, SUBMISSIONS_CTE) + """
SELECT 'order_lines' AS source, count(*) AS n_lines, count(*) FILTER (reason IN ('key', 'year')) AS n_bad,
       min(line_no) FILTER (reason IN ('key', 'year')) AS first_bad_line,
       arg_min(reason, line_no) FILTER (reason IN ('key', 'year')) AS reason
FROM order_checked
UNION ALL
SELECT 'submission_log', count(*), count(reason), min(line_no) FILTER (reason IS NOT NULL),
       arg_min(reason, line_no) FILTER (reason IS NOT NULL)
FROM submission_checked"""
