"""Image co-occurrence: the share of an item's clients that also fetched an anchor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowsmith.operators import baskets as B
from rowsmith.plans import inputs
from rowsmith.plans.sql_common import ACCESS_CTE, with_ctes


def image_requests(spark: SparkSession, root: str) -> DataFrame:
    return B.asset_requests(inputs.parsed_access_log(spark, root))


def read_access_log_job(spark: SparkSession, root: str) -> DataFrame:
    return inputs.parsed_access_log(spark, root)


def asset_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return image_requests(spark, root)


def client_baskets_job(spark: SparkSession, root: str) -> DataFrame:
    return B.client_baskets(image_requests(spark, root))


def image_cooccurrence_job(spark: SparkSession, root: str) -> DataFrame:
    return B.image_cooccurrence(B.basket_items(image_requests(spark, root)))


def multi_anchor_cooccurrence_job(spark: SparkSession, root: str) -> DataFrame:
    return B.anchor_confidence(B.basket_items(image_requests(spark, root)), B.front_page_anchors(40))


def approx_image_reach_job(spark: SparkSession, root: str) -> DataFrame:
    return B.approx_reach(image_requests(spark, root).select("client", "item"))


def hot_client_baskets_job(spark: SparkSession, root: str) -> DataFrame:
    return B.hot_client_baskets(inputs.parsed_access_log(spark, root))


# ------------------------------------------------- reference SQL (DuckDB)

READ_ACCESS_LOG_SQL = with_ctes(ACCESS_CTE) + "SELECT * FROM access_parsed"

ASSET_REQUESTS_SQL = with_ctes(ACCESS_CTE) + "SELECT * FROM image_requests"

CLIENT_BASKETS_SQL = with_ctes(ACCESS_CTE) + (
    "SELECT client, list_sort(list(item)) AS items, CAST(count(*) AS INTEGER) AS n_items "
    "FROM basket_pairs GROUP BY client"
)

_ANCHOR_CONFIDENCE = """
, holders AS (SELECT client, item AS anchor FROM basket_pairs WHERE item IN (SELECT anchor FROM anchors)),
both_counts AS (
  SELECT h.anchor, p.item, count(*) AS n_both FROM basket_pairs p JOIN holders h ON p.client = h.client
  WHERE p.item <> h.anchor GROUP BY h.anchor, p.item
),
item_counts AS (SELECT item, count(*) AS n_item FROM basket_pairs GROUP BY item)
SELECT b.anchor, b.item, b.n_both / i.n_item AS confidence
FROM both_counts b JOIN item_counts i ON b.item = i.item
"""

IMAGE_COOCCURRENCE_SQL = (
    "SELECT item, confidence FROM ("
    + with_ctes(ACCESS_CTE, "anchors AS (SELECT 'primary-news-1.jpg' AS anchor)")
    + _ANCHOR_CONFIDENCE
    + ")"
)

MULTI_ANCHOR_COOCCURRENCE_SQL = with_ctes(
    ACCESS_CTE, "anchors AS (SELECT 'primary-news-' || CAST(k AS VARCHAR) || '.jpg' AS anchor FROM range(1, 41) t(k))"
) + _ANCHOR_CONFIDENCE

HOT_CLIENT_BASKETS_SQL = with_ctes(ACCESS_CTE) + """
, line_counts AS (SELECT client, count(*) AS n_lines FROM access_parsed GROUP BY client),
request_counts AS (SELECT client, count(*) AS n_requests FROM image_requests GROUP BY client),
basket_sizes AS (SELECT client, count(*) AS n_items, sum(strlen(item)) AS item_bytes FROM basket_pairs GROUP BY client)
SELECT l.client, l.n_lines, l.n_lines / (SELECT count(*) FROM access_parsed) AS line_share,
       coalesce(r.n_requests, 0) AS n_requests, coalesce(b.n_items, 0) AS n_items, coalesce(b.item_bytes, 0) AS item_bytes
FROM line_counts l LEFT JOIN request_counts r ON l.client = r.client LEFT JOIN basket_sizes b ON l.client = b.client
WHERE 100 * l.n_lines >= (SELECT count(*) FROM access_parsed)"""
