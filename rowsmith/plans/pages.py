"""Jobs on requested pages: what users open next, and an extended URL dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowsmith.operators import pages as P
from rowsmith.plans import inputs
from rowsmith.plans.sql_common import REQUESTS_CTE, with_ctes
from rowsmith.session import fresh_dir, stored
from rowsmith.sources.lines import read_timed_request_urls


def next_page_shares_job(spark: SparkSession, root: str) -> DataFrame:
    """For each page, which pages users open next within half an hour, and how often."""
    requests = read_timed_request_urls(inputs.access_log(spark, root))
    return P.next_page_shares(P.page_steps(requests.join(inputs.url_dictionary(spark, root), "url")))


def extend_url_dictionary_job(spark: SparkSession, root: str) -> DataFrame:
    """Give every requested URL an id, write the dictionary as ``id url`` lines to a new folder of
    the run, and return its rows."""
    extended = stored(
        P.extend_dictionary(inputs.request_urls(spark, root), stored(inputs.url_dictionary(spark, root), "dictionary")),
        "extended-dictionary")
    P.write_dictionary(extended, fresh_dir(spark, "dictionary-lines"))
    return extended


# ------------------------------------------------- reference SQL (DuckDB)

NEXT_PAGE_SHARES_SQL = with_ctes(REQUESTS_CTE) + r"""
, timed AS (
  SELECT e.user_id, e.url_id, e.line_no, epoch(strptime(t, '%d/%b/%Y:%H:%M:%S %z')) AS sec
  FROM encoded e JOIN (
    SELECT line_no, regexp_extract(line, '^[^\[]*\[([0-9]{2}/[A-Z][a-z]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]', 1) AS t
    FROM access_log) l ON e.line_no = l.line_no
  WHERE t <> ''
),
following AS (
  SELECT url_id AS from_id, sec, lead(url_id) OVER w AS to_id, lead(sec) OVER w AS next_sec
  FROM timed WINDOW w AS (PARTITION BY user_id ORDER BY sec, line_no)
)
SELECT from_id, to_id, count(*) AS n_steps, count(*) / sum(count(*)) OVER (PARTITION BY from_id) AS share
FROM following WHERE next_sec - sec <= 1800 AND from_id <> to_id GROUP BY from_id, to_id"""

EXTEND_URL_DICTIONARY_SQL = with_ctes(REQUESTS_CTE) + r"""
SELECT url, url_id, false AS is_new FROM dictionary
UNION ALL
SELECT url, (SELECT coalesce(max(url_id), 0) FROM dictionary) + row_number() OVER (ORDER BY min(line_no)), true
FROM request_urls
WHERE url NOT IN (SELECT url FROM dictionary) AND NOT regexp_matches(url, '(^|[ \t\n\r\x0b\x0c])$')
GROUP BY url"""
