"""Web pages: which page users open next, and ids for pages that the dictionary lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.scalar import WHITESPACE
from rowsmith.operators.ranking import ordinal_position

#: Longest pause in seconds between two requests of one step.
MAX_PAUSE = 1800
#: Seconds of a user's requests that are ordered together.
STRETCH = 4 * 3600


def page_steps(visits: DataFrame, max_pause: int = MAX_PAUSE, stretch: int = STRETCH) -> DataFrame:
    """Each request with the user's next one, when that follows within ``max_pause`` seconds and
    asks for another page: from_id, to_id. ``visits`` has user_id, url_id, time and line_no, which
    orders requests of the same second.

    A user's requests are ordered by stretches of time, each with the first ``max_pause`` seconds
    of the next one, so a crawler with a large share of the log is spread over many tasks."""
    seconds = F.unix_timestamp("time")
    own = F.floor(seconds / stretch)
    also_before = seconds - own * stretch <= max_pause
    rows = visits.select(
        "user_id", "url_id", "line_no", seconds.alias("at"), own.alias("own"),
        F.explode(F.when(also_before, F.array(own - 1, own)).otherwise(F.array(own))).alias("stretch"),
    )
    in_time = Window.partitionBy("user_id", "stretch").orderBy("at", "line_no")
    following = rows.withColumn("next", F.lead(F.struct("at", "url_id")).over(in_time))
    return following.where(
        (F.col("own") == F.col("stretch")) & (F.col("next.at") - F.col("at") <= max_pause)
        & (F.col("next.url_id") != F.col("url_id"))
    ).select(F.col("url_id").alias("from_id"), F.col("next.url_id").alias("to_id"))


def next_page_shares(steps: DataFrame) -> DataFrame:
    """Number of steps of each page pair and their share of all steps from the first page.
    Columns: from_id, to_id, n_steps, share."""
    pairs = steps.groupBy("from_id", "to_id").agg(F.count(F.lit(1)).alias("n_steps"))
    totals = pairs.groupBy("from_id").agg(F.sum("n_steps").alias("n_from"))
    return pairs.join(totals, "from_id").select(
        "from_id", "to_id", "n_steps", (F.col("n_steps") / F.col("n_from")).alias("share"))


def extend_dictionary(requests: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The dictionary plus an id for every requested URL that it lacks: url, url_id, is_new.

    New ids follow the highest known one without gaps, in the order of first requests. URLs that
    are empty or end in white space are left out, since a dictionary line cannot hold them."""
    storable = (F.col("url") != "") & (F.rtrim("url", F.lit(WHITESPACE)) == F.col("url"))
    new = requests.where(storable).groupBy("url").agg(F.min("line_no").alias("first_line")).join(
        dictionary.select("url"), "url", "left_anti")
    highest = F.coalesce(dictionary.agg(F.max("url_id")).scalar(), F.lit(0))
    numbered = ordinal_position(new, [], [F.asc("first_line")], "place")
    return dictionary.select("url", "url_id", F.lit(False).alias("is_new")).unionByName(
        numbered.select("url", (highest + F.col("place") + 1).alias("url_id"), F.lit(True).alias("is_new")))


def write_dictionary(dictionary: DataFrame, path: str) -> None:
    """Write ``id url`` lines, one for each URL."""
    dictionary.select(F.concat_ws(" ", F.col("url_id").cast("string"), "url").alias("value")).write.text(path)
