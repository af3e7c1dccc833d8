"""Client baskets of requested images and anchor co-occurrence confidence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ANCHOR = "primary-news-1.jpg"


def asset_requests(parsed_log: DataFrame, marker: str = ".jpg") -> DataFrame:
    """GET or POST requests whose file name contains ``marker`` (case-sensitive);
    equal file names in different folders are one item. Status is ignored.
    Columns: line_no, client, item."""
    return parsed_log.where(
        F.col("is_get_or_post") & F.col("file_name").contains(marker)
    ).select("line_no", "client", F.col("file_name").alias("item"))


def basket_items(requests: DataFrame) -> DataFrame:
    """Distinct ``(client, item)`` pairs: the long form of each client's basket.
    De-duplicated with a partial aggregate, so a hot client is merged map-side.
    The explicit not-null filter keeps every use of the pairs identical, so a
    job that reads them several times shares one shuffle."""
    return (
        requests.where(F.col("client").isNotNull() & F.col("item").isNotNull())
        .select("client", "item")
        .distinct()
    )


def client_baskets(requests: DataFrame) -> DataFrame:
    """Distinct items per client over the whole log, sorted by code point.
    Columns: client, items, n_items."""
    return (
        basket_items(requests)
        .groupBy("client")
        .agg(F.array_sort(F.collect_list("item")).alias("items"))
        .select("client", "items", F.size("items").cast("int").alias("n_items"))
    )


def anchor_confidence(pairs: DataFrame, anchors: Sequence[str] | DataFrame) -> DataFrame:
    """For each anchor ``A`` and item ``j != A`` sharing a basket with it:
    ``confidence = baskets(j and A) / baskets(j)``, i.e. P(A | j).

    ``pairs`` is the long form of the baskets ``(client, item)``; ``anchors`` is a
    list of item names or a one-column DataFrame ``anchor``. Items that never meet
    an anchor are absent. Columns: anchor, item, confidence.
    """
    if isinstance(anchors, DataFrame):
        anchor_df = anchors.select(F.col(anchors.columns[0]).alias("anchor"))
    else:
        anchor_df = pairs.sparkSession.createDataFrame([(a,) for a in anchors], "anchor string")
    anchor_df = anchor_df.distinct()
    holders = pairs.join(
        F.broadcast(anchor_df) if not isinstance(anchors, DataFrame) else anchor_df,
        F.col("item") == F.col("anchor"),
        "inner",
    ).groupBy("client").agg(F.collect_list("anchor").alias("anchors"))
    # dealt by item before the anchors are unfolded: a task counts its own items only, while
    # counts merged before the shuffle would hold nearly every anchor and item in each task
    both = (
        pairs.join(holders, "client")
        .select("item", "anchors")
        .repartition("item")
        .select("item", F.explode("anchors").alias("anchor"))
        .where(F.col("item") != F.col("anchor"))
        .groupBy("anchor", "item")
        .agg(F.count(F.lit(1)).alias("n_both"))
    )
    item_baskets = pairs.groupBy("item").agg(F.count(F.lit(1)).alias("n_item"))
    return both.join(item_baskets, "item").select(
        "anchor", "item", (F.col("n_both") / F.col("n_item")).alias("confidence")
    )


def image_cooccurrence(pairs: DataFrame, anchor: str = DEFAULT_ANCHOR) -> DataFrame:
    """Confidence of one anchor: ``(item, confidence)``."""
    return anchor_confidence(pairs, [anchor]).select("item", "confidence")


def front_page_anchors(n: int = 40, pattern: str = "primary-news-{}.jpg") -> list[str]:
    """Anchor names ``primary-news-1.jpg`` .. ``primary-news-<n>.jpg``."""
    return [pattern.format(k) for k in range(1, n + 1)]


def hot_client_baskets(parsed_log: DataFrame, min_percent: int = 1, marker: str = ".jpg") -> DataFrame:
    """Clients holding at least ``min_percent`` of all log lines, with the size of
    their baskets. Lines are counted by client and item first, so a hot client's
    lines are merged before the shuffle. Columns: client, n_lines, line_share,
    n_requests, n_items, item_bytes."""
    item = F.when(F.col("is_get_or_post") & F.col("file_name").contains(marker), F.col("file_name"))
    counted = parsed_log.groupBy("client", item.alias("item")).agg(F.count(F.lit(1)).alias("n"))
    clients = counted.groupBy("client").agg(
        F.sum("n").alias("n_lines"),
        F.sum(F.when(F.col("item").isNotNull(), F.col("n")).otherwise(0)).alias("n_requests"),
        F.count("item").alias("n_items"),
        F.coalesce(F.sum(F.octet_length("item")), F.lit(0)).cast("bigint").alias("item_bytes"),
    )
    total = clients.agg(F.sum("n_lines")).scalar()
    return clients.where(F.col("n_lines") * 100 >= total * min_percent).select(
        "client", "n_lines", (F.col("n_lines") / total).alias("line_share"), "n_requests", "n_items", "item_bytes"
    )


def approx_reach(pairs: DataFrame, lg_registers: int = 15) -> DataFrame:
    """Approximate distinct clients per item with HyperLogLog sketches merged
    across partitions. 2**15 registers give a relative standard error of about
    0.6%; an item with few clients keeps a short exact list instead.
    Columns: item, clients."""
    sketch = F.hll_sketch_agg("client", F.lit(lg_registers))
    return pairs.groupBy("item").agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("clients"))
