"""Similar users kept current while access-log lines arrive.

A set of URL ids never changes: a user who visits more pages moves on to another set. So the
signature buckets of a set, and its similarity to other sets, are computed once, when the
first user arrives at it. A batch compares the sets that are new in it with a stored index
of buckets; nothing is computed again for users who did not change.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators import similarity as S
from rowsmith.session import stored
from rowsmith.sinks import buckets, store
from rowsmith.sources import lines as L
from rowsmith.streaming.jobs import line_stream, run_available

RESULT_SCHEMA = "similarity double, user_a string, user_b string"


def add_visits(users: DataFrame | None, visits: DataFrame, min_items: int = S.MIN_ITEMS) -> DataFrame:
    """Users with the ids and signatures of new visits folded in: user_id, url_ids (ascending),
    signature, set_id. Users with fewer than ``min_items`` ids have no set yet."""
    if users is not None:
        both = users.alias("u").join(visits.alias("v"), "user_id", "full")
        none = F.array().cast("array<bigint>")
        visits = both.select(
            "user_id",
            F.array_union(F.coalesce("u.url_ids", none), F.coalesce("v.url_ids", none)).alias("url_ids"),
            F.coalesce(F.zip_with("u.signature", "v.signature", lambda x, y: F.least(x, y)),
                       "u.signature", "v.signature").alias("signature"),
        )
    return visits.withColumn("url_ids", F.array_sort("url_ids")).withColumn(
        "set_id", F.when(F.size("url_ids") >= min_items, S.set_digest()))


def similar_users_stream(spark: SparkSession, source: str, dictionary: DataFrame, out: str,
                         k: int = 1000, files_per_batch: int | None = None) -> DataFrame:
    """Top ``k`` similar-user pairs, published anew after every batch; they equal the batch job
    over all lines received so far."""
    users_root, index_root, pairs_root, result_root = (
        os.path.join(out, n) for n in ("users", "index", "pairs", "result"))
    requests = L.read_request_urls(line_stream(spark, source, files_per_batch=files_per_batch))
    visits = S.encode_urls(requests, dictionary).select("user_id", "url_id")
    by_user, by_key, by_set = (buckets.key_bucket(*c) for c in (["user_id"], ["band", "band_key"], ["set_a"]))

    def update(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        # read by the caller's session: a stream's own session plans without adaptive execution.
        # Visits seen in earlier batches change nothing, so the stream remembers none of them
        batch = stored(batch.distinct(), "visits", spark).repartition("user_id")
        changed = stored(batch.groupBy("user_id").agg(F.collect_list("url_id").alias("url_ids")).join(
            S.minhash_signatures(batch, "user_id"), "user_id"), "changed-users")
        buckets.merge(spark, users_root, version, changed, by_user, add_visits)
        users = buckets.read(spark, users_root, version + 1).where(F.col("set_id").isNotNull())
        sizes = stored(users.groupBy("set_id").agg(
            F.count(F.lit(1)).alias("set_size"), F.min("user_id").alias("user_id")), "set-sizes")

        before = buckets.read(spark, users_root, version)
        fresh = sizes if before is None else sizes.join(before.select("set_id"), "set_id", "left_anti")
        bands = stored(S.lsh_bands(users.join(fresh.select("user_id"), "user_id", "left_semi"), "set_id"), "new-bands")

        def with_live(keys: list[str]):
            """Add new rows and forget rows of sets that no user has any more."""
            def combine(old: DataFrame | None, new: DataFrame) -> DataFrame:
                if old is None:
                    return new
                for key in keys:
                    old = old.join(sizes.select(F.col("set_id").alias(key)), key, "left_semi")
                return old.unionByName(new).distinct()
            return combine

        touched = buckets.bucket_numbers(bands, by_key)
        buckets.merge(spark, index_root, version, bands, by_key, with_live(["set_id"]))
        index = buckets.read(spark, index_root, version + 1, touched).join(sizes.select("set_id"), "set_id", "left_semi")
        partners = S.pairs_with_index(bands, index)
        dsets = users.join(sizes.select("user_id", "set_size"), "user_id")
        scored = S.score_set_pairs(partners, dsets).select("set_a", "set_b", "similarity")
        buckets.merge(spark, pairs_root, version, stored(scored, "new-pairs"), by_set, with_live(["set_a", "set_b"]))

        size_of = lambda s: sizes.select(F.col("set_id").alias(f"set_{s}"), F.col("set_size").alias(f"size_{s}"))
        pairs = buckets.read(spark, pairs_root, version + 1).join(size_of("a"), "set_a").join(size_of("b"), "set_b")
        members = users.select("user_id", "set_id").join(sizes.select("set_id", "set_size"), "set_id")
        store.write_at(spark, result_root, version, S.top_user_pairs(stored(pairs, "live-pairs"), members, k))

    run_available(visits.writeStream.foreachBatch(update), os.path.join(out, "_checkpoint"))
    current = store.read_current(spark, result_root)
    return spark.createDataFrame([], RESULT_SCHEMA) if current is None else current
