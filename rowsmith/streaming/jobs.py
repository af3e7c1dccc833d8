"""Streaming versions of the parsing, counting, co-occurrence, ingestion and
submission-rank jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators import baskets as B
from rowsmith.plans import course as cr
from rowsmith.session import apply_recommended_conf
from rowsmith.sinks import buckets, store
from rowsmith.sinks.fs import exists
from rowsmith.sources import lines as L
from rowsmith.sources.lines import read_order_records

LINE_SCHEMA = "line_no bigint, line string"
SUBMISSION_SCHEMA = "line_no bigint, path string, line string"


def line_stream(spark: SparkSession, source: str, schema: str = LINE_SCHEMA,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet line files arriving under ``source``."""
    apply_recommended_conf(spark)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_available(writer, checkpoint: str) -> None:
    """Process everything that has arrived, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _batch_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def _batches_upto(spark: SparkSession, root: str, batch_id: int, schema: str) -> DataFrame:
    """Rows of all batch folders up to ``batch_id`` (partition pruning on ``batch``)."""
    if not exists(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(f"{schema}, batch bigint").parquet(root)
    return df.where(F.col("batch") <= batch_id).drop("batch")


# ----------------------------------------------------------- access log

def parse_access_log_stream(spark: SparkSession, source: str, out: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Append parsed requests to a Parquet table; the file sink's commit log
    makes each line appear once across stops and restarts."""
    table = os.path.join(out, "requests")
    parsed = L.read_access_log(line_stream(spark, source, files_per_batch=files_per_batch))
    run_available(parsed.writeStream.format("parquet").option("path", table), os.path.join(out, "_checkpoint"))
    return spark.read.parquet(table)


# ------------------------------------------------------ order counts

def frequent_customers_stream(spark: SparkSession, source: str, out: str, year: int = 1996,
                              min_count: int = 25, files_per_batch: int | None = None) -> DataFrame:
    """Running record counts per (cust_key, name) kept in the state store;
    after each batch the pairs at or above ``min_count`` are published as a
    new version of the result table."""
    result = os.path.join(out, "result")
    records = read_order_records(line_stream(spark, source, files_per_batch=files_per_batch))
    counts = records.where(F.col("year") < year).groupBy("cust_key", "name").agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.write_at(spark, result, batch_id + 1, batch.where(F.col("n") >= min_count))

    run_available(counts.writeStream.outputMode("complete").foreachBatch(publish), os.path.join(out, "_checkpoint"))
    return _current_or_empty(spark, result, "cust_key bigint, name string, n bigint")


def _current_or_empty(spark: SparkSession, root: str, schema: str) -> DataFrame:
    current = store.read_current(spark, root)
    return current if current is not None else spark.createDataFrame([], schema)


# ----------------------------------------------------- co-occurrence

COUNT_SCHEMA = "item string, n_item bigint, n_both bigint"
PAIR_SCHEMA = "client string, item string"


def cooccurrence_deltas(new: DataFrame, old: DataFrame, anchor: str) -> DataFrame:
    """Count changes caused by basket pairs ``new`` that were never seen before,
    given the pairs seen earlier ``old``: +1 basket per new item, +1 joint
    basket per new non-anchor item of a client holding the anchor, and +1 for
    each earlier item of a client that now gains the anchor."""
    holders = old.unionByName(new).where(F.col("item") == anchor).select("client")
    new_holders = new.where(F.col("item") == anchor).select("client")
    d_item = new.groupBy("item").agg(F.count(F.lit(1)).alias("n_item"))
    d_both = (
        new.where(F.col("item") != anchor).join(holders, "client", "left_semi")
        .unionByName(old.where(F.col("item") != anchor).join(new_holders, "client", "left_semi"))
        .groupBy("item").agg(F.count(F.lit(1)).alias("n_both"))
    )
    return d_item.join(d_both, "item", "full").select(
        "item", F.coalesce("n_item", F.lit(0)).alias("n_item"), F.coalesce("n_both", F.lit(0)).alias("n_both")
    )


def image_cooccurrence_stream(spark: SparkSession, source: str, out: str, anchor: str = B.DEFAULT_ANCHOR,
                              files_per_batch: int | None = None) -> DataFrame:
    """Whole-history co-occurrence kept current batch by batch.

    The state store de-duplicates (client, item) pairs, so each batch sees only
    pairs new to the history; they are appended to a pair log, per-item counts
    are updated from them, and the full confidence table is published as a new
    version after every batch."""
    pairs_root, counts_root, result_root = (os.path.join(out, n) for n in ("pairs", "counts", "result"))
    requests = B.asset_requests(L.read_access_log(line_stream(spark, source, files_per_batch=files_per_batch)))
    fresh = requests.select("client", "item").dropDuplicates(["client", "item"])

    def update(new: DataFrame, batch_id: int) -> None:
        new.write.mode("overwrite").parquet(_batch_dir(pairs_root, batch_id))
        new = spark.read.parquet(_batch_dir(pairs_root, batch_id))
        old = _batches_upto(spark, pairs_root, batch_id - 1, PAIR_SCHEMA)
        base = store.read_before(spark, counts_root, batch_id + 1)
        deltas = cooccurrence_deltas(new, old, anchor)
        counts = deltas if base is None else base.unionByName(deltas).groupBy("item").agg(
            F.sum("n_item").alias("n_item"), F.sum("n_both").alias("n_both"))
        store.write_at(spark, counts_root, batch_id + 1, counts)
        current = spark.read.parquet(store.version_path(counts_root, batch_id + 1))
        store.write_at(spark, result_root, batch_id + 1, current.where(
            (F.col("n_both") > 0) & (F.col("item") != anchor)).select(
            "item", (F.col("n_both") / F.col("n_item")).alias("confidence")))

    run_available(fresh.writeStream.foreachBatch(update), os.path.join(out, "_checkpoint"))
    return _current_or_empty(spark, result_root, "item string, confidence double")


# --------------------------------------------------- submission ingest

ATTEMPT_COLS = ["submission_id", "student_id", "assignment_id", "submit_time", "grade"]


def latest_by_line(rows: DataFrame, key: str = "submission_id") -> DataFrame:
    """One row per key: the one with the highest line_no."""
    cols = [c for c in rows.columns if c not in (key, "line_no")]
    agg = rows.groupBy(key).agg(F.max_by(F.struct("line_no", *cols), F.col("line_no")).alias("_v"))
    return agg.select(key, *[F.col(f"_v.{c}").alias(c) for c in ["line_no", *cols]])


def submission_ingest_stream(spark: SparkSession, source: str, out: str,
                             files_per_batch: int | None = None) -> DataFrame:
    """Parse arriving submission lines, quarantine rejected ones and upsert the
    rest by submission id (the highest line_no wins); a batch rewrites only the
    buckets its ids fall in. Returns the current attempts table without line numbers."""
    table, quarantine = os.path.join(out, "attempts"), os.path.join(out, "quarantine")
    stream = line_stream(spark, source, SUBMISSION_SCHEMA, files_per_batch)

    def update(batch: DataFrame, batch_id: int) -> None:
        L.submission_log_rejects(batch).select("line_no", "path", "line", "reason").write.mode(
            "overwrite").parquet(_batch_dir(quarantine, batch_id))
        parsed = L.read_submission_log(batch).select("line_no", *ATTEMPT_COLS)
        buckets.merge(spark, table, batch_id + 1, parsed, buckets.key_bucket("submission_id"),
                      lambda old, new: latest_by_line(new if old is None else old.unionByName(new)))

    run_available(stream.writeStream.foreachBatch(update), os.path.join(out, "_checkpoint"))
    current = buckets.read(spark, table)
    if current is None:
        return spark.createDataFrame([], "submission_id string, student_id string, assignment_id string, "
                                         "submit_time timestamp, grade int")
    return current.select(*ATTEMPT_COLS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, "quarantine")).select("line_no", "path", "line", "reason")


# ------------------------------------------------------ URL dictionary

def merge_dictionary_lines(spark: SparkSession, store_root: str, quarantine_root: str,
                           lines_df: DataFrame, version: int) -> None:
    """Merge one batch of dictionary lines into the stored dictionary: the
    highest id wins per URL, so re-applying a batch changes nothing; invalid
    lines go to the quarantine. Only the buckets of the batch's URLs are rewritten."""
    L.dictionary_rejects(lines_df).write.mode("overwrite").parquet(_batch_dir(quarantine_root, version))
    entries = L.dictionary_entries(lines_df).select("url", "url_id")
    buckets.merge(spark, store_root, version, entries, buckets.key_bucket("url"),
                  lambda old, new: (new if old is None else old.unionByName(new)).groupBy("url").agg(
                      F.max("url_id").alias("url_id")))


def url_dictionary_stream(spark: SparkSession, source: str, out: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Dictionary lines arriving in batches, merged into the stored dictionary."""
    table, quarantine = os.path.join(out, "dictionary"), os.path.join(out, "quarantine")

    def update(batch: DataFrame, batch_id: int) -> None:
        merge_dictionary_lines(spark, table, quarantine, batch, batch_id + 1)

    run_available(line_stream(spark, source, files_per_batch=files_per_batch).writeStream.foreachBatch(update),
         os.path.join(out, "_checkpoint"))
    current = buckets.read(spark, table)
    return spark.createDataFrame([], "url string, url_id bigint") if current is None else current


# ------------------------------------------------- incremental ranks

ATTEMPT_SCHEMA = ("line_no bigint, submission_id string, student_id string, assignment_id string, "
                  "submit_time timestamp, grade int")


def incremental_submission_ranks(spark: SparkSession, source: str, course_root: str, out: str,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Keep the rank-vector table equal to the batch ranks over all lines so far.

    Each batch appends its attempts to an attempt log; only the assignments it
    touches are re-ranked from their full history, and their rows replace the
    old ones (pairs that dropped out disappear with them)."""
    attempts_root, ranks_root = os.path.join(out, "attempts"), os.path.join(out, "ranks")
    catalog = cr.CourseTables.from_root(spark, course_root).catalog()

    def update(batch: DataFrame, batch_id: int) -> None:
        L.read_submission_log(batch).write.mode("overwrite").parquet(_batch_dir(attempts_root, batch_id))
        new = spark.read.parquet(_batch_dir(attempts_root, batch_id))
        touched = new.select("assignment_id").distinct()
        history = _batches_upto(spark, attempts_root, batch_id, ATTEMPT_SCHEMA).join(
            touched, "assignment_id", "left_semi")

        def replaced(old: DataFrame | None, touched: DataFrame) -> DataFrame:
            fresh = cr.submission_ranks(history, catalog)
            return fresh if old is None else fresh.unionByName(old.join(touched, "assignment_id", "left_anti"))

        buckets.merge(spark, ranks_root, batch_id + 1, touched, buckets.key_bucket("assignment_id"), replaced)

    stream = line_stream(spark, source, SUBMISSION_SCHEMA, files_per_batch)
    run_available(stream.writeStream.foreachBatch(update), os.path.join(out, "_checkpoint"))
    current = buckets.read(spark, ranks_root)
    if current is None:
        return spark.createDataFrame([], "student_id string, assignment_id string, ranks array<double>")
    return current
