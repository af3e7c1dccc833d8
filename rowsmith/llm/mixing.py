"""Mixing document sources to target weights by Sainte-Laguë apportionment.

The mix is cut into blocks of equally many words. Each block goes to the source
with the highest quotient target / (2k + 1), k being the blocks it already has;
a source's blocks go to its shards the same way. A shard then fills its quota
from its documents in a seeded random order, starting over when it runs out.

Only seats whose award is in doubt are ranked: a common divisor settles all but
about one seat per party, so no list of blocks is ever built. Sources and shards
are one row each, and shards hold a bounded number of words, so a source with a
third of all documents is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowsmith.session import read_table, stored

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 32
SHARD_WORDS = 2_000_000
SEED = 17

_WORD_START = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space in column ``text``; null has none."""
    words = F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " ")
    return F.coalesce(F.size(F.array_remove(words, "")), F.lit(0)).cast("long")


def apportion(parties: DataFrame, groups: Sequence[str], votes: str, seats: str, order: str) -> DataFrame:
    """Add ``quota``: the share of each group's ``seats`` (equal in all its rows)
    that the party gets by Sainte-Laguë from its ``votes``. Equal quotients go in
    ``order``; parties without votes get nothing."""
    group = Window.partitionBy(*[F.col(g) for g in groups])
    bound = parties.where(F.col(votes) > 0).withColumns({
        "_n": F.count(F.lit(1)).over(group), "_all": F.sum(F.col(votes)).over(group),
    })
    # each party rounds by less than half a seat either way, which brackets the divisor
    seats_at = lambda total: F.greatest(F.lit(0), F.floor(F.col(votes) * F.greatest(F.lit(0), total) / F.col("_all") + 0.5))
    bound = bound.withColumns({
        "_sure": seats_at(F.col(seats) - F.col("_n") / 2 - 0.001).cast("long"),
        "_most": seats_at(F.col(seats) + F.col("_n") / 2 + 0.001).cast("long"),
    }).withColumn("_open", F.col(seats) - F.sum("_sure").over(group))
    ranked = Window.partitionBy(*[F.col(g) for g in groups]).orderBy(F.desc("_quotient"), F.col(order))
    extra = (
        bound.where("_most > _sure")
        .select(*groups, order, votes, "_open", F.explode(F.sequence("_sure", F.col("_most") - 1)).alias("_seat"))
        .withColumn("_quotient", F.col(votes) / (2 * F.col("_seat") + 1))
        .withColumn("_rank", F.row_number().over(ranked))
        .where("_rank <= _open")
        .groupBy(*groups, order).agg(F.count(F.lit(1)).alias("_extra"))
    )
    a, b = bound.alias("a"), extra.alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in dict.fromkeys([*groups, order])]
    return a.join(b, same, "left").select(
        *[f"a.{c}" for c in parties.columns], (F.col("_sure") + F.coalesce("_extra", F.lit(0))).alias("quota")
    )


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target, place)`` from rows ``(source, size)``.

    Sources in code-point order, null last, take ``weights`` in turn and share all
    words by weight. A target stops at ``max_repeats`` times its source's size and
    the excess is shared among the others by weight until none is above."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name, all_rows = Window.orderBy(F.asc_nulls_last("source")), Window.partitionBy()
    ratio = F.col("cap") / F.col("weight")
    before = Window.orderBy("ratio", "place").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("ratio", "place").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(all_rows) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (
        totals.withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.col("place") - 1) % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * max_repeats)
        .withColumn("ratio", ratio)
        .withColumn("level", level)
        # the first source, by ratio, whose cap lies above the common level sets that level for all after it
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(all_rows))
        .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).cast("double").alias("target"), "place")
    )


def shard_quotas(
    rows: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """``(place, shard, whole, rest)``: how often the mix takes a shard whole, and
    how many of its words it takes once more. ``rows``: (place, shard, size)."""
    seats = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    sources = apportion(targets.withColumn("seats", seats), [], "target", "seats", "place")
    shards = rows.groupBy("place", "shard").agg(F.sum("size").alias("words")).join(
        sources.select("place", F.col("quota").alias("seats")), "place"
    )
    words = F.least(F.col("quota") * block_words, F.col("words") * max_repeats)
    return apportion(shards, ["place"], "words", "seats", "shard").select(
        "place", "shard", F.floor(words / F.col("words")).alias("whole"), (words % F.col("words")).alias("rest")
    )


def _with_taken(
    rows: DataFrame, weights: Sequence[float], max_repeats: int, block_words: int, shard_words: int
) -> DataFrame:
    """Add source_size, target and taken to ``rows`` (row, source, size, draw)."""
    targets = stored(source_targets(rows, weights, max_repeats), "source-targets")
    n_shards = F.ceil((F.col("source_size") + 1) / shard_words)

    def placed(frame: DataFrame) -> DataFrame:
        return frame.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).withColumn(
            "shard", F.pmod(F.xxhash64("draw"), n_shards)
        )

    quotas = stored(
        shard_quotas(placed(rows.select("source", "size", "draw")), targets, block_words, max_repeats), "shard-quotas"
    )
    before = Window.partitionBy("place", "shard").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    left = F.coalesce("rest", F.lit(0)) - F.coalesce(F.sum("size").over(before), F.lit(0))
    once_more = F.greatest(F.lit(0), F.least("size", left))
    return placed(rows).join(quotas, ["place", "shard"], "left").withColumn(
        "taken", (F.coalesce("whole", F.lit(0)) * F.col("size") + once_more).cast("long")
    )


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = SEED,
) -> DataFrame:
    """``(<id_col>, size, source_size, target, taken)`` for every row of ``docs``.

    ``size`` counts the text's words (null: 0), ``taken`` the words that the mix
    takes of them, repeats counted, at most ``max_repeats * size``. The choice
    depends on ids, texts and ``seed`` alone. Rows may repeat and ids be null.
    Other columns of ``docs`` are left out."""
    sizes = stored(docs.select(
        F.struct(F.col(id_col).alias("id")).alias("row"), F.col(source_col).alias("source"),
        word_count(text_col).alias("size"), F.xxhash64(F.lit(seed), id_col, text_col).alias("draw"),
    ), "document-sizes")
    return _with_taken(sizes, weights, max_repeats, block_words, shard_words).select(
        F.col("row.id").alias(id_col), "size", "source_size", "target", "taken"
    )


def draw_mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = SEED,
) -> DataFrame:
    """The mix itself, with the columns of ``docs``: a document taken more than
    once comes as repeated rows, one taken in part ends after its last taken
    word. Documents without words are left out."""
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.col(source_col).alias("source"),
        word_count(text_col).alias("size"), F.xxhash64(F.lit(seed), id_col, text_col).alias("draw"),
    )
    taken = _with_taken(rows, weights, max_repeats, block_words, shard_words).where("taken > 0")
    copies = taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    text = F.col(f"row.{text_col}")
    words = F.split(F.regexp_replace(text, r"^[\x20\x09-\x0D]+", ""), _WORD_START)
    cut = F.when(left >= F.col("size"), text).otherwise(F.array_join(F.slice(words, F.lit(1), F.greatest(left, F.lit(0)).cast("int")), ""))
    return copies.select(*[cut.alias(c) if c == text_col else F.col(f"row.{c}").alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, by its source's target weight."""
    return mix_sources(read_table(spark, root, "documents"))
